"""Quality rules with robust outlier rejection, in DataFrame functions only.

Fixed rules catch texts that are too short or mostly repeat themselves.  For
the rest, each (language, source) group gets a minimum-covariance-determinant
estimate of its transformed text statistics: concentration steps refit mean and
covariance to the three quarters of rows nearest to the last fit.  A document
far from its group by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.common import store

#: Characters that separate words, as a regular-expression class.
_SPACE = r"[\x20\x09-\x0D]+"

#: Words in a window that counts as repeated when it occurs twice.
_WINDOW = 5

#: Transformed statistics, each with the least standard deviation it is judged by.
FEATURES = {"x_length": 0.5, "x_word_chars": 0.25, "x_symbols": 0.5, "x_lines": 0.5, "x_repeats": 0.5}

#: Share of a group's rows that estimates are fitted to.
CORE = 0.75

#: Makes the covariance of that core consistent for normal data of five dimensions.
CORE_SCALE = 1.41

#: Squared distance beyond which a document is rejected; normal data exceed it once in about 10 million rows.
CUTOFF = 42.0

#: Groups with fewer rows are estimated together with their language's other small groups.
LEAST_ROWS = 50

#: Concentration steps.
STEPS = 3


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    A null text has no words.  Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({
        "__words": F.array_remove(F.split(text, _SPACE), ""),
        "__lines": F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)})
    at = F.col("__words")
    rows = rows.withColumn("__windows", F.when(F.size("__words") >= _WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("__words") - _WINDOW),
        lambda i: F.xxhash64(*[F.get(at, i + n) for n in range(_WINDOW)]))).otherwise(F.array().cast("array<bigint>")))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    # Sorted by hash, equal windows are neighbours.
    rows = rows.withColumn("__sorted", F.when(repeats, F.array_sort(F.transform(
        "__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    s = F.col("__sorted")
    same = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda j: F.coalesce(
        (F.get(s, j)["h"] == F.get(s, j - 1)["h"]), F.lit(False)) | F.coalesce(
        (F.get(s, j)["h"] == F.get(s, j + 1)["h"]), F.lit(False)))
    starts = F.array_sort(F.transform(same, lambda j: F.get(s, j)["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-_WINDOW).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(_WINDOW), p - a["last"])).alias("n"), p.alias("last")))["n"]
    return rows.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.when(s.isNull(), 0).otherwise(covered).cast("long"),
    }).drop("__words", "__lines", "__windows", "__sorted")


def _features(rows: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return rows.withColumns({
        "x_length": F.log1p("n_words"),
        "x_word_chars": F.log1p(F.col("word_chars") / words),
        "x_symbols": F.log1p(100 * F.col("n_symbols") / words),
        "x_lines": F.log1p("n_dup_lines"),
        "x_repeats": F.log1p(100 * F.col("n_repeat_words") / words)})


def _triangle(groups: DataFrame, scale: float) -> DataFrame:
    """Means m_i and the lower Cholesky factor l_i_j of each group's covariance, from columns c_i_j."""
    floors = list(FEATURES.values())
    for i in range(len(floors)):
        for j in range(i + 1):
            rest: Column = F.col(f"c_{i}_{j}") * scale + (floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            entry = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}")
            groups = groups.withColumn(f"l_{i}_{j}", entry)
    return groups.drop(*[c for c in groups.columns if c.startswith("c_")])


def _distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with their squared Mahalanobis distance; NULL without an estimate for their group.

    A group with an estimate for each ``start`` gives every row once for each of them.
    """
    near = groups.withColumnsRenamed({"lang_group": "g_lang", "source_group": "g_source"})
    out = rows.join(near, F.col("lang_group").eqNullSafe(F.col("g_lang"))
                    & F.col("source_group").eqNullSafe(F.col("g_source")), "left")
    for i, x in enumerate(FEATURES):
        z = F.col(x) - F.col(f"m_{i}")
        for k in range(i):
            z = z - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", z / F.col(f"l_{i}_{i}"))
    return out.withColumn("distance", sum(F.col(f"z_{i}") ** 2 for i in range(len(FEATURES)))).select(
        *rows.columns, *[c for c in groups.columns if c == "start"], "distance")


def core_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per (lang_group, source_group) of rows with FEATURES.

    Concentration steps run from three starts (medians with each feature's own spread, means with all covariances, and
    medians with those), and each group keeps the estimate of least determinant.
    """
    keys, names = ["lang_group", "source_group"], list(FEATURES)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    averages = [F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)]
    products = [F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    spread = store(rows.groupBy(*keys).agg(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in names], *averages, *products), "outlier-spread")
    medians = [F.col(x)[1].alias(f"m_{i}") for i, x in enumerate(names)]
    own = [(((F.col(names[i])[2] - F.col(names[i])[0]) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
           for i, j in pairs]
    means, all_pairs = [f"m_{i}" for i in range(len(names))], [f"c_{i}_{j}" for i, j in pairs]
    begun = [spread.select(*keys, F.lit(start).alias("start"), *centre, *covariances) for start, (centre, covariances) in
             enumerate([(medians, own), (means, all_pairs), (medians, all_pairs)])]
    groups = store(_triangle(begun[0].unionByName(begun[1]).unionByName(begun[2]), 1.0), "outlier-start")
    for _ in range(STEPS):
        measured = _distances(rows, groups)
        limits = store(measured.groupBy(*keys, "start").agg(
            F.percentile_approx("distance", CORE, 10_000).alias("limit")), "outlier-limits")
        limits = limits.withColumnsRenamed({"lang_group": "g_lang", "source_group": "g_source", "start": "g_start"})
        core = measured.join(limits, F.col("lang_group").eqNullSafe(F.col("g_lang")) & (F.col("start") == F.col("g_start"))
                             & F.col("source_group").eqNullSafe(F.col("g_source"))).where("distance <= limit")
        groups = store(_triangle(core.groupBy(*keys, "start").agg(*averages, *products), CORE_SCALE), "outlier-core")
    determinant = sum(F.log(f"l_{i}_{i}") for i in range(len(names)))
    estimate = F.struct(*[c for c in groups.columns if c not in [*keys, "start"]])
    return groups.groupBy(*keys).agg(F.min_by(estimate, F.struct(determinant, "start")).alias("best")).select(*keys, "best.*")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdicts for every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, the text statistics, base_failed (fewer than 10 words, or more than a fifth of the
    words in repeated five-word windows), distance (squared, NULL for base_failed rows) and kept.  Null
    languages and sources form groups of their own; repeated rows are judged each.
    """
    stats = _features(text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = store(stats.withColumn("base_failed", failed), "text-statistics")
    sizes = store(stats.where("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("rows")), "group-sizes")
    sizes = sizes.withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
    small = F.coalesce("rows", F.lit(0)) < LEAST_ROWS
    rows = stats.join(sizes, F.col("lang").eqNullSafe(F.col("g_lang"))
                      & F.col("source").eqNullSafe(F.col("g_source")), "left").select(
        *stats.columns, F.col("lang").alias("lang_group"),
        F.when(small, F.struct(F.lit(None).cast("string").alias("source"), F.lit(True).alias("small"))).otherwise(
            F.struct("source", F.lit(False).alias("small"))).alias("source_group"))
    groups = core_estimates(rows.where("NOT base_failed"))
    judged = _distances(rows, groups).withColumn("distance", F.when(~F.col("base_failed"), F.col("distance")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"), "distance")
