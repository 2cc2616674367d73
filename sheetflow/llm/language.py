"""Language identification by Bayesian evidence fusion.

What a text says (byte trigram likelihoods) is combined with what its page
declares, its address suffix, and a prior of its host.  How far declarations,
suffixes and hosts can be trusted is measured on the corpus itself: grouped
sums of the text-only posteriors give the likelihood of each declaration and
suffix under each language, and host priors that are smoothed towards their
domain's, and those towards the whole corpus's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.llm.common import add_columns, store, text_slices, without

#: The class of texts in none of the languages the model knows.
UNKNOWN = "und"

#: Texts a language's trigram model is fitted to, at most about.
TRAINING_TEXTS = 1_000

BUCKETS = 1 << 16

#: Trigrams' worth of trust in the corpus-wide counts when a language is learnt; one mislabelled text then stays weak.
UNSEEN_WEIGHT = BUCKETS / 2

#: A text's trigrams count as at most this many independent ones; neighbours overlap and repeat.
TEXT_WEIGHT = 40.0

#: Rows' worth of trust that a host's prior puts in its domain's, and a domain's in the corpus's.
PRIOR_ROWS = 5.0

#: Least posterior of an accepted language.
CONFIDENCE = 0.5


def _trigrams(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return data[:0]
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class TextModel:
    """Log probabilities of trigram buckets by language, UNKNOWN (all alike) last."""

    languages: list[str]
    table: np.ndarray

    def posteriors(self, text: str | None) -> list[float]:
        """Probability of each language by the text alone; even if it has no trigrams."""
        found = _trigrams(text)
        n = max(1, len(found))
        logs = self.table[found].sum(axis=0, dtype=np.float64) * (min(n, TEXT_WEIGHT) / n)
        shares = np.exp(logs - logs.max())
        return (shares / shares.sum()).tolist()


def language_code(declared: Column) -> Column:
    """The primary part of a language tag, lower-cased; NULL for anything else."""
    return F.nullif(F.regexp_extract(F.lower(declared), r"^\s*([a-z]{2,3})(?:[-_].*)?\s*$", 1), F.lit(""))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence columns from crawled pages (url, html): text without markup, declared, suffix, host, domain."""
    host = F.lower(F.nullif(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    parts = F.split(host, r"\.")
    body = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return pages.withColumns({
        "text": F.regexp_replace(body, r"&[#\w]+;", " "),
        "declared": language_code(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", 1)),
        "suffix": F.element_at(parts, -1), "host": host,
        "domain": F.array_join(F.slice(parts, -F.least(F.size(parts), F.lit(2)), 2), ".")})


def document_evidence(docs: DataFrame) -> DataFrame:
    """Evidence columns from plain documents: the declared lang, and the source in place of a host."""
    return docs.withColumns({"declared": language_code(F.col("lang")), "suffix": F.lit(None).cast("string"),
                             "host": F.col("source"), "domain": F.lit(None).cast("string")})


def train_text_model(texts: DataFrame, size: int = TRAINING_TEXTS) -> TextModel:
    """Fit trigram models to about ``size`` rows of ``texts`` (text, declared) for each declared language.

    Every declared language is learnt, however few its texts: the fewer trigrams it has shown, the more its
    model follows those of the whole corpus.  Without any declaration, all texts are UNKNOWN.
    """
    texts = texts.select("text", "declared").where("text IS NOT NULL AND declared IS NOT NULL")
    counts = {r.declared: r["count"] for r in texts.groupBy("declared").count().collect()}  # codes of 2 or 3 letters
    languages = sorted(set(counts) - {UNKNOWN})
    if not languages:
        return TextModel([UNKNOWN], np.zeros((BUCKETS, 1), dtype=np.float32))
    limit = F.create_map(*[F.lit(x) for code in languages for x in (code, 1e12 * size / counts[code])])
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(10**12)) < limit[F.col("declared")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, code in zip(batch.column("text").to_pylist(), batch.column("declared").to_pylist(), strict=True):
                table = seen.setdefault(code, np.zeros(BUCKETS, dtype=np.int64))
                table += np.bincount(_trigrams(text), minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"declared": pa.array(seen, pa.string()),
                                          "counts": pa.array([t.tobytes() for t in seen.values()], pa.binary())})

    table = np.zeros((BUCKETS, len(languages) + 1))
    for row in sample.repartition(4).mapInArrow(count, "declared string, counts binary").toLocalIterator():
        table[:, languages.index(row.declared)] += np.frombuffer(row.counts, dtype=np.int64)
    everywhere = table.sum(axis=1)
    unseen = (everywhere / max(1.0, everywhere.sum()) + 1 / BUCKETS) / 2
    table += unseen[:, None] * UNSEEN_WEIGHT
    table[:, -1] = 1.0
    return TextModel([*languages, UNKNOWN], np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(rows: DataFrame, model: TextModel, keep_text: bool = False) -> DataFrame:
    """Add language, confidence and accepted to ``rows`` with text, declared, suffix, host and domain.

    The text itself is left out of the result unless ``keep_text``.

    Evidence that is null counts neither way.  Accepted rows have a known language with a posterior of at
    least CONFIDENCE and some letters in their text; null and empty texts are not accepted.  Every row stays,
    repeated ones too, with all other columns whatever their names; columns named as those added are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    codes = model.languages
    own = [f"text_{c}" for c in codes]

    def make():
        fitted = shared.value

        def compute(batch: pa.RecordBatch) -> list:
            found = [fitted.posteriors(t) for _, some in text_slices(batch) for t in some]
            return [list(column) for column in zip(*found, strict=True)] or [[] for _ in codes]

        return compute

    # Other columns travel in one struct, so that their names cannot clash with those computed here.
    passed = without(rows, ["text", "language", "confidence", "accepted"])
    lettered = rows.select("text", "declared", "suffix", "host", "domain", F.struct(*passed).alias("passed")) \
        .withColumn("has_letters", F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)))
    read = add_columns(lettered, [T.StructField(c, T.DoubleType()) for c in own], make)
    whole_text = ["text"] if keep_text else []
    read = store(read if keep_text else read.drop("text"), "language-evidence")

    sums = [F.sum(c).alias(c) for c in own]
    whole = read.agg(*sums).first()
    total = sum(x or 0.0 for x in whole) + len(codes)
    prior = {c: ((x or 0.0) + 1) / total for c, x in zip(own, whole, strict=True)}

    hosts = read.where("host IS NOT NULL").groupBy("host", "domain").agg(*sums)
    domains = hosts.groupBy("domain").agg(*[F.sum(c).alias(f"domain_{c}") for c in own])
    size = sum(F.col(f"domain_{c}") for c in own)
    domains = domains.select(F.col("domain").alias("of_domain"), *[
        ((F.col(f"domain_{c}") + PRIOR_ROWS * prior[c]) / (size + PRIOR_ROWS)).alias(f"domain_{c}") for c in own])
    hosts = store(hosts.join(domains, F.col("domain").eqNullSafe(F.col("of_domain"))).select(
        F.col("host").alias("of_host"), "of_domain", *[F.col(c).alias(f"host_{c}") for c in own],
        *[f"domain_{c}" for c in own]), "host-priors")
    joined = read.join(hosts, (F.col("host") == F.col("of_host")) & F.col("domain").eqNullSafe(F.col("of_domain")),
                       "left")
    for kind in ("declared", "suffix"):
        seen = read.where(F.col(kind).isNotNull()).groupBy(kind).agg(*sums)
        # How much likelier this value is under a language than overall.
        rate = sum(F.col(c) for c in own)
        seen = store(seen.select(F.col(kind).alias(f"of_{kind}"), *[
            F.log((F.col(c) + prior[c]) / (rate + 1) / prior[c]).alias(f"{kind}_{c}") for c in own]), f"{kind}-evidence")
        joined = joined.join(seen, F.col(kind) == F.col(f"of_{kind}"), "left")
    rest = F.greatest(sum(F.col(f"host_{c}") for c in own) - 1, F.lit(0.0))
    scores = [F.log(F.col(c) + 1e-30) + F.log(F.coalesce(
        (F.greatest(F.col(f"host_{c}") - F.col(c), F.lit(0.0)) + PRIOR_ROWS * F.col(f"domain_{c}"))
        / (rest + PRIOR_ROWS), F.lit(prior[c]))) + F.coalesce(f"declared_{c}", F.lit(0.0))
        + F.coalesce(f"suffix_{c}", F.lit(0.0)) for c in own]
    joined = joined.withColumns({f"score_{c}": s for c, s in zip(own, scores, strict=True)})
    best = F.greatest(*[F.struct(F.col(f"score_{c}").alias("s"), F.lit(code).alias("code"))
                        for c, code in zip(own, codes, strict=True)]) if len(codes) > 1 else F.struct(
        F.col(f"score_{own[0]}").alias("s"), F.lit(codes[0]).alias("code"))
    joined = joined.withColumn("best", best)
    share = 1 / sum(F.exp(F.col(f"score_{c}") - F.col("best.s")) for c in own)
    accepted = (F.col("best.code") != UNKNOWN) & (share >= CONFIDENCE) & F.col("has_letters")
    return joined.select(*whole_text, "passed.*", F.col("best.code").alias("language"), share.alias("confidence"),
                         accepted.alias("accepted"))
