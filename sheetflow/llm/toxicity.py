"""Toxicity scores: gradient-boosted trees over a few dense features of a text, with isotonic calibration.

One part of the labelled rows teaches a lexicon (words and word beginnings far
commoner in toxic texts), another the trees, a third the calibration.  The
features are lexicon densities, how near lexicon words stand to second-person
words, and the rates of capitals, punctuation and disguised words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.llm.common import add_columns, bounded_sample, store, text_slices, without

#: Labelled rows a model is fitted to, at most about.
TRAINING_ROWS = 12_000

#: Terms a lexicon holds at most.
LEXICON_TERMS = 2_000

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset({
    "you", "your", "yours", "yourself", "u", "ur",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
    "ti", "tú", "usted", "ustedes", "vosotros", "tus"})

#: Letters that digits and signs stand for in disguised words.
_FOLD = str.maketrans("013457@$!|", "oieastasil")

_WORD = re.compile(r"[^\W\d_]+")
_MIXED = re.compile(r"[^\W\d_]+(?:[0-9@$!|*.\-_]+[^\W\d_]+)+|[0-9@$!|]+[^\W\d_]+(?:[0-9@$!|]*[^\W\d_]*)*")
_PUNCTUATION = re.compile(r"[!-/:-@\[-`{-~]")

#: Lengths of word beginnings that can be terms; such terms end in "*".
_BEGINNINGS = range(4, 9)

FEATURES = ("word_density", "beginning_density", "log_hits", "person_proximity", "capitals", "capital_words",
            "punctuation", "exclamations", "disguised_hits", "disguised_words")


def terms_of(word: str) -> list[str]:
    """The word itself and its beginnings, as lexicon terms."""
    return [word] + [word[:n] + "*" for n in _BEGINNINGS if len(word) >= n]


def dense_features(text: str | None, lexicon: frozenset) -> list[float]:
    """The values of FEATURES for a whole text; all zero for a null text or one without words."""
    text = text or ""
    words = _WORD.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    counts = Counter(words)
    exact = {w for w in counts if w in lexicon}
    begun = {w for w in counts if any(w[:n] + "*" in lexicon for n in _BEGINNINGS)}
    n, hits = len(words), exact | begun
    n_exact, n_begun = sum(counts[w] for w in exact), sum(counts[w] for w in begun)
    proximity = 0.0
    if hits:
        places = [i for i, w in enumerate(words) if w in hits]
        persons = [i for i, w in enumerate(words) if w in SECOND_PERSON]
        if persons:
            for i in places:
                at = bisect_left(persons, i)
                proximity += 1 / (1 + min(abs(i - p) for p in persons[max(0, at - 1):at + 1]))
            proximity /= len(places)
    mixed = _MIXED.findall(text) if _PUNCTUATION.search(text) or any(map(str.isdigit, text)) else []
    folded = [re.sub(r"[^\w]|[\d_]", "", m.lower().translate(_FOLD)) for m in mixed]
    letters = sum(map(len, words))
    return [n_exact / n, n_begun / n, float(n_exact + n_begun > 0) + (n_exact + n_begun) ** 0.5, proximity,
            sum(map(str.isupper, text)) / letters, sum(map(str.isupper, text.split())) / n,
            len(_PUNCTUATION.findall(text)) / len(text), text.count("!") / n,
            sum(w in lexicon for w in folded) / n, len(mixed) / n]


def learn_lexicon(rows: DataFrame, size: int = LEXICON_TERMS) -> frozenset:
    """Terms at least 15 times commoner among toxic rows (text, toxic) than among others, the commonest first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                seen[toxic].update({t for w in set(_WORD.findall(text.lower())) for t in terms_of(w)})
        terms = [t for t, n in seen[1].items() if n]
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()),
                                          "toxic": pa.array([seen[1][t] for t in terms], pa.int64()),
                                          "other": pa.array([seen[0][t] for t in terms], pa.int64())})
        rest = [t for t in seen[0] if t not in seen[1]]
        yield pa.RecordBatch.from_pydict({"term": pa.array(rest, pa.string()),
                                          "toxic": pa.array([0] * len(rest), pa.int64()),
                                          "other": pa.array([seen[0][t] for t in rest], pa.int64())})

    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    terms = rows.mapInArrow(count, "term string, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    lift = (F.col("toxic") + 0.5) / (totals.get(1, 0) + 1) / ((F.col("other") + 0.5) / (totals.get(0, 0) + 1))
    best = terms.where((F.col("toxic") >= 4) & (lift >= 15)).orderBy(F.desc("toxic"), "term").limit(size)
    return frozenset(r.term for r in best.collect())


def _with_features(rows: DataFrame, lexicon: frozenset, name: str) -> DataFrame:
    """``rows`` with the features of text as a vector column."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def make():
        terms = shared.value
        return lambda batch: [[dense_features(t, terms) for _, some in text_slices(batch) for t in some]]

    found = add_columns(rows, [T.StructField(name, T.ArrayType(T.DoubleType()))], make)
    return found.withColumn(name, array_to_vector(name))


@dataclass
class ToxicityModel:
    """A lexicon with fitted trees and calibration, or one constant score when labels had one value only."""

    lexicon: frozenset
    stages: PipelineModel | None
    constant: float


def train_toxicity_model(docs: DataFrame, labels: DataFrame, size: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit to about ``size`` rows of ``labels`` (doc_id, toxic) and their whole texts in ``docs``.

    Rows whose label is null, or whose doc_id has no text, are left out.
    """
    labels = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(bounded_sample(labels, size, "doc_id"))
    rows = store(docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id"), "toxicity-rows")
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(10)))
    found = {(r.fifth, r.toxic) for r in rows.select(
        F.when(F.col("part") < 4, 0).when(F.col("part") < 8, 1).otherwise(2).alias("fifth"), "toxic").distinct().collect()}
    if len(found) < 6:
        positive, total = rows.agg(F.sum("toxic"), F.count("*")).first()
        return ToxicityModel(frozenset(), None, ((positive or 0) + 1) / (total + 2))
    lexicon = learn_lexicon(rows.where("part < 4").select("text", "toxic"))
    made = store(_with_features(rows.where("part >= 4"), lexicon, "features").drop("text"), "toxicity-features")
    trees = GBTClassifier(labelCol="toxic", featuresCol="features", maxIter=20, maxDepth=3, seed=5)
    fitted = trees.fit(made.where("part < 8").coalesce(4))
    held = fitted.transform(made.where("part >= 8")).select(
        F.col("toxic").cast("double").alias("toxic"), vector_to_array("probability")[1].alias("tree_score"))
    curve = IsotonicRegression(labelCol="toxic", featuresCol="tree_score", predictionCol="score").fit(held.coalesce(1))
    return ToxicityModel(lexicon, PipelineModel([fitted, curve]), 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score, the calibrated probability of label 1, to ``docs``.

    Null texts and texts without words have features of zero.  A column named score is replaced; every
    row stays.
    """
    kept = without(docs, ["score"])
    if model.stages is None:
        return docs.select(*kept, F.lit(model.constant).alias("score"))
    trees, curve = model.stages.stages
    plain = docs.select(F.struct(*kept).alias("row"), "text")
    scored = trees.transform(_with_features(plain, model.lexicon, "features").drop("text"))
    scored = curve.transform(scored.withColumn("tree_score", vector_to_array("probability")[1]))
    return scored.select("row.*", "score")
