"""Text quality from n-gram indicators: a linear support-vector model over naive Bayes log-count ratios.

Features are hashed byte n-grams and words repeated in a row, present or absent in the whole text, each
scaled by the log of how much likelier it is in good than in bad training
texts.  A hinge-loss model is fitted to them by dual coordinate descent, and
its margin becomes a probability by a logistic fit on training rows kept apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.llm.common import add_columns, bounded_sample, text_slices

#: Labelled rows a model is fitted to, at most about.
TRAINING_ROWS = 8_000

BUCKETS = 1 << 18

_SIZES = (1, 2, 3, 4)


def _repeat_buckets(text: str) -> np.ndarray:
    """Indicators of word n-grams that are one word n times over, whichever word: n = 2, 3, 4."""
    words = text.split()
    same = np.fromiter(map(str.__eq__, words, words[1:]), dtype=bool, count=max(0, len(words) - 1))
    runs = [same, same[1:] & same[:-1], same[2:] & same[1:-1] & same[:-2]]
    return np.array([n for n, r in enumerate(runs) if r.any()], dtype=np.uint32)


class NgramIndicators:
    """Distinct n-gram buckets of a text, found in time linear in its length."""

    def __init__(self):
        self.last = np.zeros(BUCKETS, dtype=np.int64)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
        found, rolled = [], data
        for n in range(1, max(_SIZES) + 1):
            if n > 1:
                rolled = rolled[:-1] * np.uint32(257) + data[n - 1:]
            if n in _SIZES:
                found.append(((rolled + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(14))
        found.append(_repeat_buckets(text or ""))
        buckets = np.concatenate(found)
        places = np.arange(len(buckets))
        self.last[buckets] = places
        return buckets[self.last[buckets] == places].astype(np.int32)


@dataclass
class QualityModel:
    """Weights per n-gram bucket, and the logistic curve from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, buckets: np.ndarray) -> float:
        return float(self.weights[buckets].sum()) / max(1.0, len(buckets)) ** 0.5 + self.bias

    def score(self, buckets: np.ndarray) -> float:
        return 1 / (1 + float(np.exp(-np.clip(self.slope * self.margin(buckets) + self.shift, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per bucket, log of its smoothed share among label-1 rows over that among label-0 rows."""
    counts = np.ones((2, BUCKETS))
    for r, y in zip(rows, labels, strict=True):
        counts[int(y), r] += 1
    shares = counts / (np.bincount(labels.astype(int), minlength=2)[:, None] + 2)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
                            rounds: int = 15, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model; a class's rows cost as much in sum as the other's."""
    signs = np.where(labels > 0, 1.0, -1.0)
    share = np.clip(np.array([(labels == 0).mean(), (labels > 0).mean()]), 1e-9, 1)
    most = cost * 0.5 / share[(labels > 0).astype(int)]
    values = [ratios[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    norms = [float(v @ v) + 1.0 for v in values]
    weights, bias, alphas = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alphas[i] - slack / norms[i], 0.0), most[i])
            if new != alphas[i]:
                step = (new - alphas[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alphas[i] = new
    return weights, bias


def logistic_fit(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve through (margin, label), by Newton steps with a small ridge."""
    x = np.stack([margins, np.ones_like(margins)])
    coef = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(coef @ x, -30, 30)))
        ridge = np.array([1e-3, 1e-3])
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + np.diag(ridge), x @ (labels - p) - ridge * coef)
        coef = coef + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(coef[0]), float(coef[1])


def fit_quality_model(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows, calibrate on the rest.

    Without rows of both labels the model gives every text the smoothed share of label 1.
    """
    if len(set(labels.tolist())) < 2 or len(rows) < 10:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    apart = np.arange(len(rows)) % 5 == 4
    fit = [r for r, a in zip(rows, apart, strict=True) if not a]
    ratios = log_count_ratios(fit, labels[~apart])
    weights, bias = dual_coordinate_descent(fit, labels[~apart], ratios)
    model = QualityModel((weights * ratios).astype(np.float32), bias, 1.0, 0.0)
    margins = np.array([model.margin(r) for r, a in zip(rows, apart, strict=True) if a])
    model.slope, model.shift = logistic_fit(margins, labels[apart])
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, size: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model to about ``size`` rows of ``labels`` (doc_id, quality) and their whole texts in ``docs``.

    Rows whose label is null, or whose doc_id has no text, are left out.
    """
    labels = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = F.broadcast(bounded_sample(labels, size, "doc_id"))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id")

    def make():
        indicators = NgramIndicators()
        return lambda batch: [[indicators(t) for _, some in text_slices(batch) for t in some]]

    found = add_columns(texts, [T.StructField("text", T.ArrayType(T.IntegerType()))], make)
    rows = found.orderBy("doc_id").toArrow()
    buckets = [np.asarray(r.values, dtype=np.int32) for r in rows["text"]]
    return fit_quality_model(buckets, np.asarray(rows["quality"], dtype=np.float64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add score, the probability of label 1, to ``docs``; null and empty texts are scored as texts without n-grams.

    A column named score is replaced; every row stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        indicators, fitted = NgramIndicators(), shared.value

        def compute(batch: pa.RecordBatch) -> list:
            return [[fitted.score(indicators(t)) for _, some in text_slices(batch) for t in some]]

        return compute

    return add_columns(docs, [T.StructField("score", T.DoubleType())], make)
