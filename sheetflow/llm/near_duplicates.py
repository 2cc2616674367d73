"""Join documents whose word shingles overlap: MinHash candidates, Bayesian pruning, exact comparison.

1. Documents with equal shingle sets are copies; one of each goes on, with their number.
2. Documents that agree in a band of MinHash values meet in a bucket.  There, values are compared a
   few at a time, and a pair is dropped as soon as it is improbable that it reaches the threshold.  Of
   the pairs left, those of a strongest spanning forest connect the bucket, so a bucket of n texts
   gives fewer than n pairs.
3. Texts connected by such pairs are compared exactly, each with every other.

Buckets and groups beyond a fixed size are cut into blocks, and every two blocks meet in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.llm.common import add_columns, in_blocks, key_groups, store, text_slices, without
from sheetflow.llm.graph import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8

#: Bands of MinHash values; a pair at 0.8 shares none with probability 5e-5.
BANDS, BAND_VALUES = 25, 5
VALUES = BANDS * BAND_VALUES

#: Values compared at a time, and the posterior below which a pair is dropped.
STEP, TOLERANCE = 25, 1e-4

#: Texts in a block of a bucket, where a text is 125 bytes, and of a group, where it is whole.
BUCKET_BLOCK, GROUP_BLOCK = 4096, 256

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _RANDOM.integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RANDOM.integers(0, 1 << 63, VALUES, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1


class Shingler:
    """Distinct hashes of the runs of five words in a text, lower-cased; a shorter text is one run."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        size = max(n, 2 * len(self.powers))
        for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().encode("utf-8", "surrogatepass").split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        data = np.frombuffer(b" ".join(words), dtype=np.uint8)
        if len(data) >= len(self.powers):
            self._grow(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * self.powers[:len(data)], dtype=np.uint64)])
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        n = min(SHINGLE_WORDS, len(words))
        first, last = starts[:len(words) - n + 1], ends[n - 1:]
        hashes = (sums[last] - sums[first]) * self.inverses[first]
        hashes ^= hashes >> np.uint64(32)
        return np.unique(hashes * np.uint64(_BASE))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least of each of VALUES random orders over a set of shingles."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        part = shingles[at:at + 512, None] * _FACTOR + _ADD
        least = np.minimum(least, part.min(axis=0))
    return least


@cache
def least_matches(threshold: float) -> dict[int, int]:
    """After so many compared values, the fewest matches with which a pair stays.

    With a uniform prior, the posterior that similarity reaches t after m matches of n is the chance
    of at most m successes in n + 1 trials at t.  Values are compared in one byte, so unequal ones
    match once in 256.
    """
    t = threshold + (1 - threshold) / 256
    found = {}
    for n in range(STEP, VALUES + 1, STEP):
        below = np.cumsum([comb(n + 1, k) * t**k * (1 - t)**(n + 1 - k) for k in range(n + 1)])
        found[n] = int(np.argmax(below >= TOLERANCE))
    return found


def matches(one: np.ndarray, others: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """Matching values of ``one`` signature with each of ``others``; -1 for pairs dropped on the way."""
    counts = np.full(len(others), -1)
    left = np.arange(len(others))
    so_far = np.zeros(len(others), dtype=np.int64)
    for n, fewest in least.items():
        so_far = so_far + (others[left, n - STEP:n] == one[n - STEP:n]).sum(axis=1)
        stays = so_far >= fewest
        left, so_far = left[stays], so_far[stays]
        if not len(left):
            return counts
    counts[left] = so_far
    return counts


def strongest_forest(signatures: np.ndarray, least: dict[int, int]) -> list[tuple[int, int]]:
    """Pairs that connect all texts connected by pairs that stay, the best matches first (Prim's method)."""
    n = len(signatures)
    best, source = np.full(n, -1), np.zeros(n, dtype=np.int64)
    outside = np.ones(n, dtype=bool)
    pairs = []
    for _ in range(n):
        at = int(np.argmax(np.where(outside, best, -2)))
        if best[at] >= 0:
            pairs.append((int(source[at]), at))
        outside[at] = False
        rest = np.flatnonzero(outside)
        found = matches(signatures[at], signatures[rest], least)
        better = found > best[rest]
        best[rest[better]], source[rest[better]] = found[better], at
    return pairs


def candidate_pairs(texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs (a, b) of rows that connect all likely partners among ``texts`` (row, signature, bands)."""
    least = least_matches(threshold)
    met = texts.select("row", F.explode("bands").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = met.join(shared, "bucket").join(texts.select("row", "signature"), "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for group in key_groups(batches, "bucket"):
            rows = group["row"].to_numpy()
            raw = np.frombuffer(b"".join(group["signature"].to_pylist()), dtype=np.uint8).reshape(len(rows), VALUES)
            found += [(int(rows[a]), int(rows[b])) for a, b in strongest_forest(raw, least)]
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["a", "b"])
                found = []
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return in_blocks(members, "bucket", BUCKET_BLOCK).mapInArrow(run, "a long, b long").distinct()


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets overlap by at least ``threshold`` (Jaccard), as a matrix; the diagonal is true."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)))
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        kept = uses[column] > 1
        _, column = np.unique(column[kept], return_inverse=True)
        owner = owner[kept]
        common = np.zeros((len(sets), len(sets)))
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            part = np.zeros((len(sets), 4096), dtype=np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            common += part @ part.T
    np.fill_diagonal(common, sizes)
    return common >= threshold * (sizes[:, None] + sizes - common) - 1e-9


def exact_links(groups: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compare all texts of a group (group, row, members, copies, text): row, links and near per block met.

    links counts the documents, copies included, that reach the threshold; near is the lowest row
    connected to this one among those compared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for group in key_groups(batches, "group"):
            rows, copies, block = (group[c].to_numpy() for c in ("row", "copies", "block"))
            links = similar([shingler(t) for t in group["text"].to_pylist()], threshold)
            if group["p"][0] != group["q"][0]:
                links &= block[:, None] != block
            np.fill_diagonal(links, False)
            near = rows.copy()
            while True:
                lower = np.minimum(near, np.where(links, near, np.iinfo(np.int64).max).min(axis=1))
                if (lower == near).all():
                    break
                near = lower
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array((links @ copies).astype(np.int64)), pa.array(near)],
                                             names=["row", "links", "near"])

    return in_blocks(groups, "group", GROUP_BLOCK).mapInArrow(run, "row long, links long, near long")


def find_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` (text and any other columns) with near_class, n_links and is_first.

    near_class numbers the classes of documents connected by links of at least ``threshold``; n_links counts a
    document's own links, copies included; is_first is true for one document of each class.  Null and empty
    texts are in classes of their own.  Columns of these names are replaced; repeated rows are copies.
    """
    spark = docs.sparkSession
    fields = [T.StructField("fingerprint", T.BinaryType()), T.StructField("signature", T.BinaryType()),
              T.StructField("bands", T.ArrayType(T.LongType()))]

    def make():
        shingler = Shingler()
        salt = np.arange(BANDS, dtype=np.uint64)

        def compute(batch: pa.RecordBatch) -> list:
            prints, signatures, bands = [], [], []
            for _, some in text_slices(batch):
                for text in some:
                    found = shingler(text)
                    if not len(found):
                        prints.append(None), signatures.append(None), bands.append(None)
                        continue
                    least = minhash(found)
                    mixed = (least >> np.uint64(20)).reshape(BANDS, BAND_VALUES) @ _FACTOR[:BAND_VALUES] + salt
                    prints.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    signatures.append((least >> np.uint64(40)).astype(np.uint8).tobytes())
                    bands.append((mixed * np.uint64(_BASE)).astype(np.int64))
            return [prints, signatures, bands]

        return compute

    kept = without(docs, ["near_class", "n_links", "is_first"])
    others = F.struct(F.lit(0).alias("_"), *[c for c in kept if c.lower() != "text"])
    whole = store(docs.select(F.monotonically_increasing_id().alias("row"), others.alias("doc"), "text"), "near-documents")
    prints = store(add_columns(whole.select("row", "text"), fields, make).drop("text"), "near-signatures")
    same = store(prints.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(
        F.min("row").alias("first"), F.count("*").alias("copies")), "near-copies")
    texts = prints.join(same.select(F.col("first").alias("row")), "row")
    likely = store(connected_components(candidate_pairs(texts, threshold)), "near-candidates")
    groups = likely.groupBy("component").agg(F.count("*").alias("members"))
    compared = likely.join(groups, "component").select(F.col("node").alias("row"), F.col("component").alias("group"),
                                                       "members")
    compared = compared.join(same.select(F.col("first").alias("row"), "copies"), "row").join(
        whole.select("row", "text"), "row")
    links = store(exact_links(compared, threshold), "near-links")
    classes = connected_components(links.select(F.col("row").alias("a"), F.col("near").alias("b")))
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    firsts = same.join(classes.withColumnsRenamed({"node": "first"}), "first", "left").join(
        counts.withColumnsRenamed({"row": "first"}), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    verdicts = prints.select("row", "fingerprint").join(firsts, "fingerprint", "left").select(
        "row", F.coalesce("class", "row").alias("near_class"), F.coalesce("links", F.lit(0)).alias("n_links"))
    return whole.join(verdicts, "row").select(
        *[F.col("text") if c.lower() == "text" else F.col("doc")[c].alias(c) for c in kept], "near_class", "n_links", (F.col("near_class") == F.col("row")).alias("is_first"))
