"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

All rows are searched exactly, through an inverted multi-index.  Two codebooks,
one for each half of the vectors, form cells.  For an anchor, each half of a
cell has a greatest possible score, from its centre and radius, and a heap over
the two sorted lists of half-scores visits the cells from the greatest sum down.
A window of scores is settled once it has enough rows that score higher than
any cell left, or once no cell left reaches it.

Rows are dealt in blocks, anchors in parts, and each block meets each part in
one task; so a task's memory does not depend on the table's size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetflow.llm.common import bounded_sample, store
from sheetflow.llm.vectors import fixed_point, whole_vectors

BLOCK_ROWS, PART_ANCHORS = 16_384, 4_096
#: Codewords of each half, and the rows that they are learnt from.
CODEWORDS, SAMPLE = 16, 4_096


def codebook(points: np.ndarray) -> np.ndarray:
    """Up to ``CODEWORDS`` cluster centres of ``points`` by Lloyd's method."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(CODEWORDS, len(centres))).astype(int)]
    for _ in range(10):
        near = _nearest(points, centres)
        centres = np.stack([points[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """Rows of one block in cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        half = vectors.shape[1] // 2
        halves = vectors[:, :half].astype(float), vectors[:, half:].astype(float)
        codes, self.centres, self.radii = [], codebooks, []
        for points, centres in zip(halves, codebooks, strict=True):
            code = _nearest(points, centres)
            radii = np.zeros(len(centres))
            np.maximum.at(radii, code, np.linalg.norm(points - centres[code], axis=1))
            self.radii.append(radii + 1e-9 * (radii + np.linalg.norm(centres, axis=1) + 1))  # more than rounding takes
            codes.append(code)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells that hold rows, each with a score that none of its rows exceeds, greatest first."""
        half = len(query) // 2
        bounds = [c @ q + np.linalg.norm(q) * r
                  for c, q, r in zip(self.centres, (query[:half], query[half:]), self.radii, strict=True)]
        falling = [np.argsort(-b) for b in bounds]
        a, b = (x[o].tolist() for x, o in zip(bounds, falling, strict=True))
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = falling[0][i] * len(b) + falling[1][j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, slice(self.starts[cell], self.starts[cell + 1])
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))

    def best(self, anchor: int, label, query: np.ndarray, same_label: bool, windows: list[tuple[float, float]],
             count: int) -> list[list[tuple[int, int]]]:
        """For each (least, most) score, the first ``count`` other rows with the anchor's label, or without it.

        Rows are (id, score), highest score first, then lowest id.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        floors = [least for least, _ in windows]  # rows that score less have no place, so the window is settled below
        for bound, cell in self.cells(query.astype(float)):
            left = [w for w, least in enumerate(floors) if bound >= least]
            if not left:
                break
            scores = self.vectors[cell] @ query
            wanted = ((self.labels[cell] == label) == same_label) & (self.ids[cell] != anchor)
            for w in left:
                rows = np.flatnonzero(wanted & (scores >= floors[w]) & (scores <= windows[w][1]))
                if len(rows):
                    rows = rows[np.lexsort((self.ids[cell][rows], -scores[rows]))[:count]]
                    new = zip(self.ids[cell][rows].tolist(), map(int, scores[rows]), strict=True)
                    found[w] = sorted([*found[w], *new], key=lambda r: (-r[1], r[0]))[:count]
                    if len(found[w]) == count:
                        floors[w] = max(floors[w], found[w][-1][1])
        return found


def _search(rows: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], scale: int, same_label: bool,
            percent: int, count: int) -> DataFrame:
    """The best rows of each block for every anchor, as (anchor_id, target, id, score).

    ``targets`` of an anchor holds the positive scores to search below, or one NULL for any score.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    parts = max(1, -(-anchors.count() // PART_ANCHORS))
    block, part = (F.pmod(F.xxhash64("id", F.lit(tag)), F.lit(n)).cast("int")
                   for tag, n in (("block", blocks), ("part", parts)))
    rows = rows.select("id", "label", "vector", block.alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    anchors = anchors.select(F.col("id").alias("anchor"), F.col("label").alias("anchor_label"),
                             F.col("vector").alias("query"), "targets", part.alias("part"),
                             F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    schema = pa.schema([(n, pa.int64()) for n in ("anchor_id", "target", "id", "score")])

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        out = []
        if block.num_rows and part.num_rows:
            vectors, queries = fixed_point(block["vector"], scale), fixed_point(part["query"], scale)
            reach = float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1]
            kind = float if reach < 2 ** 53 else object  # floats are fast, and exact up to there
            index = MultiIndex(block["id"].to_numpy(), block["label"].to_numpy(), vectors.astype(kind), codebooks)
            for anchor, label, targets, query in zip(part["anchor"].to_pylist(), part["anchor_label"].to_pylist(),
                                                     part["targets"].to_pylist(), queries.astype(kind), strict=True):
                windows = [(-np.inf, np.inf) if t is None else (-(-percent * t // 100), t) for t in targets]
                for target, best in zip(targets, index.best(anchor, label, query, same_label, windows, count), strict=True):
                    out += [(anchor, target, i, score) for i, score in best]
        columns = list(zip(*out, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, type=pa.int64()) for c in columns], schema=schema)

    return rows.groupBy("block", "part").cogroup(anchors.groupBy("block", "part")).applyInArrow(
        search, "anchor_id long, target long, id long, score long")


def _first(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor, for each of its best positives.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` is a condition on them.  Scores are inner products of
    floor(``scale`` * x), which must fit in 64 bits; higher ones come first, then lower ids.  An anchor's positives
    are its first ``positives`` other rows of its label.  For each, the first ``negatives`` rows of other labels
    count that score at most as high as the positive and at least ``percent`` % of it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.  Rows with a null
    id or label, or a vector that ``whole_vectors`` refuses, take no part; of rows with one id, one does.
    Anchors without positives, and positives without such negatives, give no rows.  Other columns are ignored.
    """
    marked = whole_vectors(rows.where("vec_id IS NOT NULL AND label IS NOT NULL"), "embedding").select(
        F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    marked = store(marked.dropDuplicates(["id"]), "labelled-vectors")
    sample = bounded_sample(marked, SAMPLE, "id").orderBy("id").select("vector").toArrow()["vector"]
    points = fixed_point(sample, scale).astype(float) if len(sample) else np.zeros((1, 2))
    half = points.shape[1] // 2
    codebooks = [codebook(points[:, :half]), codebook(points[:, half:])]

    anchors = marked.where("is_anchor")
    any_score = F.array(F.lit(None).cast("long"))
    near = _search(marked, anchors.withColumn("targets", any_score), codebooks, scale, True, percent, positives)
    near = store(_first(near, positives, "anchor_id").select("anchor_id", F.col("id").alias("positive_id"),
                                                            F.col("score").alias("positive_score")), "positives")
    targets = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("targets"))
    hard = _search(marked, anchors.join(targets, "id"), codebooks, scale, False, percent, negatives)
    hard = _first(hard, negatives, "anchor_id", "target").select(
        "anchor_id", F.col("target").alias("positive_score"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
