"""Operators on embeddings, each against a direct computation over small made-up tables."""

import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetflow.llm import hard_negatives, whitening

nan, inf = float("nan"), float("inf")


def expected_negatives(rows, anchors):
    """Sorts all rows for every anchor."""
    found = []
    for anchor, label, query in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(query, v, strict=True)), i, lab) for i, lab, v in rows if i != anchor)
        for positive, score in [(i, -s) for s, i, lab in scored if lab == label][:5]:
            near = [(i, -s) for s, i, lab in scored if lab != label and 80 * score <= -100 * s <= 100 * score][:5]
            found += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block,part", [(16_384, 4_096), (40, 9)])
def test_hard_negatives(spark, monkeypatch, block, part):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", part)
    draw = random.Random(6)
    centres = [[draw.uniform(-1, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, draw.randint(0, 3), [x + draw.uniform(-0.2, 0.2) for x in draw.choice(centres)]) for i in range(300)]
    rows += [(300 + i, i % 3, [0.5, 0.5, -0.25, 0.0, 0.125, 1.0]) for i in range(120)]  # copies, so many ties
    odd = [(420, None, [0.5] * 6), (430, 1, None), (440, 1, [0.5, None, 0.5, 0.5, 0.5, 0.5]), (450, 1, [nan] * 6),
           (460, 1, [inf] * 6), (None, 1, [0.5] * 6), (470, 1, [0.5] * 3), (480, 1, []), (490, 2, [0.0] * 6), rows[20], rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    whole = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in [*rows, odd[8]]]
    want = expected_negatives(whole, set(range(0, 500, 10)))
    assert len(want) > 500
    assert sorted(map(tuple, found.collect())) == want


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, label string, embedding array<float>"
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    rows = [(1, "a", [2.0]), (2, "a", [1.0]), (3, "b", [0.9]), (4, "b", [-3.0])]  # vectors of one dimension
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 1).collect()
    assert [(r.positive_id, r.negative_id, r.positive_score) for r in found] == [(2, 3, 512 * 256)]


def test_characteristic_polynomial_is_exact(spark):
    draw = np.random.default_rng(2)
    factor = draw.integers(-10 ** 6, 10 ** 6, (7, 5)).astype(object)
    matrix = factor @ factor.T  # rank 5
    matrix[2, :] = matrix[:, 2] = 0
    want = [Fraction(1)]  # by traces of powers
    power = np.array([[Fraction(int(i == j)) for j in range(7)] for i in range(7)], dtype=object)
    for k in range(1, 8):
        power = matrix @ power
        want.append(-np.trace(power) / k)
        power = power + np.array([[want[-1] * (i == j) for j in range(7)] for i in range(7)], dtype=object)
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found == [int(c) for c in want[::-1]]
    values = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    roots = whitening.largest_roots(found, 9, int(np.trace(matrix)))
    assert len(roots) == np.linalg.matrix_rank(matrix.astype(float))
    assert [float(r) for r in roots] == pytest.approx(values[:len(roots)])


def test_whitening(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(90, 5)) * [5, 1, 1, 0.5, 0.1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, []), (202, [1.0, None, 1.0, 1.0, 1.0]), (203, [nan] * 5), (204, [inf] * 5), (205, [1.0] * 4)]
    table = spark.createDataFrame(rows + odd + rows[:30] * 2, "vec_id long, embedding array<double>").withColumn("deviation", F.lit("x"))
    model = whitening.fit_whitening(table, components=3)
    found = whitening.whiten(table, model).collect()
    assert len(found) == 150 and model.n == 90 and model.identity_error < 1e-12
    whole = np.floor(64 * vectors)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert model.explained == pytest.approx((values[::-1] / values.sum())[:3])
    assert abs((model.axes * axes[:, ::-1].T[:3]).sum(axis=1)) == pytest.approx([1] * 3)
    scores = {r.vec_id: r for r in found}
    assert np.array([scores[i].whitened for i in range(90)]) == pytest.approx((whole - whole.mean(axis=0)) @ model.axes.T / values[::-1][:3] ** 0.5)
    sums = [int(x) for x in whole.sum(axis=0)]
    assert all(scores[i].deviation == Decimal(sum((90 * int(x) - s) ** 2 for x, s in zip(v, sums, strict=True)))
               for i, v in enumerate(whole))


def test_whitening_of_equal_variances_and_of_none(spark):
    corners = [[s * float(i == j) for j in range(4)] for i in range(4) for s in (1, -1)]
    model = whitening.fit_whitening(spark.createDataFrame([(c,) for c in corners], "embedding array<float>"))
    assert model.explained == pytest.approx([0.25] * 4) and model.identity_error < 1e-12
    for rows in ([], [([1.0, 2.0],)] * 3):
        table = spark.createDataFrame(rows, "embedding array<float>")
        model = whitening.fit_whitening(table)
        assert len(model.axes) == 0 and [r.whitened for r in whitening.whiten(table, model).collect()] == [[]] * len(rows)
