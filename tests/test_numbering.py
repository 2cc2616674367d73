"""Distributed row numbering: gapless, ordered, restartable per group, robust to a hot group."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetflow.operators.numbering import number_rows


def test_global_positions(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 1000).alias("k"), F.col("id"))
    got = [(r.position, r.k, r.id) for r in number_rows(df, ["k", "id"], partitions=7).collect()]
    assert sorted(p for p, _, _ in got) == list(range(1, 3001))
    assert [(k, i) for _, k, i in sorted(got)] == sorted((k, i) for _, k, i in got)


def test_hot_group_and_null_group(spark):
    hot = spark.range(0, 20000).select(F.lit("hot").alias("g"), F.col("id").alias("v"))
    small = spark.createDataFrame([("a", 5), ("a", 1), (None, 3), (None, 2), ("b", 9)], "g string, v bigint")
    df = hot.union(small)
    for partitions in (1, 8, 40):
        got = number_rows(df, ["v"], name="n", within=["g"], partitions=partitions, start=0).collect()
        by_group = {}
        for r in got:
            by_group.setdefault(r.g, []).append((r.n, r.v))
        assert sorted(by_group["hot"]) == [(i, i) for i in range(20000)]
        assert sorted(by_group["a"]) == [(0, 1), (1, 5)]
        assert sorted(by_group[None]) == [(0, 2), (1, 3)]
        assert by_group["b"] == [(0, 9)]


def test_repeated_groups_of_two_columns(spark):
    df = spark.range(0, 9000).selectExpr("id % 3 AS a", "IF(id % 2 = 0, NULL, id % 5) AS b", "id AS v")
    groups = {}
    for r in number_rows(df, ["v"], name="n", within=["a", "b"], partitions=25).collect():
        groups.setdefault((r.a, r.b), []).append((r.v, r.n))
    assert len(groups) == 18
    assert all([n for _, n in sorted(g)] == list(range(1, len(g) + 1)) for g in groups.values())


def test_ties_share_nothing(spark):
    df = spark.createDataFrame([(1,)] * 500 + [(2,)] * 3, "k bigint")
    got = sorted((r.position, r.k) for r in number_rows(df, ["k"], partitions=5).collect())
    assert [p for p, _ in got] == list(range(1, 504)) and [k for _, k in got] == [1] * 500 + [2] * 3
