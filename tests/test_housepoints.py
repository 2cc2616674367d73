"""Workbook jobs: transform, stage, end to end, tab overwrite and in-place filtering."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sheetflow.operators import generators as gen
from sheetflow.sources import tabs
from sheetflow.sources.store import WorkbookStore


@pytest.fixture()
def cells(spark):
    # Made-up workbooks for the test.
    return spark.createDataFrame([
        ("w1", "houses", 0, ["id", "house_name"]),
        ("w1", "houses", 1, ["10", "North"]),
        ("w1", "houses", 2, ["11", "South"]),
        ("w1", "houses", 3, ["11", "South"]),
        ("w1", "races", 0, ["id", "name"]),
        ("w1", "races", 1, ["1", "Relay"]),
        ("w1", "races", 2, ["2", "Mile"]),
        ("w1", "races", 3, ["2", "Mile"]),
        ("w1", "placements", 0, ["race_id", "house_id", "place"]),
        ("w1", "placements", 1, ["1", "10", "1"]),
        ("w1", "placements", 2, ["1", "11", " 2 "]),
        ("w1", "placements", 3, ["1", "011", "DNF"]),
        ("w1", "placements", 4, ["2", "10", "1,000"]),
        ("w1", "placements", 5, ["9", "10", "1"]),
        ("w1", "placements", 6, ["2", "", "1"]),
        ("w1", "placements", 7, ["2", "10"]),
        ("w1", "race notes", 0, ["race_id", "note"]),
        ("w1", "results", 0, ["stale"]),
        ("w1", "results", 1, ["old"]),
        ("w2", "houses", 0, ["id", "house_name"]),
        ("w2", "races", 0, ["id", "name"]),
        ("w2", "placements", 0, ["race_id", "house_id", "place"]),
        ("w2", "scratch", 0, ["a", "b", "a"]),
        ("w3", "houses", 0, ["id", "house_name"]),
        ("w3", "races", 0, ["id", "name"]),
    ], tabs.CELL_SCHEMA)


def test_a_replaced_tab_is_all_that_is_written(spark, cells, scratch):
    store = WorkbookStore(spark, scratch + "/wb")
    store.commit(cells)
    for i in range(3):
        new = spark.createDataFrame([("w1", "houses", 0, ["id"]), ("w1", "houses", 1, [str(i)])], tabs.CELL_SCHEMA)
        version = store.replace_tabs(new)
        assert spark.read.parquet(f"{store.root}/v={version:06d}/changes").count() == 2
        assert [r.cells for r in store.tab("w1", "houses").orderBy("row_no").collect()] == [["id"], [str(i)]]
        assert store.cells().count() == cells.count() - 2
    assert store.cells(1).exceptAll(cells).isEmpty() and store.cells(1).count() == cells.count()
    assert store.commit(store.cells()) == 5 and store.cells().count() == cells.count() - 2


def test_failed_write_keeps_the_old_tab(spark, scratch):
    store = WorkbookStore(spark, scratch + "/wb")
    store.commit(spark.createDataFrame([("t", "placements", 0, ["race_id"]), ("t", "placements", 1, ["1"])],
                                       tabs.CELL_SCHEMA))
    before = sorted(tuple(r) for r in store.cells().collect())
    broken = spark.createDataFrame([("t", "placements", 0, ["race_id"])], tabs.CELL_SCHEMA) \
        .withColumn("cells", F.when(F.col("row_no") == 0, F.raise_error(F.lit("write interrupted")))
                    .otherwise(F.col("cells")).cast("array<string>"))
    with pytest.raises(Exception):
        store.replace_tabs(broken)
    assert store.current_version() == 1
    assert sorted(tuple(r) for r in store.cells().collect()) == before
    store.replace_tabs(spark.createDataFrame([("t", "placements", 0, ["x"])], tabs.CELL_SCHEMA))
    assert [tuple(r.cells) for r in store.tab("t", "placements").collect()] == [("x",)]
