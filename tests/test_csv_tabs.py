"""CSV tabs: exact text round trips, replacement, order, headers, glob characters in titles."""

from __future__ import annotations

import os

import pytest

from sheetflow.sources import tabs
from sheetflow.sources.csv_tabs import CsvWorkbook


def test_round_trip_awkward_cells(spark, scratch):
    # Made-up cells for the test: leading zeros, blanks, spaces, quotes, commas, newlines, NULL.
    rows = [("1", "007"), ("2", ""), ("3", " a "), ("4", 'say "hi", ok'), ("5", "two\nlines"), ("6", None)]
    df = spark.createDataFrame(rows, "k string, v string").repartition(3)
    book = CsvWorkbook(spark, scratch + "/book")
    book.write_tab("Meet Log [1]", df, order=["k"])
    back = [tuple(r) for r in book.read_tab("Meet Log [1]").orderBy("row_no").collect()]
    assert back == [(i + 1, k, v if v is not None else "") for i, (k, v) in enumerate(rows)]
    assert book.header("Meet Log [1]") == ["k", "v"]


def test_one_column_nulls_and_replacement(spark, scratch):
    book = CsvWorkbook(spark, scratch + "/book")
    book.write_tab("t", spark.createDataFrame([(1, 2, 3)] * 5, "a int, b int, c int"))
    book.write_tab("other", spark.createDataFrame([("x",)], "x string"))
    book.write_tab("t", spark.createDataFrame([(None,), ("z",)], "only string"), order=["only"])
    assert [tuple(r) for r in book.read_tab("t").orderBy("row_no").collect()] == [(1, ""), (2, "z")]
    assert book.tabs() == ["other", "t"]
    assert book.read_tab("other").count() == 1


def test_sheet_order_over_many_parts(spark, scratch):
    df = spark.range(0, 5000).selectExpr("CAST(id AS STRING) AS id", "id % 7 AS g")
    book = CsvWorkbook(spark, scratch + "/book")
    book.write_tab("big", df.repartition(8), order=["g", "id"])
    got = [(r.g, r.id) for r in book.read_tab("big").orderBy("row_no").collect()]
    assert got == sorted(got)
    assert len(got) == 5000


def test_part_numbers_of_six_digits_come_last(spark, scratch):
    # Made-up part files for the test.
    version = os.path.join(scratch, "book", "t", "v=000001")
    os.makedirs(version)
    for part, value in (("100000", "last"), ("99999", "first")):
        with open(os.path.join(version, f"part-{part}-x-c000.csv"), "w") as f:
            f.write(f'"a"\n"{value}"\n')
    open(os.path.join(version, "_COMMITTED"), "w").close()
    got = CsvWorkbook(spark, scratch + "/book").read_tab("t").orderBy("row_no")
    assert [tuple(r) for r in got.collect()] == [(1, "first"), (2, "last")]


def test_repeated_header_and_grid(spark, scratch):
    book = CsvWorkbook(spark, scratch + "/book")
    with pytest.raises(ValueError):
        book.write_tab("scratch", spark.createDataFrame([("1", "2", "3")], "a string, b string, c string")
                       .toDF("a", "b", "a"))
    # A spreadsheet export with a repeated header name, laid down as the tab's committed version.
    version = os.path.join(scratch, "book", "scratch", "v=000001")
    os.makedirs(version)
    with open(os.path.join(version, "part-00000.csv"), "w") as f:
        f.write('"a","b","a"\n"1","2","3"\n')
    open(os.path.join(version, "_COMMITTED"), "w").close()
    with pytest.raises(ValueError):
        book.read_tab("scratch")
    grid = book.to_grid("wb")
    assert [tuple(r) for r in tabs.bad_headers(grid).select("tab").collect()] == [("scratch",)]
    assert grid.where("row_no = 1").first().cells == ["1", "2", "3"]


def test_failed_write_keeps_the_old_tab(spark, scratch):
    from pyspark.sql import functions as F
    book = CsvWorkbook(spark, scratch + "/book")
    book.write_tab("t", spark.createDataFrame([("1",)], "a string"))
    broken = spark.createDataFrame([("2",)], "a string") \
        .withColumn("a", F.raise_error(F.lit("interrupted")).cast("string"))
    with pytest.raises(Exception):
        book.write_tab("t", broken)
    assert [tuple(r) for r in book.read_tab("t").collect()] == [(1, "1")]
