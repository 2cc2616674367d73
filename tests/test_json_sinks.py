"""JSON sinks and folder ingest: exact round trips, replacement, typing."""

from __future__ import annotations

import os
import pathlib

import pytest


from conftest import same_bag
from sheetflow.plans import json_jobs
from sheetflow.sources import json_tabs as jt
from sheetflow.sources import tabs
from sheetflow.sources.json_folder import JsonFolder
from sheetflow.sources.store import TableCatalog


def test_placements_round_trip_over_shards(spark, scratch, sf0001):
    placements = spark.read.parquet(os.path.join(sf0001, "placements.parquet"))
    folder = JsonFolder(spark, scratch + "/json")
    back = json_jobs.write_placements(placements, folder, "comp", shard_rows=1000)
    got = [tuple(r) for r in back.collect()]
    assert sorted(r[0] for r in got) == list(range(placements.count()))
    assert same_bag([r[1:] for r in got], [tuple(r) for r in placements.collect()])
    ordered = [r[1:] for r in sorted(got)]
    keys = [(r[0], r[2] is None, r[2] or 0, r[1] is None, r[1] or 0) for r in ordered]
    assert keys == sorted(keys)
    assert folder.read().where("folder = 'comp'").count() == -(-placements.count() // 1000)
    smaller = json_jobs.write_placements(placements.limit(5), folder, "comp", shard_rows=1000)
    assert smaller.count() == 5


def test_record_lists_round_trip(spark, scratch, sf001):
    tabs_df = spark.read.parquet(os.path.join(sf001, "json_tabs.parquet"))
    back = json_jobs.save_record_lists(tabs_df, JsonFolder(spark, scratch + "/json"), shard_rows=100)
    want = jt.records_as_text(tabs_df).select("folder", "title", "row_no", "column_name", "value")
    assert same_bag([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()])


def test_export_workbooks_reads_back_typed(spark, scratch):
    # Made-up workbook rows for the test.
    cells = spark.createDataFrame([
        ("w1", "race notes", 0, ["race_id", "note", "time"]),
        ("w1", "race notes", 1, ["1", 'say "hi"\nthere', "1.5"]),
        ("w1", "race notes", 2, ["", "ok", "1e3"]),
        ("w1", "sign ups", 0, ["email"]),
        ("w1", "bad-name", 0, ["x"]),
    ], tabs.CELL_SCHEMA)
    folder = JsonFolder(spark, scratch + "/json")
    report = {(r.workbook, r.table_name): (r.rows, r.columns)
              for r in json_jobs.export_workbooks(cells, folder, shard_rows=1).collect()}
    assert report == {("w1", "race_notes"): (2, 3), ("w1", "sign_ups"): (0, 1)}
    rows = jt.json_rows(jt.parse_shards(folder.read()))
    got = {(r.title, r.row_no): [None if v is None else v.toJson() for v in r["values"]] for r in rows.collect()}
    assert got == {("race_notes", 0): ["1", '"say \\"hi\\"\\nthere"', "1.5"],
                   ("race_notes", 1): ["null", '"ok"', "1000.0"]}
    status = jt.title_status(jt.parse_shards(folder.read())).collect()
    assert {(r.title, r.rows) for r in status} == {("race_notes", 2), ("sign_ups", 0)}


def test_an_exported_tab_keeps_its_types(spark, scratch):
    # Made-up workbook rows for the test.
    cells = spark.createDataFrame([
        ("w", "log", 0, ["id", "time", "code"]), ("w", "log", 1, ["1", "1.0", "007"]), ("w", "log", 2, ["", "2", "x"]),
        ("w", "log", 3, ["2,000", "1e999", ""]), ("w", "bare", 0, ["n"]),
    ], tabs.CELL_SCHEMA)
    folder = JsonFolder(spark, scratch + "/json")
    json_jobs.export_workbooks(cells, folder, shard_rows=2)
    json_jobs.export_workbooks(cells.where("tab = 'bare'"), folder)
    back = json_jobs.read_exported_tab(folder, "w", "log")
    assert [t for _, t in back.dtypes] == ["bigint", "bigint", "double", "string"]
    assert [tuple(r) for r in back.collect()] == [
        (0, 1, 1.0, "007"), (1, None, 2.0, "x"), (2, 2000, float("inf"), "")]
    assert json_jobs.read_exported_tab(folder, "w", "bare").count() == 0


def test_files_follow_a_tabs_size(spark, scratch):
    folder = JsonFolder(spark, scratch + "/json")
    shards = spark.range(600, numPartitions=30).selectExpr(
        "'f' AS folder", "concat('t', id % 3) AS title", """concat('{"a": {"', id, '": 1}}') AS body""")
    for rows in (shards, shards.where("title = 't1'")):
        version = folder.write(rows)
        files = spark.read.text(f"{folder.root}/v={version:06d}").inputFiles()
        assert len(files) == rows.select("title").distinct().count()
    assert folder.read().count() == 600


def test_ingest_folders_types(spark, scratch):
    # Made-up folder of JSON tabs for the test.
    frame = spark.createDataFrame([
        ("f", "sign ups", 0, '{"student id": {"0": 1, "1": 2}, "fee": {"0": 1.25, "1": 3}, '
                             '"created_at": {"0": 1788220800000, "1": null}, "code": {"0": "007", "1": 7}}'),
        ("f", "races", 0, '[{"id": 1, "name": "Mile"}, {"id": 2}]'),
        ("f", "broken", 0, '[{"id": 1'),
    ], jt.JSON_TABS_SCHEMA)
    catalog = TableCatalog(spark, scratch + "/catalog")
    report = {r.title: (r.table_name, r.status, r.rows, r.columns)
              for r in json_jobs.ingest_folders(frame, catalog).collect()}
    assert report == {"sign ups": ("sign_ups", "loaded", 2, 4), "races": ("races", "loaded", 2, 2),
                      "broken": ("broken", "malformed", None, None)}
    signups = catalog.table("f", "sign_ups")
    assert signups.dtypes == [("student id", "bigint"), ("fee", "double"), ("created_at", "timestamp_ntz"),
                              ("code", "string")]
    got = [tuple(r) for r in signups.collect()]
    assert got[0][:2] == (1, 1.25) and str(got[0][2]) == "2026-09-01 00:00:00" and got[0][3] == "007"
    assert got[1] == (2, 3.0, None, "7")
    assert [tuple(r) for r in catalog.table("f", "races").collect()] == [(1, "Mile"), (2, None)]


def test_failed_json_write_keeps_the_old_folder(spark, scratch):
    from pyspark.sql import functions as F
    folder = JsonFolder(spark, scratch + "/json")
    good = spark.createDataFrame([("f", "t", '{"a": {"0": 1}}')], "folder string, title string, body string")
    folder.write(good)
    broken = good.withColumn("body", F.raise_error(F.lit("interrupted")).cast("string"))
    with pytest.raises(Exception):
        folder.write(broken)
    assert [tuple(r)[3] for r in folder.read().collect()] == ['{"a": {"0": 1}}']


def test_tabs_are_written_by_tasks_under_their_own_names(spark, scratch):
    # Made-up names for the test: characters that folders encode, and one that begins with an underscore.
    names = [("w 1", "a=b/c [x]"), ("w%2", "_é:?"), ("w 1", "plain")]
    target = JsonFolder(spark, f"{scratch}/json")
    shards = [(*n, f'{{"a":{{"{i}":{i}}}}}') for n in names for i in range(3)]
    target.write(spark.createDataFrame(shards, "folder string, title string, body string"))
    assert sorted((r.folder, r.title, r.body) for r in target.read().collect()) == sorted(shards)
    assert sorted(p.name for p in pathlib.Path(f"{scratch}/json").rglob("*.crc") if "title=" in str(p)) == []


def test_rows_meet_their_bodies_without_shuffling_them(spark):
    parsed = jt.parsed_once(spark.createDataFrame([("f", "t", 0, '[{"a": 1}]')], jt.JSON_TABS_SCHEMA))
    assert "BroadcastHashJoin" in jt.json_rows(parsed)._jdf.queryExecution().executedPlan().toString()
