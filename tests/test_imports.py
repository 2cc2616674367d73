"""Plain CSV exports and JSON files loaded into a workbook store."""

from __future__ import annotations

import os

from sheetflow.plans.imports import json_grid, load_csv_exports, load_json_files
from sheetflow.sources.plain_files import read_csv_exports
from sheetflow.sources.store import WorkbookStore


def write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def stored(rows):
    return sorted((r.workbook, r.tab, r.row_no, list(r.cells)) for r in rows.collect())


def test_csv_exports_keep_every_cell(spark, scratch):
    # Made-up exports for the test.
    root = scratch + "/exports 100%"
    write(root, "w 1/Meet Log [1].csv", 'a,b,a\n 007 ,"say ""hi"", ok","two\r\nlines"\n,,\n')
    write(root, "w 1/one+column.csv", "x\n\nÅ\n\n")
    store = WorkbookStore(spark, scratch + "/store")
    want = [("w 1", "Meet Log [1]", 0, ["a", "b", "a"]),
            ("w 1", "Meet Log [1]", 1, [" 007 ", 'say "hi", ok', "two\r\nlines"]),
            ("w 1", "Meet Log [1]", 2, ["", "", ""]),
            ("w 1", "one+column", 0, ["x"]), ("w 1", "one+column", 1, [""]),
            ("w 1", "one+column", 2, ["Å"]), ("w 1", "one+column", 3, [""])]
    assert stored(load_csv_exports(spark, root, store)) == want
    write(scratch + "/later", "w 1/one+column.csv", "y\n")
    assert stored(load_csv_exports(spark, scratch + "/later", store)) == [("w 1", "one+column", 0, ["y"])]
    assert stored(store.cells()) == want[:3] + [("w 1", "one+column", 0, ["y"])]


def test_exports_load_whatever_their_names(spark, scratch):
    # Made-up exports for the test.
    write(scratch + "/exports", "_w/_notes.csv", "a\n")
    write(scratch + "/exports", "_w/.notes.csv", "b\n")
    write(scratch + "/exports", "_w/.a.csv.crc", "a checksum")
    loaded = load_csv_exports(spark, scratch + "/exports", WorkbookStore(spark, scratch + "/store"))
    assert stored(loaded) == [("_w", ".notes", 0, ["b"]), ("_w", "_notes", 0, ["a"])]


def test_many_small_exports_are_read_by_few_tasks(spark, scratch):
    # Made-up exports for the test.
    for i in range(300):
        write(scratch + "/exports", f"w{i}/a.csv", f"{i}\n")
    read = read_csv_exports(spark, scratch + "/exports")
    assert read.count() == 300
    assert read.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert "Scan text" not in read._jdf.queryExecution().toString()


def test_json_files_become_tabs(spark, scratch):
    # Made-up JSON files for the test.
    root = scratch + "/json"
    write(root, "f/sign ups.json/a", '{"fee": {"0": 2.50, "2": null}, "created_at": {"0": 1788220800250, "2": "soon"}}')
    write(root, "f/sign ups.json/b", '{"fee": {"5": "2.50"}, "ok": {"5": true}}\n')
    write(root, "f/races.json", '[{"id": 1, "name": "Mile"}, {"id": 1e3}]')
    write(root, "f/empty.json", "{}")
    write(root, "f/broken.json", '[{"id": 1')
    grid, malformed = load_json_files(spark, root, WorkbookStore(spark, scratch + "/store"))
    assert stored(grid) == [
        ("f", "races", 0, ["id", "name"]), ("f", "races", 1, ["1", "Mile"]), ("f", "races", 2, ["1e3", ""]),
        ("f", "sign ups", 0, ["fee", "created_at", "ok"]),
        ("f", "sign ups", 1, ["2.50", "2026-09-01 00:00:00.250", ""]), ("f", "sign ups", 2, ["", "soon", ""]),
        ("f", "sign ups", 3, ["2.50", "", "TRUE"])]
    assert [tuple(r) for r in malformed.collect()] == [("f", "broken")]


def test_json_rows_are_numbered_where_they_are_put_together(spark):
    # Made-up JSON for the test: labels of two shards that interleave, and values that look like others.
    bodies = [("f", "a", 0, '{"x": {"3": "true", "1": true}}'), ("f", "a", 1, '{"x": {"2": "n1", "10": {"k": [1]}}}')]
    grid, _ = json_grid(spark.createDataFrame(bodies, "folder string, title string, shard long, body string"))
    assert stored(grid) == [("f", "a", 0, ["x"]), ("f", "a", 1, ["TRUE"]), ("f", "a", 2, ["n1"]),
                            ("f", "a", 3, ["true"]), ("f", "a", 4, ['{"k":[1]}'])]
    # One pass: a global sort would first put all rows together to sample them.
    assert "__nr_" not in grid._jdf.queryExecution().toString()
