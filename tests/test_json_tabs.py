"""JSON tabs: the three layouts, shards, malformed files, typed scans, text values."""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal

import duckdb
import pytest

from conftest import same_bag
from sheetflow.plans.json_jobs import ingest_folders, save_record_lists
from sheetflow.sources import json_tabs as jt
from sheetflow.sources.json_folder import JsonFolder
from sheetflow.sources.store import TableCatalog


def frame(spark, rows):
    return spark.createDataFrame(rows, jt.JSON_TABS_SCHEMA)


FORMS = [
    '{"race_id": {"0": 1, "1": 2}, "house_id": {"0": 10, "1": null}, "place": {"0": 1, "1": 2}}',
    '{"race_id": [1, 2], "house_id": [10, null], "place": [1, 2]}',
    '[{"race_id": 1, "house_id": 10, "place": 1}, {"race_id": 2, "place": 2}]',
]


@pytest.mark.parametrize("body", FORMS)
def test_three_layouts(spark, body):
    rows, bad = jt.placements_scan(frame(spark, [("f", "placements", 0, body)]))
    assert sorted(tuple(r) for r in rows.collect()) == [("f", 0, 1, 10, 1), ("f", 1, 2, None, 2)]
    assert bad.count() == 0


def test_shards_labels_and_malformed(spark):
    labels = {str(i): i for i in range(12)}
    shard0 = json.dumps({"race_id": {k: v for k, v in labels.items() if v < 6},
                         "house_id": {k: 1 for k, v in labels.items() if v < 6},
                         "place": {k: 1 for k, v in labels.items() if v < 6}})
    shard1 = json.dumps({"race_id": {k: v for k, v in labels.items() if v >= 6},
                         "house_id": {k: 1 for k, v in labels.items() if v >= 6},
                         "place": {k: 1 for k, v in labels.items() if v >= 6}})
    arrays0 = json.dumps({"race_id": [1, 2, 3], "house_id": [1, 1, 1], "place": [1, 2, 3]})
    arrays1 = json.dumps({"race_id": [4, 5], "house_id": [1, 1], "place": [1, 2]})
    rows, bad = jt.placements_scan(frame(spark, [
        ("a", "placements", 1, shard1), ("a", "placements", 0, shard0),
        ("b", "placements", 0, arrays0), ("b", "placements", 1, arrays1),
        ("c", "placements", 0, FORMS[0]), ("c", "placements", 1, FORMS[2][:30]),
        ("d", "placements", 0, "[1, 2]"),
    ]))
    got = sorted(tuple(r) for r in rows.collect())
    assert [r[1] for r in got if r[0] == "a"] == list(range(12))
    assert [(r[1], r[2]) for r in got if r[0] == "b"] == [(i, i + 1) for i in range(5)]
    assert not [r for r in got if r[0] in ("c", "d")]
    assert sorted(r.folder for r in bad.collect()) == ["c", "d"]


def test_signups_types(spark):
    body = ('[{"student id": 7, "event": "  Sprint", "fee": 12.345678901234, "created_at": 1788220800123},'
            ' {"student id": 8, "event": null}]')
    rows, _ = jt.signups_scan(frame(spark, [("f", "sign ups", 0, body)]))
    got = [r.asDict() for r in rows.orderBy("row_no").collect()]
    assert got[0]["student_id"] == 7 and got[0]["event"] == "  Sprint" and got[0]["fee"] == 12.345678901234
    assert str(got[0]["created_at"]) == "2026-09-01 00:00:00.123000"
    assert got[1]["fee"] is None and got[1]["created_at"] is None and got[1]["event"] is None


def test_records_text(spark):
    body = '[{"b": 1}, {"a": "007", "b": 2.50, "c": "\\u00e9"}]'
    got = sorted(tuple(r) for r in jt.records_as_text(frame(spark, [("f", "t", 0, body)])).collect())
    assert got == [("f", "t", 0, 1, "b", "1"), ("f", "t", 0, 2, "a", None), ("f", "t", 0, 3, "c", None),
                   ("f", "t", 1, 1, "b", "2.50"), ("f", "t", 1, 2, "a", "007"), ("f", "t", 1, 3, "c", "é")]


def test_numbers_stay_as_written(spark, scratch):
    body = ('[{"a": 2.50, "b": "n1", "12": 1e3}, {"a": 100.0, "b": "s \\"x\\" : 5, [", "12": -0.10},'
            ' {"a": true, "b": {"c": [1.5, "z"]}, "12": 12345678901234567890.123456789}]')
    tabs = frame(spark, [("f", "t", 0, body)])
    want = {(0, "a"): "2.50", (0, "b"): "n1", (0, "12"): "1e3", (1, "a"): "100.0", (1, "b"): 's "x" : 5, [',
            (1, "12"): "-0.10", (2, "a"): "true", (2, "b"): '{"c":[1.5,"z"]}',
            (2, "12"): "12345678901234567890.123456789"}
    assert {(r.row_no, r.column_name): r.value for r in jt.records_as_text(tabs).collect()} == want
    saved = save_record_lists(tabs, JsonFolder(spark, scratch + "/json")).collect()
    assert {(r.label, r.column_name): r.value for r in saved} == want


# Deliberately broken bodies, made up for the test.
@pytest.mark.parametrize("body", ['[{"a": 1}] junk', '[{"a": 1}] [{"a": 2}]', '[{"a": Infinity}]', '[{"a": NaN}]',
                                  '{"a": {"0": 1}} x', '{"a": [1]}, {"a": [2]}', '[{"a": 01}]', '[{"a": 1}', '', '3',
                                  '{"a": {"0\\n": 1}}'])
def test_invalid_bodies_are_malformed(spark, body):
    for tabs in (frame(spark, [("f", "t", 0, body)]), jt.with_exact_values(frame(spark, [("f", "t", 0, body)]))):
        assert [r.malformed for r in jt.title_status(jt.parse_shards(tabs)).collect()] == [True]


def test_titles_with_one_table_name_are_not_loaded(spark, scratch):
    tabs = frame(spark, [("f", "sign ups", 0, '[{"a": 1}]'), ("f", "Sign_ups", 0, '[{"b": 2}]'),
                         ("g", "sign ups", 0, '[{"a": 1}]'), ("g", "sign_ups", 0, '[{"a"')])
    catalog = TableCatalog(spark, scratch + "/catalog")
    assert sorted((r.folder, r.title, r.status) for r in ingest_folders(tabs, catalog).collect()) == [
        ("f", "Sign_ups", "name_clash"), ("f", "sign ups", "name_clash"), ("g", "sign ups", "loaded"),
        ("g", "sign_ups", "malformed")]
    assert [tuple(r) for r in catalog.names().collect()] == [("g", "sign_ups")]


def _brute_titles(folder):
    """Python reading of every title: malformed flag, layout, rows as (row_no, {col: value})."""
    con = duckdb.connect()
    shards = con.execute(f"SELECT folder, title, shard, body FROM '{folder}/json_tabs.parquet' "
                         "ORDER BY folder, title, shard").fetchall()
    titles = {}
    for f, t, s, b in shards:
        titles.setdefault((f, t), []).append(b)
    out = {}
    for key, bodies in titles.items():
        try:
            docs = [json.loads(b, parse_float=Decimal) for b in bodies]
        except ValueError:
            out[key] = None
            continue
        rows, offset = [], 0
        for d in docs:
            if isinstance(d, dict) and all(isinstance(v, dict) for v in d.values()):
                labels = sorted({int(k) for v in d.values() for k in v})
                rows += [(lab, {c: v.get(str(lab)) for c, v in d.items()}) for lab in labels]
            elif isinstance(d, dict):
                n = max([len(v) for v in d.values()] or [0])
                rows += [(offset + i, {c: (v[i] if i < len(v) else None) for c, v in d.items()}) for i in range(n)]
                offset += n
            else:
                rows += [(offset + i, r) for i, r in enumerate(d)]
                offset += len(d)
        out[key] = rows
    return out


def test_placements_scan_brute_force(spark, sf001):
    tabs_df = spark.read.parquet(os.path.join(sf001, "json_tabs.parquet"))
    rows, bad = jt.placements_scan(tabs_df)
    want, want_bad = [], []
    for (f, t), rs in _brute_titles(sf001).items():
        if t != "placements":
            continue
        if rs is None:
            want_bad.append((f, t))
            continue
        want += [(f, n, r.get("race_id"), r.get("house_id"), r.get("place")) for n, r in rs]
    assert same_bag([tuple(r) for r in rows.collect()], want)
    assert sorted(tuple(r) for r in bad.collect()) == sorted(want_bad)


def test_signups_scan_brute_force(spark, sf001):
    rows, _ = jt.signups_scan(spark.read.parquet(os.path.join(sf001, "json_tabs.parquet")))
    got = {(r.folder, r.row_no): (r.student_id, r.event, r.fee) for r in rows.collect()}
    want = {}
    for (f, t), rs in _brute_titles(sf001).items():
        if t == "sign ups" and rs is not None:
            for n, r in rs:
                fee = r.get("fee")
                want[(f, n)] = (r.get("student id"), r.get("event"), float(fee) if fee is not None else None)
    assert got == want


def test_records_text_brute_force(spark, sf001):
    got = [tuple(r) for r in jt.records_as_text(spark.read.parquet(os.path.join(sf001, "json_tabs.parquet"))).collect()]
    con = duckdb.connect()
    shards = con.execute(f"SELECT folder, title, shard, body FROM '{sf001}/json_tabs.parquet' "
                         "ORDER BY folder, title, shard").fetchall()
    bodies = {}
    for f, t, s, b in shards:
        bodies.setdefault((f, t), []).append(b)
    want = []
    number = re.compile(r"^-?[0-9]")
    for (f, t), bs in bodies.items():
        try:
            docs = [json.loads(b, parse_float=str, parse_int=str) for b in bs]
        except ValueError:
            continue
        if not all(isinstance(d, list) for d in docs):
            continue
        records = [r for d in docs for r in d]
        cols = []
        for r in records:
            cols += [k for k in r if k not in cols]
        for n, r in enumerate(records):
            for p, c in enumerate(cols, start=1):
                v = r.get(c)
                want.append((f, t, n, p, c, v if v is None or isinstance(v, str) else json.dumps(v)))
    assert number.match("1")
    assert same_bag(got, want)


def test_columns_that_list_different_labels(spark):
    # Made-up shards for the test: one column lacks some labels, one lists them in another order.
    def body(n):
        there, back = ({str(i): i for i in order if i % 7 != skip} for order, skip in ((range(n), 3), (range(n - 1, -1, -1), 5)))
        return json.dumps({"race_id": there, "place": back, "other": {str(n): 1}})

    sizes = {"small": 40, "large": 30_000}
    files = spark.createDataFrame([(f, "placements", 0, body(n)) for f, n in sizes.items()], jt.JSON_TABS_SCHEMA)
    rows, malformed = jt.placements_scan(files)
    assert malformed.count() == 0
    found = {(r.folder, r.row_no): (r.race_id, r.house_id, r.place) for r in rows.collect()}
    assert found == {(f, i): (None if i % 7 == 3 or i == n else i, None, None if i % 7 == 5 or i == n else i)
                     for f, n in sizes.items() for i in range(n + 1)}


def test_workers_do_not_get_thousands_of_whole_bodies_at_once(spark):
    tagged = jt.with_exact_values(spark.createDataFrame([("f", "t", 0, '[{"a": 2.50}]')], jt.JSON_TABS_SCHEMA))
    assert "ArrowEvalPython" not in tagged._jdf.queryExecution().executedPlan().toString()
    assert tagged.first().body == '[{"a": "n2.50"}]'
