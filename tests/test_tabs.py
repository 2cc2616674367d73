"""Cell-grid tabs: header promotion, text scans, type inference, typed scans, extents, names."""

from __future__ import annotations

import os
import re

import duckdb
import pytest

from conftest import duck_rows, same_bag
from sheetflow.sources import tabs

WHOLE = re.compile(r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def grid(spark, rows):
    return spark.createDataFrame(rows, tabs.CELL_SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up workbook rows for the test, with awkward cells.
    return grid(spark, [
        ("w1", "t", 0, ["id", "v", "note"]),
        ("w1", "t", 1, ["007", "1", 'say "hi"']),
        ("w1", "t", 2, [" 3 ", "1.5", "two\nlines"]),
        ("w1", "t", 3, ["1,000", "1e3"]),
        ("w1", "t", 4, ["", "", " a ", "extra"]),
        ("w1", "hdr only", 0, ["a", "b"]),
        ("w1", "dup", 0, ["a", "b", "a"]),
        ("w1", "dup", 1, ["1", "2", "3"]),
        ("w1", "Meet Log [1]", 0, ["x", "y", "z", "q"]),
        ("w1", "Meet Log [1]", 1, ["1d", "TRUE", "NaN", "99999999999999999999"]),
        ("w2", "t", 0, ["id"]),
        ("w2", "t", 1, ["DNF"]),
        ("w2", "T", 0, ["k"]),
        ("w2", "a-b", 0, ["k"]),
    ])


def test_grid_to_table(odd):
    got = [tuple(r) for r in tabs.grid_to_table(odd).where("workbook = 'w1' AND tab = 't'").collect()]
    assert ("w1", "t", 3, 3, "note", "") in got
    assert ("w1", "t", 4, 3, "note", " a ") in got
    assert ("w1", "t", 2, 3, "note", "two\nlines") in got
    assert len([r for r in got if r[2] == 4]) == 3
    assert tabs.grid_to_table(odd).where("tab IN ('dup', 'hdr only')").count() == 0
    assert [tuple(r) for r in tabs.bad_headers(odd).select("tab").collect()] == [("dup",)]


def test_type_inference_cases(odd):
    got = {(r.workbook, r.tab, r.column_name): r.type for r in tabs.column_types(odd).collect()}
    assert got[("w1", "t", "id")] == "BIGINT"
    assert got[("w1", "t", "v")] == "DOUBLE"
    assert got[("w1", "t", "note")] == "STRING"
    assert got[("w1", "hdr only", "a")] == "STRING"
    assert got[("w1", "Meet Log [1]", "x")] == "STRING"
    assert got[("w1", "Meet Log [1]", "y")] == "STRING"
    assert got[("w1", "Meet Log [1]", "z")] == "STRING"
    assert got[("w1", "Meet Log [1]", "q")] == "DOUBLE"
    assert got[("w2", "t", "id")] == "STRING"
    assert ("w1", "dup", "a") not in got


def test_typed_scan_values(odd):
    got = {(r.row_no, r.column_name): (r.long_value, r.double_value, r.text_value)
           for r in tabs.tab_scan_typed(odd).where("workbook = 'w1' AND tab = 't'").collect()}
    assert [got[(i, "id")][0] for i in (1, 2, 3, 4)] == [7, 3, 1000, None]
    assert [got[(i, "v")][1] for i in (1, 2, 3, 4)] == [1.0, 1.5, 1000.0, None]
    assert got[(3, "note")] == (None, None, "")
    assert got[(4, "note")] == (None, None, " a ")


def test_extent(odd):
    got = {(r.workbook, r.tab): tuple(r)[2:] for r in tabs.tab_extent(odd).collect()}
    assert got[("w1", "t")] == (5, 3, 10, 5)
    assert got[("w1", "hdr only")] == (1, 2, 10, 5)


def test_names_and_status(spark, odd):
    profiles = tabs.tab_profiles(odd)
    names = {(r.workbook, r.tab): (r.table_name, r.status) for r in tabs.tab_names(profiles).collect()}
    assert names[("w1", "dup")] == ("dup", "bad_header")
    assert names[("w1", "hdr only")] == ("hdr_only", "created")
    assert names[("w1", "Meet Log [1]")] == ("Meet_Log_[1]", "bad_name")
    assert names[("w2", "t")] == ("t", "exists") and names[("w2", "T")] == ("T", "exists")
    assert names[("w2", "a-b")][1] == "bad_name"
    existing = spark.createDataFrame([("w1", "HDR_ONLY")], "workbook string, table_name string")
    again = {(r.workbook, r.tab): r.status for r in tabs.tab_names(profiles, existing).collect()}
    assert again[("w1", "hdr only")] == "exists" and again[("w1", "t")] == "created"
    status = {(r.workbook, r.tab): (r.status, r.rows, r.columns) for r in tabs.ingest_status(profiles).collect()}
    assert status[("w1", "t")] == ("loaded", 4, 3)
    assert status[("w1", "hdr only")] == ("loaded", 0, 2)
    assert status[("w1", "dup")] == ("bad_header", None, None)
    assert status[("w2", "t")] == ("name_clash", None, None)


def _brute_types(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT workbook, tab, row_no, cells FROM '{folder}/tab_cells.parquet'").fetchall()
    header = {(w, t): c for w, t, r, c in rows if r == 0 and len(set(c)) == len(c)}
    cols = {}
    for w, t, r, c in rows:
        if r == 0 or (w, t) not in header:
            continue
        for i in range(len(header[(w, t)])):
            v = c[i].strip(" ") if i < len(c) else ""
            s = cols.setdefault((w, t, i + 1), [0, True, True])
            if v == "":
                continue
            s[0] += 1
            whole = bool(WHOLE.match(v)) and -2 ** 63 <= int(v.replace(",", "")) < 2 ** 63
            s[1] &= whole
            s[2] &= whole or bool(DECIMAL.match(v))
    out = []
    for (w, t), h in header.items():
        for i, name in enumerate(h, start=1):
            n, aw, an = cols.get((w, t, i), [0, True, True])
            out.append((w, t, i, name, "BIGINT" if n and aw else "DOUBLE" if n and an else "STRING"))
    return out


def test_type_inference_brute_force(spark, sf001):
    cells = spark.read.parquet(os.path.join(sf001, "tab_cells.parquet"))
    got = [tuple(r) for r in tabs.column_types(cells).collect()]
    assert same_bag(got, _brute_types(sf001))


@pytest.mark.parametrize("name", ["tab_extent", "grid_to_table", "tab_scan_text"])
def test_against_sql(spark, sf001, name):
    cells = spark.read.parquet(os.path.join(sf001, "tab_cells.parquet"))
    df = {"tab_extent": lambda: tabs.tab_extent(cells),
          "grid_to_table": lambda: tabs.grid_to_table(cells),
          "tab_scan_text": lambda: tabs.tab_text_columns(cells, "placements", ["race_id", "house_id", "place"])}[name]()
    sql = getattr(tabs, name.upper() + "_SQL")
    assert same_bag([tuple(r) for r in df.collect()], duck_rows(sql, sf001))


def test_promote_and_typed_wide(odd):
    wide = tabs.promote_header(odd, "w1", "t")
    assert wide.columns == ["row_no", "id", "v", "note"]
    assert [tuple(r) for r in wide.collect()][2] == (3, "1,000", "1e3", "")
    typed = tabs.read_tab_typed(odd, "w1", "t")
    assert typed.dtypes == [("row_no", "bigint"), ("id", "bigint"), ("v", "double"), ("note", "string")]
    assert [r.id for r in typed.collect()] == [7, 3, 1000, None]
    forced = tabs.read_tab_typed(odd, "w1", "t", schema={"id": "string", "v": "double", "note": "string"})
    assert [r.id for r in forced.collect()] == ["007", " 3 ", "1,000", ""]
    with pytest.raises(ValueError):
        tabs.promote_header(odd, "w1", "dup")
    assert tabs.promote_header(odd, "w1", "hdr only").count() == 0


def test_repeated_names_reported(spark):
    # Made-up header rows for the test.
    cells = grid(spark, [("w", "x", 0, ["a", "", "b", "", "a"]), ("w", "y", 0, ["a", "b"])])
    got = [tuple(r) for r in tabs.bad_headers(cells).select("tab", "repeated").collect()]
    assert got == [("x", ["a", ""])]
