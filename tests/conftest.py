"""Shared fixtures: one local Spark session, the test-data folder, DuckDB reference SQL."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from sheetflow.session import build_session

TABLES = ["placements", "houses", "races", "students", "students_houses", "tab_cells", "json_tabs"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sheetflow-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sheetflow-test-")


def duck_rows(sql: str, folder: str, tables=TABLES):
    """Run DuckDB SQL over the Parquet tables of a folder, registered as views."""
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(rows):
    """Rows as tuples with floats rounded, for comparisons across engines."""
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return out


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_bag(left, right):
    """Equal as multisets."""
    return sorted(norm(left), key=sort_key) == sorted(norm(right), key=sort_key)
