"""Shared fixtures: a local Spark session, the test tables and a DuckDB
comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from copperline.session import build_session

TABLES = ("register_lines", "register_files", "province_map", "source_pages", "code_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="copperline-test-")
    session = build_session("local[*]", 8, extra={"spark.checkpoint.dir": checkpoints})
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    folder = tables_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no copy of the tables with odd rows")
    return folder


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(df, sql: str, folder: str):
    """The Spark result equals the DuckDB statement's result as a multiset of
    rows, with the same column names in the same order."""
    cols, expected = duck_rows(sql, folder)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = normalise([tuple(r) for r in df.collect()])
    exp = normalise(expected)
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    for g, e in zip(got, exp):
        assert g == e, f"{g} != {e}"
