"""Shared fixtures: one local Spark session, the test data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from simguard.session import build_session

TABLES = ["call_records", "verdict_log", "case_submissions", "case_removals", "lookup_requests"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="simguard-test-")
    session = build_session(
        "local[4]", "simguard-tests", 4,
        extra={"spark.checkpoint.dir": f"{scratch}/ckpt", "simguard.storage.root": f"{scratch}/store"},
    )
    session.sparkContext.setCheckpointDir(f"{scratch}/ckpt")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    """Spark rows as plain tuples, normalised for comparison."""
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def oracle_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in duck(data_dir).sql(sql).fetchall()]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
