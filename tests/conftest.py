"""Shared fixtures: a local Spark session, the test data folders and a SQL comparison helper.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import Row, SparkSession

from tidewatch.session import build_session

TABLES = ["telemetry", "scopes", "blocklist", "iocs", "reputation", "indicator_lines", "alerts",
          "action_results", "slice_log", "api_pages"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("tidewatch-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def norm(v):
    """A value in a form that compares equal between Spark and DuckDB results."""
    if v is None:
        return None
    if isinstance(v, Row):
        return norm(v.asDict())
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        delta = v - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return ("ts", (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        # Structs and maps compare by their (name, value) pairs; map key order means nothing.
        return tuple(sorted(((str(k), norm(x)) for k, x in v.items()), key=lambda kv: kv[0]))
    return v


def duck_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """The DataFrame has the SQL's columns and the same rows (as a multiset)."""
    names, expected = duck_rows(sql, data_dir)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:2]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:2]}")
