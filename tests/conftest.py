"""Shared fixtures: one local SparkSession, the test-data folders and DuckDB views over them."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ("readings", "item_info", "wind", "raw_lines", "districts")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sensorstats-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sensorstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("sensorstats.output.dir", os.path.join(scratch, "output"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="sensorstats-case-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(v):
    """Comparable form of a value: doubles rounded as round(x + 1e-9, 6), NaN as a marker."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v + 1e-9, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The DataFrame holds exactly the rows of the SQL result, as a multiset, columns in the same order."""
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got, want = as_bag(df.collect()), as_bag(rel.fetchall())
    assert got == want, f"extra {list((got - want).items())[:3]} missing {list((want - got).items())[:3]}"
