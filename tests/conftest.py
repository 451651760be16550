"""Shared fixtures: a local Spark session with its own checkpoint folder, the test-data folder
named by TEST_DATA_DIR, and DuckDB views over the same tables for SQL comparisons."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("plays_train", "plays_validation", "plays_test", "track_meta", "track_tags", "track_features")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="playlens-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("playlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, con, sql: str) -> None:
    got = rows_of(df.collect())
    expected = rows_of(con.sql(sql).fetchall())
    assert got == expected
