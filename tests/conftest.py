"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("topup_log", "province_lines", "offset_hash", "counter_dump", "outcome_rows")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("chargeline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
    )
    # The checkpoint folder comes from the configuration; where none is set, the
    # library itself creates a local one on first use.
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_rows(table_folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def normalise(value):
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    return value


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


def assert_same_rows(actual, expected):
    a, e = as_multiset(actual), as_multiset(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    diff = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
