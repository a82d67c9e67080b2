"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("streakline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.conf.set("streakline.workspace", f"{scratch}/workspace")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = Path(os.environ["TEST_DATA_DIR"]) / "odd"
    if not path.exists():
        path = Path(os.environ["TEST_DATA_DIR"]).parent / "odd"
    if not path.exists():
        pytest.skip("no odd-row tables next to the test data")
    return str(path)


def duck(source_dir: str):
    con = duckdb.connect()
    for t in ("point_txns", "point_txn_products", "point_products"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def normalise(value):
    import decimal
    import math

    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def rows_of(df):
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return sorted(
        (tuple(normalise(r[names.index(c)]) for c in columns) for r in rel.fetchall()), key=repr
    )
