"""Declared-schema reading of the sources."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streakline.sources.ledger import SchemaMismatch, load_clean_ledger, read_source


def _write_txns(spark, folder, frame):
    frame.write.parquet(f"{folder}/point_txns.parquet")


def _txns(spark):
    when = dt.datetime(2024, 1, 1, 10, 0)
    rows = [("t1", "c1", when, 5, "chat_bot", when), ("t1", "c1", when, 5, "chat_bot", when),
            ("t2", None, when, 1, None, when), ("t3", "c2", when, None, "store", when)]
    return spark.createDataFrame(
        rows, "txn_id string, customer_id string, ts timestamp_ntz, points bigint, origin string, ingested_at timestamp_ntz"
    )


def test_clean_ledger_drops_copies_and_unknown_customers(spark, scratch_dir):
    _write_txns(spark, scratch_dir, _txns(spark))
    got = sorted(tuple(r) for r in load_clean_ledger(spark, scratch_dir).collect())
    when = dt.datetime(2024, 1, 1, 10, 0)
    assert got == [("t1", "c1", when, 5), ("t3", "c2", when, None)]


def test_missing_column_is_refused(spark, scratch_dir):
    _write_txns(spark, scratch_dir, _txns(spark).drop("ingested_at"))
    with pytest.raises(SchemaMismatch, match="ingested_at"):
        read_source(spark, scratch_dir, "point_txns")


def test_retyped_column_is_refused(spark, scratch_dir):
    _write_txns(spark, scratch_dir, _txns(spark).withColumn("points", F.col("points").cast("double")))
    with pytest.raises(SchemaMismatch, match="points"):
        read_source(spark, scratch_dir, "point_txns")
