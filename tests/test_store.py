"""Partition replacement, backfills and schema evolution of the feature store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from streakline.plans import features as fx
from streakline.plans import store as store_ops
from streakline.sources.store import SchemaConflict, read_table, replace_partitions, replace_table
from tests import golden

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "as_of date, customer_id string, v bigint")


def _table(spark, path):
    return sorted(tuple(r) for r in read_table(spark, path).select("as_of", "customer_id", "v").collect())


def test_replace_keeps_other_dates(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    replace_partitions(_frame(spark, [(D1, "a", 1), (D2, "b", 2)]), path, [D1, D2])
    replace_partitions(_frame(spark, [(D2, "c", 3)]), path, [D2])
    assert _table(spark, path) == [(D1, "a", 1), (D2, "c", 3)]


def test_replaced_table_keeps_no_old_rows_or_columns(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    replace_table(_frame(spark, [(D1, "a", 1), (D2, "b", 2)]), path)
    replace_table(spark.createDataFrame([("c", 1.5)], "customer_id string, v double"), path)
    assert read_table(spark, path).dtypes == [("customer_id", "string"), ("v", "double")]
    assert [tuple(r) for r in read_table(spark, path).collect()] == [("c", 1.5)]


def test_empty_listed_date_is_cleared(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    replace_partitions(_frame(spark, [(D1, "a", 1), (D2, "b", 2)]), path, [D1, D2])
    replace_partitions(_frame(spark, [(D3, "c", 3)]), path, [D2, D3])
    assert _table(spark, path) == [(D1, "a", 1), (D3, "c", 3)]


def test_rows_outside_the_listed_dates_are_rejected(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    replace_partitions(_frame(spark, [(D1, "a", 1), (D2, "b", 2)]), path, [D1, D2])
    with pytest.raises(ValueError):
        replace_partitions(_frame(spark, [(D2, "c", 3), (D3, "x", 9)]), path, [D2])
    # The write-time guard refuses them too when the caller names the empty dates.
    with pytest.raises(PySparkException):
        replace_partitions(_frame(spark, [(D2, "c", 3), (D3, "x", 9)]), path, [D2], empty_dates=[])
    assert _table(spark, path) == [(D1, "a", 1), (D2, "b", 2)]


def test_retyped_column_is_rejected_and_new_columns_are_added(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    replace_partitions(_frame(spark, [(D1, "a", 1)]), path, [D1])
    with pytest.raises(SchemaConflict):
        replace_partitions(_frame(spark, [(D2, "b", 2)]).withColumn("v", F.col("v").cast("double")), path, [D2])
    wider = _frame(spark, [(D2, "b", 2)]).withColumn("w", F.lit(1.5))
    replace_partitions(wider, path, [D2])
    got = {r["as_of"]: r["w"] for r in read_table(spark, path).collect()}
    assert got == {D1: None, D2: 1.5}


def test_rerun_is_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    rows = [(D1, "a", 1), (D2, "b", 2)]
    replace_partitions(_frame(spark, rows), path, [D1, D2])
    replace_partitions(_frame(spark, rows), path, [D1, D2])
    assert _table(spark, path) == sorted(rows)


def test_backfill_equals_stacked_snapshots_across_chunks(spark, scratch_dir):
    src = golden.sources(spark)
    dates = [dt.date(2023, 12, 1) + dt.timedelta(days=i) for i in range(0, 100, 9)]
    got = store_ops.backfill_store(src, f"{scratch_dir}/store", dates, golden.CONFIG, chunk_days=4)
    stacked = None
    for d in dates:
        one = fx.feature_snapshot(src, d, golden.CONFIG)
        stacked = one if stacked is None else stacked.unionByName(one)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, stacked.collect()))
    # The first date precedes all history: its partition holds no rows.
    assert got.where(F.col("as_of") == dates[0]).count() == 0


def test_latest_snapshot_is_the_newest_date_of_the_whole_table(spark, scratch_dir):
    src = golden.sources(spark)
    path = f"{scratch_dir}/store"
    store_ops.backfill_store(src, path, [dt.date(2024, 2, 1), dt.date(2024, 3, 1)], golden.CONFIG)
    latest = store_ops.latest_snapshot(spark, path, golden.CONFIG)
    assert {r["as_of"] for r in latest.collect()} == {dt.date(2024, 3, 1)}
    assert latest.count() == 5


def test_stale_dates_count_late_transactions_before_each_date(spark):
    src = golden.sources(spark)
    built = dt.datetime(2024, 2, 27)
    dates = [dt.date(2024, 2, 1), dt.date(2024, 2, 28), dt.date(2024, 3, 1)]
    got = {r["as_of"]: r["late_txns"] for r in store_ops.stale_snapshot_dates(src.transactions, dates, built).collect()}
    # Ingestion equals transaction time in the hand-made ledger: t05, t06 and t14
    # (29 Feb) are late and in the history of 1 March only.
    assert got == {dt.date(2024, 3, 1): 3}


@pytest.mark.parametrize("grain", ["line", "transaction"])
def test_windowed_history_equals_pairing_every_day_with_every_date(spark, grain):
    import dataclasses

    cfg = dataclasses.replace(golden.CONFIG, grain=grain)
    src = golden.sources(spark)
    dates = [dt.date(2023, 12, 1) + dt.timedelta(days=i) for i in range(0, 130, 3)]
    window = fx.feature_snapshot(src, dates, cfg, method="window")
    pairs = fx.feature_snapshot(src, dates, cfg, method="spine")
    assert sorted(map(tuple, window.collect())) == sorted(map(tuple, pairs.collect()))
