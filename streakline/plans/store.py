"""The date-partitioned feature store.

A backfill computes many snapshot dates in one Spark job per chunk of
dates: the customer-day rollup is built once (and checkpointed when there
is more than one date), then each chunk is one windowed pass over every
customer's days and the chunk's dates, so no date rescans the ledger.
Each chunk replaces exactly its dates' partitions, so a backfill stopped
partway and started again ends with the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.config import DEFAULT_CONFIG, FeatureConfig
from streakline.operators import snapshot as snap
from streakline.plans import features as fx
from streakline.plans.workspace import require_checkpoint_dir
from streakline.sources.spine import spine_frame
from streakline.sources.store import (
    merged_schema,
    read_partitions,
    read_table,
    replace_partitions,
    stored_schema,
)

# Snapshot dates per Spark job in a backfill.  A chunk is the unit of
# commit (and of rework after a failure); each costs one pass over the
# daily rollup.
DEFAULT_CHUNK_DAYS = 92


def store_order(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    return [*snap.KEYS, *snap.feature_names(cfg)]


def backfill_store(
    sources: fx.LedgerSources,
    store_path: str,
    dates: Sequence[dt.date],
    cfg: FeatureConfig = DEFAULT_CONFIG,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Write the feature snapshot of every listed date; return those rows.

    ``daily`` is the customer-day rollup, if it isn't to be made from the sources.
    """
    listed = sorted(set(dates))
    if not listed:
        return read_store(sources.spark, store_path, [], cfg)
    if daily is None:
        daily = fx.build_daily(sources, cfg, before=max(listed))
    chunks = [listed[i : i + chunk_days] for i in range(0, len(listed), chunk_days)]
    if len(listed) > 1:
        require_checkpoint_dir(sources.spark)
        daily = daily.checkpoint()
        first = daily.agg(F.min("day")).first()[0]
    else:
        first = first_active_day(sources.transactions, max(listed))
    stored = stored_schema(sources.spark, store_path)
    for chunk in chunks:
        rows = fx.feature_snapshot(sources, chunk, cfg, daily=daily)
        empty = [d for d in chunk if first is None or d <= first]
        replace_partitions(rows, store_path, chunk, empty_dates=empty, stored=stored)
        stored = merged_schema(stored, rows.schema)
    return read_store(sources.spark, store_path, listed, cfg)


def first_active_day(transactions: DataFrame, before: dt.date):
    """The earliest ledger day before ``before``; snapshots up to it are empty.

    A scan of two columns with the date bound pushed to Parquet.
    """
    row = (
        transactions.where(
            F.col("customer_id").isNotNull() & (F.col("ts") < F.lit(before).cast("timestamp_ntz"))
        )
        .agg(F.min(F.to_date("ts")).alias("first"))
        .first()
    )
    return row["first"]


def read_store(spark, store_path: str, dates=None, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The store's rows of the listed dates (all when None); empty if there is no store."""
    df = read_partitions(spark, store_path, dates, order=store_order(cfg))
    if df is None:
        return spark.createDataFrame([], snap.feature_schema(cfg))
    return df


def latest_snapshot(spark, store_path: str, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row of the greatest ``as_of`` in the whole store.

    The maximum is a scalar subquery over the partition column, so the
    outer filter prunes the scan to one partition.
    """
    store = read_store(spark, store_path, None, cfg)
    newest = store.select(F.max("as_of")).scalar()
    return store.where(F.col("as_of") == newest)


def write_with_extra_features(
    sources: fx.LedgerSources,
    store_path: str,
    as_of: dt.date,
    extra: DataFrame,
    cfg: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write one date's snapshot with additional feature columns placed last.

    ``extra`` holds (as_of, customer_id) and the new columns.  Older dates
    read NULL in them; a type change of a stored column is rejected before
    anything is written.
    """
    rows = fx.feature_snapshot(sources, as_of, cfg).join(extra, list(snap.KEYS), "left")
    replace_partitions(rows, store_path, [as_of])
    store = read_table(sources.spark, store_path)
    return store.select(*store_order(cfg), *[c for c in extra.columns if c not in snap.KEYS])


def stale_snapshot_dates(
    transactions: DataFrame, dates: Sequence[dt.date], built_at: dt.datetime
) -> DataFrame:
    """Listed dates whose history gained transactions ingested after ``built_at``.

    Late transactions are counted per day first (one row per day at most),
    then matched against the broadcast spine, so the work is one pass over
    the late rows.
    """
    spark = transactions.sparkSession
    listed = sorted(set(dates))
    late = (
        transactions.where(
            F.col("customer_id").isNotNull()
            & (F.col("ingested_at") > F.lit(built_at).cast("timestamp_ntz"))
        )
        .select("txn_id", F.to_date("ts").alias("day"))
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("late"))
    )
    spine = F.broadcast(spine_frame(spark, listed))
    return (
        late.join(spine, F.col("day") < F.col("as_of"))
        .groupBy("as_of")
        .agg(F.sum("late").cast("bigint").alias("late_txns"))
        .where(F.col("late_txns") > 0)
    )


def rebuild_stale_snapshots(
    sources: fx.LedgerSources,
    store_path: str,
    dates: Sequence[dt.date],
    built_at: dt.datetime,
    cfg: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rewrite only the stale dates; return the store over all listed dates."""
    listed = sorted(set(dates))
    stale = [r["as_of"] for r in stale_snapshot_dates(sources.transactions, listed, built_at).collect()]
    if stale:
        backfill_store(sources, store_path, stale, cfg)
    return read_store(sources.spark, store_path, listed, cfg)
