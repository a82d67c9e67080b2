"""Feature snapshots that read only what was delivered since the run before.

Every run reduces the newly delivered transactions to sums per customer and day and
stores them as one partition, named after the run date. Runs that are due together do so
in one pass. Late transactions add to the day
on which they happened: readers sum a day over all deliveries. So the transaction
history is never read again, and a snapshot is made from the stored sums alone.

A run takes what was delivered from the date of the run before up to its own date.
Repeating a run, or starting it again after a stop, replaces its partition with
the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.config import DEFAULT_CONFIG, FeatureConfig
from streakline.operators import daily as daily_ops
from streakline.plans import features as fx
from streakline.plans.store import read_store
from streakline.sources.store import read_table, replace_partitions

RUN = "run_date"


def _delivered_before(day: dt.date | None):
    return F.col("ingested_at") < F.lit(day).cast("timestamp_ntz")


def take_deliveries(
    sources: fx.LedgerSources, sums_path: str, run_dates: Sequence[dt.date], cfg: FeatureConfig = DEFAULT_CONFIG
) -> None:
    """Store for each run the daily sums of the transactions that were delivered before it and since the run before.

    Product lines carry no delivery time. So the runs share one pass over them.
    """
    stored = read_table(sources.spark, sums_path)
    taken = [] if stored is None else [r[RUN] for r in stored.select(RUN).distinct().collect()]
    runs, listed = sorted({*taken, *run_dates}), sorted(set(run_dates))
    before = {run: last for last, run in zip([None, *runs], runs)}
    since = lambda run: ~_delivered_before(before[run]) if before[run] else F.lit(True)

    new = sources.transactions.where(_delivered_before(listed[-1]) & since(listed[0]))
    taker = F.coalesce(*[F.when(_delivered_before(run) & since(run), F.lit(run)) for run in listed])
    new = new.withColumn(RUN, taker).where(F.col(RUN).isNotNull())
    sums = daily_ops.day_sums(fx.transaction_rows(sources, new, cfg, [RUN]), cfg, [RUN])
    found = {r[RUN] for r in new.where("customer_id IS NOT NULL").select(RUN).distinct().collect()}
    replace_partitions(sums, sums_path, listed, RUN, empty_dates=[run for run in listed if run not in found])


def known_sums(sources: fx.LedgerSources, sums_path: str, run_date: dt.date) -> DataFrame:
    """The sums of days before ``run_date`` that were delivered by then; a day has one row for each run that added to it."""
    sums = read_table(sources.spark, sums_path)
    return sums.where((F.col(RUN) <= F.lit(run_date)) & (F.col("day") < F.lit(run_date))).drop(RUN)


def refresh(
    sources: fx.LedgerSources, sums_path: str, store_path: str, dates: Sequence[dt.date], cfg: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Take the deliveries up to each date and write the snapshots, in order; return the store's rows of these dates."""
    if dates:
        take_deliveries(sources, sums_path, dates, cfg)
    for run_date in sorted(set(dates)):
        known = known_sums(sources, sums_path, run_date)
        # All that follows works on one customer's days, so they are brought together once.
        daily = daily_ops.with_gaps(daily_ops.with_minutes(daily_ops.merge_day_sums(known.repartition("customer_id"))))
        rows = fx.feature_snapshot(sources, run_date, cfg, daily=daily, days=known.select("day").distinct())
        replace_partitions(rows, store_path, [run_date], empty_dates=[run_date] if known.isEmpty() else [])
    return read_store(sources.spark, store_path, dates, cfg)
