"""From the three ledger sources to point-in-time features.

``LedgerSources`` bundles the transaction, product-line and catalog tables.
``build_daily`` reduces them to the customer-day rollup (one shuffle on
``txn_id`` for copy removal and the line join, one on (customer_id, day)
with map-side combine).  ``history`` aggregates that rollup per snapshot
date and customer; every public function here is a projection of it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.config import DEFAULT_CONFIG, FeatureConfig
from streakline.functions.columns import as_date
from streakline.operators import daily as daily_ops
from streakline.operators import snapshot as snap
from streakline.operators.enrich import enrich_ledger, lines_per_txn
from streakline.plans.workspace import require_checkpoint_dir
from streakline.sources.ledger import clean_ledger, read_sources
from streakline.sources.spine import spine_frame


@dataclass(frozen=True)
class LedgerSources:
    transactions: DataFrame
    lines: DataFrame
    catalog: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "LedgerSources":
        return cls(*read_sources(spark, source_dir))

    @property
    def spark(self) -> SparkSession:
        return self.transactions.sparkSession


def _midnight(d: dt.date):
    return F.lit(d).cast("timestamp_ntz")


def _dates(as_of) -> list[dt.date]:
    if isinstance(as_of, (list, tuple, set)):
        return sorted({as_date(d) for d in as_of})
    return [as_date(as_of)]


def ledger_before(transactions: DataFrame, before: dt.date | None) -> DataFrame:
    """Transactions strictly before midnight of ``before``; the bound reaches the scan."""
    if before is None:
        return transactions
    return transactions.where(F.col("ts") < _midnight(before))


def build_daily(
    sources: LedgerSources, cfg: FeatureConfig = DEFAULT_CONFIG, before: dt.date | None = None
) -> DataFrame:
    """The customer-day rollup with gaps, over history before ``before``."""
    rows = transaction_rows(sources, ledger_before(sources.transactions, before), cfg)
    return daily_ops.with_gaps(daily_ops.daily_rollup(rows, cfg))


def transaction_rows(
    sources: LedgerSources, transactions: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, also: Sequence[str] = ()
) -> DataFrame:
    """The given transactions without copies, each with the counts of its product lines and its columns named in ``also``."""
    stats = lines_per_txn(sources.lines, sources.catalog, cfg.product_names)
    return daily_ops.transaction_rows(clean_ledger(transactions, also), stats, cfg, also)


def calendar_days(transactions: DataFrame, dates: Sequence[dt.date], panel_days: int) -> DataFrame:
    """Distinct days with any ledger transaction in the panel ranges of ``dates``.

    Read straight from the transaction source over a bounded time slice, so
    the filter prunes row groups and the result has one row per day.
    """
    lo = min(dates) - dt.timedelta(days=panel_days)
    hi = max(dates)
    return (
        transactions.where(
            F.col("customer_id").isNotNull()
            & (F.col("ts") >= _midnight(lo))
            & (F.col("ts") < _midnight(hi))
        )
        .select(F.to_date("ts").alias("day"))
        .distinct()
    )


def history(
    sources: LedgerSources,
    as_of,
    cfg: FeatureConfig = DEFAULT_CONFIG,
    daily: DataFrame | None = None,
    method: str = "auto",
    days: DataFrame | None = None,
) -> DataFrame:
    """Per (as_of, customer_id) partials, with the momentum panel attached.

    One date aggregates the daily rows before it.  Several dates use one
    windowed pass per customer (``method="window"``); ``method="spine"``
    pairs each daily row with every later date instead, which costs
    active days × dates per customer and is kept for cross-checking.
    The windowed pass reads the rollup twice, so one that isn't given is
    checkpointed first.  ``days`` are the calendar days with any activity, if
    they aren't to be read from the transactions.
    """
    dates = _dates(as_of)
    if not dates:
        raise ValueError("at least one snapshot date is required")
    if daily is None:
        daily = build_daily(sources, cfg, before=max(dates))
        if (len(dates) > 1 and method != "spine") or method == "window":
            require_checkpoint_dir(sources.spark)
            daily = daily.checkpoint()
    spine = spine_frame(sources.spark, dates)
    if len(dates) == 1 and method != "window":
        hist = snap.customer_history(snap.daily_before(daily, spine, dates[0]), cfg)
    elif method == "spine":
        hist = snap.customer_history(snap.daily_before(daily, spine), cfg)
    else:
        hist = snap.customer_history_by_window(daily, dates, cfg)
    if days is None:
        days = calendar_days(sources.transactions, dates, cfg.panel_days)
    calendar = snap.panel_calendar(days, spine, cfg)
    return snap.with_panel(hist, calendar)


def feature_snapshot(
    sources: LedgerSources,
    as_of,
    cfg: FeatureConfig = DEFAULT_CONFIG,
    daily: DataFrame | None = None,
    method: str = "auto",
    days: DataFrame | None = None,
) -> DataFrame:
    """as_of, customer_id and the 51 features for every customer with history."""
    return snap.snapshot_columns(history(sources, as_of, cfg, daily, method, days), cfg)


def _family(sources, as_of, cols, cfg=DEFAULT_CONFIG) -> DataFrame:
    return history(sources, as_of, cfg).select(*snap.KEYS, *cols)


def tenure_recency(sources, as_of, cfg=DEFAULT_CONFIG):
    """Days from the first and from the last active day to the snapshot date."""
    return _family(sources, as_of, snap.tenure_recency_cols(), cfg)


def txn_frequency(sources, as_of, cfg=DEFAULT_CONFIG):
    """Distinct transactions before the date, and per active day."""
    return _family(sources, as_of, snap.txn_frequency_cols(), cfg)


def weekday_mix(sources, as_of, cfg=DEFAULT_CONFIG):
    """Ledger rows per weekday (1 = Sunday) over distinct transactions."""
    return _family(sources, as_of, snap.weekday_cols(), cfg)


def daypart_mix(sources, as_of, cfg=DEFAULT_CONFIG):
    """Ledger rows per six-hour part of the day over distinct transactions."""
    return _family(sources, as_of, snap.daypart_cols(), cfg)


def product_mix(sources, as_of, cfg=DEFAULT_CONFIG):
    """Share of distinct product lines carrying each listed product name."""
    return _family(sources, as_of, snap.product_cols(cfg), cfg)


def trailing_frequency(sources, as_of, cfg=DEFAULT_CONFIG, count_older: bool | None = None):
    """Transactions per active day in each trailing window."""
    return _family(sources, as_of, snap.trailing_frequency_cols(cfg, count_older), cfg)


def points_totals(sources, as_of, cfg=DEFAULT_CONFIG):
    """Net, absolute, earned and spent points before the date."""
    return _family(sources, as_of, snap.points_totals_cols(), cfg)


def trailing_points(sources, as_of, cfg=DEFAULT_CONFIG):
    """Points earned and spent in each trailing window."""
    return _family(sources, as_of, snap.trailing_points_cols(cfg), cfg)


def points_intensity(sources, as_of, cfg=DEFAULT_CONFIG):
    """Absolute points per active day, lifetime and per trailing window."""
    return _family(sources, as_of, snap.points_intensity_cols(cfg), cfg)


def engagement_totals(sources, as_of, cfg=DEFAULT_CONFIG):
    """Engaged minutes summed over active days, lifetime and per window."""
    return _family(sources, as_of, snap.engagement_total_cols(cfg), cfg)


def engagement_averages(sources, as_of, cfg=DEFAULT_CONFIG):
    """Mean engaged minutes per active day, lifetime and per window."""
    return _family(sources, as_of, snap.engagement_average_cols(cfg), cfg)


def gap_stats(sources, as_of, cfg=DEFAULT_CONFIG):
    """Only customers with at least two active days before the date."""
    return history(sources, as_of, cfg).where(F.col("_gap_n") > 0).select(*snap.KEYS, *snap.gap_cols())


def activity_momentum(sources, as_of, cfg=DEFAULT_CONFIG):
    """Customers with at least one panel delta: delta_days, gains, losses, net_gain."""
    return (
        history(sources, as_of, cfg)
        .where(F.size("_deltas") > 0)
        .select(*snap.KEYS, *snap.momentum_cols(cfg))
    )


def activity_rsi(sources, as_of, cfg=DEFAULT_CONFIG, with_net_gain: bool = False):
    """Raw, smoothed and guarded RSI of the panel's daily counts (customers with a delta)."""
    staged = activity_momentum(sources, as_of, cfg)
    extra = ["net_gain"] if with_net_gain else []
    return staged.select(*snap.KEYS, *extra, *snap.rsi_cols())


def dense_panel(sources, as_of, cfg=DEFAULT_CONFIG):
    """Every customer with history × every panel day, zero-filled counts."""
    return history(sources, as_of, cfg).select(
        *snap.KEYS, F.explode(F.arrays_zip(F.col("_calendar").alias("day"), F.col("_counts").alias("txn_count"))).alias("_e")
    ).select(*snap.KEYS, F.col("_e.day").alias("day"), F.col("_e.txn_count").alias("txn_count"))


def daily_deltas(sources, as_of, cfg=DEFAULT_CONFIG):
    """Each panel day's count, the previous panel day's count and the change."""
    h = history(sources, as_of, cfg)
    prev = F.transform(F.col("_counts"), lambda x, i: F.when(i > 0, F.element_at(F.col("_counts"), i)))
    zipped = F.arrays_zip(
        F.col("_calendar").alias("day"), F.col("_counts").alias("txn_count"), prev.alias("prev_txn_count")
    )
    return (
        h.select(*snap.KEYS, F.explode(zipped).alias("_e"))
        .select(
            *snap.KEYS,
            F.col("_e.day").alias("day"),
            F.col("_e.txn_count").alias("txn_count"),
            F.col("_e.prev_txn_count").alias("prev_txn_count"),
        )
        .withColumn("delta", F.col("txn_count") - F.col("prev_txn_count"))
    )


def gap_histogram(sources, as_of, cfg=DEFAULT_CONFIG):
    """Customers per median gap; customers with one active day are not counted."""
    return (
        gap_stats(sources, as_of, cfg)
        .groupBy("as_of", F.col("gap_median").alias("median_gap"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def gap_cdf(sources, as_of, cfg=DEFAULT_CONFIG):
    """Cumulative share of customers by ascending median gap, per date.

    The histogram has one row per distinct median value, a set bounded by
    the time span, so the per-date running sum works on a small table.
    """
    from pyspark.sql import Window

    hist = gap_histogram(sources, as_of, cfg)
    by_date = Window.partitionBy("as_of")
    running = by_date.orderBy("median_gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn(
        "cumulative_share",
        F.sum("customers").over(running) / F.sum("customers").over(by_date),
    )


def daily_activity(sources: LedgerSources) -> DataFrame:
    """Per customer-day transaction count and engaged minutes, over all time.

    Needs no product lines, so it reads the transaction source alone.
    """
    return daily_ops.activity_by_day(clean_ledger(sources.transactions))


def activity_gaps(sources: LedgerSources) -> DataFrame:
    """Previous active day and gap in days for every (customer_id, day), over all time."""
    return daily_ops.activity_gaps(daily_ops.active_days(sources.transactions))


def active_days(sources: LedgerSources) -> DataFrame:
    """Distinct (customer_id, day) with any transaction, over all time."""
    return daily_ops.active_days(sources.transactions)


def enriched_ledger(sources: LedgerSources) -> DataFrame:
    """Ledger rows at product-line grain with their catalog names."""
    return enrich_ledger(clean_ledger(sources.transactions), sources.lines, sources.catalog)
