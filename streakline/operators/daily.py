"""The customer-day rollup every feature is derived from.

Every snapshot boundary falls on midnight and every transaction belongs to
one customer-day, so sums, counts, minima and maxima over a customer's
history are sums, counts, minima and maxima of per-day partials.  The
ledger is therefore reduced once to one row per (customer_id, day); the
snapshot jobs never touch transaction rows again.

The rollup groups on (customer_id, day) with map-side partial aggregation,
so a customer holding a large share of all rows is spread over as many
tasks as it has active days and each task receives one partial per map
task, never the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.config import DEFAULT_CONFIG, FeatureConfig
from streakline.functions.columns import epoch_seconds
from streakline.operators.enrich import line_count_columns

# Six-hour parts of the day by the hour of the transaction.
DAYPARTS = (
    ("morning", 6, 11),
    ("afternoon", 12, 17),
    ("evening", 18, 23),
    ("night", 0, 5),
)


def transaction_rows(
    ledger: DataFrame, line_stats: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, also: Sequence[str] = ()
) -> DataFrame:
    """Ledger transactions with their line counts and the row weight.

    ``weight`` is how many ledger rows the transaction stands for: its
    number of distinct lines (at least 1) at line grain, 1 at transaction
    grain.  Both inputs are partitioned on ``txn_id``, so the join adds no
    shuffle.
    """
    count_cols = line_count_columns(cfg.product_names)
    joined = ledger.join(line_stats, "txn_id", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols]
    if cfg.grain == "line":
        weight = F.greatest(F.coalesce(F.col("line_count"), F.lit(0)), F.lit(1)).cast("bigint")
    else:
        weight = F.lit(1).cast("bigint")
    return joined.select(
        "txn_id",
        "customer_id",
        "ts",
        "points",
        F.to_date("ts").alias("day"),
        weight.alias("weight"),
        *filled,
        *also,
    )


def day_sums(txn_rows: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, also: Sequence[str] = ()) -> DataFrame:
    """One row per (customer_id, day, and columns in ``also``) whose columns can be added up further.

    All are sums or counts, except the day's first and last second.
    """
    w = F.col("weight")
    pts = F.col("points")
    hour = F.hour("ts")
    secs = epoch_seconds("ts")
    aggs = [
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(w).alias("row_count"),
        *[
            F.sum(F.when(hour.between(lo, hi), w).otherwise(0)).alias(f"rows_{name}")
            for name, lo, hi in DAYPARTS
        ],
        F.sum(pts * w).alias("points_net"),
        F.sum(F.abs(pts) * w).alias("points_abs"),
        F.sum(F.when(pts > 0, pts * w).otherwise(0)).alias("points_earned"),
        F.sum(F.when(pts < 0, pts * w).otherwise(0)).alias("points_spent"),
        *[F.sum(c).alias(c) for c in line_count_columns(cfg.product_names)],
        F.min(secs).alias("first_second"),
        F.max(secs).alias("last_second"),
    ]
    return txn_rows.groupBy("customer_id", "day", *also).agg(*aggs)


def merge_day_sums(sums: DataFrame) -> DataFrame:
    """One row per (customer_id, day) from the sums of different deliveries."""
    how = {"first_second": F.min, "last_second": F.max}
    added = [c for c in sums.columns if c not in ("customer_id", "day")]
    return sums.groupBy("customer_id", "day").agg(*[how.get(c, F.sum)(c).alias(c) for c in added])


def with_minutes(sums: DataFrame) -> DataFrame:
    """Engaged minutes in place of the day's first and last second."""
    minutes = (F.col("last_second") - F.col("first_second")) / 60.0 + 1.0
    return sums.withColumn("engaged_minutes", minutes).drop("first_second", "last_second")


def daily_rollup(txn_rows: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (customer_id, day) with additive partials of every feature."""
    return with_minutes(day_sums(txn_rows, cfg))


def with_gaps(daily: DataFrame) -> DataFrame:
    """Adds the previous and next active days and the gap from the previous.

    The window holds one customer's active days, which the time span bounds
    (at most one row per calendar day), whatever the customer's row count.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    return daily.select(
        "*",
        F.lag("day").over(by_customer).alias("prev_day"),
        F.lead("day").over(by_customer).alias("next_day"),
    ).withColumn("gap_days", F.datediff(F.col("day"), F.col("prev_day")))


def activity_by_day(ledger: DataFrame) -> DataFrame:
    """Transaction count and engaged minutes per (customer_id, day) of a ledger."""
    secs = epoch_seconds("ts")
    return ledger.groupBy("customer_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        ((F.max(secs) - F.min(secs)) / 60.0 + 1.0).alias("engaged_minutes"),
    )


def active_days(transactions: DataFrame) -> DataFrame:
    """Distinct (customer_id, day) over all time.

    Copies of a transaction fall on the same key, so no copy removal is
    needed; partial aggregation collapses them before the shuffle.
    """
    return (
        transactions.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.to_date("ts").alias("day"))
        .distinct()
    )


def activity_gaps(days: DataFrame) -> DataFrame:
    """Previous active day and gap for every (customer_id, day)."""
    return with_gaps(days.select("customer_id", "day")).select(
        "customer_id", "day", "prev_day", "gap_days"
    )
