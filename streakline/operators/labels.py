"""Labelling feature rows with later activity.

For each feature row the label counts the customer's active days in a
range relative to its snapshot date.  Rather than joining every row to
every later active day (which emits days × snapshots pairs per customer),
the active days and the feature rows are stacked into one sequence per
customer ordered by date, and a range-framed window counts the day rows
inside each feature row's range.  A customer's sequence holds at most one
row per calendar day plus one per snapshot, whatever its transaction count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL_WINDOWS = ("after", "within")


def eligible_rows(store: DataFrame, label_cutoff, max_recency: int = 84) -> DataFrame:
    """Rows with ``recency_days <= max_recency`` and ``as_of <= label_cutoff``.

    The date bound is on the partition column, so it prunes store files.
    """
    return store.where(
        (F.col("as_of") <= F.lit(label_cutoff)) & (F.col("recency_days") <= max_recency)
    )


def label_activity(
    rows: DataFrame, days: DataFrame, horizon: int = 28, label_window: str = "after"
) -> DataFrame:
    """Adds ``future_active_days`` (bigint) and ``is_active`` (int) to ``rows``.

    ``after``:  active days with ``day > as_of + horizon`` (no upper bound).
    ``within``: active days with ``as_of <= day < as_of + horizon``.
    """
    if label_window not in LABEL_WINDOWS:
        raise ValueError(f"label_window must be one of {LABEL_WINDOWS}")
    cols = rows.columns
    stacked = rows.withColumn("_t", F.unix_date("as_of")).withColumn("_is_day", F.lit(0)).unionByName(
        days.select(
            "customer_id",
            F.unix_date("day").alias("_t"),
            F.lit(1).alias("_is_day"),
        ),
        allowMissingColumns=True,
    )
    ordered = Window.partitionBy("customer_id").orderBy("_t")
    if label_window == "after":
        # All days less those up to the horizon: a running count, so the work is linear in a customer's days.
        until = F.sum("_is_day").over(ordered.rangeBetween(Window.unboundedPreceding, horizon))
        later = F.sum("_is_day").over(Window.partitionBy("customer_id")) - until
    else:
        later = F.sum("_is_day").over(ordered.rangeBetween(0, horizon - 1))
    counted = stacked.withColumn("future_active_days", later)
    return counted.where(F.col("_is_day") == 0).select(
        *cols,
        F.coalesce(F.col("future_active_days"), F.lit(0)).cast("bigint").alias("future_active_days"),
        (F.coalesce(F.col("future_active_days"), F.lit(0)) > 0).cast("int").alias("is_active"),
    )


def label_rate_by_snapshot(training: DataFrame) -> DataFrame:
    return training.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_active").cast("bigint").alias("positives"),
        F.avg("is_active").alias("positive_rate"),
        F.avg("future_active_days").alias("mean_future_active_days"),
    )
