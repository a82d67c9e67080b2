"""How long customers stay and how long they stay away.

Both tables are small: their size depends on the length of the calendar, not on the
number of customers. So the running sums over them take one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(date: Column) -> Column:
    """Months since year 0, so that differences are numbers of months."""
    return F.year(date) * 12 + F.month(date) - 1


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Share of the customers who started in each month that is active in every later month.

    A customer's cohort is the month of the first transaction. Each cohort has a row for
    every month from its own to the newest one with any transaction, months without
    activity included. Transactions without a customer don't count, and copies of a
    transaction change nothing.
    """
    active = (
        transactions.where(F.col("customer_id").isNotNull())
        .select("customer_id", _month(F.col("ts")).alias("month"))
        .distinct()
    )
    # A customer has one row for each month at most.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = (
        active.withColumn("cohort", first)
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .withColumn("newest", F.max("month").over(Window.partitionBy()))
    )
    cohorts = counts.where("month = cohort").select(
        "cohort", F.col("active_customers").alias("customers"), F.explode(F.sequence("cohort", "newest")).alias("month")
    )
    active_customers = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return cohorts.join(counts.drop("newest"), ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("month_offset"),
        "customers",
        active_customers.alias("active_customers"),
        (active_customers / F.col("customers")).alias("retention"),
    )


def gap_survival(gaps: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of absences that last longer than each number of days, as known on ``as_of``.

    ``gaps`` has each customer's active days with the ``gap_days`` since the one before. An
    absence that hasn't ended by ``as_of`` only tells that it is longer than it is now: it
    counts as at risk up to then, and never as a return (Kaplan-Meier estimate). Leaving
    such absences out would make customers seem to return sooner than they do.
    """
    before = gaps.where(F.col("day") < F.lit(as_of))
    closed = before.where("gap_days IS NOT NULL").groupBy("gap_days").agg(F.count(F.lit(1)).alias("returns"))
    # An absence since the day before as_of has lasted no whole day yet.
    lasted = F.datediff(F.lit(as_of), F.max("day")) - 1
    still_away = (
        before.groupBy("customer_id").agg(lasted.alias("gap_days"))
        .groupBy("gap_days").agg(F.count(F.lit(1)).alias("away"))
    )
    lengths = closed.join(still_away, "gap_days", "full").fillna(0, ["returns", "away"])
    longest_first = Window.orderBy(F.desc("gap_days"))
    at_risk = lengths.withColumn("at_risk", F.sum(F.col("returns") + F.col("away")).over(longest_first)).where("returns > 0")
    left = F.product(1 - F.col("returns") / F.col("at_risk")).over(Window.orderBy("gap_days"))
    return at_risk.select(F.lit(as_of).alias("as_of"), "gap_days", "at_risk", "returns", left.alias("survival"))
