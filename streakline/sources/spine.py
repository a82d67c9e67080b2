"""Snapshot-date spines.

A spine is a small DataFrame with one ``as_of`` date per snapshot.  Its size
is fixed by the requested range, never by the data, which is what lets the
snapshot jobs broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.functions.columns import as_date


def snapshot_date_list(start, stop, monthly: bool = False) -> list[dt.date]:
    """Dates from ``start`` to ``stop``, both included; empty when start > stop.

    ``monthly`` keeps only first-of-month dates.
    """
    first, last = as_date(start), as_date(stop)
    if first > last:
        return []
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return [d for d in days if d.day == 1] if monthly else days


def spine_frame(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    """A one-column ``as_of`` DataFrame over the given dates."""
    if not dates:
        return spark.createDataFrame([], "as_of date")
    base = min(dates)
    offsets = sorted((d - base).days for d in set(dates))
    frame = spark.createDataFrame([(o,) for o in offsets], "offset int")
    return frame.select(F.date_add(F.lit(base), F.col("offset")).alias("as_of"))


def snapshot_dates(spark: SparkSession, start, stop, monthly: bool = False) -> DataFrame:
    return spine_frame(spark, snapshot_date_list(start, stop, monthly))
