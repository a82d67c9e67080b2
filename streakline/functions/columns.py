"""Small column builders.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Divisions use ``try_divide`` so that a zero
denominator gives NULL under ANSI mode instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch of a wall-clock timestamp.

    On ``timestamp_ntz`` input Spark applies no zone, so the difference of
    two values never depends on the session time zone or on daylight saving.
    Fractions of a second are dropped.
    """
    return F.unix_timestamp(ts if isinstance(ts, Column) else F.col(ts))


def in_trailing_window(day: str | Column, as_of: str | Column, days: int) -> Column:
    """``as_of - days <= day`` (the upper bound ``day < as_of`` is applied upstream)."""
    day_c = day if isinstance(day, Column) else F.col(day)
    as_of_c = as_of if isinstance(as_of, Column) else F.col(as_of)
    return day_c >= F.date_sub(as_of_c, days)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, 0 when it is undefined."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def rsi_raw(gains: Column, losses: Column) -> Column:
    """Relative strength index: ``100 - 100 / (1 + G / L)``."""
    return F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + ratio(gains, losses))


def rsi_smoothed(gains: Column, losses: Column) -> Column:
    """Add-one smoothed index: ``100 - 100 / (2 + G / (1 + L))``."""
    return F.lit(100.0) - F.try_divide(
        F.lit(100.0), F.lit(2.0) + ratio(gains, F.lit(1) + losses)
    )


def rsi_guarded(gains: Column, losses: Column) -> Column:
    """The smoothed index when ``L = 0``, the raw one otherwise."""
    return F.when(losses == 0, rsi_smoothed(gains, losses)).otherwise(rsi_raw(gains, losses))
