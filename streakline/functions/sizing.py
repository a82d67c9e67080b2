"""Broadcast only what is proven small.

A side is broadcast when its row count is known to be under a bound: either
because the caller built it from parameters (a date spine) or because a
bounded count of it came in under the limit.  Anything larger is joined
with a shuffle, and adaptive execution may still choose a broadcast at run
time from real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows under which a dimension-like side is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it holds at most ``max_rows`` rows.

    The check stops reading a table after ``max_rows + 1`` rows. A side that ends in
    an aggregate or a join is computed once more for it, so store such a side first.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_known(df: DataFrame, rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side whose row count the caller knows without a job."""
    return F.broadcast(df) if rows <= max_rows else df
