"""Quartiles of every feature for any range of snapshot dates, from small stored sketches.

Each date of the feature store has one quantile sketch for each feature. Sketches of
several dates merge into that of the whole range, so no question about a range
reads the feature store again, and a rewritten date needs only its own sketches anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.operators.diagnostics import QUARTILES
from streakline.sources.store import read_table, replace_partitions

#: Size of a sketch. Its quantiles are wrong by about 0.3 % of the ranks, and a sketch takes some ten kB.
SKETCH_SIZE = 1000


def summarise_dates(store: DataFrame, features: Sequence[str], path: str, dates: Sequence[dt.date]) -> None:
    """Replace the stored sketches of these dates by those of the store's rows."""
    present = [F.nanvl(F.col(f).cast("double"), F.lit(None)).alias(f) for f in features]
    rows = store.where(F.col("as_of").isin(list(dates))).select("as_of", *present)
    sketches = [
        F.struct(F.lit(f).alias("feature"), F.count(f).alias("count"), F.kll_sketch_agg_double(f, SKETCH_SIZE).alias("sketch")) for f in features
    ]
    wide = rows.groupBy("as_of").agg(F.array(*sketches).alias("all"))
    replace_partitions(wide.select("as_of", F.inline("all")), path, dates)


def quartiles_by_range(summaries: DataFrame) -> DataFrame:
    """Count and approximate quartiles of each feature's present values, for each pair of stored dates.

    The stored table has one row per date and feature, so pairing its dates stays
    small however many customers there are. A range without values has NULL quartiles.
    """
    dates = summaries.select("as_of").distinct()
    start, end = dates.select(F.col("as_of").alias("start_date")), dates.select(F.col("as_of").alias("end_date"))
    ranges = start.join(F.broadcast(end), F.col("start_date") <= F.col("end_date"))
    merged = (
        summaries.join(F.broadcast(ranges), F.col("as_of").between(F.col("start_date"), F.col("end_date")))
        .groupBy("start_date", "end_date", "feature")
        .agg(F.sum("count").alias("count"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    quartile = lambda q: F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    names = [f"p{round(100 * q)}" for q in QUARTILES]
    return merged.select("start_date", "end_date", "feature", "count", *[quartile(q).alias(n) for q, n in zip(QUARTILES, names)])


def stored_summaries(spark, path: str) -> DataFrame:
    found = read_table(spark, path)
    if found is None:
        raise LookupError(f"no summaries at {path}")
    return found
