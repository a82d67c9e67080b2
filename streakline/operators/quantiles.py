"""Exact interpolated quantiles without holding a group's values in one task.

For sorted values x0..x(n-1), the q-quantile sits at position h = q(n-1)
and is x_k + (h - k)(x_{k+1} - x_k) with k = floor(h).

1. A bounded sketch (``percentile_approx``) per group gives, for each q, a
   value just below and one just above position h: its rank error is at
   most n / accuracy, so probes at q ± 3 / accuracy bracket the position.
   Other per-group aggregates ride along in the same pass.
2. One more pass counts each row once: the distinct values inside any
   bracket, and all others together, with the number of rows below each
   bracket.  A bracket holds about 6n / accuracy values, so this table is
   small, and only it is dealt out to the quantiles.
3. Running counts over that table locate x_k and x_{k+1}.

The result (groups × quantiles rows) is collected and checked. Groups with a
bracket that does not hold both positions (only if the sketch exceeded its
error bound) are tried again with brackets ten times as wide, taken from the
same sketch. Groups no larger than the sketch are sorted whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions.sizing import broadcast_if_small

SKETCH_ACCURACY = 10_000


def _position(p: float, nearest: bool) -> Column:
    """Place of a quantile among n sorted values, counted from 0."""
    if nearest:
        # Rounded, so that 0.7 * 30 isn't a little more than 21.
        return F.greatest(F.ceil(F.round(F.lit(p) * F.col("n"), 6)) - 1, F.lit(0)).cast("double")
    return F.lit(p) * (F.col("n") - 1)


def _counted_once(long: DataFrame, keys: list[str], brackets: DataFrame, quantiles: int) -> DataFrame:
    """Rows per value inside any bracket (all others under NULL), and how many of them lie below each bracket."""
    v = F.col("value")
    inside = reduce(or_, [v.between(F.col(f"lo_{i}"), F.col(f"hi_{i}")) for i in range(quantiles)])
    below = [F.count_if(v < F.col(f"lo_{i}")).alias(f"below_{i}") for i in range(quantiles)]
    joined = long.join(broadcast_if_small(brackets), keys).select(*keys, v, F.when(inside, v).alias("_inside"), *brackets.columns[len(keys) + 1 :])
    return joined.groupBy(*keys, "_inside").agg(F.count(F.lit(1)).alias("c"), *below).withColumnRenamed("_inside", "value")


def _resolve(long: DataFrame, keys: list[str], brackets: DataFrame, probs: Sequence[float], nearest: bool) -> DataFrame:
    """Exact values at the bracketed positions; ``brackets`` has keys, n, lo_i, hi_i."""
    v = F.col("value")
    # Only the counted values, not the rows, are dealt out to the quantiles.
    entries = F.filter(
        F.array(
            *[
                F.when(v.between(F.col(f"lo_{i}"), F.col(f"hi_{i}")), F.struct(F.lit(i).alias("q"), v.alias("v"), F.col("c")))
                .when(F.col(f"below_{i}") > 0, F.struct(F.lit(i).alias("q"), F.lit(None).cast("double").alias("v"), F.col(f"below_{i}").alias("c")))
                for i in range(len(probs))
            ]
        ),
        lambda e: e.isNotNull(),
    )
    counted = (
        _counted_once(long, keys, brackets, len(probs))
        .join(broadcast_if_small(brackets), keys)
        .select(*keys, F.explode(entries).alias("_e"))
        .groupBy(*keys, F.col("_e.q").alias("q"), F.col("_e.v").alias("value"))
        .agg(F.sum("_e.c").alias("c"))
    )
    positions = brackets.select(
        *keys,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("q"),
                        F.floor(_position(p, nearest)).cast("long").alias("k"),
                        (_position(p, nearest) - F.floor(_position(p, nearest))).alias("frac"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_p"),
    ).select(*keys, "n", "_p.q", "_p.k", "_p.frac")
    ordered = Window.partitionBy(*keys, "q").orderBy(F.col("value").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = counted.withColumn("cum", F.sum("c").over(ordered)).join(positions, [*keys, "q"])
    k1 = F.least(F.col("k") + 1, F.col("n") - 1)
    inside = F.col("value").isNotNull()
    picked = cum.groupBy(*keys, "q").agg(
        F.min(F.when(inside & (F.col("cum") >= F.col("k") + 1), F.col("value"))).alias("x_k"),
        F.min(F.when(inside & (F.col("cum") >= k1 + 1), F.col("value"))).alias("x_k1"),
        F.first("frac").alias("frac"),
        F.coalesce(F.max(F.when(~inside, F.col("c"))), F.lit(0)).alias("below"),
        F.first("k").alias("k"),
        F.first(k1).alias("k1"),
        F.max("cum").alias("top"),
    )
    # The bracket must hold both positions: nothing at or past k below it,
    # and position k1 at or before its last value.
    valid = (F.col("below") <= F.col("k")) & (F.col("top") >= F.col("k1") + 1)
    return picked.select(
        *keys,
        "q",
        F.when(valid, F.col("x_k") + F.col("frac") * (F.col("x_k1") - F.col("x_k"))).alias("quantile"),
    )


def exact_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
    extra: Sequence[Column] = (),
    nearest: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    With ``nearest``, a quantile is instead the smallest value that at least that
    share of the values doesn't exceed.

    ``long`` holds ``keys`` and a non-NULL double ``value``.  Returns
    (quantiles, group_stats): quantiles has keys, q (index into ``probs``)
    and quantile; group_stats has keys, n and the ``extra`` aggregates,
    computed in the same pass as the sketch.  Groups without values are
    absent from both, and groups with a null key from the quantiles.
    """
    spark = long.sparkSession
    keys = list(keys)
    # Both passes run here and end in small collected results, so the long
    # form is kept (memory, spilling to disk) only for this call.
    long = long.persist()
    try:
        return _exact_quantiles(spark, long, keys, probs, accuracy, extra, nearest)
    finally:
        long.unpersist()


def _exact_quantiles(spark, long, keys, probs, accuracy, extra, nearest):
    key_types = ", ".join(f"`{k}` {long.schema[k].dataType.simpleString()}" for k in keys)
    bracket_schema = f"{key_types}, n long, " + ", ".join(f"lo_{i} double, hi_{i} double" for i in range(len(probs)))
    key = lambda row: tuple(row[k] for k in keys)

    margins = [3.0 / accuracy]
    while 10 * margins[-1] < 1:
        margins.append(10 * margins[-1])
    probes = [x for margin in margins for p in probs for x in (max(0.0, p - margin), min(1.0, p + margin))]
    sketch = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", probes, accuracy).alias("_probe"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        *extra,
    )
    groups = sketch.collect()
    stats = spark.createDataFrame(groups, sketch.schema).drop("_probe", "_min", "_max")
    groups = [g for g in groups if None not in key(g)]

    def bracket(group, width: int) -> tuple:
        whole = group["n"] <= accuracy or width == len(margins)
        size = 2 * len(probs)
        bounds = [group["_min"], group["_max"]] * len(probs) if whole else group["_probe"][width * size : (width + 1) * size]
        return (*key(group), group["n"], *map(float, bounds))

    found = []
    for width in range(len(margins) + 1):
        if not groups:
            break
        brackets = spark.createDataFrame([bracket(g, width) for g in groups], bracket_schema)
        values = _resolve(long, keys, brackets, probs, nearest).where("quantile IS NOT NULL").collect()
        held = Counter(map(key, values))
        found += [r for r in values if held[key(r)] == len(probs)]
        groups = [g for g in groups if held[key(g)] < len(probs)]
    return spark.createDataFrame(found, f"{key_types}, q int, quantile double"), stats
