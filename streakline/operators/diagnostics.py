"""Profiles of the training data, one row per feature.

Means, extremes and missing rates are one wide aggregation (partial
aggregation on every task, one small row out), then turned into one row
per feature.  Quantiles work on the long form (feature, value): the exact
ones through a sketch-bracketed second pass (``quantiles.exact_quantiles``),
so no task ever holds a feature's full set of values; the approximate ones
keep only the bounded sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.operators.quantiles import exact_quantiles

# Rank accuracy of approximate quantiles: error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def _present(c: str) -> Column:
    """The value as double, NULL when missing (NULL or NaN)."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def _to_long(row: DataFrame, features: Sequence[str], parts: Sequence[str]) -> DataFrame:
    """One row per feature from a single wide row with ``{part}__{feature}`` columns."""
    structs = [
        F.struct(F.lit(f).alias("feature"), *[F.col(f"{p}__{f}").alias(p) for p in parts])
        for f in features
    ]
    return row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def split_balance(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Train and test means per feature, their signed and relative difference."""
    aggs = []
    for f in features:
        v = _present(f)
        aggs += [
            F.avg(F.when(F.col("split") == "train", v)).alias(f"train_mean__{f}"),
            F.avg(F.when(F.col("split") == "test", v)).alias(f"test_mean__{f}"),
        ]
    long = _to_long(rows.agg(*aggs), features, ["train_mean", "test_mean"])
    return long.select(
        "feature",
        "train_mean",
        "test_mean",
        (F.col("train_mean") - F.col("test_mean")).alias("diff"),
        (F.lit(1.0) - F.try_divide(F.col("train_mean"), F.col("test_mean"))).alias("rel_diff"),
    )


def missing_rates(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    aggs = [F.avg(_present(f).isNull().cast("double")).alias(f"missing_rate__{f}") for f in features]
    return _to_long(rows.agg(*aggs), features, ["missing_rate"])


def long_values(rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(feature, value) pairs of the present values."""
    wide = rows.select(*keep, *[_present(f).alias(f) for f in features])
    long = wide.unpivot(list(keep), list(features), "feature", "value")
    return long.where(F.col("value").isNotNull())


QUARTILES = (0.25, 0.5, 0.75)


def describe_features(rows: DataFrame, features: Sequence[str], approximate: bool = False) -> DataFrame:
    """count, mean, std, min, quartiles and max of the present values."""
    v = F.col("value")
    long = long_values(rows, features)
    aggs = [
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    if approximate:
        stats = long.groupBy("feature").agg(
            F.count(v).alias("n"), *aggs, F.percentile_approx(v, list(QUARTILES), APPROX_ACCURACY).alias("_q")
        )
        quart = stats.select("feature", *[F.col("_q")[i].cast("double").alias(f"_q{i}") for i in range(3)])
        stats = stats.drop("_q")
    else:
        exact, stats = exact_quantiles(long, ["feature"], QUARTILES, extra=aggs)
        quart = exact.groupBy("feature").pivot("q", [0, 1, 2]).agg(F.first("quantile"))
        quart = quart.select("feature", *[F.col(str(i)).alias(f"_q{i}") for i in range(3)])
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (
        names.join(stats, "feature", "left")
        .join(quart, "feature", "left")
        .select(
            "feature",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
            "mean",
            "std",
            "min",
            F.col("_q0").alias("p25"),
            F.col("_q1").alias("p50"),
            F.col("_q2").alias("p75"),
            "max",
        )
    )


def class_medians(
    rows: DataFrame, features: Sequence[str], label: str = "is_active", approximate: bool = False
) -> DataFrame:
    long = long_values(rows, features, keep=[label])
    if approximate:
        meds = long.groupBy("feature", label).agg(
            F.percentile_approx("value", 0.5, APPROX_ACCURACY).cast("double").alias("quantile")
        )
    else:
        meds, _ = exact_quantiles(long, ["feature", label], [0.5])
    wide = meds.groupBy("feature").pivot(label, [0, 1]).agg(F.first("quantile"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(wide, "feature", "left").select(
        "feature", F.col("0").alias("median_inactive"), F.col("1").alias("median_active")
    )
