"""Filling missing feature values before model fitting.

Gap features are missing for customers with one active day; they are
filled with ``fold`` times their largest train value (learnt from train
rows only, so test and out-of-time rows never influence the fill).  The
three RSI variants are filled with 1, and every other missing feature with
0, since tree learners accept no missing input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP_FEATURES = ("gap_mean", "gap_median", "gap_max", "gap_std", "long_gap_count")
RSI_FEATURES = ("rsi_raw", "rsi_smoothed", "rsi_guarded")
RSI_FILL = 1.0
OTHER_FILL = 0.0


def _present(c: str):
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def end_tail_fill_values(train: DataFrame, features: Sequence[str] = GAP_FEATURES, fold: float = 3.0) -> DataFrame:
    """One row per feature: ``train_max`` and ``fill_value`` (fold × max, 0 when none)."""
    row = train.agg(*[F.max(_present(f)).alias(f) for f in features])
    long = row.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("train_max")) for f in features])
        ).alias("_r")
    ).select("_r.*")
    return long.withColumn(
        "fill_value", F.coalesce(F.col("train_max") * F.lit(float(fold)), F.lit(0.0))
    )


def fill_values_dict(fill_values: DataFrame) -> dict[str, float]:
    """The learnt fills as a small dict (one value per gap feature)."""
    return {r["feature"]: float(r["fill_value"]) for r in fill_values.collect()}


def fill_expressions(features: Sequence[str], tail_fills: Mapping[str, float]):
    cols = []
    for f in features:
        if f in tail_fills:
            fill = float(tail_fills[f])
        elif f in RSI_FEATURES:
            fill = RSI_FILL
        else:
            fill = OTHER_FILL
        cols.append(F.coalesce(_present(f), F.lit(fill)).alias(f))
    return cols


def model_input_matrix(
    rows: DataFrame, features: Sequence[str], tail_fills: Mapping[str, float]
) -> DataFrame:
    """Keys, split and label, then every feature as a filled double."""
    return rows.select(
        "as_of", "customer_id", "split", F.col("is_active").cast("int").alias("is_active"),
        *fill_expressions(features, tail_fills),
    )
