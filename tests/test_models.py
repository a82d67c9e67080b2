"""Models on a planted signal: is_active is 1 exactly when recency_days < 28.

The training rows are invented for the test; every other feature is noise
derived from a hash of the row key.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from streakline.operators.snapshot import feature_schema, feature_names

FEATURES = feature_names()


@pytest.fixture(scope="module")
def planted(spark):
    base = spark.range(2400).select(
        F.when(F.col("id") % 5 == 0, F.lit(dt.date(2024, 6, 1))).otherwise(
            F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 4).cast("int") * 31)
        ).alias("as_of"),
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_id"),
        "id",
    )
    types = {f.name: f.dataType for f in feature_schema().fields}
    cols = []
    for i, f in enumerate(FEATURES):
        noise = (F.abs(F.xxhash64(F.col("id"), F.lit(i))) % 1000) / 10.0
        if f == "recency_days":
            value = (F.abs(F.xxhash64(F.col("id"), F.lit("r"))) % 84 + 1)
        elif f.startswith("gap_") or f == "long_gap_count":
            value = F.when(F.col("id") % 9 != 0, noise)
        else:
            value = noise
        cols.append(value.cast(types[f]).alias(f))
    rows = base.select("as_of", "customer_id", *cols)
    labelled = rows.withColumn("is_active", (F.col("recency_days") < 28).cast("int")).withColumn(
        "future_active_days", F.col("is_active").cast("bigint")
    )
    return labelled.cache()


def test_model_input_matrix_fills_by_rule(spark):
    from streakline.operators import imputation

    # Two invented rows: one complete, one with every kind of missing value.
    cols = ["gap_mean", "rsi_raw", "points_net", "share_dow_1"]
    rows = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), "a", "train", 1, 4.0, 55.0, 7, 0.5),
            (dt.date(2024, 1, 1), "b", "test", 0, None, float("nan"), None, None),
        ],
        "as_of date, customer_id string, split string, is_active int, gap_mean double, rsi_raw double, "
        "points_net bigint, share_dow_1 double",
    )
    out = {r["customer_id"]: r for r in imputation.model_input_matrix(rows, cols, {"gap_mean": 12.0}).collect()}
    assert (out["a"]["gap_mean"], out["a"]["rsi_raw"], out["a"]["points_net"]) == (4.0, 55.0, 7.0)
    assert (out["b"]["gap_mean"], out["b"]["rsi_raw"], out["b"]["points_net"], out["b"]["share_dow_1"]) == (
        12.0, 1.0, 0.0, 0.0,
    )
