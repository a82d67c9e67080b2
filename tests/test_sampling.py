"""Exact, repeatable splits and folds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from streakline.operators import sampling


@pytest.fixture(scope="module")
def rows(spark):
    # Invented keys: 3 snapshot dates, uneven classes, one key repeated on two dates.
    data = [(f"2024-0{1 + i % 3}-01", f"c{i:04d}", int(i % 7 == 0)) for i in range(1003)]
    data.append(("2024-02-01", "c0000", 1))
    return spark.createDataFrame(data, "as_of string, customer_id string, is_active int").withColumn(
        "as_of", F.to_date("as_of")
    )


def test_exact_test_share_per_class(rows):
    split = sampling.stratified_split(rows, test_size=0.2, seed=42)
    counts = {(r["is_active"], r["split"]): r["count"] for r in split.groupBy("is_active", "split").count().collect()}
    for cls in (0, 1):
        n = counts[(cls, "test")] + counts[(cls, "train")]
        assert counts[(cls, "test")] == math.floor(0.2 * n + 0.5)


def test_split_ignores_partitioning_and_order(rows):
    a = sampling.stratified_split(rows, seed=42)
    b = sampling.stratified_split(rows.repartition(7).orderBy(F.rand(3)), seed=42)
    key = lambda df: sorted(tuple(r) for r in df.select("as_of", "customer_id", "split").collect())
    assert key(a) == key(b)
    c = sampling.stratified_split(rows, seed=7)
    assert key(a) != key(c)


def test_folds_balanced_within_each_class(rows):
    folds = sampling.cv_folds(rows, folds=3, seed=42)
    for cls in (0, 1):
        sizes = [r["count"] for r in folds.where(F.col("is_active") == cls).groupBy("fold").count().collect()]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_out_of_time_is_the_newest_date(rows):
    split = sampling.out_of_time_split(rows)
    oot = {r["as_of"] for r in split.where(F.col("split") == "out_of_time").collect()}
    assert oot == {max(r["as_of"] for r in rows.collect())}
