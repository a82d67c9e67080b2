"""Splitting the training table: out-of-time hold-out, stratified
train/test split and cross-validation folds, all repeatable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.operators.ranking import rank_within

ROW_KEYS = ("as_of", "customer_id")


def out_of_time_split(training: DataFrame) -> DataFrame:
    """``split`` = ``out_of_time`` on the newest snapshot date, else ``development``.

    The newest date is a scalar subquery over the whole table.
    """
    newest = training.select(F.max("as_of")).scalar()
    return training.withColumn(
        "split", F.when(F.col("as_of") == newest, "out_of_time").otherwise("development")
    )


def stratified_split(
    development: DataFrame, label: str = "is_active", test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """``split`` = ``test`` for exactly round(test_size · n) rows of each class.

    Halves round up.  The chosen rows depend only on the seed and each row's
    (as_of, customer_id).
    """
    ranked = rank_within(development, [label], ROW_KEYS, seed, salt="split")
    quota = F.floor(F.col("_class_size") * F.lit(test_size) + F.lit(0.5))
    return ranked.withColumn(
        "split", F.when(F.col("_rank") <= quota, "test").otherwise("train")
    ).drop("_rank", "_class_size")


def with_split(training: DataFrame, label: str = "is_active", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Every training row with ``split`` in train, test or out_of_time."""
    oot = out_of_time_split(training)
    dev = stratified_split(oot.where(F.col("split") == "development").drop("split"), label, test_size, seed)
    return dev.unionByName(oot.where(F.col("split") == "out_of_time"))


def cv_folds(train: DataFrame, label: str = "is_active", folds: int = 3, seed: int = 42) -> DataFrame:
    """``fold`` in 0..folds-1; within each class the fold sizes differ by at most 1."""
    ranked = rank_within(train, [label], ROW_KEYS, seed, salt="fold")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int")).drop(
        "_rank", "_class_size"
    )


def target_rate(split_rows: DataFrame, label: str = "is_active") -> DataFrame:
    return split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(label).cast("bigint").alias("positives"),
        F.avg(label).alias("positive_rate"),
    )
