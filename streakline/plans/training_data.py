"""The training table and the data preparation around it.

``build_training_table`` labels the eligible rows of the monthly feature
store and replaces the training table.  The helpers below split it, learn
the fill values from train rows and produce the model input matrix; the
profiling queries all read the same split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.config import DEFAULT_CONFIG, FeatureConfig
from streakline.operators import daily as daily_ops
from streakline.operators import imputation, labels, sampling
from streakline.operators.snapshot import feature_names
from streakline.plans.store import read_store
from streakline.sources.store import replace_table

LABEL_CUTOFF = dt.date(2025, 1, 1)
MAX_RECENCY = 84
HORIZON = 28


def labelled_rows(
    spark: SparkSession,
    store_path: str,
    transactions: DataFrame,
    label_window: str = "after",
    label_cutoff: dt.date = LABEL_CUTOFF,
    max_recency: int = MAX_RECENCY,
    horizon: int = HORIZON,
) -> DataFrame:
    """The training rows: eligible store rows with their labels (lazy)."""
    store = read_store(spark, store_path)
    rows = labels.eligible_rows(store, label_cutoff, max_recency)
    days = daily_ops.active_days(transactions)
    return labels.label_activity(rows, days, horizon, label_window)


def build_training_table(
    spark: SparkSession,
    store_path: str,
    transactions: DataFrame,
    target_path: str,
    label_window: str = "after",
    label_cutoff: dt.date = LABEL_CUTOFF,
    max_recency: int = MAX_RECENCY,
    horizon: int = HORIZON,
) -> DataFrame:
    """Drop and rebuild the training table at ``target_path``; return it."""
    labelled = labelled_rows(spark, store_path, transactions, label_window, label_cutoff, max_recency, horizon)
    replace_table(labelled, target_path)
    return spark.read.parquet(target_path)


def split_training(training: DataFrame, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    return sampling.with_split(training, "is_active", test_size, seed)


def fill_values(split_rows: DataFrame, fold: float = 3.0) -> DataFrame:
    return imputation.end_tail_fill_values(split_rows.where(F.col("split") == "train"), fold=fold)


def model_matrix(split_rows: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, fold: float = 3.0) -> tuple[DataFrame, dict]:
    """The filled matrix of every split, and the fill values learnt from train."""
    fills = imputation.fill_values_dict(fill_values(split_rows, fold))
    return imputation.model_input_matrix(split_rows, feature_names(cfg), fills), fills
