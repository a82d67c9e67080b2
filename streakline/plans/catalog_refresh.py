"""Features, labels and scores from and to named catalog tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.config import DEFAULT_CONFIG, FeatureConfig
from streakline.operators import daily as daily_ops
from streakline.operators import labels
from streakline.plans import features as fx
from streakline.plans import training_data as td
from streakline.plans.store import first_active_day, store_order
from streakline.plans.training_runs import score_rows
from streakline.sources import catalog
from streakline.sources.spine import snapshot_date_list


@dataclass(frozen=True)
class TableNames:
    """Names of the three sources and the three targets, with or without catalog and schema."""

    transactions: str = "point_txns"
    lines: str = "point_txn_products"
    products: str = "point_products"
    feature_store: str = "feature_store"
    training_table: str = "training_table"
    scores: str = "churn_scores"


def refresh_features(spark: SparkSession, tables: TableNames, start: dt.date, stop: dt.date, cfg: FeatureConfig = DEFAULT_CONFIG) -> None:
    """Write the first-of-month snapshots from ``start`` to ``stop`` into the feature store."""
    sources = fx.LedgerSources(*catalog.read_named_sources(spark, tables.transactions, tables.lines, tables.products))
    if dates := snapshot_date_list(start, stop, monthly=True):
        first = first_active_day(sources.transactions, max(dates))
        empty = [d for d in dates if first is None or d <= first]
        catalog.replace_dates(fx.feature_snapshot(sources, dates, cfg), tables.feature_store, dates, empty_dates=empty)


def rebuild_training_table(spark: SparkSession, tables: TableNames, cfg: FeatureConfig = DEFAULT_CONFIG) -> None:
    """Label the feature store's eligible rows and write the training table anew."""
    rows = labels.eligible_rows(spark.table(tables.feature_store).select(store_order(cfg)), td.LABEL_CUTOFF, td.MAX_RECENCY)
    days = daily_ops.active_days(spark.table(tables.transactions))
    catalog.rebuild(labels.label_activity(rows, days, td.HORIZON), tables.training_table)


def score_newest(spark: SparkSession, tables: TableNames, model: PipelineModel) -> None:
    """Score the newest snapshot of the feature store and replace its date in the score table."""
    store = spark.table(tables.feature_store)
    newest = store.agg(F.max("as_of")).first()[0]
    if newest is not None:
        catalog.replace_dates(score_rows(model, store.where(F.col("as_of") == F.lit(newest))), tables.scores, [newest], empty_dates=[])


def rows_by_date(spark: SparkSession, tables: TableNames) -> DataFrame:
    """Number of rows for each date in the three target tables."""
    found = []
    for name in (tables.feature_store, tables.training_table, tables.scores):
        if spark.catalog.tableExists(name):
            counts = spark.table(name).groupBy("as_of").agg(F.count(F.lit(1)).alias("rows"))
            found.append(counts.select(F.lit(name.split(".")[-1]).alias("table_name"), "as_of", "rows"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def refresh(spark: SparkSession, tables: TableNames, model: PipelineModel, start: dt.date, stop: dt.date) -> DataFrame:
    """Run all steps, each reading the tables of the one before by name; return the targets' rows by date."""
    refresh_features(spark, tables, start, stop)
    rebuild_training_table(spark, tables)
    score_newest(spark, tables, model)
    return rows_by_date(spark, tables)
