"""What the logs of training runs and of the model registry say, across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Metrics listed for each split, in column order.
METRICS = {
    "train": ["accuracy", "auc"],
    "test": ["accuracy", "balanced_accuracy", "auc"],
    "out_of_time": ["accuracy", "balanced_accuracy", "auc"],
}


def run_metrics_history(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every training run with its settings and the newest value of each metric.

    Of several entries for one run, metric and split, the latest counts, then the
    one with the greatest ``entry_id``, also if its value is null.
    """
    newest = [
        F.expr(
            f"max_by(value, struct(logged_at, entry_id)) FILTER (WHERE metric = '{metric}' AND split = '{split}')"
        ).alias(f"{metric}_{split}")
        for split, names in METRICS.items()
        for metric in names
    ]
    known = F.filter("params", lambda p: p["name"].isNotNull() & p["value"].isNotNull())
    texts = F.array_sort(F.array_distinct(F.transform(known, lambda p: F.concat(p["name"], F.lit("="), p["value"]))))
    return runs.select(
        "run_id", "model_id", "kind", "status", "started_at", F.coalesce(F.array_join(texts, ","), F.lit("")).alias("params")
    ).join(metrics.groupBy("run_id").agg(*newest), "run_id", "left")


def model_versions(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Every registered version of each model, and whether its ``production`` alias names it now."""
    when = F.struct("happened_at", "event_id")
    registered = (
        events.where("event = 'register' AND version IS NOT NULL")
        .groupBy("model_id", "version")
        .agg(F.min_by(F.struct("run_id", F.col("happened_at").alias("created_at")), when).alias("first"))
        .select("model_id", "version", "first.*")
    )
    production = (
        events.where("event IN ('set_alias', 'drop_alias') AND alias = 'production'")
        .groupBy("model_id")
        .agg(F.max_by(F.when(F.col("event") == "set_alias", F.col("version")), when).alias("production"))
    )
    return (
        registered.join(production, "model_id", "left")
        .join(runs.select("run_id", "kind"), "run_id", "left")
        .select(
            "model_id", "version", "run_id", "kind", "created_at",
            F.coalesce(F.col("version") == F.col("production"), F.lit(False)).alias("is_production"),
        )
    )


def production_challengers(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Every model's best finished run on out-of-time data beside its production version.

    Of equally good runs the latest counts, then the one with the smallest id. A run that
    was never registered can be the best one too.
    """
    auc = F.nanvl("auc_out_of_time", F.lit(None))
    age = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.lit("1970-01-01").cast("timestamp_ntz"))
    measured = history.select("model_id", "run_id", "status", auc.alias("auc"), age.alias("age"))
    best = (
        measured.where("status = 'finished' AND auc IS NOT NULL")
        .groupBy("model_id")
        .agg(F.min_by(F.struct("run_id", "auc"), F.struct(-F.col("auc"), "age", "run_id")).alias("best"))
    )
    production = versions.where("is_production").select("model_id", "version", "run_id")
    production = production.join(measured.select("run_id", "auc"), "run_id", "left")
    return best.join(production, "model_id", "left").select(
        "model_id",
        F.col("best.run_id").alias("best_run_id"),
        F.col("best.auc").alias("best_auc"),
        F.col("version").alias("production_version"),
        F.col("auc").alias("production_auc"),
        (F.col("best.auc") - F.col("auc")).alias("gain"),
    )


def run_metrics_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All logged training runs, to compare them over time."""
    runs, metrics = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("model_runs", "run_metrics"))
    return run_metrics_history(runs, metrics)


def model_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions in the model registry."""
    events, runs = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("registry_events", "model_runs"))
    return model_versions(events, runs)


def production_challengers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each model would gain if its best run replaced the production version."""
    return production_challengers(run_metrics_history_job(spark, source_dir), model_versions_job(spark, source_dir))
