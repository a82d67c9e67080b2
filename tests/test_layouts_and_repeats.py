"""Results must not depend on how tables are laid out, or on what an earlier run has left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streakline.operators.snapshot import feature_names
from streakline.plans import features, jobs, run_history, store
from streakline.plans.features import LedgerSources
from tests import golden
from tests.conftest import rows_of


def test_monthly_store_builds_the_dates_it_lacks(spark, sf001, scratch_dir):
    spark.conf.set("streakline.workspace", f"{scratch_dir}/part-built")
    some = [dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    store.backfill_store(LedgerSources.read(spark, sf001), jobs.table_path(spark, sf001, "feature_store"), some)
    dates = spark.read.parquet(jobs.monthly_store(spark, sf001)).select("as_of").distinct().count()
    assert dates == len(jobs.snapshot_date_list(jobs.MONTHLY_START, jobs.MONTHLY_STOP, monthly=True))


def test_run_history_and_versions(spark):
    at = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    runs = spark.createDataFrame(
        [("r1", 1, "random_forest", "finished", at[0], [("b", "2"), ("a", "1"), ("b", "2"), ("note", None)]), ("r2", 1, None, "failed", at[1], None)],
        "run_id string, model_id long, kind string, status string, started_at timestamp_ntz, params array<struct<name: string, value: string>>",
    )
    metrics = spark.createDataFrame(
        [(1, "r1", "test", "auc", 0.5, at[0]), (3, "r1", "test", "auc", None, at[1]), (2, "r1", "test", "auc", 0.7, at[1]),
         (4, "r1", "train", "auc", 0.9, at[0]), (4, "r1", "train", "auc", 0.9, at[0]), (5, "gone", "test", "auc", 0.1, at[0])],
        "entry_id long, run_id string, split string, metric string, value double, logged_at timestamp_ntz",
    )
    found = {r.run_id: r for r in run_history.run_metrics_history(runs, metrics).collect()}
    assert found["r1"].params == "a=1,b=2" and found["r2"].params == ""
    assert found["r1"].auc_train == 0.9 and found["r1"].auc_test is None and found["r2"].auc_train is None

    events = spark.createDataFrame(
        [(1, 1, "register", 1, "r1", None, at[0]), (2, 1, "register", 2, None, None, at[1]), (3, 1, "set_alias", 1, None, "production", at[1]),
         (4, 1, "set_alias", 2, None, "Production", at[2]), (5, 2, "register", 1, "r2", None, at[0]),
         (6, 2, "set_alias", 1, None, "production", at[1]), (7, 2, "drop_alias", None, None, "production", at[1])],
        "event_id long, model_id long, event string, version int, run_id string, alias string, happened_at timestamp_ntz",
    )
    versions = {(r.model_id, r.version): (r.kind, r.is_production) for r in run_history.model_versions(events, runs).collect()}
    assert versions == {(1, 1): ("random_forest", True), (1, 2): (None, False), (2, 1): (None, False)}


def test_best_runs_beside_production(spark):
    at, nan = [dt.datetime(2025, 1, d) for d in (1, 2, 3)], float("nan")
    history = spark.createDataFrame(
        [(1, "a", "finished", at[0], 0.8), (1, "c", "finished", at[1], 0.8), (1, "b", "finished", at[1], 0.8), (1, "d", "failed", at[2], 0.9),
         (1, "e", "finished", at[2], nan), (2, "f", "finished", at[0], 0.6), (3, "g", "running", at[0], 0.5), (4, "h", "finished", at[0], 0.7)],
        "model_id long, run_id string, status string, started_at timestamp_ntz, auc_out_of_time double",
    )
    versions = spark.createDataFrame(
        [(1, 1, "a", False), (1, 2, "d", True), (2, 1, "f", True), (4, 3, "gone", True)], "model_id long, version int, run_id string, is_production boolean"
    )
    found = [tuple(r) for r in run_history.production_challengers(history, versions).orderBy("model_id").collect()]
    assert found == [(1, "b", 0.8, 2, 0.9, 0.8 - 0.9), (2, "f", 0.6, 1, 0.6, 0.0), (4, "h", 0.7, 3, None, None)]


def test_late_deliveries_reach_the_monthly_store(spark, sf001, scratch_dir):
    """A store built before the newest rows arrived gets the dates whose history they change."""
    spark.conf.set("streakline.workspace", f"{scratch_dir}/late")
    folder = f"{scratch_dir}/source"
    for table in ("point_txn_products", "point_products"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    txns = spark.read.parquet(f"{sf001}/point_txns.parquet")
    early = F.col("ingested_at") < F.lit("2025-04-15").cast("timestamp_ntz")
    txns.where(early).write.parquet(f"{folder}/point_txns.parquet")
    jobs.monthly_store(spark, folder)
    txns.where(~early).write.mode("append").parquet(f"{folder}/point_txns.parquet")
    columns = ["as_of", "customer_id", "txn_count", "points_net"]
    kept = rows_of(store.read_store(spark, jobs.monthly_store(spark, folder)).select(columns))
    wanted = features.feature_snapshot(LedgerSources.read(spark, folder), jobs.monthly_dates()).select(columns)
    assert kept == rows_of(wanted)


def test_rebuilding_the_monthly_store_leaves_its_readers_their_files(spark, scratch_dir):
    spark.conf.set("streakline.workspace", f"{scratch_dir}/shared")
    source, folder = golden.sources(spark), f"{scratch_dir}/source"
    for rows, table in ((source.transactions, "point_txns"), (source.lines, "point_txn_products"), (source.catalog, "point_products")):
        rows.write.parquet(f"{folder}/{table}.parquet")
    reading = jobs.latest_snapshot_job(spark, folder)
    rebuilt = jobs.backfill_monthly_feature_store_job(spark, folder)
    kept = rows_of(reading)
    assert kept and kept == rows_of(rebuilt.where(F.col("as_of") == jobs.MONTHLY_STOP).select(reading.columns))

    # Building one date again keeps the others.
    jobs._build_monthly(spark, folder, [jobs.MONTHLY_STOP])
    assert rows_of(store.read_store(spark, jobs.monthly_store(spark, folder))) == rows_of(rebuilt)
