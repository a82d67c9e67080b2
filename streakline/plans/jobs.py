"""Runnable jobs: each takes a SparkSession and the folder holding the
source tables (``point_txns``, ``point_txn_products``, ``point_products``
as Parquet) and returns the job's result as a DataFrame.

Parameters take the pipeline's standing defaults: snapshots as of
``DEFAULT_AS_OF``, the first-of-month training store from
``MONTHLY_START`` to ``MONTHLY_STOP``, the label cut-off, and so on.  Jobs
that write tables keep them under ``workspace(spark, source_dir)``.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.config import FeatureConfig
from streakline.operators.snapshot import KEYS, feature_names
from streakline.plans import features as fx
from streakline.operators import diagnostics, drift, labels, metrics, retention, sampling
from streakline.plans import catalog_refresh, evaluation, incremental, models, summaries, training_runs
from streakline.plans import store as store_ops
from streakline.plans import training_data as td
from streakline.plans.workspace import ensure_checkpoint_dir, table_path, workspace
from streakline.sources import catalog
from streakline.sources.ledger import CATALOG, LINES, TRANSACTIONS, load_clean_ledger, read_sources
from streakline.streaming import ledger_stream
from streakline.sources.spine import snapshot_date_list
from streakline.sources.store import SchemaConflict, read_table, replace_partitions, replace_table
from streakline.sources.validation import validate_sources

# The standing snapshot date of single-date jobs.
DEFAULT_AS_OF = dt.date(2025, 2, 2)

# Daily backfill range of the standing store: the month up to DEFAULT_AS_OF.
DAILY_START = dt.date(2025, 1, 3)
DAILY_STOP = DEFAULT_AS_OF

# First-of-month training store: covers the label cut-off and later dates.
MONTHLY_START = dt.date(2024, 2, 1)
MONTHLY_STOP = dt.date(2025, 6, 1)

# Store dates written before the new-column date in the schema-evolution job.
EVOLVE_FIRST_DATES = (dt.date(2025, 1, 1), dt.date(2025, 1, 15))

# When the standing monthly store was last written, for late-row checks.
STORE_BUILT_AT = dt.datetime(2025, 6, 1, 0, 0, 0)


def _sources(spark: SparkSession, source_dir: str) -> fx.LedgerSources:
    ensure_checkpoint_dir(spark, source_dir)
    return fx.LedgerSources.read(spark, source_dir)


# --- sources and the daily rollup -------------------------------------------


def load_clean_ledger_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deduplicated ledger: one row per transaction with a known customer."""
    return load_clean_ledger(spark, source_dir)


def validate_ledger_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations per source table, one row per (table, rule)."""
    return validate_sources(*read_sources(spark, source_dir))


def enrich_ledger_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows at product-line grain with catalog names."""
    return fx.enriched_ledger(_sources(spark, source_dir))


def daily_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and engaged minutes per customer and active day."""
    return fx.daily_activity(_sources(spark, source_dir))


def active_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (customer, day) pairs with any transaction, over all time."""
    return fx.active_days(_sources(spark, source_dir))


def activity_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Previous active day and gap in days for every active day."""
    return fx.activity_gaps(_sources(spark, source_dir))


# --- single-date feature families --------------------------------------------


def tenure_recency_job(spark, source_dir):
    """Tenure and recency as of DEFAULT_AS_OF."""
    return fx.tenure_recency(_sources(spark, source_dir), DEFAULT_AS_OF)


def txn_frequency_job(spark, source_dir):
    """Transaction count and rate per active day as of DEFAULT_AS_OF."""
    return fx.txn_frequency(_sources(spark, source_dir), DEFAULT_AS_OF)


def weekday_mix_job(spark, source_dir):
    """Weekday shares at line grain as of DEFAULT_AS_OF."""
    return fx.weekday_mix(_sources(spark, source_dir), DEFAULT_AS_OF)


def daypart_mix_job(spark, source_dir):
    """Daypart shares at line grain as of DEFAULT_AS_OF."""
    return fx.daypart_mix(_sources(spark, source_dir), DEFAULT_AS_OF)


def product_mix_job(spark, source_dir):
    """Listed-product shares of product lines as of DEFAULT_AS_OF."""
    return fx.product_mix(_sources(spark, source_dir), DEFAULT_AS_OF)


def trailing_frequency_job(spark, source_dir):
    """Window transaction rates, counting older history once, as of DEFAULT_AS_OF."""
    return fx.trailing_frequency(_sources(spark, source_dir), DEFAULT_AS_OF)


def trailing_frequency_no_phantom_job(spark, source_dir):
    """Window transaction rates from in-window transactions only."""
    return fx.trailing_frequency(_sources(spark, source_dir), DEFAULT_AS_OF, count_older=False)


def points_totals_job(spark, source_dir):
    """Point totals at line grain as of DEFAULT_AS_OF."""
    return fx.points_totals(_sources(spark, source_dir), DEFAULT_AS_OF)


def trailing_points_job(spark, source_dir):
    """Window points earned and spent as of DEFAULT_AS_OF."""
    return fx.trailing_points(_sources(spark, source_dir), DEFAULT_AS_OF)


def points_intensity_job(spark, source_dir):
    """Absolute points per active day as of DEFAULT_AS_OF."""
    return fx.points_intensity(_sources(spark, source_dir), DEFAULT_AS_OF)


def engagement_totals_job(spark, source_dir):
    """Engaged minutes, lifetime and per window, as of DEFAULT_AS_OF."""
    return fx.engagement_totals(_sources(spark, source_dir), DEFAULT_AS_OF)


def engagement_averages_job(spark, source_dir):
    """Mean engaged minutes per active day as of DEFAULT_AS_OF."""
    return fx.engagement_averages(_sources(spark, source_dir), DEFAULT_AS_OF)


def dense_panel_job(spark, source_dir):
    """Zero-filled daily counts over the observed panel days before DEFAULT_AS_OF."""
    return fx.dense_panel(_sources(spark, source_dir), DEFAULT_AS_OF)


def daily_deltas_job(spark, source_dir):
    """Day-to-day changes of the panel counts."""
    return fx.daily_deltas(_sources(spark, source_dir), DEFAULT_AS_OF)


def activity_momentum_job(spark, source_dir):
    """Rises, falls and net change over the panel."""
    return fx.activity_momentum(_sources(spark, source_dir), DEFAULT_AS_OF)


def activity_rsi_job(spark, source_dir):
    """Raw, smoothed and guarded RSI over the observed panel."""
    return fx.activity_rsi(_sources(spark, source_dir), DEFAULT_AS_OF)


def activity_rsi_continuous_job(spark, source_dir):
    """RSI over all eight calendar days, independent of other customers."""
    cfg = FeatureConfig(calendar="continuous")
    return fx.activity_rsi(_sources(spark, source_dir), DEFAULT_AS_OF, cfg, with_net_gain=True)


def activity_rsi_empty_as_zero_job(spark, source_dir):
    """RSI with missing rises or falls counted as zero."""
    cfg = FeatureConfig(empty_as_zero=True)
    return fx.activity_rsi(_sources(spark, source_dir), DEFAULT_AS_OF, cfg)


def gap_stats_job(spark, source_dir):
    """Mean, median, max, spread and long-gap count of gaps before DEFAULT_AS_OF."""
    return fx.gap_stats(_sources(spark, source_dir), DEFAULT_AS_OF)


def gap_histogram_job(spark, source_dir):
    """Customers per median gap."""
    return fx.gap_histogram(_sources(spark, source_dir), DEFAULT_AS_OF)


def gap_cdf_job(spark, source_dir):
    """Cumulative share of customers by median gap."""
    return fx.gap_cdf(_sources(spark, source_dir), DEFAULT_AS_OF)


def feature_snapshot_job(spark, source_dir):
    """All 51 features of every customer as of DEFAULT_AS_OF."""
    return fx.feature_snapshot(_sources(spark, source_dir), DEFAULT_AS_OF)


def feature_snapshot_transaction_grain_job(spark, source_dir):
    """The 51 features with rows and points counted once per transaction."""
    cfg = FeatureConfig(grain="transaction")
    return fx.feature_snapshot(_sources(spark, source_dir), DEFAULT_AS_OF, cfg)


# --- the feature store ---------------------------------------------------------


def backfill_feature_store_job(spark, source_dir):
    """Daily snapshots from DAILY_START to DAILY_STOP into the daily store."""
    dates = snapshot_date_list(DAILY_START, DAILY_STOP)
    path = table_path(spark, source_dir, "feature_store_daily")
    return store_ops.backfill_store(_sources(spark, source_dir), path, dates)


def backfill_monthly_feature_store_job(spark, source_dir):
    """First-of-month snapshots into the store used for training."""
    return _build_monthly(spark, source_dir, monthly_dates())


def monthly_dates() -> list[dt.date]:
    return snapshot_date_list(MONTHLY_START, MONTHLY_STOP, monthly=True)


def _monthly_build(spark, source_dir):
    """Note of the newest complete build of the monthly store, or None."""
    notes = read_table(spark, table_path(spark, source_dir, "feature_store_builds"))
    return None if notes is None else notes.orderBy(F.desc("finished"), F.desc("folder")).first()


def _build_monthly(spark, source_dir, dates) -> DataFrame:
    """Write these dates of the monthly store, and note up to which delivery the store is complete.

    Every build has a folder of its own, to which the store's other dates are copied. So jobs
    that still read the store keep their files, and one that stops partway changes nothing.
    """
    sources, last = _sources(spark, source_dir), _monthly_build(spark, source_dir)
    delivered = sources.transactions.agg(F.max("ingested_at")).first()[0]
    base, folder = table_path(spark, source_dir, "feature_store"), f"build_{uuid.uuid4().hex}"
    others = sorted(set(last.dates) - set(dates)) if last else []
    if others:
        replace_partitions(store_ops.read_store(spark, f"{base}/{last.folder}", others), f"{base}/{folder}", others)
    rows = store_ops.backfill_store(sources, f"{base}/{folder}", dates)
    note = [(folder, delivered, sorted({*others, *dates}), time.time_ns())]
    note = spark.createDataFrame(note, "folder string, delivered timestamp_ntz, dates array<date>, finished long")
    # Notes are only ever added, each in its own folder, so builds that end together don't disturb each other.
    replace_table(note.coalesce(1), f"{table_path(spark, source_dir, 'feature_store_builds')}/build={folder}")
    return rows


def monthly_store(spark, source_dir) -> str:
    """Path of the monthly store, after its missing dates and those with newly delivered history have been built."""
    dates, build = monthly_dates(), _monthly_build(spark, source_dir)
    if build is None or build.delivered is None:
        wanted = set(dates)
    else:
        stale = store_ops.stale_snapshot_dates(_sources(spark, source_dir).transactions, dates, build.delivered)
        wanted = set(dates) - set(build.dates) | {r.as_of for r in stale.collect()}
    if wanted:
        _build_monthly(spark, source_dir, sorted(wanted))
        build = _monthly_build(spark, source_dir)
    return f"{table_path(spark, source_dir, 'feature_store')}/{build.folder}"


def latest_snapshot_job(spark, source_dir):
    """Rows of the newest date in the monthly store."""
    return store_ops.latest_snapshot(spark, monthly_store(spark, source_dir))


def evolve_feature_store_schema_job(spark, source_dir):
    """Add engaged_minutes_7d to a store while writing DEFAULT_AS_OF.

    The store first holds EVOLVE_FIRST_DATES with the 53 stored columns; the
    new date carries the extra column, and a follow-up write that would
    retype a stored column is refused and leaves the store as it was.
    """
    sources = _sources(spark, source_dir)
    path = table_path(spark, source_dir, "feature_store_evolving")
    store_ops.backfill_store(sources, path, list(EVOLVE_FIRST_DATES))
    extra = fx.engagement_totals(sources, DEFAULT_AS_OF).select(*KEYS, "engaged_minutes_7d")
    result = store_ops.write_with_extra_features(sources, path, DEFAULT_AS_OF, extra)
    retyped = fx.feature_snapshot(sources, DEFAULT_AS_OF).withColumn(
        "tenure_days", F.col("tenure_days").cast("double")
    )
    try:
        replace_partitions(retyped, path, [DEFAULT_AS_OF])
    except SchemaConflict:
        pass
    else:
        raise RuntimeError("a retyped column was accepted by the store")
    return result


def stale_snapshot_dates_job(spark, source_dir):
    """Monthly store dates with transactions ingested after STORE_BUILT_AT."""
    dates = snapshot_date_list(MONTHLY_START, MONTHLY_STOP, monthly=True)
    txns = _sources(spark, source_dir).transactions
    return store_ops.stale_snapshot_dates(txns, dates, STORE_BUILT_AT)


# --- training table, splits and profiles ---------------------------------------

FEATURES = feature_names()


def _training(spark, source_dir, label_window: str = "after"):
    """The training rows of the monthly store, computed rather than re-read,
    so jobs that only consume them never rewrite the shared table.

    They are stored, since splits, profiles and metrics each read them several times.
    """
    transactions = _sources(spark, source_dir).transactions
    return td.labelled_rows(spark, monthly_store(spark, source_dir), transactions, label_window).checkpoint()


def _build_training(spark, source_dir, label_window: str):
    name = "training_table" if label_window == "after" else "training_table_within"
    return td.build_training_table(
        spark,
        monthly_store(spark, source_dir),
        _sources(spark, source_dir).transactions,
        table_path(spark, source_dir, name),
        label_window=label_window,
    )


def build_training_table_job(spark, source_dir):
    """Label the monthly store (active after day 28) and replace the training table."""
    return _build_training(spark, source_dir, "after")


def build_training_table_within_job(spark, source_dir):
    """Label the monthly store (active within 28 days) and replace its table."""
    return _build_training(spark, source_dir, "within")


def label_rate_by_snapshot_job(spark, source_dir):
    """Training rows, positives and positive rate per snapshot date."""
    return labels.label_rate_by_snapshot(_training(spark, source_dir))


def _split(spark, source_dir):
    return td.split_training(_training(spark, source_dir))


def out_of_time_split_job(spark, source_dir):
    """Newest labelled date held out; the rest marked for development."""
    return sampling.out_of_time_split(_training(spark, source_dir)).select(
        "as_of", "customer_id", "is_active", "split"
    )


def stratified_split_job(spark, source_dir):
    """Development rows split 80/20 per class, repeatably."""
    return _split(spark, source_dir).where(F.col("split") != "out_of_time").select(
        "as_of", "customer_id", "is_active", "split"
    )


def cv_fold_assignment_job(spark, source_dir):
    """Train rows in three class-balanced folds."""
    train = _split(spark, source_dir).where(F.col("split") == "train")
    return sampling.cv_folds(train).select("as_of", "customer_id", "is_active", "fold")


def target_rate_job(spark, source_dir):
    """Positive rate of the train and test splits."""
    return sampling.target_rate(_split(spark, source_dir).where(F.col("split") != "out_of_time"))


def _train_rows(spark, source_dir):
    return _split(spark, source_dir).where(F.col("split") == "train")


def split_balance_job(spark, source_dir):
    """Train against test mean of every feature."""
    dev = _split(spark, source_dir).where(F.col("split") != "out_of_time")
    return diagnostics.split_balance(dev, FEATURES)


def missing_rates_job(spark, source_dir):
    """Share of missing values per feature in train."""
    return diagnostics.missing_rates(_train_rows(spark, source_dir), FEATURES)


def describe_features_job(spark, source_dir):
    """Count, mean, deviation, extremes and exact quartiles per feature in train."""
    return diagnostics.describe_features(_train_rows(spark, source_dir), FEATURES)


def approx_describe_features_job(spark, source_dir):
    """The same summary with sketch quartiles."""
    return diagnostics.describe_features(_train_rows(spark, source_dir), FEATURES, approximate=True)


def class_medians_job(spark, source_dir):
    """Exact median per feature among active and inactive train rows."""
    return diagnostics.class_medians(_train_rows(spark, source_dir), FEATURES)


def approx_class_medians_job(spark, source_dir):
    """Sketch medians per feature and class."""
    return diagnostics.class_medians(_train_rows(spark, source_dir), FEATURES, approximate=True)


def end_tail_fill_values_job(spark, source_dir):
    """Fill values of the gap features learnt from train rows."""
    return td.fill_values(_split(spark, source_dir))


def model_input_matrix_job(spark, source_dir):
    """Every training row as a complete numeric feature vector."""
    matrix, _ = td.model_matrix(_split(spark, source_dir))
    return matrix


# --- the recency baseline --------------------------------------------------------


def recency_baseline_scores_job(spark, source_dir):
    """Score the newest snapshot with the recency formula and store the scores."""
    latest = store_ops.latest_snapshot(spark, monthly_store(spark, source_dir))
    scored = metrics.recency_baseline(latest).select(*KEYS, "p_churn", "p_active", "prediction")
    path = table_path(spark, source_dir, "scores")
    newest = [r["as_of"] for r in latest.select("as_of").distinct().collect()]
    replace_partitions(scored, path, newest)
    return read_table(spark, path).where(F.col("as_of").isin(newest)).select(
        *KEYS, "p_churn", "p_active", "prediction"
    )


def _baseline_scored(spark, source_dir):
    return metrics.recency_baseline(sampling.out_of_time_split(_training(spark, source_dir)))


def baseline_classification_metrics_job(spark, source_dir):
    """Accuracy, balanced accuracy and exact AUC of the recency score."""
    scored = _baseline_scored(spark, source_dir)
    return metrics.metric_table(
        metrics.accuracy(scored), metrics.balanced_accuracy(scored), metrics.roc_auc(scored)
    )


def approx_roc_auc_job(spark, source_dir):
    """Binned AUC of the recency score per split."""
    scored = _baseline_scored(spark, source_dir)
    return metrics.approx_roc_auc(scored, ["development", "out_of_time"])


# --- models and scoring ------------------------------------------------------------


def _run_tables(spark, source_dir) -> training_runs.RunTables:
    return training_runs.RunTables(
        metrics=table_path(spark, source_dir, "run_metrics"),
        importances=table_path(spark, source_dir, "feature_importance"),
        leaderboard=table_path(spark, source_dir, "cv_leaderboard"),
        registry=table_path(spark, source_dir, "models"),
    )


def _registry(spark, source_dir) -> models.ModelRegistry:
    return models.ModelRegistry(spark, _run_tables(spark, source_dir).registry)


def train_random_forest_job(spark, source_dir):
    """One forest fitted on train rows; predictions for all training rows."""
    return training_runs.train_random_forest(_training(spark, source_dir))


# Forest fits submitted at once during the search; each is a distributed MLlib
# job whose tree statistics take at most NODE_MEMORY_MB per task.
SEARCH_PARALLELISM = 4


def cv_leaderboard_job(spark, source_dir):
    """The twelve forest settings ranked by cross-validated AUC."""
    return training_runs.cv_leaderboard(_training(spark, source_dir), parallelism=SEARCH_PARALLELISM)


def train_forest_with_search_job(spark, source_dir):
    """Search, refit, evaluate, log and register the forest."""
    return training_runs.train_forest_with_search(
        _training(spark, source_dir), _run_tables(spark, source_dir), parallelism=SEARCH_PARALLELISM
    )


def train_boosted_trees_job(spark, source_dir):
    """Fit, evaluate, log and register the boosted-trees model."""
    return training_runs.train_boosted_trees(_training(spark, source_dir), _run_tables(spark, source_dir))


def production_model(spark, source_dir):
    """The model behind alias production, training the boosted model first if there is none."""
    registry = _registry(spark, source_dir)
    if registry.alias_run("production") is None:
        train_boosted_trees_job(spark, source_dir)
    return registry.load("production")


def feature_importance_job(spark, source_dir):
    """Importances of the production model, ranked with a running total."""
    return models.importances(production_model(spark, source_dir))


def score_latest_snapshot_job(spark, source_dir):
    """Scores of the newest stored snapshot from the production model."""
    model = production_model(spark, source_dir)
    latest = store_ops.latest_snapshot(spark, monthly_store(spark, source_dir))
    dates = training_runs.newest_dates(latest)
    return training_runs.score_and_store(model, latest, table_path(spark, source_dir, "scores"), dates)


def newly_at_risk_customers_job(spark, source_dir):
    """Customers to win back: expected to stay a month ago, and to leave now."""
    store = store_ops.read_store(spark, monthly_store(spark, source_dir))
    return training_runs.newly_at_risk(production_model(spark, source_dir), store, table_path(spark, source_dir, "scores"))


def customer_score_history_job(spark, source_dir):
    """Stored scores of one customer: the first id, in sort order, of the newest scored date."""
    path = table_path(spark, source_dir, "scores")
    scores = read_table(spark, path)
    if scores is None:
        score_latest_snapshot_job(spark, source_dir)
        scores = read_table(spark, path)
    newest = scores.select(F.max("as_of")).scalar()
    first_id = scores.where(F.col("as_of") == newest).select(F.min("customer_id")).first()[0]
    return training_runs.score_history(scores, first_id)


def daily_refresh_and_score_job(spark, source_dir, run_date: dt.date = DEFAULT_AS_OF):
    """Write the run date's snapshot into the daily store, then score and store it."""
    sources = _sources(spark, source_dir)
    model = production_model(spark, source_dir)
    return training_runs.daily_refresh(
        sources,
        model,
        table_path(spark, source_dir, "feature_store_daily"),
        table_path(spark, source_dir, "scores"),
        run_date,
    )


def ledger_to_scores_job(spark, source_dir):
    """Monthly backfill, training table, forest search with a logged run, then
    scores of the newest snapshot from the newly registered model."""
    backfill_monthly_feature_store_job(spark, source_dir)
    build_training_table_job(spark, source_dir)
    train_forest_with_search_job(spark, source_dir)
    return score_latest_snapshot_job(spark, source_dir)


# --- retention, drift and model evaluation -----------------------------------------


def cohort_retention_job(spark, source_dir):
    """Share of each month's new customers that is active in every later month."""
    return retention.cohort_retention(_sources(spark, source_dir).transactions)


def gap_survival_job(spark, source_dir, as_of: dt.date = DEFAULT_AS_OF):
    """How likely a customer is still away after each number of days, open absences included."""
    return retention.gap_survival(fx.activity_gaps(_sources(spark, source_dir)), as_of)


def feature_drift_job(spark, source_dir):
    """Distance of each feature's newest values from those that models are trained on."""
    path = monthly_store(spark, source_dir)
    trained = labels.eligible_rows(store_ops.read_store(spark, path), td.LABEL_CUTOFF, td.MAX_RECENCY)
    newest = store_ops.latest_snapshot(spark, path).where(F.col("recency_days") <= td.MAX_RECENCY)
    return drift.population_stability(trained, newest, FEATURES)


def walk_forward_backtest_job(spark, source_dir):
    """The forest and the recency baseline on every labelled month, each fitted on what was known by then."""
    return evaluation.walk_forward(_training(spark, source_dir, "within"), FEATURES, td.HORIZON)


def permutation_importance_job(spark, source_dir):
    """What the production model loses on the out-of-time rows without each feature's information."""
    rows = sampling.out_of_time_split(_training(spark, source_dir)).where(F.col("split") == "out_of_time")
    return evaluation.permutation_importance(production_model(spark, source_dir), rows)


def churn_lift_job(spark, source_dir):
    """Share of the leaving out-of-time customers among the riskiest tenth, two tenths and so on."""
    return evaluation.churn_lift(train_random_forest_job(spark, source_dir).where(F.col("split") == "out_of_time"))


def feature_quantiles_by_range_job(spark, source_dir):
    """Approximate quartiles of every feature for each range of store dates, from stored sketches."""
    path = table_path(spark, source_dir, "feature_sketches")
    store = store_ops.read_store(spark, monthly_store(spark, source_dir))
    summaries.summarise_dates(store, FEATURES, path, monthly_dates())
    return summaries.quartiles_by_range(summaries.stored_summaries(spark, path))


def incremental_feature_refresh_job(spark, source_dir):
    """Monthly snapshots as they were known on each date, from new deliveries and stored daily sums."""
    paths = [table_path(spark, source_dir, name) for name in ("delivered_day_sums", "feature_store_incremental")]
    return incremental.refresh(_sources(spark, source_dir), *paths, monthly_dates())


def catalog_churn_refresh_job(spark, source_dir, start: dt.date = MONTHLY_START, stop: dt.date = MONTHLY_STOP):
    """Features, labels and scores on named tables, in a catalog schema of their own for each source folder.

    A schema that isn't there yet gets a new folder, since a session's own catalog forgets its tables.
    """
    base = workspace(spark, source_dir)
    schema = "streakline_" + base.rsplit("-", 1)[-1]
    if not spark.catalog.databaseExists(schema):
        spark.sql(f"CREATE DATABASE {schema} LOCATION '{base}/catalog/{uuid.uuid4().hex}'")
    names = catalog_refresh.TableNames()
    names = catalog_refresh.TableNames(**{key: f"{schema}.{name}" for key, name in vars(names).items()})
    catalog.register_sources(spark, source_dir, {TRANSACTIONS: names.transactions, LINES: names.lines, CATALOG: names.products})
    _sources(spark, source_dir)  # several dates need the checkpoint folder
    return catalog_refresh.refresh(spark, names, production_model(spark, source_dir), start, stop)


# --- streaming ---------------------------------------------------------------------

# Snapshot dates the streaming feature store keeps current: every day of the ledger.
STREAM_START = dt.date(2024, 1, 2)
STREAM_STOP = dt.date(2025, 7, 1)


def _stream_paths(spark, source_dir) -> dict[str, str]:
    base = table_path(spark, source_dir, "stream")
    return {
        "ledger": f"{base}/ledger",
        "ledger_checkpoint": f"{base}/checkpoints/ledger",
        "daily": f"{base}/daily_activity",
        "daily_checkpoint": f"{base}/checkpoints/daily",
        "sums": f"{base}/day_sums",
        "store": f"{base}/feature_store",
        "store_progress": f"{base}/feature_store_progress",
        "store_checkpoint": f"{base}/checkpoints/feature_store",
    }


def _run_ledger_stream(spark, source_dir) -> dict[str, str]:
    paths = _stream_paths(spark, source_dir)
    feed = ledger_stream.read_feed(spark, f"{source_dir}/{TRANSACTIONS}.parquet")
    ledger_stream.start_ledger_dedup(feed, paths["ledger"], paths["ledger_checkpoint"]).awaitTermination()
    return paths


def stream_ledger_dedup_job(spark, source_dir):
    """Stream the transaction feed into the deduplicated ledger table."""
    paths = _run_ledger_stream(spark, source_dir)
    return ledger_stream.read_ledger(spark, paths["ledger"])


def stream_daily_activity_job(spark, source_dir):
    """Keep the per customer-day rollup current from the ledger stream."""
    paths = _run_ledger_stream(spark, source_dir)
    ledger = ledger_stream.read_ledger_stream(spark, paths["ledger"])
    ledger_stream.start_daily_activity(ledger, paths["ledger"], paths["daily"], paths["daily_checkpoint"]).awaitTermination()
    return ledger_stream.current_daily_activity(spark, paths["daily"])


def stream_feature_store_job(spark, source_dir):
    """Keep daily snapshots STREAM_START..STREAM_STOP current from the ledger stream."""
    paths = _run_ledger_stream(spark, source_dir)
    sources = _sources(spark, source_dir)
    dates = snapshot_date_list(STREAM_START, STREAM_STOP)
    ledger = ledger_stream.read_ledger_stream(spark, paths["ledger"])
    ledger_stream.start_feature_store(
        ledger,
        paths["ledger"],
        sources.lines,
        sources.catalog,
        paths["sums"],
        paths["store"],
        paths["store_progress"],
        paths["store_checkpoint"],
        dates,
    ).awaitTermination()
    return store_ops.read_store(spark, paths["store"], dates)
