"""Classification metrics per split, computed as Spark aggregations.

``roc_auc`` is exact, with tied scores counting half: rows are reduced to
one row per distinct (split, score) with positive and negative counts; the
count of negatives below each score is a prefix sum, computed as a bucket
offset (from a small per-bucket table) plus a running sum inside the
bucket, so no window ever holds a whole split.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUC_BUCKETS = 65_536


def accuracy(scored: DataFrame, by: str = "split", label: str = "is_active", prediction: str = "prediction") -> DataFrame:
    return scored.groupBy(by).agg(
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy")
    )


def balanced_accuracy(
    scored: DataFrame, by: str = "split", label: str = "is_active", prediction: str = "prediction"
) -> DataFrame:
    """Mean over the classes present of the share of that class predicted right."""
    recall = scored.groupBy(by, label).agg(
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("_recall")
    )
    return recall.groupBy(by).agg(F.avg("_recall").alias("balanced_accuracy"))


def roc_auc(scored: DataFrame, by: str = "split", label: str = "is_active", score: str = "p_active") -> DataFrame:
    """Exact AUC per group; NULL when a class is absent."""
    per_score = scored.groupBy(by, score).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("_neg"),
    )
    clamped = F.least(F.greatest(F.col(score).cast("double"), F.lit(0.0)), F.lit(1.0))
    per_score = per_score.withColumn(
        "_bucket", F.least(F.floor(clamped * AUC_BUCKETS), F.lit(AUC_BUCKETS - 1))
    )
    bucket_neg = per_score.groupBy(by, "_bucket").agg(F.sum("_neg").alias("_bneg"))
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_neg.select(
        by, "_bucket", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(by, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    # The window needs the scores by bucket anyway, so the join adds no shuffle of them.
    ranked = per_score.join(offsets, [by, "_bucket"]).withColumn(
        "_neg_below", F.col("_offset") + F.coalesce(F.sum("_neg").over(within), F.lit(0))
    )
    totals = ranked.groupBy(by).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    return totals.select(
        by,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )


def approx_roc_auc(
    scored: DataFrame, splits: list[str], by: str = "split", label: str = "is_active",
    score: str = "p_active", bins: int = 1000,
) -> DataFrame:
    """AUC from MLlib's evaluator on equal-count bins of the sorted scores."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=bins
    )
    spark = scored.sparkSession
    counts = {
        r[by]: (r["_p"], r["_n"])
        for r in scored.groupBy(by)
        .agg(F.sum((F.col(label) == 1).cast("long")).alias("_p"), F.sum((F.col(label) == 0).cast("long")).alias("_n"))
        .collect()
    }
    rows = []
    for s in splits:
        p, n = counts.get(s, (0, 0))
        if p and n:
            part = scored.where(F.col(by) == s).select(
                F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)
            )
            rows.append((s, float(evaluator.evaluate(part))))
        else:
            rows.append((s, None))
    return spark.createDataFrame(rows, f"{by} string, auc double")


def metric_table(accuracy_df: DataFrame, balanced_df: DataFrame, auc_df: DataFrame, by: str = "split") -> DataFrame:
    """Long form: (split, metric, value)."""
    joined = accuracy_df.join(balanced_df, by, "full").join(auc_df, by, "full")
    return joined.select(
        by,
        F.expr("stack(3, 'accuracy', accuracy, 'balanced_accuracy', balanced_accuracy, 'auc', auc) AS (metric, value)"),
    )


def recency_baseline(rows: DataFrame, horizon: int = 28) -> DataFrame:
    """p_active = horizon / (horizon + recency_days); predicts active above 0.5."""
    p = F.lit(float(horizon)) / (F.lit(float(horizon)) + F.col("recency_days").cast("double"))
    return (
        rows.withColumn("p_active", p)
        .withColumn("p_churn", F.lit(1.0) - F.col("p_active"))
        .withColumn("prediction", (F.col("p_active") > 0.5).cast("int"))
    )
