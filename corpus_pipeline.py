"""Prepare a corpus for training: drop bad and repeated documents, then pack the rest.

``run`` applies the stages in order to the ``documents`` table. Each stage gets
what the one before has kept, and its result is written and read again, so a
stage never runs twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm import jobs, near_duplicates, quality_model, quality_rules
from streakline.llm.sampling import held_out


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word statistics and aren't mostly boilerplate lines.

    Each row is judged by its own text and source, whatever other rows have its id.
    """
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_id"))
    verdicts = quality_rules.quality_verdicts(docs.withColumn("doc_id", key))
    kept = verdicts.where("kept").select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").select(docs.columns)


def keep_by_model(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Documents that the quality network, fitted on this corpus's labels, scores at the threshold or above."""
    labels = jobs.read(spark, sf_dir, "labels").where(~held_out())
    scored = quality_model.score(docs, quality_model.fit(docs, labels))
    return scored.where(F.col("quality_score") >= threshold).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    A document without an id stands for its group only if no other has one.
    Different texts that share an id are different documents, and texts without
    words are no duplicates of each other.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_id"))
    groups = near_duplicates.near_duplicate_groups(docs.withColumn("doc_id", key))
    first = groups.select(F.col("component_id").alias("_key")).distinct()
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    return (
        docs.withColumn("_key", key)
        .join(first, "_key", "left_semi")
        .withColumn("_copy", F.when(has_words, F.lit(0)).otherwise(F.monotonically_increasing_id()))
        .dropDuplicates(["_key", "_copy"])
        .select(docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, each with its token ids and place in a training sequence."""
    return jobs.packed(docs)


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_model", keep_by_model),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; results are kept in the session's warehouse."""
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
