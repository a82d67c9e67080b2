"""Ready-made jobs: each applies one operator to its whole table in a folder of Parquet tables.

Jobs that need a public tokenizer read it from the folder that the environment
variable TOKENIZER_DIR names, unless they are given another one.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm import (
    byte_bpe, html_text, importance, language_id, licenses, near_duplicates, packing, personal_data, quality_model, quality_rules,
    repetition, vector_search,
)
from streakline.llm.sampling import held_out

#: Closes every packed document; the tokenizer uses this id for no common text.
END_OF_DOCUMENT = 2


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def language_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, source_dir, "documents")
    model = language_id.fit(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return language_id.detect(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def packed(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 4,096 tokens of the lower-case word tokenizer."""
    return packing.pack(docs, Path(tokenizer_file("word_bpe_49k.json")).read_text(), END_OF_DOCUMENT)


def pack_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens."""
    return packed(read(spark, source_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def license_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.find_licenses(read(spark, source_dir, "documents"))


def byte_bpe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(read(spark, source_dir, "documents"), tokens, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page and its number of characters."""
    pages = read(spark, source_dir, "pages").select("page_id", "url", "html")
    found = html_text.extract(pages, html_text.fit(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return vector_search.top_products(read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read(spark, source_dir, "documents"))


def quality_model_job(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    model = quality_model.fit(docs, read(spark, source_dir, "labels").where(~held_out()))
    return quality_model.score(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality statistics and the keep-or-reject verdict of every document."""
    return quality_rules.quality_verdicts(read(spark, source_dir, "documents"))


def repetition_summary(docs: DataFrame) -> DataFrame:
    """Number of repeated runs in each document, its most repeated one, and digests of all runs and of the text without repeats."""
    found = repetition.find_repetition(docs)
    run = found.schema["runs"].dataType.elementType
    # Runs come by start and period, so of equally repeated ones the first stays.
    more = lambda best, x: best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"])
    top = F.aggregate("runs", F.lit(None).cast(run), lambda best, x: F.when(more(best, x), x).otherwise(best))
    line = lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: how many spans of each fixed kind, and where all spans lie."""
    found = personal_data.find_personal_data(read(spark, source_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["kind"].isin(*personal_data.RULES))
    return found.select("doc_id", *map(count, personal_data.RULES), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def importance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the tenth of the documents drawn by it."""
    return importance.resample(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
