"""Reading the three ledger sources by their declared schemas.

``point_txns``          one row per delivered transaction (copies possible)
``point_txn_products``  0..n product lines per transaction (copies possible)
``point_products``      the product catalog

A source that lacks a declared column, or carries it with another type, is
rejected before any work is planned on it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSACTIONS = "point_txns"
LINES = "point_txn_products"
CATALOG = "point_products"

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("points", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("txn_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("qty", T.IntegerType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

DECLARED = {TRANSACTIONS: TRANSACTION_SCHEMA, LINES: LINE_SCHEMA, CATALOG: CATALOG_SCHEMA}

# Columns of the deduplicated ledger, the input of every feature and label.
LEDGER_COLUMNS = ("txn_id", "customer_id", "ts", "points")


class SchemaMismatch(ValueError):
    """A source is missing a declared column or stores it with another type."""


def source_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Select the declared columns, failing on a missing or retyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: declared column {field.name!r} is missing")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*[f.name for f in declared.fields])


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table by its declared schema."""
    df = spark.read.parquet(source_path(source_dir, table))
    return check_schema(df, DECLARED[table], table)


def read_sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Transactions, product lines and catalog from one folder."""
    return (
        read_source(spark, source_dir, TRANSACTIONS),
        read_source(spark, source_dir, LINES),
        read_source(spark, source_dir, CATALOG),
    )


def clean_ledger(transactions: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per transaction with a known customer, with the ledger columns and those in ``also``.

    Copies of a delivery share every column, so grouping on all ledger
    columns inside a ``txn_id`` hash partitioning removes them exactly and
    keeps a hash (not sort) aggregate.  The NULL-customer filter reaches the
    Parquet scan.  The result stays hash-partitioned on ``txn_id``, which the
    join to the product lines reuses without another shuffle.
    """
    return (
        transactions.where(F.col("customer_id").isNotNull())
        .select(*LEDGER_COLUMNS, *also)
        .repartition("txn_id")
        .distinct()
    )


def load_clean_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_ledger(read_source(spark, source_dir, TRANSACTIONS))
