"""Joining the ledger to its product lines and catalog names.

Two shapes are offered.  ``enrich_ledger`` returns the line-grain rows
themselves (a transaction with k lines appears k times).  ``lines_per_txn``
returns what the features actually need from the lines, already reduced to
one row per transaction, so the ledger never fans out in the feature jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.config import DEFAULT_PRODUCT_NAMES, slug

# The catalog is a small dimension.  It carries no broadcast hint: Spark
# broadcasts it when its measured size (file statistics at planning, the
# materialised shuffle under adaptive execution) is under the broadcast
# threshold, and falls back to a shuffle join otherwise.


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``item_id`` (copies of a line are equal in every column)."""
    return lines.select("item_id", "txn_id", "product_id").dropDuplicates(["item_id"])


def enrich_ledger(ledger: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ledger rows at line grain with the catalog name of each line.

    Transactions without lines keep one row with NULL line columns; lines of
    transactions outside the ledger drop out; unknown or NULL products keep
    their line with a NULL name.
    """
    names = catalog.select("product_id", "product_name").where(F.col("product_id").isNotNull())
    named_lines = distinct_lines(lines).join(names, "product_id", "left")
    return ledger.join(named_lines, "txn_id", "left").select(
        "txn_id", "customer_id", "ts", "points", "item_id", "product_id", "product_name"
    )


def listed_products(catalog: DataFrame, product_names: Sequence[str]) -> DataFrame:
    """``product_id`` → slot index of every catalog entry whose name equals a
    listed name exactly (case, spacing and Unicode form all count)."""
    slots = F.create_map(
        *[x for i, n in enumerate(product_names) for x in (F.lit(n), F.lit(i))]
    )
    return (
        catalog.where(F.col("product_id").isNotNull() & F.col("product_name").isin(list(product_names)))
        .select("product_id", slots[F.col("product_name")].alias("slot"))
        .dropDuplicates(["product_id"])
    )


def line_count_columns(product_names: Sequence[str]) -> list[str]:
    return ["line_count"] + [f"lines_{slug(n)}" for n in product_names]


def lines_per_txn(
    lines: DataFrame, catalog: DataFrame, product_names: Sequence[str] = DEFAULT_PRODUCT_NAMES
) -> DataFrame:
    """Per transaction: distinct lines, and distinct lines of each listed product.

    The lines are hash-partitioned on ``txn_id`` once; the copy removal on
    ``(txn_id, item_id)`` and the count per ``txn_id`` both run inside that
    partitioning, so the table is shuffled a single time.
    """
    slot_map = listed_products(catalog, product_names)
    per_line = (
        lines.select("txn_id", "item_id", "product_id")
        .repartition("txn_id")
        .groupBy("txn_id", "item_id")
        .agg(F.first("product_id").alias("product_id"))
        .join(slot_map, "product_id", "left")
    )
    counts = [F.count(F.lit(1)).alias("line_count")] + [
        F.count_if(F.col("slot") == i).alias(f"lines_{slug(n)}")
        for i, n in enumerate(product_names)
    ]
    return per_line.groupBy("txn_id").agg(*counts)
