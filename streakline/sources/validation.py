"""Rule checks on the three sources before features are built.

One row per (table, rule), always present, so a clean source reads 0.
Each table is grouped once on all of its columns; that single aggregation
yields both the repeated-row count and, weighted by the group sizes, every
per-row rule, so no table is scanned twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.sources.ledger import CATALOG, LINES, TRANSACTIONS

RESULT_COLUMNS = ("table_name", "rule", "violations", "rows_checked")


def _distinct_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _long_format(table: str, totals: DataFrame, rules: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return totals.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(rules)}, {pairs}) AS (rule, violations)"),
        F.col("_rows").alias("rows_checked"),
    )


def validate_sources(transactions: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    copies = F.col("_copies")
    rows = F.coalesce(F.sum(copies), F.lit(0)).alias("_rows")

    def weighted(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0))

    txn_totals = _distinct_rows(transactions).agg(
        rows,
        F.coalesce(F.sum(copies - 1), F.lit(0)).alias("repeated_row"),
        weighted(F.col("customer_id").isNull()).alias("null_customer_id"),
        weighted(F.col("points").isNull()).alias("null_points"),
    )

    known_txns = transactions.select("txn_id").distinct().withColumn("_txn_known", F.lit(True))
    known_products = catalog.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    known_products = known_products.withColumn("_product_known", F.lit(True))
    line_rows = (
        _distinct_rows(lines)
        .join(known_txns, "txn_id", "left")
        .join(known_products, "product_id", "left")
    )
    line_totals = line_rows.agg(
        rows,
        F.coalesce(F.sum(copies - 1), F.lit(0)).alias("repeated_row"),
        weighted(F.col("_txn_known").isNull()).alias("orphan_txn_id"),
        weighted(F.col("product_id").isNull()).alias("null_product_id"),
        weighted(F.col("product_id").isNotNull() & F.col("_product_known").isNull()).alias(
            "unknown_product_id"
        ),
    )

    shared_names = (
        catalog.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count_distinct("product_id").alias("_ids"))
        .where(F.col("_ids") > 1)
        .select("product_name", F.lit(True).alias("_shared"))
    )
    catalog_rows = _distinct_rows(catalog).join(shared_names, "product_name", "left")
    catalog_totals = catalog_rows.agg(
        rows,
        F.coalesce(F.sum(copies - 1), F.lit(0)).alias("repeated_row"),
        weighted(F.col("product_name").isNull()).alias("null_product_name"),
        weighted(F.col("_shared").isNotNull()).alias("shared_product_name"),
    )

    return (
        _long_format(TRANSACTIONS, txn_totals, ["repeated_row", "null_customer_id", "null_points"])
        .unionByName(
            _long_format(
                LINES,
                line_totals,
                ["repeated_row", "orphan_txn_id", "null_product_id", "unknown_product_id"],
            )
        )
        .unionByName(
            _long_format(
                CATALOG, catalog_totals, ["repeated_row", "null_product_name", "shared_product_name"]
            )
        )
        .select(
            "table_name",
            "rule",
            F.col("violations").cast("bigint").alias("violations"),
            F.col("rows_checked").cast("bigint").alias("rows_checked"),
        )
    )
