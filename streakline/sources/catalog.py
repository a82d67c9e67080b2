"""Catalog tables as sources and targets, addressed by name.

A target is a Parquet table partitioned by date. Writing replaces the partitions of the
written dates and keeps all others, as for tables at a path (see ``store``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streakline.sources.ledger import CATALOG, DECLARED, LINES, TRANSACTIONS, check_schema, source_path
from streakline.sources.store import MAX_ROWS_PER_FILE, check_compatible, refusing_others


def register_sources(spark: SparkSession, source_dir: str, names: dict[str, str]) -> None:
    """Make the source tables of a folder known to the catalog, each under its name in ``names``, unless it is there."""
    for table, name in names.items():
        if not spark.catalog.tableExists(name):
            spark.sql(f"CREATE VIEW {name} AS SELECT * FROM parquet.`{source_path(source_dir, table)}`")


def read_named_sources(spark: SparkSession, transactions: str = TRANSACTIONS, lines: str = LINES, catalog: str = CATALOG) -> tuple[DataFrame, ...]:
    """Transactions, product lines and catalog from named tables, checked against their declared schemas."""
    names = {TRANSACTIONS: transactions, LINES: lines, CATALOG: catalog}
    return tuple(check_schema(spark.table(name), DECLARED[table], name) for table, name in names.items())


@contextmanager
def _only_written_partitions(spark: SparkSession) -> Iterator[None]:
    """Within the block, overwriting a table replaces the partitions that get rows."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def replace_dates(
    df: DataFrame, table: str, dates: Sequence[dt.date], column: str = "as_of", empty_dates: Sequence[dt.date] | None = None
) -> None:
    """Replace the partitions of ``dates`` in the named table, which is made if there is none.

    A row of another date fails the write, and so does a column whose type differs from the
    stored one. New columns are added to the table. Dates that get no rows end up empty;
    callers that know these dates name them, otherwise they are looked up first.
    """
    spark, listed = df.sparkSession, sorted(set(dates))
    if empty_dates is None:
        present = {r[0] for r in df.select(column).distinct().collect()}
        empty_dates = [d for d in listed if d not in present]
    if not spark.catalog.tableExists(table):
        df.limit(0).write.partitionBy(column).format("parquet").saveAsTable(table)
    if added := check_compatible(df.schema, spark.table(table).schema):
        kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({kinds})")
    with _only_written_partitions(spark):
        rows = refusing_others(df, listed, column).hint("rebalance", column).select(spark.table(table).columns)
        rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).insertInto(table, overwrite=True)
    for date in empty_dates:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{column}` = DATE'{date.isoformat()}')")


def rebuild(df: DataFrame, table: str, column: str = "as_of") -> None:
    """Drop the named table and write it anew."""
    df.write.mode("overwrite").partitionBy(column).format("parquet").saveAsTable(table)
