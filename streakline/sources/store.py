"""Date-partitioned Parquet tables: the feature store and the score table.

``replace_partitions`` gives a partitioned Parquet path the semantics of a
partition replace:

* the partitions of the listed dates are replaced, all others keep their
  files: new rows are written with dynamic partition overwrite, then a
  listed date that received no rows is cleared with a static
  ``INSERT OVERWRITE`` (a metadata-sized operation).  Callers that know
  which dates are empty say so; otherwise the dates present are found with
  a date-only aggregate first;
* rows are rebalanced on the date before writing: small dates get one file
  each, and a large date is split over many tasks;
* a row whose date is not listed is refused before anything is written;
* a column whose type differs from the stored one is rejected before
  anything is written; new columns are added (readers merge schemas).

The data is produced once, by the write itself.  Reruns are idempotent.
Parquet offers no atomic multi-partition commit, so concurrent readers may
see listed dates empty or partly replaced while a write is running.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """A write would change the type of a stored column."""


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` with merged schemas, or None when there is none."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    df = read_table(spark, path)
    return None if df is None else df.schema


def merged_schema(old: T.StructType | None, new: T.StructType) -> T.StructType:
    """The table schema after writing ``new`` into a table with ``old``."""
    if old is None:
        return new
    known = {f.name for f in old.fields}
    return T.StructType(list(old.fields) + [f for f in new.fields if f.name not in known])


def check_compatible(new: T.StructType, old: T.StructType | None) -> list[str]:
    """Raise on a retyped column; return the columns the write adds."""
    if old is None:
        return []
    stored = {f.name: f.dataType for f in old.fields}
    for f in new.fields:
        if f.name in stored and stored[f.name] != f.dataType:
            raise SchemaConflict(
                f"column {f.name!r} is stored as {stored[f.name].simpleString()}, "
                f"the write has {f.dataType.simpleString()}"
            )
    return [f.name for f in new.fields if f.name not in stored]


def _clear_partitions(spark: SparkSession, path: str, column: str, dates: Sequence[dt.date]) -> None:
    """Empty those of the given partitions that exist in the table."""
    if not dates:
        return
    stored = read_table(spark, path)
    if stored is None or column not in stored.columns:
        return
    present = {r[column] for r in stored.select(column).distinct().collect()}
    dates = [d for d in dates if d in present]
    if not dates:
        return
    name = f"streakline_clear_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nothing = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in spark.table(name).schema.fields
            if f.name != column
        )
        for d in dates:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = DATE'{d.isoformat()}') "
                f"SELECT {nothing} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


# Rows per written file; a date larger than this is split into several files.
MAX_ROWS_PER_FILE = 2_000_000


def refusing_others(df: DataFrame, dates: Sequence[dt.date], column: str) -> DataFrame:
    """The same rows; one of a date that isn't listed fails the job that reads them."""
    outside = F.concat(F.lit(f"row outside the listed {column} dates: "), F.col(column).cast("string"))
    return df.withColumn(column, F.when(F.col(column).isin(list(dates)), F.col(column)).otherwise(F.raise_error(outside).cast("date")))


def replace_partitions(
    df: DataFrame,
    path: str,
    dates: Sequence[dt.date],
    column: str = "as_of",
    empty_dates: Sequence[dt.date] | None = None,
    stored: T.StructType | None | str = "read",
) -> None:
    """Replace exactly the ``dates`` partitions of the table at ``path``.

    ``empty_dates``: listed dates known to receive no rows.  When None, the
    dates present are found first with a date-only aggregate (projection
    pruning keeps it cheap), and rows outside the listed dates are refused
    before anything is written.  Dates left empty are cleared only after the
    write succeeded, so a failed write leaves the table as it was.
    ``stored``: the table's schema when the caller already holds it (None
    for no table yet); by default it is read, which lists every partition.
    """
    spark = df.sparkSession
    listed = sorted(set(dates))
    check_compatible(df.schema, stored_schema(spark, path) if stored == "read" else stored)
    if empty_dates is None:
        present = {r[0] for r in df.select(column).distinct().collect()}
        outside = sorted(d for d in present if d not in set(listed))
        if outside:
            raise ValueError(f"rows outside the listed {column} dates: {outside[:5]}")
        empty = [d for d in listed if d not in present]
    else:
        empty = sorted(set(empty_dates) & set(listed))
    (
        refusing_others(df, listed, column).hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(column)
        .parquet(path)
    )
    _clear_partitions(spark, path, column, empty)


def read_partitions(
    spark: SparkSession, path: str, dates: Sequence[dt.date] | None = None, column: str = "as_of",
    order: Sequence[str] | None = None,
) -> DataFrame | None:
    """Rows of the listed dates (all rows when None), in a stable column order.

    Columns named in ``order`` come first in that order, the others follow
    in stored order; the filter on the partition column prunes directories.
    """
    df = read_table(spark, path)
    if df is None:
        return None
    if dates is not None:
        df = df.where(F.col(column).isin(sorted(set(dates))))
    front = [c for c in (order or []) if c in df.columns]
    rest = [c for c in df.columns if c not in front]
    return df.select(*front, *rest)


def replace_table(df: DataFrame, path: str) -> None:
    """Drop and rebuild an unpartitioned table from a query."""
    df.write.mode("overwrite").parquet(path)
