"""Intermediate tables that outlive an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the session's checkpoint folder.

    A session without such a folder gets one under its SQL warehouse.
    """
    spark = df.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return df.checkpoint()
