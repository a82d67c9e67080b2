"""Where jobs keep the tables they maintain.

The root is the session setting ``streakline.workspace`` when present, else
a ``streakline`` folder in the session's SQL warehouse directory, so a
cluster's shared warehouse holds the stores.  Each source folder gets its
own sub-folder, keyed by a digest of its path, so stores built from
different sources never mix.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORKSPACE_SETTING = "streakline.workspace"


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_SETTING, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/streakline"


def workspace(spark: SparkSession, source_dir: str) -> str:
    """A folder for the tables derived from ``source_dir``."""
    src = source_dir.rstrip("/")
    tag = os.path.basename(src) or "root"
    digest = hashlib.sha1(src.encode()).hexdigest()[:10]
    return f"{workspace_root(spark)}/{tag}-{digest}"


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{workspace(spark, source_dir)}/{name}"


def ensure_checkpoint_dir(spark: SparkSession, source_dir: str) -> str:
    """The session's checkpoint folder, or, only when the session names none,
    a folder in the job workspace (which lives in the warehouse)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(f"{workspace(spark, source_dir)}/_checkpoints")
    return require_checkpoint_dir(spark)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; lineage cuts go there and nowhere else."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; long jobs checkpoint there"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
