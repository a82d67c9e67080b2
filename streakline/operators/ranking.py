"""Exact, repeatable ranks without a single-partition window.

Rows get a 64-bit hash of a seed and their key columns.  The top bits of
the hash pick one of ``buckets`` ordered buckets; counting rows per
(class, bucket) gives a small table whose running sums are each bucket's
offset.  A row's rank within its class is its bucket's offset plus its
row number inside the bucket.  Buckets are balanced by the hash, so the
sort work is spread over ``classes × buckets`` window partitions instead
of one partition per class, and the rank depends only on the seed and the
keys, never on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.functions.sizing import broadcast_if_small

DEFAULT_BUCKETS = 4096


def seeded_hash(seed, keys: Sequence[str], salt: str = "") -> F.Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *[F.col(k) for k in keys])


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    seed,
    salt: str = "",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Adds ``_rank`` (1-based, within ``by``) and ``_class_size``."""
    if buckets & (buckets - 1):
        raise ValueError("buckets must be a power of two")
    shift = 64 - buckets.bit_length() + 1
    hashed = df.withColumn("_h", seeded_hash(seed, keys, salt)).withColumn(
        "_bucket", F.shiftright(F.col("_h"), shift)
    )
    by = list(by)
    counts = hashed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*by)).alias("_class_size"),
    )
    joined = hashed.join(broadcast_if_small(offsets), [*by, "_bucket"], "inner")
    in_bucket = Window.partitionBy(*by, "_bucket").orderBy("_h", *keys)
    return joined.withColumn("_rank", F.col("_offset") + F.row_number().over(in_bucket)).drop(
        "_h", "_bucket", "_offset"
    )
