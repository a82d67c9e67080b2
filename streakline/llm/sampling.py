"""Bounded samples of labelled rows, to fit small models on the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Whether a row belongs to the fifth of all rows that models are never fitted on."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def in_share(share: float, *columns: str) -> Column:
    """Whether a row belongs to a share of all rows, chosen by a 64-bit hash of its values."""
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(F.lit("sample"), *columns) < F.lit(int(share * 2**64) - 2**63)


def class_sample(labelled: DataFrame, label: str, rows: int, key: str = "doc_id") -> tuple[DataFrame, dict]:
    """About ``rows`` rows of each class at most, chosen by a hash of the key, and the sizes of all classes.

    The classes must be few: their sizes are counted first.
    """
    sizes = {r[0]: r[1] for r in labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chosen = [(F.col(label) == value) & in_share(rows / n, key) for value, n in sizes.items()]
    return labelled.where(reduce(Column.__or__, chosen, F.lit(False))), sizes
