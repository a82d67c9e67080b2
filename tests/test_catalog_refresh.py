"""Named tables as sources and targets, on a small ledger."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from streakline.operators.snapshot import feature_names
from streakline.plans import catalog_refresh
from streakline.sources import catalog
from streakline.sources.store import SchemaConflict
from tests import golden

TABLES = catalog_refresh.TableNames(**{k: f"loyalty.{v}" for k, v in vars(catalog_refresh.TableNames()).items()})
FEBRUARY, MARCH, APRIL = (dt.date(2024, m, 1) for m in (2, 3, 4))


@pytest.fixture()
def named(spark):
    spark.sql("DROP DATABASE IF EXISTS loyalty CASCADE")
    spark.sql("CREATE DATABASE loyalty")
    sources = golden.sources(spark)
    for df, name in ((sources.transactions, TABLES.transactions), (sources.lines, TABLES.lines), (sources.catalog, TABLES.products)):
        df.write.saveAsTable(name)
    yield sources
    spark.sql("DROP DATABASE loyalty CASCADE")


def test_dates_without_rows_are_cleared_and_new_columns_added(spark, named):
    write = lambda rows, kinds, dates: catalog.replace_dates(spark.createDataFrame(rows, kinds), "loyalty.t", dates)
    write([(1, FEBRUARY), (2, MARCH)], "x int, as_of date", [FEBRUARY, MARCH])
    write([(3, MARCH, "new")], "x int, as_of date, y string", [FEBRUARY, MARCH])
    assert [tuple(r) for r in spark.table("loyalty.t").select("x", "y", "as_of").collect()] == [(3, "new", MARCH)]
    with pytest.raises(PySparkException, match="outside"):
        write([(1, APRIL)], "x int, as_of date", [MARCH])
    with pytest.raises(SchemaConflict):
        write([("1", MARCH)], "x string, as_of date", [MARCH])
    assert spark.table("loyalty.t").where(F.col("x") == 3).count() == 1
