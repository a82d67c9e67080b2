"""Snapshots from stored daily sums against snapshots from the whole ledger known on each date."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from streakline.plans import features as fx
from streakline.plans import incremental
from streakline.sources.ledger import CATALOG_SCHEMA, LINE_SCHEMA, TRANSACTION_SCHEMA
from streakline.sources.store import read_table
from tests.conftest import rows_of

DATES = [dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)]


def _sources(spark) -> fx.LedgerSources:
    """A made-up ledger in which a fifth of the transactions arrive up to 50 days late, some twice."""
    draw, txns, lines = random.Random(12), [], []
    for i in range(900):
        when = dt.datetime(2024, 1, 1) + dt.timedelta(days=draw.randrange(100), seconds=draw.randrange(86400))
        late = dt.timedelta(days=draw.randrange(50)) if draw.random() < 0.2 else dt.timedelta(seconds=draw.randint(-5, 60))
        row = (f"t{i}", draw.choice([None, *"abcdefgh"]), when, draw.choice([None, 5, -3, 10]), "overlay", when + late)
        txns += [row] * draw.choice([1, 1, 2])
        lines += [(10 * i + k, f"t{i}", draw.randint(1, 3), 1) for k in range(draw.randrange(3))]
    catalog = [(1, "Chat Message", "earn", None, None), (2, "Roll Call", "earn", None, None)]
    return fx.LedgerSources(*(spark.createDataFrame(*x).cache() for x in ((txns, TRANSACTION_SCHEMA), (lines, LINE_SCHEMA), (catalog, CATALOG_SCHEMA))))


def test_refresh_equals_the_ledger_known_on_each_date(spark, scratch_dir):
    sources, paths = _sources(spark), (f"{scratch_dir}/sums", f"{scratch_dir}/store")
    store = rows_of(incremental.refresh(sources, *paths, DATES))
    wanted = []
    for date in DATES:
        known = sources.transactions.where(F.col("ingested_at") < F.lit(date).cast("timestamp_ntz"))
        wanted += rows_of(fx.feature_snapshot(fx.LedgerSources(known, sources.lines, sources.catalog), date))
    assert store == sorted(wanted, key=repr)

    # Repeating a run changes nothing, whichever it is.
    sums = rows_of(read_table(spark, paths[0]))
    incremental.refresh(sources, *paths, DATES[-1:])
    incremental.refresh(sources, *paths, DATES[:1])
    assert rows_of(read_table(spark, paths[0])) == sums
    assert rows_of(incremental.read_store(spark, paths[1], DATES)) == store


def test_a_run_reads_only_new_deliveries(spark, scratch_dir):
    """Transactions that an earlier run has taken can be gone from the source."""
    sources, whole, parts = _sources(spark), f"{scratch_dir}/a", f"{scratch_dir}/b"
    wanted = rows_of(incremental.refresh(sources, whole, f"{whole}-store", DATES[:2]).where(F.col("as_of") == DATES[1]))
    incremental.refresh(sources, parts, f"{parts}-store", DATES[:1])
    new = sources.transactions.where(F.col("ingested_at") >= F.lit(DATES[0]).cast("timestamp_ntz"))
    assert rows_of(incremental.refresh(fx.LedgerSources(new, sources.lines, sources.catalog), parts, f"{parts}-store", DATES[1:2])) == wanted


def test_runs_that_are_due_together_read_the_product_lines_once(spark, scratch_dir):
    sources, read = _sources(spark), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = sources.lines.mapInArrow(counted, sources.lines.schema)
    incremental.refresh(fx.LedgerSources(sources.transactions, lines, sources.catalog), f"{scratch_dir}/sums", f"{scratch_dir}/store", DATES)
    assert read.value == sources.lines.count()
