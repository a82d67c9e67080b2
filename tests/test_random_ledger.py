"""Features of a random ledger with awkward rows against plain sums over its rows.

The ledger is invented for the test: NULL customers and points, exact
copies of transactions and lines, transactions with several lines, lines of
unknown transactions or products, timestamps on midnight and with
fractions of a second.
"""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean, median

import pytest

from streakline.plans import features as fx
from streakline.sources.ledger import CATALOG_SCHEMA, LINE_SCHEMA, TRANSACTION_SCHEMA
from tests.conftest import normalise

NAMES = ["Chat Message", "Roll Call", "Redeem Sticker", "Watch Streak", "Points Transfer",
         "chat message", "Roll Call ", None, "Other"]


@pytest.fixture(scope="module")
def ledger_dir(spark, tmp_path_factory):
    rnd = random.Random(2024)
    folder = str(tmp_path_factory.mktemp("ledger"))
    base = dt.datetime(2024, 1, 1)
    txns, lines = [], []
    item = 0
    for i in range(1500):
        cust = None if rnd.random() < 0.02 else f"c{rnd.randint(0, 60) if rnd.random() < 0.7 else 0}"
        when = base + dt.timedelta(days=rnd.randint(0, 120), seconds=rnd.choice([0, rnd.randint(0, 86399)]),
                                   microseconds=rnd.choice([0, rnd.randint(0, 999999)]))
        pts = None if rnd.random() < 0.05 else rnd.choice([0, 1, 5, 10, -50, 1_000_000, -7])
        row = (f"t{i}", cust, when, pts, "chat_bot", when)
        txns.append(row)
        if rnd.random() < 0.05:
            txns.append(row)
        for _ in range(rnd.choice([0, 1, 1, 1, 2, 3])):
            item += 1
            line = (item, f"t{i}", rnd.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 99, None]), 1)
            lines.append(line)
            if rnd.random() < 0.05:
                lines.append(line)
    lines.append((10_000_000, "missing-txn", 1, 1))
    catalog = [(i + 1, n, "earn", None, None) for i, n in enumerate(NAMES)]
    spark.createDataFrame(txns, TRANSACTION_SCHEMA).write.parquet(f"{folder}/point_txns.parquet")
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(f"{folder}/point_txn_products.parquet")
    spark.createDataFrame(catalog, CATALOG_SCHEMA).write.parquet(f"{folder}/point_products.parquet")
    return folder


@pytest.mark.parametrize(
    "dates",
    [
        [dt.date(2024, 3, 1)],
        [dt.date(2024, 1, 1), dt.date(2024, 1, 9), dt.date(2024, 2, 10), dt.date(2024, 3, 31), dt.date(2024, 5, 15)],
    ],
)
@pytest.mark.parametrize("grain", ["line", "transaction"])
def test_random_ledger_matches_plain_sums(spark, ledger_dir, dates, grain):
    from streakline.config import FeatureConfig

    src = fx.LedgerSources.read(spark, ledger_dir)
    names = ["txn_count", "tenure_days", "recency_days", "points_net", "gap_mean", "gap_median", "gap_max"]
    rows = fx.feature_snapshot(src, dates, FeatureConfig(grain=grain)).select("as_of", "customer_id", *names).collect()
    got = {(r.as_of, r.customer_id): tuple(normalise(r[n]) for n in names) for r in rows}

    txns = {r.txn_id: r for r in spark.read.parquet(f"{ledger_dir}/point_txns.parquet").collect() if r.customer_id}
    lines = {r.item_id: r.txn_id for r in spark.read.parquet(f"{ledger_dir}/point_txn_products.parquet").collect()}
    times = dict.fromkeys(txns, 0)
    for txn_id in lines.values():
        if txn_id in times:
            times[txn_id] += 1
    want = {}
    for date in dates:
        for customer in {r.customer_id for r in txns.values()}:
            own = [r for r in txns.values() if r.customer_id == customer and r.ts.date() < date]
            if not own:
                continue
            days = sorted({r.ts.date() for r in own})
            gaps = [(b - a).days for a, b in zip(days, days[1:])]
            points = [r.points * (max(1, times[r.txn_id]) if grain == "line" else 1) for r in own if r.points is not None]
            values = (
                len(own), (date - days[0]).days, (date - days[-1]).days, sum(points) if points else None,
                mean(gaps) if gaps else None, median(gaps) if gaps else None, max(gaps, default=None),
            )
            want[date, customer] = tuple(normalise(float(x) if x is not None else None) for x in values)
    assert {k: tuple(None if x is None else float(x) for x in v) for k, v in got.items()} == want
