"""Feature families and the training table against plain Python over a made-up ledger."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from statistics import mean, median

import pytest

from streakline.operators import sampling
from streakline.plans import features as fx
from streakline.plans import store, training_data
from streakline.sources.ledger import CATALOG_SCHEMA, LINE_SCHEMA, TRANSACTION_SCHEMA
from tests.conftest import normalise, rows_of

AS_OF = dt.date(2024, 3, 5)
WINDOWS = (7, 14, 28, 56)


@pytest.fixture(scope="module")
def txns():
    """Customer, time and points. On one day of the last week nobody is active."""
    draw, rows = random.Random(16), []
    while len(rows) < 700:
        when = dt.datetime(2023, 12, 1) + dt.timedelta(days=int(draw.triangular(0, 130, 95)), seconds=draw.randrange(86400))
        if when.date() != AS_OF - dt.timedelta(days=3):
            rows.append((f"c{draw.randrange(25)}", when, draw.choice([-20, 0, 5, 10])))
    return rows + [("once", dt.datetime(2024, 3, 1, 9), 5)]


@pytest.fixture(scope="module")
def sources(spark, txns):
    rows = [(f"t{i}", *txn, "overlay", txn[1]) for i, txn in enumerate(txns)]
    return fx.LedgerSources(
        spark.createDataFrame(rows + rows[:50], TRANSACTION_SCHEMA).cache(), spark.createDataFrame([], LINE_SCHEMA), spark.createDataFrame([], CATALOG_SCHEMA)
    )


@pytest.fixture(scope="module")
def history(txns):
    """For each customer the transaction times of every active day before AS_OF."""
    found: dict[str, dict[dt.date, list[dt.datetime]]] = {}
    for customer, when, _ in sorted(txns):
        if when.date() < AS_OF:
            found.setdefault(customer, {}).setdefault(when.date(), []).append(when)
    return found


def _same(df, wanted) -> bool:
    plain = lambda x: float(x) if isinstance(x, (int, float)) else x
    tidy = lambda rows: sorted((tuple(normalise(plain(x)) for x in r) for r in rows), key=repr)
    assert tidy(df.collect()) == tidy(wanted)
    return True


def test_engagement_totals_and_averages(sources, history):
    totals, averages = [], []
    for customer, days in history.items():
        minutes = {day: int((max(x) - min(x)).total_seconds()) / 60 + 1 for day, x in days.items()}
        last = [[m for day, m in minutes.items() if (AS_OF - day).days <= n] for n in WINDOWS]
        totals.append((AS_OF, customer, sum(minutes.values()), *map(sum, last)))
        averages.append((AS_OF, customer, mean(minutes.values()), *(mean(x) if x else None for x in last)))
    assert _same(fx.engagement_totals(sources, AS_OF), totals) and _same(fx.engagement_averages(sources, AS_OF), averages)


def test_panel_deltas_and_momentum(sources, history):
    days = sorted({day for own in history.values() for day in own if (AS_OF - day).days <= 8})
    assert len(days) == 7
    panel, deltas, momentum = [], [], []
    for customer, own in history.items():
        counts = [len(own.get(day, [])) for day in days]
        changes = [b - a for a, b in zip(counts, counts[1:])]
        panel += [(AS_OF, customer, day, n) for day, n in zip(days, counts)]
        deltas += [(AS_OF, customer, day, n, before, None if before is None else n - before) for day, n, before in zip(days, counts, [None, *counts])]
        gains, losses = [x for x in changes if x > 0], [-x for x in changes if x < 0]
        momentum.append((AS_OF, customer, len(changes), sum(gains) if gains else None, sum(losses) if losses else None, sum(changes)))
    assert _same(fx.dense_panel(sources, AS_OF), panel)
    assert _same(fx.daily_deltas(sources, AS_OF), deltas)
    assert _same(fx.activity_momentum(sources, AS_OF), momentum)


def test_gap_histogram_and_cumulative_share(sources, history):
    medians = Counter()
    for own in history.values():
        days = sorted(own)
        if len(days) > 1:
            medians[float(median((b - a).days for a, b in zip(days, days[1:])))] += 1
    assert _same(fx.gap_histogram(sources, AS_OF), [(AS_OF, gap, n) for gap, n in medians.items()])
    share = lambda gap: sum(n for x, n in medians.items() if x <= gap) / medians.total()
    assert _same(fx.gap_cdf(sources, AS_OF), [(AS_OF, gap, n, share(gap)) for gap, n in medians.items()])


def test_weekday_and_daypart_shares(sources, history):
    weekdays, dayparts = [], []
    for customer, own in history.items():
        times = [x for day in own.values() for x in day]
        share = lambda test: sum(map(test, times)) / len(times)
        weekdays.append((AS_OF, customer, *(share(lambda x: x.isoweekday() % 7 + 1 == k) for k in range(1, 8))))
        dayparts.append((AS_OF, customer, *(share(lambda x: x.hour // 6 == k) for k in (1, 2, 3, 0))))
    assert _same(fx.weekday_mix(sources, AS_OF), weekdays) and _same(fx.daypart_mix(sources, AS_OF), dayparts)


def test_training_table_is_labelled_and_replaced(spark, sources, txns, scratch_dir):
    dates = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), AS_OF]
    store.backfill_store(sources, f"{scratch_dir}/store", dates)
    build = lambda cutoff: training_data.build_training_table(
        spark, f"{scratch_dir}/store", sources.transactions, f"{scratch_dir}/training", label_cutoff=cutoff, max_recency=20
    )
    active = {(customer, when.date()) for customer, when, _ in txns}

    def wanted(until: dt.date) -> list[tuple]:
        rows = []
        for date in (d for d in dates if d <= until):
            for customer in {c for c, _ in active}:
                before = [day for c, day in active if c == customer and day < date]
                later = sum(c == customer and (day - date).days > 28 for c, day in active)
                if before and (date - max(before)).days <= 20:
                    rows.append((date, customer, later, int(later > 0)))
        return sorted(rows, key=repr)

    columns = ["as_of", "customer_id", "future_active_days", "is_active"]
    assert rows_of(build(AS_OF).select(columns)) == wanted(AS_OF)
    assert rows_of(build(dates[1]).select(columns)) == wanted(dates[1])  # rows of the newest date are gone


def test_target_rate(spark):
    rows = spark.createDataFrame([("train", 1), ("train", 0), ("train", 0), ("train", 1), ("test", 0)], "split string, is_active int")
    assert _same(sampling.target_rate(rows), [("train", 4, 2, 0.5), ("test", 1, 0, 0.0)])
