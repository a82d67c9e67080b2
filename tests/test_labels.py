"""Label counts against a brute-force count over invented active days."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from streakline.operators import labels


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(11)
    base = dt.date(2024, 1, 1)
    days = set()
    for c in range(40):
        for _ in range(rnd.randint(0, 30)):
            days.add((f"c{c}", base + dt.timedelta(days=rnd.randint(0, 200))))
    # One customer active on every day, and boundary days around one snapshot.
    days |= {("busy", base + dt.timedelta(days=i)) for i in range(201)}
    snap = base + dt.timedelta(days=60)
    days |= {("edge", snap), ("edge", snap + dt.timedelta(days=27)), ("edge", snap + dt.timedelta(days=28)),
             ("edge", snap + dt.timedelta(days=29))}
    dates = [base + dt.timedelta(days=d) for d in (31, 60, 91, 121)]
    rows = [(d, c, 1) for d in dates for c in [f"c{i}" for i in range(40)] + ["busy", "edge", "ghost"]]
    day_df = spark.createDataFrame(sorted(days), "customer_id string, day date")
    row_df = spark.createDataFrame(rows, "as_of date, customer_id string, recency_days int")
    return sorted(days), rows, day_df, row_df


@pytest.mark.parametrize("window", ["after", "within"])
def test_label_counts_match_brute_force(data, window):
    days, rows, day_df, row_df = data
    got = {(r["as_of"], r["customer_id"]): (r["future_active_days"], r["is_active"])
           for r in labels.label_activity(row_df, day_df, 28, window).collect()}
    assert len(got) == len(rows)
    for as_of, cust, _ in rows:
        mine = [d for c, d in days if c == cust]
        if window == "after":
            n = sum(1 for d in mine if d > as_of + dt.timedelta(days=28))
        else:
            n = sum(1 for d in mine if as_of <= d < as_of + dt.timedelta(days=28))
        assert got[(as_of, cust)] == (n, int(n > 0)), (as_of, cust, window)
