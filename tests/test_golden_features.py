"""Feature values on the hand-made ledger, with defaults and each option."""

from __future__ import annotations

import dataclasses

import pytest

from streakline.operators import labels
from streakline.operators.daily import active_days
from streakline.plans import features as fx
from tests import golden

# Expected values per customer (A..E), worked out from the feature definitions.
EXPECTED = {
    "tenure_days": (56, 4, 91, 85, 1),
    "recency_days": (1, 4, 84, 85, 1),
    "txn_count": (6, 1, 2, 1, 1),
    "txn_per_day": (1.5, 1, 1, 1, 1),
    "share_dow_2": (0, 1, 0, 0, 0),
    "share_dow_5": (0.5, 0, 0, 1, 1),
    "share_dow_6": (0.666667, 0, 1, 0, 0),
    "share_morning": (0.5, 0, 0.5, 0, 1),
    "share_afternoon": (0.333333, 0, 0, 1, 0),
    "share_evening": (0.166667, 1, 0, 0, 0),
    "share_night": (0.166667, 0, 0.5, 0, 0),
    "share_product_chat": (0.5, None, 1, 0, 1),
    "share_product_checkin": (0.333333, None, 0, 1, 0),
    "txn_per_day_7d": (2.5, 1, 0, 0, 1),
    "txn_per_day_14d": (2, 1, 0, 0, 1),
    "txn_per_day_56d": (1.5, 1, 0, 0, 1),
    "points_net": (33, 7, 6, 2, 4),
    "points_abs": (49, 7, 6, 2, 4),
    "points_earned": (41, 7, 6, 2, 4),
    "points_spent": (-8, 0, 0, 0, 0),
    "points_earned_7d": (11, 7, 0, 0, 4),
    "points_spent_7d": (-8, 0, 0, 0, 0),
    "points_earned_56d": (41, 7, 0, 0, 4),
    "points_per_day": (12.25, 7, 3, 2, 4),
    "points_per_day_7d": (9.5, 7, 0, 0, 4),
    "engaged_minutes": (44.5, 1, 2, 1, 1),
    "rsi_raw": (60, 50, None, None, None),
    "rsi_smoothed": (66.666667, 60, None, None, None),
    "rsi_guarded": (60, 50, None, None, None),
    "net_gain": (1, 0, 0, 0, 1),
    "gap_mean": (18.333333, None, 7, None, None),
    "gap_median": (6, None, 7, None, None),
    "gap_max": (48, None, 7, None, None),
    "gap_std": (25.813433, None, 0, None, None),
    "long_gap_count": (1, None, 0, None, None),
}


def _by_customer(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) < 1e-6


@pytest.fixture(scope="module")
def snapshot(spark):
    return _by_customer(fx.feature_snapshot(golden.sources(spark), golden.AS_OF, golden.CONFIG))


def test_one_row_per_customer_with_history(snapshot):
    assert sorted(snapshot) == ["A", "B", "C", "D", "E"]


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_default_values(snapshot, column):
    for cust, want in zip("ABCDE", EXPECTED[column]):
        assert _close(snapshot[cust][column], want), (column, cust, snapshot[cust][column], want)


def test_rows_at_or_after_the_date_never_count(spark):
    later = fx.feature_snapshot(golden.sources(spark, drop=("t07", "t09", "t12", "t15")), golden.AS_OF, golden.CONFIG)
    full = fx.feature_snapshot(golden.sources(spark), golden.AS_OF, golden.CONFIG)
    assert sorted(map(tuple, later.collect())) == sorted(map(tuple, full.collect()))


def test_transaction_grain(spark):
    cfg = dataclasses.replace(golden.CONFIG, grain="transaction")
    got = _by_customer(fx.feature_snapshot(golden.sources(spark), golden.AS_OF, cfg))
    assert got["A"]["points_net"] == 28
    assert _close(got["A"]["share_dow_6"], 0.5)
    for row in got.values():
        assert _close(sum(row[f"share_dow_{k}"] for k in range(1, 8)), 1.0)


def test_no_phantom_transaction(spark):
    got = _by_customer(fx.trailing_frequency(golden.sources(spark), golden.AS_OF, golden.CONFIG, count_older=False))
    assert _close(got["A"]["txn_per_day_7d"], 2.0)


def test_empty_gains_and_losses_as_zero(spark):
    cfg = dataclasses.replace(golden.CONFIG, empty_as_zero=True)
    got = _by_customer(fx.activity_rsi(golden.sources(spark), golden.AS_OF, cfg))
    assert _close(got["E"]["rsi_guarded"], 66.666667)
    assert _close(got["C"]["rsi_guarded"], 50.0)


def test_observed_calendar_depends_on_other_customers(spark):
    got = _by_customer(fx.activity_rsi(golden.sources(spark, drop=("t08",)), golden.AS_OF, golden.CONFIG))
    assert got["A"]["rsi_raw"] is None


def test_continuous_calendar_does_not(spark):
    cfg = dataclasses.replace(golden.CONFIG, calendar="continuous")
    got = _by_customer(fx.activity_rsi(golden.sources(spark, drop=("t08",)), golden.AS_OF, cfg))
    assert _close(got["A"]["rsi_raw"], 60.0)


@pytest.mark.parametrize(
    "window, expected",
    [("after", {"A": 0, "B": 0, "C": 1, "E": 0}), ("within", {"A": 1, "B": 0, "C": 0, "E": 0})],
)
def test_labels(spark, window, expected):
    src = golden.sources(spark)
    snap = fx.feature_snapshot(src, golden.AS_OF, golden.CONFIG)
    rows = labels.eligible_rows(snap, golden.AS_OF, 84)
    got = labels.label_activity(rows, active_days(src.transactions), 28, window)
    assert {r["customer_id"]: r["is_active"] for r in got.collect()} == expected
