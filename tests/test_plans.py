"""Physical-plan shape of the feature jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from streakline.plans import features as fx
from streakline.sources.spine import snapshot_date_list


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sources(spark, sf001):
    return fx.LedgerSources.read(spark, sf001)


@pytest.mark.parametrize("dates", [[dt.date(2025, 2, 2)], snapshot_date_list("2024-02-01", "2025-06-01", monthly=True)])
def test_snapshot_plan_stays_in_the_jvm_without_products_or_expansion(sources, dates):
    plan = _plan(fx.feature_snapshot(sources, dates))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "Expand"):
        assert banned not in plan, banned
    # The snapshot bound is pushed into the ledger scan.
    assert "LessThan(ts," in plan


def test_windowed_backfill_adds_no_shuffle_after_the_gap_window(sources):
    plan = _plan(fx.feature_snapshot(sources, snapshot_date_list("2025-01-03", "2025-02-02")))
    # Shuffles: ledger and lines on txn_id, the rollup on (customer, day), the
    # gap window on customer, the grid's first-day aggregate, plus the small
    # calendar of panel days and the union feeding the window; nothing
    # re-shuffles the customer rows for the feature step.
    assert plan.count("Exchange hashpartitioning(customer_id") <= 2
