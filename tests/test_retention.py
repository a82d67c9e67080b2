"""Cohorts and absences of a few customers made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from streakline.operators import daily, retention

AS_OF = dt.date(2025, 1, 11)


def _transactions(spark, rows):
    return spark.createDataFrame([(c, dt.datetime.fromisoformat(t)) for c, t in rows], "customer_id string, ts timestamp_ntz")


def test_cohorts_have_every_month_up_to_the_newest(spark):
    rows = [
        ("a", "2024-11-30 23:59:59"), ("a", "2024-11-30 23:59:59"), ("a", "2025-02-01 00:00:00"), ("b", "2024-11-01 00:00:00"),
        ("c", "2025-01-05 10:00:00"), ("c", "2025-01-06 10:00:00"), (None, "2025-06-01 10:00:00"), (None, "2024-01-01 10:00:00"),
    ]
    found = sorted(tuple(r) for r in retention.cohort_retention(_transactions(spark, rows)).collect())
    november, january = dt.date(2024, 11, 1), dt.date(2025, 1, 1)
    assert found == [
        (november, 0, 2, 2, 1.0), (november, 1, 2, 0, 0.0), (november, 2, 2, 0, 0.0), (november, 3, 2, 1, 0.5),
        (january, 0, 1, 1, 1.0), (january, 1, 1, 0, 0.0),
    ]
    assert retention.cohort_retention(_transactions(spark, rows[6:])).count() == 0


def test_absences_that_go_on_count_until_now(spark):
    """Worked out by hand: customer a is active on January 1, 3 and 8, customer b on January 6."""
    days = [("a", 1), ("a", 3), ("a", 8), ("b", 6), ("b", 11), ("a", 20)]
    frame = spark.createDataFrame([(c, dt.date(2025, 1, d)) for c, d in days], "customer_id string, day date")
    found = retention.gap_survival(daily.activity_gaps(frame), AS_OF).orderBy("gap_days").collect()
    assert [tuple(r) for r in found] == [(AS_OF, 2, 4, 1, 0.75), (AS_OF, 5, 1, 1, 0.0)]


def test_survival_matches_a_plain_estimate(spark):
    draw = random.Random(11)
    active = {(f"c{draw.randrange(40)}", dt.date(2024, 9, 1) + dt.timedelta(draw.randrange(150))) for _ in range(300)}
    closed, away = [], []
    for customer in {c for c, _ in active}:
        own = sorted(d for c, d in active if c == customer and d < AS_OF)
        closed += [(b - a).days for a, b in zip(own, own[1:])]
        away += [(AS_OF - own[-1]).days] if own else []
    wanted, left = [], 1.0
    for length in sorted(set(closed)):
        at_risk = sum(x >= length for x in closed) + sum(x > length for x in away)
        left *= 1 - closed.count(length) / at_risk
        wanted.append((length, at_risk, closed.count(length), round(left, 9)))
    gaps = daily.activity_gaps(spark.createDataFrame(list(active), "customer_id string, day date"))
    found = retention.gap_survival(gaps, AS_OF).orderBy("gap_days").collect()
    assert [(r.gap_days, r.at_risk, r.returns, round(r.survival, 9)) for r in found] == wanted
