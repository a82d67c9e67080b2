"""Quartiles from stored sketches against sorted values."""

from __future__ import annotations

import datetime as dt
import math
import random

from streakline.plans import summaries

DATES = [dt.date(2025, m, 1) for m in (1, 2, 3)]


def test_quartiles_of_every_range(spark, scratch_dir):
    draw, path = random.Random(13), f"{scratch_dir}/sketches"
    rows = [(d, draw.choice([None, math.nan, *[draw.lognormvariate(k, 2)] * 8]), None, draw.randint(0, 3)) for k, d in enumerate(DATES) for _ in range(8000)]
    store = spark.createDataFrame(rows, "as_of date, spread double, absent double, few int")
    features = ["spread", "absent", "few"]
    summaries.summarise_dates(store, features, path, DATES)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in summaries.quartiles_by_range(summaries.stored_summaries(spark, path)).collect()}
    assert len(found) == 6 * 3
    for (start, end, feature), (count, *quartiles) in found.items():
        values = [r[1 + features.index(feature)] for r in rows if start <= r[0] <= end]
        values = [x for x in values if x is not None and not math.isnan(x)]
        assert count == len(values)
        if not values:
            assert quartiles == [None] * 3
            continue
        for q, v in zip((0.25, 0.5, 0.75), quartiles):
            assert sum(x < v for x in values) <= (q + 0.01) * count and sum(x <= v for x in values) >= (q - 0.01) * count

    # A rewritten date changes only its own sketches and the ranges that hold it. Merging
    # draws random bits, so quartiles of one range can differ slightly between two reads.
    stored = lambda: {(r.as_of, r.feature): (r["count"], bytes(r.sketch)) for r in summaries.stored_summaries(spark, path).collect()}
    before = stored()
    summaries.summarise_dates(store.where("few = 3"), features, path, DATES[2:])
    after = stored()
    assert {k for k in before if before[k] != after[k]} == {(DATES[2], f) for f in ("spread", "few")}
    again = {tuple(r)[:3]: r["count"] for r in summaries.quartiles_by_range(summaries.stored_summaries(spark, path)).collect()}
    assert {k for k in found if found[k][0] != again[k]} == {(s, DATES[2], f) for s in DATES for f in ("spread", "few")}
