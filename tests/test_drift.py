"""Feature drift against a plain version, with ties and missing values made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from streakline.operators.drift import population_stability

FEATURES = ["even", "ties", "same", "absent", "partly"]


def _rows(draw: random.Random, n: int, shift: float):
    some = lambda x: draw.choice([x, x, x, None, math.nan])
    return [(draw.gauss(shift, 1), draw.randint(0, 4) + int(shift), 7, None, some(draw.random() * (1 + shift))) for _ in range(n)]


def _plain(old: list, new: list) -> tuple:
    value = lambda x: None if x is None or math.isnan(x) else round(x, 6)
    old, new = list(map(value, old)), list(map(value, new))
    present = sorted(x for x in old if x is not None)
    cuts = sorted({present[math.ceil(round(k * len(present) / 10, 6)) - 1] for k in range(1, 10)}) if present else []
    place = lambda x: -1 if x is None else sum(cut < x for cut in cuts)
    psi = 0.0
    for b in range(-1, len(cuts) + 1):
        r, c = (max(0.0001, sum(place(x) == b for x in side) / len(side)) for side in (old, new))
        psi += (c - r) * math.log(c / r)
    return psi, old.count(None) / len(old), new.count(None) / len(new)


def test_drift_matches_a_plain_version(spark):
    draw = random.Random(5)
    kinds = "even double, ties int, same bigint, absent double, partly double"
    for n in (10, 237, 1000):
        old, new = _rows(draw, n, 0.0), _rows(draw, 300, 1.0)
        found = population_stability(spark.createDataFrame(old, kinds), spark.createDataFrame(new, kinds), FEATURES).collect()
        found = {r.feature: tuple(r)[1:] for r in found}
        for i, f in enumerate(FEATURES):
            assert found[f] == pytest.approx(_plain([r[i] for r in old], [r[i] for r in new]), abs=1e-9), (n, f)
        assert found["even"][0] > 0.25 > found["same"][0] == found["absent"][0] == 0


def test_no_rows_give_no_index(spark):
    some = spark.createDataFrame([(1.0,), (None,)], "x double")
    found = [population_stability(a, b, ["x"]).first() for a, b in ((some, some.limit(0)), (some.limit(0), some), (some.limit(0),) * 2)]
    assert [tuple(r) for r in found] == [("x", None, 0.5, None), ("x", None, None, 0.5), ("x", None, None, None)]
