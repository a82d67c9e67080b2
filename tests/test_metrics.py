"""Metrics and fill values against hand-worked and brute-force answers."""

from __future__ import annotations

import itertools
import random

import pytest

from streakline.operators import imputation, metrics


def _scored(spark, labels, scores, split="s"):
    rows = [(split, y, p, int(p > 0.5)) for y, p in zip(labels, scores)]
    return spark.createDataFrame(rows, "split string, is_active int, p_active double, prediction int")


def _value(df, column):
    return df.first()[column]


def test_small_worked_example(spark):
    # Labels 0,0,0,1,1 with scores .1,.4,.6,.6,.9: accuracy 4/5, balanced 5/6, AUC 11/12.
    scored = _scored(spark, [0, 0, 0, 1, 1], [0.1, 0.4, 0.6, 0.6, 0.9])
    assert _value(metrics.accuracy(scored), "accuracy") == pytest.approx(0.8)
    assert _value(metrics.balanced_accuracy(scored), "balanced_accuracy") == pytest.approx(5 / 6)
    assert _value(metrics.roc_auc(scored), "auc") == pytest.approx(11 / 12)


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_all_pairs(spark):
    rnd = random.Random(5)
    labels = [rnd.randint(0, 1) for _ in range(600)]
    # Coarse scores give many ties; a few fall outside [0, 1].
    scores = [round(rnd.random() * 1.2 - 0.1, 2) for _ in labels]
    assert _value(metrics.roc_auc(_scored(spark, labels, scores)), "auc") == pytest.approx(_brute_auc(labels, scores))


def test_auc_is_null_with_one_class(spark):
    assert _value(metrics.roc_auc(_scored(spark, [1, 1], [0.2, 0.3])), "auc") is None


def test_approx_auc_within_a_hundredth(spark):
    rnd = random.Random(9)
    labels = [rnd.randint(0, 1) for _ in range(3000)]
    scores = [min(1.0, max(0.0, 0.3 * y + rnd.random() * 0.7)) for y in labels]
    approx = metrics.approx_roc_auc(_scored(spark, labels, scores), ["s"]).first()["auc"]
    assert abs(approx - _brute_auc(labels, scores)) <= 0.01


def test_tail_fill_learns_from_train_only(spark):
    train = spark.createDataFrame([(2.0,), (5.0,), (None,)], "gap_mean double")
    fills = imputation.fill_values_dict(imputation.end_tail_fill_values(train, ["gap_mean"]))
    assert fills == {"gap_mean": 15.0}
    empty = spark.createDataFrame([(None,)], "gap_mean double")
    assert imputation.fill_values_dict(imputation.end_tail_fill_values(empty, ["gap_mean"])) == {"gap_mean": 0.0}


@pytest.mark.parametrize("accuracy", [2, 50, 100_000])
def test_exact_quantiles_match_full_sort(spark, accuracy):
    from streakline.operators.quantiles import exact_quantiles

    rnd = random.Random(accuracy)
    # Ties, a single-value group and a long continuous group.
    rows = [("ties", rnd.choice([0.0, 0.0, 1.0, 2.5])) for _ in range(4000)]
    rows += [("cont", rnd.random() * 1000 - 500) for _ in range(6000)]
    rows += [("one", 3.0)]
    df = spark.createDataFrame(rows, "feature string, value double")
    probs = [0.1, 0.25, 0.5, 0.75, 1.0]
    result, stats = exact_quantiles(df, ["feature"], probs, accuracy)
    got = {(r["feature"], r["q"]): r["quantile"] for r in result.collect()}
    assert {r["feature"]: r["n"] for r in stats.collect()} == {"ties": 4000, "cont": 6000, "one": 1}
    for name in ("ties", "cont", "one"):
        xs = sorted(v for f, v in rows if f == name)
        for i, p in enumerate(probs):
            h = p * (len(xs) - 1)
            k = int(h)
            want = xs[k] + (h - k) * (xs[min(k + 1, len(xs) - 1)] - xs[k])
            assert got[(name, i)] == pytest.approx(want, abs=1e-9)


def test_exact_quantiles_count_each_row_once(spark):
    from streakline.operators.quantiles import _counted_once

    # Brackets made up for the test: the second and third overlap.
    brackets = spark.createDataFrame([("a", 1.0, 2.0, 5.0, 6.0, 6.0, 7.0)], "feature string, lo_0 double, hi_0 double, lo_1 double, hi_1 double, lo_2 double, hi_2 double")
    brackets = brackets.selectExpr("feature", "10L AS n", "* EXCEPT (feature)")
    rows = spark.range(10).selectExpr("'a' AS feature", "CAST(id AS double) AS value")
    found = {r.value: tuple(r)[2:] for r in _counted_once(rows, ["feature"], brackets, 3).collect()}
    assert sum(c for c, *_ in found.values()) == 10
    # Under NULL are 0, 3, 4, 8 and 9: one of them lies below the first bracket, three below the others.
    assert found.pop(None) == (5, 1, 3, 3)
    assert found == {1.0: (1, 0, 1, 1), 2.0: (1, 0, 1, 1), 5.0: (1, 0, 0, 1), 6.0: (1, 0, 0, 0), 7.0: (1, 0, 0, 0)}
