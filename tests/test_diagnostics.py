"""Training-data profiles against pandas on rows the test builds.

The rows are invented; they include NULL and NaN values and a feature that
is never present.
"""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from streakline.operators import diagnostics

FEATURES = ["a", "b", "never"]


@pytest.fixture(scope="module")
def frame(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        a = rnd.choice([None, float("nan"), rnd.random() * 10, 1.0])
        b = float(rnd.randint(0, 5))
        split = "train" if i % 5 else "test"
        rows.append((split, i % 3 == 0 and 1 or 0, a, b, None))
    df = spark.createDataFrame(rows, "split string, is_active int, a double, b double, never double")
    pdf = pd.DataFrame(rows, columns=["split", "is_active", "a", "b", "never"])
    return df, pdf


def _close(x, y):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return y is None or (isinstance(y, float) and math.isnan(y))
    return y is not None and not (isinstance(y, float) and math.isnan(y)) and abs(x - y) < 1e-9


def test_describe_matches_pandas(frame):
    df, pdf = frame
    train_df, train = df.where("split = 'train'"), pdf[pdf.split == "train"]
    got = {r["feature"]: r.asDict() for r in diagnostics.describe_features(train_df, FEATURES).collect()}
    for f in FEATURES:
        col = train[f].dropna()
        assert got[f]["count"] == len(col)
        if len(col) == 0:
            assert got[f]["mean"] is None and got[f]["p50"] is None
            continue
        assert _close(got[f]["mean"], col.mean())
        assert _close(got[f]["std"], col.std(ddof=1))
        assert _close(got[f]["min"], col.min()) and _close(got[f]["max"], col.max())
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _close(got[f][name], col.quantile(q, interpolation="linear"))


def test_class_medians_match_pandas(frame):
    df, pdf = frame
    got = {r["feature"]: r for r in diagnostics.class_medians(df, FEATURES).collect()}
    for f in FEATURES:
        for cls, name in ((0, "median_inactive"), (1, "median_active")):
            col = pdf[pdf.is_active == cls][f].dropna()
            want = col.median() if len(col) else None
            assert _close(got[f][name], want)


def test_approximate_medians_within_one_percent_of_rank(frame):
    df, pdf = frame
    got = {r["feature"]: r for r in diagnostics.class_medians(df, ["a", "b"], approximate=True).collect()}
    for f in ("a", "b"):
        for cls, name in ((0, "median_inactive"), (1, "median_active")):
            col = sorted(pdf[pdf.is_active == cls][f].dropna())
            value = got[f][name]
            below = sum(1 for x in col if x < value)
            at_most = sum(1 for x in col if x <= value)
            target = 0.5 * (len(col) - 1)
            assert below - 0.01 * len(col) - 1 <= target <= at_most + 0.01 * len(col)


def test_missing_rates_and_balance(frame):
    df, pdf = frame
    train = pdf[pdf.split == "train"]
    rates = {r["feature"]: r["missing_rate"] for r in diagnostics.missing_rates(df.where("split = 'train'"), FEATURES).collect()}
    assert _close(rates["a"], train["a"].isna().mean())
    assert rates["never"] == 1.0 and rates["b"] == 0.0
    bal = {r["feature"]: r for r in diagnostics.split_balance(df, FEATURES).collect()}
    tr, te = pdf[pdf.split == "train"]["b"].mean(), pdf[pdf.split == "test"]["b"].mean()
    assert _close(bal["b"]["diff"], tr - te) and _close(bal["b"]["rel_diff"], 1 - tr / te)
    assert bal["never"]["train_mean"] is None and bal["never"]["rel_diff"] is None


def test_approximate_quartiles_within_one_percent_of_rank(frame):
    df, pdf = frame
    train_df, train = df.where("split = 'train'"), pdf[pdf.split == "train"]
    got = {r["feature"]: r for r in diagnostics.describe_features(train_df, ["a", "b"], approximate=True).collect()}
    for f in ("a", "b"):
        col = sorted(train[f].dropna())
        n = len(col)
        assert got[f]["count"] == n and _close(got[f]["mean"], sum(col) / n)
        assert got[f]["min"] <= got[f]["p25"] <= got[f]["p50"] <= got[f]["p75"] <= got[f]["max"]
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            value = got[f][name]
            below = sum(1 for x in col if x < value)
            at_most = sum(1 for x in col if x <= value)
            target = q * (n - 1)
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n
