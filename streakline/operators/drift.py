"""How far features have moved away from the data that a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.operators.quantiles import exact_quantiles

#: Smallest share of a bin, so that an empty one doesn't make the index infinite.
LEAST_SHARE = 0.0001


def _rounded(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, value) for every row and feature, NULL when missing; equal amounts don't differ in their last bits."""
    values = [F.round(F.nanvl(F.col(f).cast("double"), F.lit(None)), 6).alias(f) for f in features]
    return rows.select(*values).unpivot([], list(features), "feature", "value")


def population_stability(reference: DataFrame, current: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """Population stability index of each feature between two sets of rows.

    The reference values are cut into ``bins`` bins of equal counts, as far as equal values
    allow; missing values are a bin of their own. ``psi`` adds up how the bins' shares differ,
    weighted by the log of their ratio: 0 for equal distributions, and by a common rule of
    thumb above 0.25 for a change that needs attention. It is NULL if either side has no rows.
    """
    spark = reference.sparkSession
    old, new = _rounded(reference, features), _rounded(current, features)
    shares = [k / bins for k in range(1, bins)]
    # At most bins - 1 cut points a feature.
    found, _ = exact_quantiles(old.where("value IS NOT NULL"), ["feature"], shares, nearest=True)
    cuts: dict[str, set[float]] = {f: set() for f in features}
    for row in found.collect():
        cuts[row.feature].add(row.quantile)
    points = F.broadcast(spark.createDataFrame([(f, sorted(cuts[f])) for f in features], "feature string, cuts array<double>"))

    # The number of cut points below the value.
    passed = [F.coalesce((F.get("cuts", F.lit(k)) < F.col("value")).cast("int"), F.lit(0)) for k in range(bins - 1)]
    place = F.when(F.col("value").isNotNull(), reduce(add, passed, F.lit(0))).otherwise(-1)
    both = old.withColumn("is_new", F.lit(0)).unionByName(new.withColumn("is_new", F.lit(1)))
    counts = both.join(points, "feature").groupBy("feature", place.alias("bin")).agg(
        F.sum(1 - F.col("is_new")).alias("old"), F.sum("is_new").alias("new")
    )
    totals = counts.groupBy("feature").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"))
    share = {x: F.try_divide(F.col(x), F.col(f"{x}_rows")) for x in ("old", "new")}
    least = {x: F.greatest(share[x], F.lit(LEAST_SHARE)) for x in share}
    term = (least["new"] - least["old"]) * F.log(least["new"] / least["old"])
    missing = lambda x: F.when(F.max(f"{x}_rows") > 0, F.coalesce(F.max(F.when(F.col("bin") == -1, share[x])), F.lit(0.0)))
    measured = counts.join(totals, "feature").groupBy("feature").agg(
        F.when(F.min(F.least("old_rows", "new_rows")) > 0, F.sum(term)).alias("psi"),
        missing("old").alias("missing_reference"),
        missing("new").alias("missing_current"),
    )
    return points.select("feature").join(measured, "feature", "left")
