"""Point-in-time customer features from the customer-day rollup.

``customer_history`` runs one ``groupBy(as_of, customer_id)`` over the daily
rows that precede each snapshot date and produces every partial the
features need.  Each feature family below is then a plain projection of
that aggregate, so a full snapshot and any single family share one plan
and Catalyst prunes the partials a family does not use.

The momentum panel (the last ``panel_days`` days of daily transaction
counts) is carried as a short array per customer, at most ``panel_days``
entries, and its deltas, gains and losses are computed with array
functions.  No customer-by-day cross product is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streakline.config import DEFAULT_CONFIG, FeatureConfig
from streakline.functions.columns import (
    in_trailing_window,
    ratio,
    ratio_or_zero,
    rsi_guarded,
    rsi_raw,
    rsi_smoothed,
)
from streakline.operators.daily import DAYPARTS

KEYS = ("as_of", "customer_id")


def daily_before(daily: DataFrame, spine: DataFrame, single_date=None) -> DataFrame:
    """Daily rows paired with every snapshot date they precede.

    With a single date the pairing is a literal filter.  Otherwise the spine,
    whose size the caller bounds, is broadcast and joined on ``day < as_of``;
    each daily row meets only the dates after it.
    """
    if single_date is not None:
        return daily.where(F.col("day") < F.lit(single_date)).withColumn(
            "as_of", F.lit(single_date)
        )
    return daily.join(F.broadcast(spine), F.col("day") < F.col("as_of"))


def customer_history(history: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """All per-customer partials for each snapshot date, in one aggregation."""
    day = F.col("day")
    as_of = F.col("as_of")
    aggs: list[Column] = [
        F.min(day).alias("_first_day"),
        F.max(day).alias("_last_day"),
        F.count(F.lit(1)).alias("_active_days"),
        F.sum("txn_count").alias("_txn_count"),
        *[
            F.sum(F.when(F.dayofweek(day) == k, F.col("row_count")).otherwise(0)).alias(f"_rows_dow_{k}")
            for k in range(1, 8)
        ],
        *[F.sum(f"rows_{name}").alias(f"_rows_{name}") for name, _, _ in DAYPARTS],
        F.sum("line_count").alias("_line_count"),
        *[F.sum(f"lines_{s}").alias(f"_lines_{s}") for s in cfg.product_slugs],
        F.sum("points_net").alias("_points_net"),
        F.sum("points_abs").alias("_points_abs"),
        F.sum("points_earned").alias("_points_earned"),
        F.sum("points_spent").alias("_points_spent"),
        F.sum("engaged_minutes").alias("_minutes"),
        F.avg("engaged_minutes").alias("_avg_minutes"),
    ]
    for n in cfg.windows:
        inside = in_trailing_window(day, as_of, n)
        aggs += [
            F.sum(F.when(inside, F.col("txn_count"))).alias(f"_txn_{n}"),
            F.count(F.when(inside, F.lit(1))).alias(f"_days_{n}"),
            F.max(F.when(inside, F.lit(0)).otherwise(F.lit(1))).alias(f"_older_{n}"),
            F.sum(F.when(inside, F.col("points_earned")).otherwise(0)).alias(f"_earned_{n}"),
            F.sum(F.when(inside, F.col("points_spent")).otherwise(0)).alias(f"_spent_{n}"),
            F.sum(F.when(inside, F.col("points_abs"))).alias(f"_abs_{n}"),
            F.sum(F.when(inside, F.col("engaged_minutes")).otherwise(0.0)).alias(f"_minutes_{n}"),
            F.avg(F.when(inside, F.col("engaged_minutes"))).alias(f"_avg_minutes_{n}"),
        ]
    panel_entry = F.struct(day.alias("day"), F.col("txn_count").alias("txn_count"))
    aggs.append(
        F.collect_list(F.when(in_trailing_window(day, as_of, cfg.panel_days), panel_entry)).alias(
            "_panel"
        )
    )
    gap = F.col("gap_days")
    aggs += [
        F.count(gap).alias("_gap_n"),
        F.avg(gap).alias("_gap_mean"),
        F.median(gap).alias("_gap_median"),
        F.max(gap).alias("_gap_max"),
        F.stddev_samp(gap).alias("_gap_std"),
        F.count_if(gap > cfg.long_gap_days).alias("_long_gaps"),
    ]
    return history.groupBy(*KEYS).agg(*aggs)


def customer_history_by_window(daily: DataFrame, dates, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The same partials as ``customer_history`` for many dates, in one pass.

    Each customer's daily rows are stacked with one grid row per listed date
    after the customer's first active day, ordered by date, and every
    partial is a window aggregate over a range frame ending the day before
    the grid row: unbounded for lifetime values, ``N`` days for window
    ``N``.  Work per customer is proportional to its active days plus the
    listed dates, instead of their product.

    The sequence comes from one pass over the daily rows: each active day
    yields itself and the listed dates after it up to the customer's next
    active day (all later dates for the last one), so every date after the
    first active day appears once, and the customer partitioning carries
    through to the window.  Days from the last date on are left out.  ``daily`` must
    carry ``next_day`` (see ``daily.with_gaps``).

    Gap medians need the gaps themselves: one list per customer is joined to
    its listed dates, and each date takes the part before it.  That reads
    ``daily`` a second time, so callers checkpoint it first.
    """
    listed = sorted(set(dates))
    daily = daily.where(F.col("day") < F.lit(listed[-1]))
    t = F.col("_t")
    owned = F.filter(
        F.array(*[F.lit(d) for d in listed]),
        lambda d: (d > F.col("day")) & (F.col("next_day").isNull() | (d <= F.col("next_day"))),
    )
    entries = F.concat(
        F.array(F.struct(F.lit(False).alias("grid"), F.unix_date("day").alias("t"))),
        F.transform(owned, lambda d: F.struct(F.lit(True).alias("grid"), F.unix_date(d).alias("t"))),
    )
    values = [c for c in daily.columns if c not in ("customer_id", "prev_day", "next_day")]
    stacked = daily.select("customer_id", *values, F.explode(entries).alias("_e")).select(
        "customer_id",
        F.col("_e.t").alias("_t"),
        F.col("_e.grid").alias("_grid"),
        *[F.when(~F.col("_e.grid"), F.col(c)).alias(c) for c in values],
    )
    ordered = Window.partitionBy("customer_id").orderBy(t)
    life = ordered.rangeBetween(Window.unboundedPreceding, -1)

    def last(n: int):
        return ordered.rangeBetween(-n, -1)

    day = F.col("day")
    cols: list[Column] = [
        F.min(day).over(life).alias("_first_day"),
        F.max(day).over(life).alias("_last_day"),
        F.count(day).over(life).alias("_active_days"),
        F.sum("txn_count").over(life).alias("_txn_count"),
        *[
            F.sum(F.when(F.dayofweek(day) == k, F.col("row_count")).otherwise(0)).over(life).alias(f"_rows_dow_{k}")
            for k in range(1, 8)
        ],
        *[F.sum(f"rows_{name}").over(life).alias(f"_rows_{name}") for name, _, _ in DAYPARTS],
        F.sum("line_count").over(life).alias("_line_count"),
        *[F.sum(f"lines_{sl}").over(life).alias(f"_lines_{sl}") for sl in cfg.product_slugs],
        F.sum("points_net").over(life).alias("_points_net"),
        F.sum("points_abs").over(life).alias("_points_abs"),
        F.sum("points_earned").over(life).alias("_points_earned"),
        F.sum("points_spent").over(life).alias("_points_spent"),
        F.sum("engaged_minutes").over(life).alias("_minutes"),
        F.avg("engaged_minutes").over(life).alias("_avg_minutes"),
    ]
    for n in cfg.windows:
        w = last(n)
        cols += [
            F.sum("txn_count").over(w).alias(f"_txn_{n}"),
            F.count(day).over(w).alias(f"_days_{n}"),
            (F.count(day).over(life) > F.count(day).over(w)).cast("int").alias(f"_older_{n}"),
            F.coalesce(F.sum("points_earned").over(w), F.lit(0).cast("bigint")).alias(f"_earned_{n}"),
            F.coalesce(F.sum("points_spent").over(w), F.lit(0).cast("bigint")).alias(f"_spent_{n}"),
            F.sum("points_abs").over(w).alias(f"_abs_{n}"),
            F.coalesce(F.sum("engaged_minutes").over(w), F.lit(0.0)).alias(f"_minutes_{n}"),
            F.avg("engaged_minutes").over(w).alias(f"_avg_minutes_{n}"),
        ]
    entry = F.when(~F.col("_grid"), F.struct(day.alias("day"), F.col("txn_count").alias("txn_count")))
    cols.append(F.collect_list(entry).over(last(cfg.panel_days)).alias("_panel"))
    gap = F.col("gap_days")
    cols += [
        F.count(gap).over(life).alias("_gap_n"),
        F.avg(gap).over(life).alias("_gap_mean"),
        F.max(gap).over(life).alias("_gap_max"),
        F.stddev_samp(gap).over(life).alias("_gap_std"),
        F.sum(F.when(gap > cfg.long_gap_days, 1).otherwise(0)).over(life).cast("bigint").alias("_long_gaps"),
    ]
    return (
        stacked.select("customer_id", "_t", "_grid", *cols)
        .where(F.col("_grid"))
        .join(_customer_gaps(daily), "customer_id", "left")
        .withColumn("_gap_list", F.sort_array(F.slice("_gaps", F.lit(1), F.col("_gap_n").cast("int"))))
        .withColumn("_gap_median", _sorted_median(F.col("_gap_list")))
        .select(F.date_from_unix_date("_t").alias("as_of"), "customer_id", *_history_columns(cfg))
    )


def _customer_gaps(daily: DataFrame) -> DataFrame:
    """All gaps of each customer in day order, so that a date's earlier gaps are the first ``_gap_n``."""
    by_day = F.sort_array(F.collect_list(F.struct("day", "gap_days")))
    return daily.where(F.col("gap_days").isNotNull()).groupBy("customer_id").agg(by_day["gap_days"].alias("_gaps"))


def _sorted_median(arr: Column) -> Column:
    """Median of a sorted numeric array: the middle value, or the mean of the two middle ones."""
    n = F.size(arr)
    upper = F.element_at(arr, (n / 2).cast("int") + 1).cast("double")
    lower = F.element_at(arr, F.greatest((n / 2).cast("int"), F.lit(1))).cast("double")
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, upper).otherwise((lower + upper) / 2.0)


def _history_columns(cfg: FeatureConfig) -> list[str]:
    names = ["_first_day", "_last_day", "_active_days", "_txn_count"]
    names += [f"_rows_dow_{k}" for k in range(1, 8)] + [f"_rows_{n}" for n, _, _ in DAYPARTS]
    names += ["_line_count"] + [f"_lines_{sl}" for sl in cfg.product_slugs]
    names += ["_points_net", "_points_abs", "_points_earned", "_points_spent", "_minutes", "_avg_minutes"]
    for n in cfg.windows:
        names += [f"_txn_{n}", f"_days_{n}", f"_older_{n}", f"_earned_{n}", f"_spent_{n}", f"_abs_{n}"]
        names += [f"_minutes_{n}", f"_avg_minutes_{n}"]
    names += ["_panel", "_gap_n", "_gap_mean", "_gap_median", "_gap_max", "_gap_std", "_long_gaps"]
    return names


# --- feature families: projections of ``customer_history`` -----------------


def tenure_recency_cols() -> list[Column]:
    return [
        F.datediff(F.col("as_of"), F.col("_first_day")).alias("tenure_days"),
        F.datediff(F.col("as_of"), F.col("_last_day")).alias("recency_days"),
    ]


def txn_frequency_cols() -> list[Column]:
    return [
        F.col("_txn_count").alias("txn_count"),
        ratio(F.col("_txn_count"), F.col("_active_days")).alias("txn_per_day"),
    ]


def weekday_cols() -> list[Column]:
    return [ratio(F.col(f"_rows_dow_{k}"), F.col("_txn_count")).alias(f"share_dow_{k}") for k in range(1, 8)]


def daypart_cols() -> list[Column]:
    return [ratio(F.col(f"_rows_{name}"), F.col("_txn_count")).alias(f"share_{name}") for name, _, _ in DAYPARTS]


def product_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[Column]:
    return [
        ratio(F.col(f"_lines_{s}"), F.col("_line_count")).alias(f"share_product_{s}")
        for s in cfg.product_slugs
    ]


def trailing_frequency_cols(cfg: FeatureConfig = DEFAULT_CONFIG, count_older: bool | None = None) -> list[Column]:
    older = cfg.count_older if count_older is None else count_older
    cols = []
    for n in cfg.windows:
        txns = F.col(f"_txn_{n}") + (F.col(f"_older_{n}") if older else F.lit(0))
        cols.append(ratio_or_zero(txns, F.col(f"_days_{n}")).alias(f"txn_per_day_{n}d"))
    return cols


def points_totals_cols() -> list[Column]:
    return [
        F.col("_points_net").alias("points_net"),
        F.col("_points_abs").alias("points_abs"),
        F.col("_points_earned").alias("points_earned"),
        F.col("_points_spent").alias("points_spent"),
    ]


def trailing_points_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[Column]:
    cols = []
    for n in cfg.windows:
        cols += [
            F.col(f"_earned_{n}").alias(f"points_earned_{n}d"),
            F.col(f"_spent_{n}").alias(f"points_spent_{n}d"),
        ]
    return cols


def points_intensity_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[Column]:
    return [ratio(F.col("_points_abs"), F.col("_active_days")).alias("points_per_day")] + [
        ratio_or_zero(F.col(f"_abs_{n}"), F.col(f"_days_{n}")).alias(f"points_per_day_{n}d")
        for n in cfg.windows
    ]


def engagement_total_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[Column]:
    return [F.col("_minutes").alias("engaged_minutes")] + [
        F.col(f"_minutes_{n}").alias(f"engaged_minutes_{n}d") for n in cfg.windows
    ]


def engagement_average_cols(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[Column]:
    return [F.col("_avg_minutes").alias("avg_minutes")] + [
        F.col(f"_avg_minutes_{n}").alias(f"avg_minutes_{n}d") for n in cfg.windows
    ]


def gap_cols() -> list[Column]:
    has_gap = F.col("_gap_n") > 0
    return [
        F.col("_gap_mean").alias("gap_mean"),
        F.col("_gap_median").alias("gap_median"),
        F.col("_gap_max").alias("gap_max"),
        F.when(has_gap, F.coalesce(F.col("_gap_std"), F.lit(0.0))).alias("gap_std"),
        F.when(has_gap, F.col("_long_gaps")).alias("long_gap_count"),
    ]


# --- momentum panel ---------------------------------------------------------


def panel_calendar(days: DataFrame, spine: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per snapshot date, the sorted panel days.

    ``observed``: the days in ``[as_of - panel_days, as_of)`` on which any
    customer was active (``days`` holds one row per active calendar day).
    ``continuous``: every calendar day of that range.  The result has one
    row per spine date and at most ``panel_days`` days per row.
    """
    as_of = F.col("as_of")
    if cfg.calendar == "continuous":
        return spine.select(
            "as_of",
            F.sequence(
                F.date_sub(as_of, cfg.panel_days), F.date_sub(as_of, 1), F.expr("INTERVAL 1 DAY")
            ).alias("_calendar"),
        )
    in_range = (F.col("day") < as_of) & in_trailing_window(F.col("day"), as_of, cfg.panel_days)
    observed = (
        days.join(F.broadcast(spine), in_range)
        .groupBy("as_of")
        .agg(F.sort_array(F.collect_set("day")).alias("_calendar"))
    )
    return spine.join(observed, "as_of", "left").select(
        "as_of", F.coalesce(F.col("_calendar"), F.array().cast("array<date>")).alias("_calendar")
    )


def with_panel(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds ``_counts`` (zero-filled count per calendar day) and ``_deltas``.

    ``calendar`` has one row per snapshot date, bounded by the spine, and is
    broadcast.
    """
    by_day = F.map_from_entries(F.col("_panel"))
    counts = F.transform(
        F.col("_calendar"), lambda c: F.coalesce(F.try_element_at(by_day, c), F.lit(0).cast("bigint"))
    )
    deltas = F.filter(
        F.transform(counts, lambda x, i: F.when(i > 0, x - F.element_at(counts, i))),
        lambda d: d.isNotNull(),
    )
    joined = history.join(F.broadcast(calendar), "as_of", "left")
    return joined.select("*", counts.alias("_counts"), deltas.alias("_deltas"))


def _sum_if(arr: Column, keep, value) -> Column:
    picked = F.transform(F.filter(arr, keep), value)
    return F.when(
        F.size(picked) > 0,
        F.aggregate(picked, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
    )


def momentum_exprs(cfg: FeatureConfig = DEFAULT_CONFIG, empty_as_zero: bool | None = None) -> dict[str, Column]:
    """delta_days, gains (G), losses (L) and net_gain; NULL when there is no delta."""
    zero = cfg.empty_as_zero if empty_as_zero is None else empty_as_zero
    deltas = F.col("_deltas")
    has = F.size(deltas) > 0
    gains = _sum_if(deltas, lambda d: d > 0, lambda d: d)
    losses = _sum_if(deltas, lambda d: d < 0, lambda d: -d)
    if zero:
        gains = F.coalesce(gains, F.lit(0).cast("bigint"))
        losses = F.coalesce(losses, F.lit(0).cast("bigint"))
    net = F.aggregate(deltas, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return {
        "delta_days": F.when(has, F.size(deltas).cast("bigint")),
        "gains": F.when(has, gains),
        "losses": F.when(has, losses),
        "net_gain": F.when(has, net),
    }


def momentum_cols(cfg: FeatureConfig = DEFAULT_CONFIG, empty_as_zero: bool | None = None) -> list[Column]:
    return [e.alias(n) for n, e in momentum_exprs(cfg, empty_as_zero).items()]


def rsi_cols(gains: Column | None = None, losses: Column | None = None) -> list[Column]:
    """Raw, smoothed and guarded RSI of ``gains`` and ``losses`` (columns of those names by default)."""
    g = F.col("gains") if gains is None else gains
    l = F.col("losses") if losses is None else losses
    return [
        rsi_raw(g, l).alias("rsi_raw"),
        rsi_smoothed(g, l).alias("rsi_smoothed"),
        rsi_guarded(g, l).alias("rsi_guarded"),
    ]


# --- the 51 stored features ---------------------------------------------------


def feature_names(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[str]:
    names = ["tenure_days", "recency_days", "txn_count", "txn_per_day"]
    names += [f"share_dow_{k}" for k in range(1, 8)]
    names += [f"share_{name}" for name, _, _ in DAYPARTS]
    names += [f"share_product_{s}" for s in cfg.product_slugs]
    names += [f"txn_per_day_{n}d" for n in cfg.windows]
    names += ["points_net", "points_abs", "points_earned", "points_spent"]
    for n in cfg.windows:
        names += [f"points_earned_{n}d", f"points_spent_{n}d"]
    names += ["points_per_day"] + [f"points_per_day_{n}d" for n in cfg.windows]
    names += ["engaged_minutes", "rsi_raw", "rsi_smoothed", "rsi_guarded", "net_gain"]
    names += ["gap_mean", "gap_median", "gap_max", "gap_std", "long_gap_count"]
    return names


def snapshot_columns(paneled: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored row: as_of, customer_id and the 51 features in order, in one projection."""
    m = momentum_exprs(cfg)
    cols = (
        tenure_recency_cols()
        + txn_frequency_cols()
        + weekday_cols()
        + daypart_cols()
        + product_cols(cfg)
        + trailing_frequency_cols(cfg)
        + points_totals_cols()
        + trailing_points_cols(cfg)
        + points_intensity_cols(cfg)
        + [F.col("_minutes").alias("engaged_minutes")]
        + rsi_cols(m["gains"], m["losses"])
        + [m["net_gain"].alias("net_gain")]
        + gap_cols()
    )
    out = paneled.select(*KEYS, *cols)
    if out.columns[2:] != feature_names(cfg):
        raise AssertionError("feature columns out of order")
    return out


# Stored types: day counts are int, counts and point sums bigint, the rest double.
_INT_FEATURES = {"tenure_days", "recency_days", "gap_max"}


def _is_long_feature(name: str) -> bool:
    return (
        name in ("txn_count", "net_gain", "long_gap_count")
        or (name.startswith("points_") and not name.startswith("points_per_day"))
    )


def feature_schema(cfg: FeatureConfig = DEFAULT_CONFIG) -> T.StructType:
    fields = [T.StructField("as_of", T.DateType()), T.StructField("customer_id", T.StringType())]
    for name in feature_names(cfg):
        if name in _INT_FEATURES:
            kind = T.IntegerType()
        elif _is_long_feature(name):
            kind = T.LongType()
        else:
            kind = T.DoubleType()
        fields.append(T.StructField(name, kind))
    return T.StructType(fields)
