"""Column expressions shared by the operators (all built-in, JVM-side)."""

from streakline.functions.columns import (
    as_date,
    epoch_seconds,
    in_trailing_window,
    ratio,
    ratio_or_zero,
    rsi_raw,
    rsi_smoothed,
    rsi_guarded,
)

__all__ = [
    "as_date",
    "epoch_seconds",
    "in_trailing_window",
    "ratio",
    "ratio_or_zero",
    "rsi_raw",
    "rsi_smoothed",
    "rsi_guarded",
]
