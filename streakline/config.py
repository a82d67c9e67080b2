"""Feature definitions and their options.

The defaults reproduce the feature store's historical values.  The options
named here switch on corrected readings of the same features without
changing any code path.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Catalog names of the five products whose share of a customer's product
# lines is a feature, in output order.
DEFAULT_PRODUCT_NAMES = (
    "Chat Message",
    "Roll Call",
    "Redeem Sticker",
    "Watch Streak",
    "Points Transfer",
)

# Trailing windows, in days, for the windowed features.
DEFAULT_WINDOWS = (7, 14, 28, 56)


def slug(name: str) -> str:
    """Column-safe lower-case form of a product name."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


@dataclass(frozen=True)
class FeatureConfig:
    """Everything that parameterises a feature snapshot.

    grain:          "line" counts a transaction once per product line in row
                    counts and point sums (the stored history); "transaction"
                    counts it once.
    count_older:    adds 1 to a window's transaction count when the customer
                    has history older than the window.
    empty_as_zero:  gains and losses with no terms are 0 instead of NULL.
    calendar:       "observed" builds the momentum panel from days on which
                    anyone was active; "continuous" uses every calendar day.
    """

    windows: tuple[int, ...] = DEFAULT_WINDOWS
    product_names: tuple[str, ...] = DEFAULT_PRODUCT_NAMES
    panel_days: int = 8
    long_gap_days: int = 28
    grain: str = "line"
    count_older: bool = True
    empty_as_zero: bool = False
    calendar: str = "observed"

    def __post_init__(self) -> None:
        if self.grain not in ("line", "transaction"):
            raise ValueError(f"grain must be 'line' or 'transaction', not {self.grain!r}")
        if self.calendar not in ("observed", "continuous"):
            raise ValueError(f"calendar must be 'observed' or 'continuous', not {self.calendar!r}")
        if not self.windows or min(self.windows) < 1:
            raise ValueError("windows must be positive day counts")
        if len({slug(n) for n in self.product_names}) != len(self.product_names):
            raise ValueError("product names must have distinct column slugs")

    @property
    def product_slugs(self) -> tuple[str, ...]:
        return tuple(slug(n) for n in self.product_names)


DEFAULT_CONFIG = FeatureConfig()
