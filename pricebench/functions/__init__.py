"""Column expressions: rounding, cleaning and text parsing."""

from pricebench.functions.numeric import (
    clean_double,
    exact_mean,
    mean_rounded,
    round_decimal,
    round_half_even,
    safe_pct,
)
from pricebench.functions.text import (
    has_delivery_fee,
    has_price,
    normalize_zone,
    parse_delivery_fee,
    parse_eta_minutes,
    parse_price,
    platform_slug,
)

__all__ = [
    "clean_double",
    "exact_mean",
    "mean_rounded",
    "round_decimal",
    "round_half_even",
    "safe_pct",
    "has_delivery_fee",
    "has_price",
    "normalize_zone",
    "parse_delivery_fee",
    "parse_eta_minutes",
    "parse_price",
    "platform_slug",
]
