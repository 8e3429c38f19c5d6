"""Parsers for captured text, as built-in column expressions.

Prices, fees and delivery times arrive as display text. Each parser is a
composition of ``translate`` / ``regexp_extract`` / ``try_cast`` so it runs
inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First unsigned decimal number, optionally after a dollar sign; only ASCII digits.
PRICE_PATTERN = r"\$?([0-9]+\.?[0-9]*)"
# First "a - b" range; white space is any Unicode white space (no-break space included).
ETA_RANGE_PATTERN = r"(?U)([0-9]+)\s*-\s*([0-9]+)"
# First run of ASCII digits.
FIRST_INTEGER_PATTERN = r"([0-9]+)"
# Words that mean free delivery, matched in any letter case.
FREE_DELIVERY_PATTERN = r"(?i)(gratis|free)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(text: Column | str) -> Column:
    """Amount in a price text: commas and ASCII spaces are deleted, then the
    first number is read. '$1,299.50' -> 1299.5, '2 x $99' -> 2, 'Gratis' -> null."""
    compact = F.translate(_col(text), ", ", "")
    digits = F.regexp_extract(compact, PRICE_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("double")


def parse_delivery_fee(text: Column | str) -> Column:
    """Delivery fee: 0.0 when the text says free delivery, else the price read."""
    t = _col(text)
    return F.when(t.rlike(FREE_DELIVERY_PATTERN), F.lit(0.0)).otherwise(parse_price(t))


def has_price(text: Column | str) -> Column:
    """Whether :func:`parse_price` reads an amount: any ASCII digit gives one."""
    return _col(text).rlike("[0-9]")


def has_delivery_fee(text: Column | str) -> Column:
    """Whether :func:`parse_delivery_fee` reads an amount."""
    return has_price(text) | _col(text).rlike(FREE_DELIVERY_PATTERN)


def parse_eta_minutes(text: Column | str) -> Column:
    """Minutes in a delivery-time text: the midpoint (rounded down) of the first
    'a - b' range, else the first integer, else null. An en dash is no range."""
    t = _col(text)
    lo = F.nullif(F.regexp_extract(t, ETA_RANGE_PATTERN, 1), F.lit("")).try_cast("bigint")
    hi = F.nullif(F.regexp_extract(t, ETA_RANGE_PATTERN, 2), F.lit("")).try_cast("bigint")
    first = F.nullif(F.regexp_extract(t, FIRST_INTEGER_PATTERN, 1), F.lit("")).try_cast("bigint")
    midpoint = F.floor((lo + hi) / F.lit(2))
    return F.coalesce(midpoint, first).try_cast("int")


def normalize_zone(zone: Column | str) -> Column:
    """Zone code trimmed of white space and lower-cased ('WEALTHY ' -> 'wealthy')."""
    return F.lower(F.regexp_replace(_col(zone), r"(?U)^\s+|\s+$", ""))


def platform_slug(platform: Column | str) -> Column:
    """Output name of a platform: lower case, each space replaced by '_'."""
    return F.replace(F.lower(_col(platform)), F.lit(" "), F.lit("_"))
