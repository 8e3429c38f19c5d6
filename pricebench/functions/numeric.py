"""Numeric helpers that keep rounding and division identical everywhere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_double(c: Column | str) -> Column:
    """A double column with NaN turned into null (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale by 10^places, round to the nearest integer with ties to even, unscale.

    This is the rounding the reports have always used (scale, ``rint``,
    unscale). Spark's ``round`` rounds ties away from zero and ``bround``
    rounds the decimal value, so 1.015 would give 1.02 with both, where the
    scaled double 101.49999... gives 1.01 here.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100, null when the denominator is 0 or null."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0))) * F.lit(100.0)


# Means are summed as exact decimals, so the result does not depend on row order
# or partitioning; they are then rounded like every other value.
EXACT_TYPE = "decimal(38,9)"
#: Larger numbers are misreadings, not money or minutes.
LARGEST_AMOUNT = 1e12


def exact_amount(c: Column) -> Column:
    """A number as an exact decimal. Infinite and impossibly large ones are unknown: they
    would fail a sum, or drown all others in it."""
    return F.when(F.abs(c) <= LARGEST_AMOUNT, c).cast(EXACT_TYPE)


def exact_mean(c: Column | str) -> Column:
    """Aggregate: mean of the known values, from an exact decimal sum
    (divided to 9 places, half up); null when there are none."""
    amount = exact_amount(F.col(c) if isinstance(c, str) else c)
    return F.sum(amount) / F.count(amount)


def round_decimal(c: Column, places: int) -> Column:
    """A decimal turned into a double and rounded by :func:`round_half_even`."""
    return round_half_even(c.cast("double"), places)


def mean_rounded(c: Column | str, places: int) -> Column:
    """Aggregate: exact mean rounded half to even at ``places``."""
    return round_decimal(exact_mean(c), places)


def mean_units_sql(x: str) -> str:
    """DuckDB twin of :func:`exact_mean`, in integer units of 10^-9 (non-negative values)."""
    u = f"CAST(sum(CAST({x} AS DECIMAL(38,9))) * 1000000000 AS HUGEINT)"
    n = f"CAST(count({x}) AS HUGEINT)"
    return f"(CASE WHEN count({x}) > 0 THEN (({u}) * 2 + {n}) // ({n} * 2) END)"


def mean_raw_sql(x: str) -> str:
    """DuckDB twin of ``exact_mean(x)`` cast to double."""
    return f"(CAST({mean_units_sql(x)} AS DOUBLE) / 1000000000)"


def mean_rounded_sql(x: str, places: int) -> str:
    """DuckDB twin of :func:`mean_rounded`."""
    return f"(round_even({mean_raw_sql(x)} * {10**places}, 0) / {10**places})"
