"""Row-level operators over the observation table: conform, select, tag, check.

All of them are narrow (no shuffle) except ``dedupe_observations`` and
``latest_observation_per_cell``, which aggregate with map-side combining so a
hot address or product never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebench.functions import clean_double, normalize_zone
from pricebench.schema import DOUBLE_COLUMNS, OBSERVATION_COLUMNS, ZONES


def conform(obs: DataFrame) -> DataFrame:
    """Canonical form: zones trimmed and lower-cased, NaN as null, null success as false.

    Idempotent, and zone case never matters after it.
    """
    exprs = []
    for name in OBSERVATION_COLUMNS:
        if name == "zone_type":
            exprs.append(normalize_zone(F.col(name)).alias(name))
        elif name in DOUBLE_COLUMNS:
            exprs.append(clean_double(F.col(name)).alias(name))
        elif name == "scrape_success":
            exprs.append(F.coalesce(F.col(name), F.lit(False)).alias(name))
        else:
            exprs.append(F.col(name))
    return obs.select(*exprs)


def _present(name: str) -> Column:
    c = F.col(name)
    if name in DOUBLE_COLUMNS:
        return clean_double(c).isNotNull()
    return c.isNotNull()


def successful(obs: DataFrame, require: Sequence[str] = ()) -> DataFrame:
    """Rows with scrape_success true and, for each required metric, a value (NaN is none)."""
    cond = F.col("scrape_success") == F.lit(True)
    for name in require:
        cond = cond & _present(name)
    return obs.where(cond)


def filter_observations(
    obs: DataFrame,
    platforms: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
    products: Sequence[str] | None = None,
    zone_types: Sequence[str] | None = None,
) -> DataFrame:
    """AND of four IN-lists, exact and case-sensitive.

    ``None`` keeps everything (nulls included); an empty list keeps nothing;
    a null value is in no list.
    """
    cond = F.lit(True)
    for column, values in (
        ("platform", platforms),
        ("city", cities),
        ("product_name", products),
        ("zone_type", zone_types),
    ):
        if values is None:
            continue
        values = list(values)
        if not values:
            cond = F.lit(False)
        else:
            cond = cond & F.coalesce(F.col(column).isin(values), F.lit(False))
    return obs.where(cond)


def is_focal(focal: str) -> Column:
    """True when platform equals focal exactly; false for other and null platforms."""
    return F.col("platform").eqNullSafe(F.lit(focal))


def tag_side(obs: DataFrame, focal: str) -> DataFrame:
    """Marks each row as focal (true) or rival (false, null platforms included)."""
    return obs.select(
        "platform",
        "address_label",
        "product_name",
        "scrape_timestamp",
        "scrape_success",
        is_focal(focal).alias("is_focal"),
    )


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """Exact repeats removed: one row per distinct 16-field record (null = null, NaN = NaN)."""
    return obs.select(*OBSERVATION_COLUMNS).dropDuplicates()


# Rules a stored observation must satisfy, in report order.
VALIDATION_RULES = (
    "null_platform",
    "success_without_price",
    "price_without_success",
    "total_mismatch",
    "unknown_zone",
)
TOTAL_TOLERANCE = 0.005


def _broken_rules() -> Column:
    price = clean_double("product_price")
    total = clean_double("total_final_price")
    fees = F.coalesce(clean_double("delivery_fee"), F.lit(0.0)) + F.coalesce(
        clean_double("service_fee"), F.lit(0.0)
    )
    success = F.coalesce(F.col("scrape_success"), F.lit(False))
    checks = {
        "null_platform": F.col("platform").isNull(),
        "success_without_price": success & price.isNull(),
        "price_without_success": price.isNotNull() & ~success,
        "total_mismatch": price.isNotNull()
        & (total.isNull() | (F.abs(total - (price + fees)) > F.lit(TOTAL_TOLERANCE))),
        "unknown_zone": ~F.coalesce(normalize_zone("zone_type").isin(list(ZONES)), F.lit(False)),
    }
    flagged = F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_RULES])
    return F.filter(flagged, lambda r: r.isNotNull())


def with_broken_rules(obs: DataFrame) -> DataFrame:
    """Adds ``broken_rules``: the array of rules each row breaks (empty when clean)."""
    return obs.withColumn("broken_rules", _broken_rules())


def validate_observations(obs: DataFrame) -> DataFrame:
    """One row per (row, broken rule), with the row's identifying fields."""
    return with_broken_rules(obs).select(
        "platform",
        "address_label",
        "product_name",
        "scrape_timestamp",
        F.explode("broken_rules").alias("rule"),
    )


def clean_rows(obs: DataFrame) -> DataFrame:
    """Rows that break no rule."""
    return with_broken_rules(obs).where(F.size("broken_rules") == 0).drop("broken_rules")


CELL_KEYS = ("platform", "address_label", "product_name")


def _preference_key() -> Column:
    """Sort key whose minimum is the row to keep for a cell: latest time first,
    then success, then the larger price, then the smaller error message (nulls last).
    NaN prices count as unknown. The remaining fields make the choice deterministic."""
    price = clean_double("product_price")
    return F.struct(
        F.col("scrape_timestamp").isNull().alias("k_no_time"),
        (-F.unix_micros("scrape_timestamp")).alias("k_time"),
        (~F.coalesce(F.col("scrape_success"), F.lit(False))).alias("k_failed"),
        price.isNull().alias("k_no_price"),
        (-price).alias("k_price"),
        F.col("error_message").isNull().alias("k_no_error"),
        F.col("error_message").alias("k_error"),
        F.struct(*OBSERVATION_COLUMNS).alias("row"),
    )


def latest_observation_per_cell(obs: DataFrame) -> DataFrame:
    """The current observation per (platform, address_label, product_name).

    A grouped ``min`` over a preference struct: partial aggregation combines
    rows map-side, so even the hottest cell moves one row per task.
    """
    best = (
        obs.where(F.col("platform").isNotNull())
        .groupBy(*CELL_KEYS)
        .agg(F.min(_preference_key()).alias("best"))
    )
    return best.select(
        *CELL_KEYS,
        *[F.col(f"best.row.{c}").alias(c) for c in OBSERVATION_COLUMNS if c not in CELL_KEYS],
    )


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merges new observations into a current-per-cell table: new cells are
    inserted, cells with an older timestamp are replaced."""
    cols = list(CELL_KEYS) + [c for c in OBSERVATION_COLUMNS if c not in CELL_KEYS]
    both = current.select(*OBSERVATION_COLUMNS).unionByName(updates.select(*OBSERVATION_COLUMNS))
    return latest_observation_per_cell(both).select(*cols)


_COLS_SQL = ", ".join(OBSERVATION_COLUMNS)
_ZONE_SQL = "lower(regexp_replace(zone_type, '^\\s+|\\s+$', '', 'g'))"


def _nan_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


CONFORM_RECORDS_SQL = "SELECT " + ", ".join(
    f"{_ZONE_SQL} AS zone_type"
    if c == "zone_type"
    else f"{_nan_sql(c)} AS {c}"
    if c in DOUBLE_COLUMNS
    else "coalesce(scrape_success, false) AS scrape_success"
    if c == "scrape_success"
    else c
    for c in OBSERVATION_COLUMNS
) + " FROM observations"

SUCCESSFUL_OBSERVATIONS_SQL = f"SELECT {_COLS_SQL} FROM observations WHERE scrape_success"
FILTER_OBSERVATIONS_SQL = f"SELECT {_COLS_SQL} FROM observations"
TAG_SIDE_SQL = """
SELECT platform, address_label, product_name, scrape_timestamp, scrape_success,
       platform IS NOT DISTINCT FROM 'Prontito' AS is_focal
FROM observations"""
DEDUPE_OBSERVATIONS_SQL = f"SELECT DISTINCT {_COLS_SQL} FROM observations"
VALIDATE_OBSERVATIONS_SQL = f"""
WITH o AS (
  SELECT platform, address_label, product_name, scrape_timestamp, coalesce(scrape_success, false) AS ok,
         {_nan_sql('product_price')} AS p, {_nan_sql('total_final_price')} AS t,
         coalesce({_nan_sql('delivery_fee')}, 0) + coalesce({_nan_sql('service_fee')}, 0) AS fees,
         {_ZONE_SQL} AS z
  FROM observations)
SELECT platform, address_label, product_name, scrape_timestamp, 'null_platform' AS rule FROM o WHERE platform IS NULL
UNION ALL SELECT platform, address_label, product_name, scrape_timestamp, 'success_without_price' FROM o
  WHERE ok AND p IS NULL
UNION ALL SELECT platform, address_label, product_name, scrape_timestamp, 'price_without_success' FROM o
  WHERE p IS NOT NULL AND NOT ok
UNION ALL SELECT platform, address_label, product_name, scrape_timestamp, 'total_mismatch' FROM o
  WHERE p IS NOT NULL AND (t IS NULL OR abs(t - (p + fees)) > 0.005)
UNION ALL SELECT platform, address_label, product_name, scrape_timestamp, 'unknown_zone' FROM o
  WHERE z IS NULL OR z NOT IN ('wealthy', 'middle', 'popular')
"""
LATEST_OBSERVATION_PER_CELL_SQL = f"""
SELECT platform, address_label, product_name, city, zone_type, product_id, product_price, delivery_fee,
       service_fee, estimated_delivery_minutes, active_promotions, total_final_price, restaurant_name,
       scrape_timestamp, scrape_success, error_message
FROM (SELECT DISTINCT * FROM observations WHERE platform IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY platform, address_label, product_name
                           ORDER BY scrape_timestamp DESC, scrape_success DESC,
                                    {_nan_sql('product_price')} DESC NULLS LAST, error_message ASC NULLS LAST,
                                    {", ".join(c + " ASC NULLS FIRST" for c in OBSERVATION_COLUMNS)}) = 1
"""
