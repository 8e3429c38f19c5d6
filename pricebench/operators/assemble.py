"""Batches of observations: union, fallback, and the collection grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.schema import OBSERVATION_COLUMNS


def combine_batches(*batches: DataFrame) -> DataFrame:
    """UNION ALL of batches by column name; a missing column is null; duplicates stay."""
    out = batches[0].select(*[c for c in OBSERVATION_COLUMNS if c in batches[0].columns])
    for b in batches[1:]:
        out = out.unionByName(b.select(*[c for c in OBSERVATION_COLUMNS if c in b.columns]), allowMissingColumns=True)
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).alias(c) for c in OBSERVATION_COLUMNS])


def fallback_if_no_success(obs: DataFrame, primary: str, fallback: str) -> DataFrame:
    """The primary platform's rows if any of them succeeded, else the fallback's rows,
    with ``is_fallback``. The decision is a scalar subquery evaluated once."""
    has_success = (
        obs.where((F.col("platform") == F.lit(primary)) & (F.col("scrape_success") == F.lit(True)))
        .select(F.lit(True).alias("ok"))
        .limit(1)
        .agg(F.coalesce(F.max("ok"), F.lit(False)).alias("ok"))
        .scalar()
    )
    chosen = F.when(has_success, F.col("platform") == F.lit(primary)).otherwise(
        F.col("platform") == F.lit(fallback)
    )
    return obs.where(F.coalesce(chosen, F.lit(False))).select(
        *OBSERVATION_COLUMNS, (~has_success).alias("is_fallback")
    )


def collection_grid(platforms: DataFrame, addresses: DataFrame, products: DataFrame, max_addresses: int = 3) -> DataFrame:
    """Enabled platforms x the first ``max_addresses`` addresses x every product.

    The grid is the product of three bounded inputs: platforms and products
    are fixed dimension tables and the addresses are cut to ``max_addresses``
    before the product is formed, so its size is known before it runs.
    """
    chosen = addresses.orderBy(F.col("position").asc()).limit(max_addresses).select(
        F.col("label").alias("address_label"), F.col("position").cast("bigint").alias("position"), "city", "zone_type"
    )
    enabled = F.broadcast(platforms.where(F.col("enabled")).select(F.col("name").alias("platform")))
    items = F.broadcast(products.select("product_id", "product_name"))
    return (
        enabled.crossJoin(chosen)
        .crossJoin(items)
        .select("platform", "address_label", "position", "city", "zone_type", "product_id", "product_name")
    )


def _address_attrs(addresses: DataFrame) -> DataFrame:
    return addresses.select(F.col("label").alias("address_label"), "city", "zone_type").dropDuplicates(
        ["address_label"]
    )


def failure_rows(snapshots: DataFrame, addresses: DataFrame, products: DataFrame) -> DataFrame:
    """For each visit that failed before products could be read, one row per product
    with null metrics, success false and the visit's error message.

    Addresses join on their label, one row per visit, before visits are
    multiplied by the fixed product list."""
    failed = snapshots.where(F.col("status") != F.lit("ok")).select(
        "visit_id", "platform", "address_label", "captured_at", "error_message"
    )
    items = F.broadcast(products.select("product_id", "product_name"))
    rows = failed.join(_address_attrs(addresses), "address_label", "left").crossJoin(items)
    none_d = F.lit(None).cast("double")
    return rows.select(
        "visit_id",
        "product_id",
        "platform",
        "address_label",
        "city",
        "zone_type",
        "product_name",
        none_d.alias("product_price"),
        none_d.alias("delivery_fee"),
        none_d.alias("service_fee"),
        F.lit(None).cast("int").alias("estimated_delivery_minutes"),
        F.lit(None).cast("string").alias("active_promotions"),
        none_d.alias("total_final_price"),
        F.lit(None).cast("string").alias("restaurant_name"),
        F.col("captured_at").alias("scrape_timestamp"),
        F.lit(False).alias("scrape_success"),
        "error_message",
    )


def assemble_observations(
    snapshots: DataFrame,
    addresses: DataFrame,
    products: DataFrame,
    offers: DataFrame,
    delivery: DataFrame,
) -> DataFrame:
    """Observation rows (with visit_id) for every visit: extracted offers of
    successful visits, with the visit's fees and ETA repeated on each product,
    address attributes, totals and success; plus the failure rows."""
    ok = snapshots.where(F.col("status") == F.lit("ok")).select(
        "visit_id", "platform", "address_label", "captured_at"
    )
    names = F.broadcast(products.select("product_id", "product_name"))
    visits = ok.join(_address_attrs(addresses), "address_label", "left").join(delivery, "visit_id", "left")
    rows = offers.join(visits, "visit_id").join(names, "product_id", "left")
    crashed = F.coalesce(F.col("crashed"), F.lit(False))
    fee = F.when(~crashed, F.col("delivery_fee"))
    svc = F.when(~crashed, F.col("service_fee"))
    eta = F.when(~crashed, F.col("estimated_delivery_minutes"))
    price = F.col("product_price")
    total = price + F.coalesce(fee, F.lit(0.0)) + F.coalesce(svc, F.lit(0.0))
    good = rows.select(
        "visit_id",
        "product_id",
        "platform",
        "address_label",
        "city",
        "zone_type",
        "product_name",
        price.alias("product_price"),
        fee.alias("delivery_fee"),
        svc.alias("service_fee"),
        eta.alias("estimated_delivery_minutes"),
        "active_promotions",
        total.alias("total_final_price"),
        F.when(~crashed, F.col("restaurant_name")).alias("restaurant_name"),
        F.col("captured_at").alias("scrape_timestamp"),
        price.isNotNull().alias("scrape_success"),
        "error_message",
    )
    return good.unionByName(failure_rows(snapshots, addresses, products))


_OBS_SQL = ", ".join(OBSERVATION_COLUMNS)
# Reference SQL (DuckDB) with the default parameters of the registered jobs.
FALLBACK_IF_NO_SUCCESS_SQL = f"""
WITH f AS (SELECT coalesce(bool_or(scrape_success), false) AS ok FROM observations WHERE platform = 'Prontito')
SELECT {_OBS_SQL}, NOT f.ok AS is_fallback FROM observations, f
WHERE CASE WHEN f.ok THEN platform = 'Prontito' ELSE platform = 'Comal Express' END
"""
COLLECTION_GRID_SQL = """
WITH a AS (SELECT * FROM addresses ORDER BY position LIMIT 3)
SELECT p.name AS platform, a.label AS address_label, CAST(a.position AS BIGINT) AS position, a.city, a.zone_type,
       pr.product_id, pr.product_name
FROM platforms p, a, products pr WHERE p.enabled
"""
FAILURE_ROWS_SQL = """
SELECT s.visit_id, pr.product_id, s.platform, s.address_label, a.city, a.zone_type, pr.product_name,
       NULL::DOUBLE AS product_price, NULL::DOUBLE AS delivery_fee, NULL::DOUBLE AS service_fee,
       NULL::INTEGER AS estimated_delivery_minutes, NULL::VARCHAR AS active_promotions,
       NULL::DOUBLE AS total_final_price, NULL::VARCHAR AS restaurant_name, s.captured_at AS scrape_timestamp,
       false AS scrape_success, s.error_message
FROM snapshots s CROSS JOIN products pr LEFT JOIN addresses a ON a.label = s.address_label
WHERE s.status <> 'ok'
"""


def combine_batches_sql(ingest_sql: str) -> str:
    return f"SELECT {_OBS_SQL} FROM observations UNION ALL SELECT {_OBS_SQL} FROM ({ingest_sql})"
