"""Captured offer text to typed values.

Each parser is a built-in expression (see :mod:`pricebench.functions.text`),
so a table of captured texts is normalized in one narrow, code-generated
projection with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.functions import parse_delivery_fee, parse_eta_minutes, parse_price


def normalize_prices(texts: DataFrame, text_col: str = "price_text") -> DataFrame:
    """(text_id, product_price) from captured price text."""
    return texts.select("text_id", parse_price(F.col(text_col)).alias("product_price"))


def normalize_etas(texts: DataFrame, text_col: str = "eta_text") -> DataFrame:
    """(text_id, estimated_delivery_minutes) from captured delivery-time text."""
    return texts.select("text_id", parse_eta_minutes(F.col(text_col)).alias("estimated_delivery_minutes"))


def normalize_delivery_fees(texts: DataFrame, text_col: str = "delivery_fee_text") -> DataFrame:
    """(text_id, delivery_fee) from captured fee text; free delivery is 0."""
    return texts.select("text_id", parse_delivery_fee(F.col(text_col)).alias("delivery_fee"))


def normalize_service_fees(texts: DataFrame, text_col: str = "service_fee_text") -> DataFrame:
    """(text_id, service_fee) from captured service-fee text; no free keyword."""
    return texts.select("text_id", parse_price(F.col(text_col)).alias("service_fee"))


def with_totals(texts: DataFrame) -> DataFrame:
    """Every captured offer parsed, with total = price + delivery + service
    (unknown fees as 0; null without a price) and success = price present."""
    price = parse_price(F.col("price_text"))
    fee = parse_delivery_fee(F.col("delivery_fee_text"))
    svc = parse_price(F.col("service_fee_text"))
    parsed = texts.select(
        "text_id",
        "visit_id",
        "platform",
        "product_id",
        price.alias("product_price"),
        fee.alias("delivery_fee"),
        svc.alias("service_fee"),
        parse_eta_minutes(F.col("eta_text")).alias("estimated_delivery_minutes"),
        F.col("promo_text").alias("active_promotions"),
    )
    total = (
        F.col("product_price")
        + F.coalesce(F.col("delivery_fee"), F.lit(0.0))
        + F.coalesce(F.col("service_fee"), F.lit(0.0))
    )
    return parsed.withColumn("total_final_price", total).withColumn(
        "scrape_success", F.col("product_price").isNotNull()
    )


# Reference SQL (DuckDB, RE2 syntax). White space in ETA ranges is any Unicode white space.
_PRICE_SQL = (
    "TRY_CAST(nullif(regexp_extract(replace(replace({t}, ',', ''), ' ', ''), '\\$?([0-9]+\\.?[0-9]*)', 1), '') AS DOUBLE)"
)
_WS = "[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]*"
_ETA_RANGE = f"([0-9]+){_WS}-{_WS}([0-9]+)"
_ETA_SQL = (
    "TRY_CAST(coalesce(floor((TRY_CAST(nullif(regexp_extract({t}, '" + _ETA_RANGE + "', 1), '') AS BIGINT) + "
    "TRY_CAST(nullif(regexp_extract({t}, '" + _ETA_RANGE + "', 2), '') AS BIGINT)) / 2), "
    "TRY_CAST(nullif(regexp_extract({t}, '([0-9]+)', 1), '') AS BIGINT)) AS INTEGER)"
)
_FEE_SQL = "CASE WHEN regexp_matches({t}, '(?i)(gratis|free)') THEN 0.0 ELSE " + _PRICE_SQL + " END"

NORMALIZE_PRICES_SQL = f"SELECT text_id, {_PRICE_SQL.format(t='price_text')} AS product_price FROM offer_texts"
NORMALIZE_ETAS_SQL = (
    f"SELECT text_id, {_ETA_SQL.format(t='eta_text')} AS estimated_delivery_minutes FROM offer_texts"
)
NORMALIZE_DELIVERY_FEES_SQL = (
    f"SELECT text_id, {_FEE_SQL.format(t='delivery_fee_text')} AS delivery_fee FROM offer_texts"
)
NORMALIZE_SERVICE_FEES_SQL = (
    f"SELECT text_id, {_PRICE_SQL.format(t='service_fee_text')} AS service_fee FROM offer_texts"
)
WITH_TOTALS_SQL = f"""
WITH p AS (
  SELECT text_id, visit_id, platform, product_id,
         {_PRICE_SQL.format(t='price_text')} AS product_price,
         {_FEE_SQL.format(t='delivery_fee_text')} AS delivery_fee,
         {_PRICE_SQL.format(t='service_fee_text')} AS service_fee,
         {_ETA_SQL.format(t='eta_text')} AS estimated_delivery_minutes,
         promo_text AS active_promotions
  FROM offer_texts)
SELECT *, product_price + coalesce(delivery_fee, 0) + coalesce(service_fee, 0) AS total_final_price,
       product_price IS NOT NULL AS scrape_success
FROM p
"""
