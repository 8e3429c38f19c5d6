"""The current price of every product: a small table that new observations are merged into.

A cell is one platform, address and product. It keeps two moments apart: when the
product was last seen with a price, and when it was last looked up at all. Both are
maxima, so rows may arrive late, twice or in any grouping without changing the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.functions import clean_double
from pricebench.sources.records import INGEST_RAW_RECORDS_SQL

CELL = ("platform", "address_label", "product_name")


def _newest(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy(*CELL).agg(F.max("priced").alias("priced"), F.max("last_checked_at").alias("last_checked_at"))
    return newest.select(
        *CELL, F.col("priced.product_price").alias("product_price"), F.col("priced.priced_at").alias("priced_at"), "last_checked_at"
    )


def current_prices(obs: DataFrame) -> DataFrame:
    """Per cell the latest known price (of equally late ones the highest), its time, and
    the time of the last check. NaN prices and prices of failed checks are unknown."""
    price = F.when(F.col("scrape_success"), clean_double("product_price"))
    priced = F.when(price.isNotNull(), F.struct(F.col("scrape_timestamp").alias("priced_at"), price.alias("product_price")))
    rows = obs.where(F.col("platform").isNotNull())
    return _newest(rows.select(*CELL, priced.alias("priced"), F.col("scrape_timestamp").alias("last_checked_at")))


def merge_current_prices(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Two tables of current prices as one."""
    both = current.unionByName(updates)
    priced = F.when(F.col("product_price").isNotNull(), F.struct("priced_at", "product_price"))
    return _newest(both.select(*CELL, priced.alias("priced"), "last_checked_at"))


# Reference SQL (DuckDB): stored observations and landed records together.
CURRENT_PRICES_SQL = f"""
WITH r AS (
  SELECT platform, address_label, product_name, scrape_timestamp AS t,
         CASE WHEN scrape_success AND NOT isnan(product_price) THEN product_price END AS p
  FROM (SELECT platform, address_label, product_name, scrape_timestamp, scrape_success, product_price FROM observations
        UNION ALL
        SELECT platform, address_label, product_name, scrape_timestamp, scrape_success, product_price
        FROM ({INGEST_RAW_RECORDS_SQL}))
  WHERE platform IS NOT NULL),
latest AS (SELECT platform, address_label, product_name, p AS product_price, t AS priced_at FROM r WHERE p IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY platform, address_label, product_name
                                      ORDER BY t DESC NULLS LAST, p DESC) = 1)
SELECT c.platform, c.address_label, c.product_name, l.product_price, l.priced_at, c.last_checked_at
FROM (SELECT platform, address_label, product_name, max(t) AS last_checked_at FROM r GROUP BY ALL) c
LEFT JOIN latest l ON l.platform = c.platform AND l.address_label IS NOT DISTINCT FROM c.address_label
                  AND l.product_name IS NOT DISTINCT FROM c.product_name
"""
