"""Moments at which the focal platform starts to be clearly dearer than a rival.

Only records that change a platform's known price can start or end such a state, so
all others leave before prices of different platforms are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebench.sources.records import INGEST_RAW_RECORDS_SQL

CELL = ("address_label", "product_name")
SERIES = (*CELL, "platform")


def newest_prices(known: DataFrame, checks: DataFrame) -> DataFrame:
    """The known price of each platform, address and product once ``checks`` are added to ``known``.

    ``newest`` holds time, record and price of the latest check; of equally late ones the
    one with the highest record_id counts."""
    newest = F.struct("scrape_timestamp", "record_id", "product_price").alias("newest")
    return known.unionByName(checks.select(*SERIES, newest)).groupBy(*SERIES).agg(F.max("newest").alias("newest"))


def undercut_starts(known: DataFrame, checks: DataFrame, focal: str, min_gap_pct: float = 2.0) -> DataFrame:
    """The checks, taken in record_id order, after which the focal price is over ``min_gap_pct``
    percent above the lowest rival price for the same product and address, but was not just before.

    ``known`` holds the prices known before (see :func:`newest_prices`), ``checks`` priced
    observations with their record_id. Of equally cheap rivals the first by name is given.
    Without checks there are no rows."""
    newest = F.struct("scrape_timestamp", "record_id", "product_price").alias("newest")
    before = known.join(checks.select(*CELL).distinct(), [*CELL], "left_semi")
    rows = before.withColumn("at", F.lit(None).cast("long")).unionByName(
        checks.select(*SERIES, newest, F.col("record_id").alias("at"))
    )
    series = Window.partitionBy(*SERIES).orderBy("at")
    price = F.col("newest.product_price")
    prices = rows.withColumn("newest", F.max("newest").over(series)).select(
        *SERIES, "at", price.alias("price"), F.lag(price).over(series).alias("last_price")
    )
    changes = prices.where(F.col("at").isNull() | ~F.col("price").eqNullSafe(F.col("last_price"))).drop("last_price")

    # What every platform of the cell asks after each change there.
    sellers = changes.select(*CELL, F.col("platform").alias("seller")).distinct()
    own = F.when(F.col("platform") == F.col("seller"), F.col("price"))
    by_seller = Window.partitionBy(*CELL, "seller").orderBy("at")
    asked = changes.join(sellers, [*CELL]).select(
        *CELL, "at", "seller", F.last(own, ignorenulls=True).over(by_seller).alias("price")
    )
    rival = (F.col("seller") != focal) & F.col("price").isNotNull()
    moments = asked.groupBy(*CELL, "at").agg(
        F.max(F.when(F.col("seller") == focal, F.col("price"))).alias("focal_price"),
        F.min(F.when(rival, F.struct("price", "seller"))).alias("rival"),
    )
    gap = (F.col("focal_price") - F.col("rival.price")) / F.col("rival.price") * 100
    states = moments.withColumn("gap_pct", gap).withColumn("undercut", F.coalesce(gap > min_gap_pct, F.lit(False)))
    was_undercut = F.lag("undercut", 1, False).over(Window.partitionBy(*CELL).orderBy("at"))
    return (
        states.withColumn("was_undercut", was_undercut)
        .where(F.col("at").isNotNull() & F.col("undercut") & ~F.col("was_undercut"))
        .select(
            F.col("at").alias("record_id"), *CELL, "focal_price",
            F.col("rival.seller").alias("rival_platform"), F.col("rival.price").alias("rival_price"), "gap_pct",
        )
    )


# Reference SQL (DuckDB): compares every record with all earlier ones of its cell.
UNDERCUT_ALERTS_SQL = f"""
WITH r AS (
  SELECT record_id, platform, address_label, product_name, scrape_timestamp AS t, product_price AS p
  FROM ({INGEST_RAW_RECORDS_SQL})
  WHERE scrape_success AND product_price > 0 AND product_price < 'infinity'::DOUBLE),
known AS (
  SELECT a.record_id, a.address_label, a.product_name, b.platform, b.p
  FROM r a JOIN r b ON a.address_label = b.address_label AND a.product_name = b.product_name AND b.record_id <= a.record_id
  QUALIFY row_number() OVER (PARTITION BY a.record_id, b.platform ORDER BY b.t DESC, b.record_id DESC) = 1),
states AS (
  SELECT record_id, address_label, product_name, max(p) FILTER (platform = 'Prontito') AS focal_price,
         min({{'p': p, 'n': platform}}) FILTER (platform <> 'Prontito') AS rival
  FROM known GROUP BY ALL),
gaps AS (SELECT *, (focal_price - rival.p) / rival.p * 100 AS gap_pct FROM states)
SELECT record_id, address_label, product_name, focal_price, rival.n AS rival_platform, rival.p AS rival_price, gap_pct
FROM gaps
QUALIFY coalesce(gap_pct > 2, false)
    AND NOT lag(coalesce(gap_pct > 2, false), 1, false) OVER (PARTITION BY address_label, product_name ORDER BY record_id)
"""
