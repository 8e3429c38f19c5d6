"""Prices and pages watched over time: price changes, dynamic pricing, misread
prices and selector rules that stop working.

A price series is one platform, address and product. Even the busiest series is
a small share of the rows, so windows over series spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebench.functions import clean_double, parse_price
from pricebench.operators import extract as X
from pricebench.operators.normalize import NORMALIZE_PRICES_SQL

SERIES = ("platform", "address_label", "product_name")


def _priced(obs: DataFrame) -> DataFrame:
    """Time and price of successful checks; NaN prices count as unknown."""
    known = obs.where(F.col("scrape_success") & F.col("platform").isNotNull())
    return known.select(*SERIES, "scrape_timestamp", clean_double("product_price").alias("product_price")).where(
        F.col("product_price").isNotNull()
    )


def price_change_history(obs: DataFrame) -> DataFrame:
    """One row per period in which a series kept its price, with the change from the period before.

    Checks at the same time count as one, with the highest price. Failed checks
    neither end nor split a period; the last period has no ``valid_to``."""
    series = Window.partitionBy(*SERIES)
    # Everything below keeps to this one order, so rows are dealt and sorted once.
    dearest_first = series.orderBy("scrape_timestamp", F.desc("product_price"))
    in_time = series.orderBy("scrape_timestamp")
    time = F.struct("scrape_timestamp")
    checks = _priced(obs).withColumn("repeated", time.eqNullSafe(F.lag(time).over(dearest_first))).where(~F.col("repeated"))
    counted = checks.select(
        *SERIES, "scrape_timestamp", "product_price",
        F.lag("product_price").over(in_time).alias("before"),
        F.row_number().over(in_time).alias("place"),
        F.count(F.lit(1)).over(series).alias("checks"),
    )
    price, before = F.col("product_price"), F.col("before")
    starts = counted.where(before.isNull() | (before != price))
    return starts.select(
        *SERIES,
        "product_price",
        F.col("scrape_timestamp").alias("valid_from"),
        F.lead("scrape_timestamp").over(in_time).alias("valid_to"),
        (F.coalesce(F.lead("place").over(in_time), F.col("checks") + 1) - F.col("place")).alias("check_count"),
        F.when(before != 0, (price - before) / before * 100).alias("change_pct"),
    )


def price_by_weekday_and_hour(obs: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """How far prices lie above or below the mean of their series (100), by platform,
    weekday (1 is Monday) and hour in ``time_zone``. Repeated checks count once, and
    series of a single check are left out. Expects a session in UTC."""
    series = Window.partitionBy(*SERIES)
    level = (
        _priced(obs)
        .where(F.col("product_price") > 0)
        .dropDuplicates()
        .withColumn("mean_price", F.avg("product_price").over(series))
        .withColumn("checks", F.count(F.lit(1)).over(series))
        .where(F.col("checks") > 1)
    )
    local = F.from_utc_timestamp("scrape_timestamp", time_zone)
    return level.groupBy("platform", (F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour")).agg(
        F.avg(F.col("product_price") / F.col("mean_price") * 100).alias("price_index"),
        F.count(F.lit(1)).alias("sample_count"),
    )


def misread_prices(texts: DataFrame, factor: float = 3.0) -> DataFrame:
    """Captured price texts read as more than ``factor`` times the median price of
    their product, or less than its ``factor``-th part.

    Texts are counted per product and price first, so the exact median is taken
    over distinct prices, however many texts a product has."""
    read = texts.select(
        "text_id", "visit_id", "platform", "product_id", "price_text", parse_price(F.col("price_text")).alias("product_price")
    ).where(F.col("product_price").isNotNull())
    counted = read.groupBy("product_id", "product_price").agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy("product_id").agg(F.percentile("product_price", 0.5, F.col("n")).alias("usual_price"))
    price, middle = F.col("product_price"), F.col("usual_price")
    return (
        read.join(usual, "product_id")
        .where((price > middle * factor) | (price < middle / factor))
        .select("text_id", "visit_id", "platform", "product_id", "price_text", "product_price", "usual_price")
    )


def page_field_health(snapshots: DataFrame, rules: DataFrame, products: DataFrame) -> DataFrame:
    """Per platform, field and week (Monday, UTC): stored pages, pages on which the field
    could be read, and those of them that needed a rule other than the first."""
    stored = snapshots.where((F.col("status") == "ok") & F.col("html").isNotNull())
    chosen = X.match_selectors(X.page_elements(stored), rules, products, skip_unreadable=True)
    read = chosen.groupBy("visit_id", "field").agg(F.max((F.col("rank") > 1).cast("int")).alias("fallback"))
    week = F.date_trunc("week", "captured_at").cast("date").alias("week_start")
    fields = F.broadcast(rules.select("platform", "field").distinct())
    pages = stored.select("visit_id", "platform", week).join(fields, "platform")
    return (
        pages.join(read, ["visit_id", "field"], "left")
        .groupBy("platform", "field", "week_start")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count("fallback").alias("pages_read"),
            F.count_if(F.col("fallback") == 1).alias("pages_by_fallback"),
        )
    )


# Reference SQL (DuckDB).
_PRICED_SQL = """SELECT platform, address_label, product_name, scrape_timestamp, product_price
  FROM observations WHERE scrape_success AND platform IS NOT NULL AND product_price IS NOT NULL AND NOT isnan(product_price)"""
PRICE_CHANGE_HISTORY_SQL = f"""
WITH c AS (SELECT platform, address_label, product_name, scrape_timestamp AS t, max(product_price) AS p
           FROM ({_PRICED_SQL}) GROUP BY ALL),
starts AS (SELECT *, lag(p) OVER s AS before, row_number() OVER s AS k, count(*) OVER (PARTITION BY platform, address_label, product_name) AS n
           FROM c WINDOW s AS (PARTITION BY platform, address_label, product_name ORDER BY t)
           QUALIFY before IS NULL OR before <> p)
SELECT platform, address_label, product_name, p AS product_price, t AS valid_from, lead(t) OVER s AS valid_to,
       coalesce(lead(k) OVER s, n + 1) - k AS check_count,
       CASE WHEN before <> 0 THEN (p - before) / before * 100 END AS change_pct
FROM starts WINDOW s AS (PARTITION BY platform, address_label, product_name ORDER BY t)
"""
PRICE_BY_WEEKDAY_AND_HOUR_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({_PRICED_SQL}) WHERE product_price > 0),
i AS (SELECT *, product_price / avg(product_price) OVER s * 100 AS relative FROM r
      WINDOW s AS (PARTITION BY platform, address_label, product_name) QUALIFY count(*) OVER s > 1)
SELECT platform, CAST(isodow(scrape_timestamp) AS INTEGER) AS weekday, CAST(hour(scrape_timestamp) AS INTEGER) AS hour,
       avg(relative) AS price_index, count(*) AS sample_count
FROM i GROUP BY ALL
"""
MISREAD_PRICES_SQL = f"""
WITH r AS (SELECT DISTINCT o.*, n.product_price FROM offer_texts o JOIN ({NORMALIZE_PRICES_SQL}) n USING (text_id)),
u AS (SELECT product_id, median(product_price) AS usual_price FROM r GROUP BY product_id)
SELECT text_id, visit_id, platform, product_id, price_text, product_price, usual_price FROM r JOIN u USING (product_id)
WHERE product_price > usual_price * 3 OR product_price < usual_price / 3
"""
