"""Which visits a collection run should make next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.operators.numbering import number_rows


def visits_due(
    platforms: DataFrame, addresses: DataFrame, obs: DataFrame, as_of: dt.datetime | None = None, max_age_days: int = 7
) -> DataFrame:
    """Pairs of an enabled platform and an address without a successful observation in
    the ``max_age_days`` before ``as_of`` (default: the latest observation), numbered
    by urgency: never successful first, then the longest ago, then by list position.

    Failed attempts are reported but never make a visit less urgent. Without
    observations every pair is due."""
    seen = obs.groupBy("platform", "address_label").agg(
        F.max(F.when(F.col("scrape_success"), F.col("scrape_timestamp"))).alias("last_success_at"),
        F.max("scrape_timestamp").alias("last_attempt_at"),
    )
    labels = addresses.groupBy(F.col("label").alias("address_label")).agg(F.min("position").alias("position"))
    enabled = F.broadcast(platforms.where("enabled").select(F.col("name").alias("platform")).distinct())
    pairs = labels.crossJoin(enabled).join(seen, ["platform", "address_label"], "left")
    now = F.lit(as_of) if as_of else obs.agg(F.max("scrape_timestamp")).scalar()
    fresh = F.col("last_success_at") >= now - F.make_dt_interval(hours=F.lit(24 * max_age_days))
    due = pairs.where(~F.coalesce(fresh, F.lit(False)))
    order = [F.col("last_success_at").asc_nulls_first(), F.col("position"), F.col("platform"), F.col("address_label")]
    return number_rows(due, order, "visit_order").select(
        F.col("visit_order").cast("int").alias("visit_order"), "platform", "address_label", "position",
        "last_success_at", "last_attempt_at",
    )


# Reference SQL (DuckDB) with the default parameters.
VISITS_DUE_SQL = """
WITH a AS (SELECT label AS address_label, min(position) AS position FROM addresses GROUP BY label),
p AS (SELECT DISTINCT name AS platform FROM platforms WHERE enabled),
o AS (SELECT platform, address_label, max(scrape_timestamp) FILTER (WHERE scrape_success) AS last_success_at,
             max(scrape_timestamp) AS last_attempt_at FROM observations GROUP BY ALL),
d AS (SELECT * FROM a CROSS JOIN p LEFT JOIN o USING (platform, address_label)
      WHERE last_success_at IS NULL
         OR last_success_at < (SELECT max(scrape_timestamp) FROM observations) - INTERVAL 168 HOUR)
SELECT CAST(row_number() OVER (ORDER BY last_success_at ASC NULLS FIRST, position, platform) AS INTEGER) AS visit_order,
       platform, address_label, position, last_success_at, last_attempt_at
FROM d
"""
