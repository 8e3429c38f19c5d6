"""Grouped comparisons of platforms over successful observations.

Each table is one ``groupBy().agg()``: Spark plans a partial aggregate before
the shuffle, so the skewed keys of the data (one product in every visit, one
city with a third of the rows) are combined map-side and only one small
buffer per group and task crosses the network. Exact medians use Spark's
``median``, whose buffer is a value -> count map, so its size follows the
number of distinct prices of a group and not its row count.

Rounding is always :func:`round_half_even` (scale, round ties to even,
unscale) and is applied once, at the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricebench.functions import (
    clean_double,
    exact_mean,
    mean_rounded,
    normalize_zone,
    round_decimal,
    round_half_even,
    safe_pct,
)
from pricebench.functions.numeric import mean_raw_sql, mean_rounded_sql, mean_units_sql
from pricebench.operators.observations import is_focal, successful
from pricebench.schema import DEFAULT_FOCAL


def _ok(obs: DataFrame) -> DataFrame:
    """Successful rows with a platform; NaN doubles read as null."""
    return successful(obs).where(F.col("platform").isNotNull())


def _r2(c: Column) -> Column:
    return round_half_even(c, 2)


def _r1(c: Column) -> Column:
    return round_half_even(c, 1)


def price_comparison(obs: DataFrame) -> DataFrame:
    """Price statistics per (platform, product_name): mean, exact median, min, max, count."""
    price = clean_double("product_price")
    return (
        _ok(obs)
        .groupBy("platform", "product_name")
        .agg(
            mean_rounded(price, 2).alias("mean_price"),
            _r2(F.median(price)).alias("median_price"),
            _r2(F.min(price)).alias("min_price"),
            _r2(F.max(price)).alias("max_price"),
            F.count(price).alias("sample_count"),
        )
    )


PRICE_COMPARISON_SQL = f"""
SELECT platform, product_name,
       {mean_rounded_sql('p', 2)} AS mean_price,
       round_even(median(p) * 100, 0) / 100 AS median_price,
       round_even(min(p) * 100, 0) / 100 AS min_price,
       round_even(max(p) * 100, 0) / 100 AS max_price,
       count(p) AS sample_count
FROM (SELECT platform, product_name,
             CASE WHEN isnan(product_price) THEN NULL ELSE product_price END AS p
      FROM observations WHERE scrape_success AND platform IS NOT NULL)
GROUP BY platform, product_name
"""


def ordered_price_comparison(obs: DataFrame) -> DataFrame:
    """price_comparison with ``row_order`` numbered by platform, then product_name.

    The numbering window has no partition key, which is safe because the input
    is the already aggregated table (one row per platform and product).
    """
    table = price_comparison(obs)
    order = Window.orderBy(F.col("platform").asc(), F.col("product_name").asc())
    return table.withColumn("row_order", F.row_number().over(order))


ORDERED_PRICE_COMPARISON_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY platform, product_name) AS INTEGER) AS row_order
FROM ({PRICE_COMPARISON_SQL})
"""


def delivery_fee_comparison(obs: DataFrame) -> DataFrame:
    """Delivery fee statistics per platform over rows that show a fee (0 is free),
    with the mean service fee among the same rows."""
    fee = clean_double("delivery_fee")
    svc = clean_double("service_fee")
    return (
        _ok(obs)
        .where(fee.isNotNull())
        .groupBy("platform")
        .agg(
            mean_rounded(fee, 2).alias("mean_delivery_fee"),
            _r2(F.median(fee)).alias("median_delivery_fee"),
            _r2(F.min(fee)).alias("min_delivery_fee"),
            _r2(F.max(fee)).alias("max_delivery_fee"),
            mean_rounded(svc, 2).alias("mean_service_fee"),
            F.count(F.lit(1)).alias("sample_count"),
        )
    )


DELIVERY_FEE_COMPARISON_SQL = f"""
SELECT platform,
       {mean_rounded_sql('f', 2)} AS mean_delivery_fee,
       round_even(median(f) * 100, 0) / 100 AS median_delivery_fee,
       round_even(min(f) * 100, 0) / 100 AS min_delivery_fee,
       round_even(max(f) * 100, 0) / 100 AS max_delivery_fee,
       {mean_rounded_sql('s', 2)} AS mean_service_fee,
       count(*) AS sample_count
FROM (SELECT platform,
             CASE WHEN isnan(delivery_fee) THEN NULL ELSE delivery_fee END AS f,
             CASE WHEN isnan(service_fee) THEN NULL ELSE service_fee END AS s
      FROM observations WHERE scrape_success AND platform IS NOT NULL)
WHERE f IS NOT NULL
GROUP BY platform
"""


def delivery_time_comparison(obs: DataFrame) -> DataFrame:
    """Delivery time statistics per platform over rows with an ETA; means at 1 place.

    Every successful product row counts, so a visit weighs as many times as it
    has successful products.
    """
    eta = F.col("estimated_delivery_minutes")
    return (
        _ok(obs)
        .where(eta.isNotNull())
        .groupBy("platform")
        .agg(
            mean_rounded(eta, 1).alias("mean_delivery_minutes"),
            _r1(F.median(eta)).alias("median_delivery_minutes"),
            F.min(eta).alias("min_delivery_minutes"),
            F.max(eta).alias("max_delivery_minutes"),
            F.count(F.lit(1)).alias("sample_count"),
        )
    )


DELIVERY_TIME_COMPARISON_SQL = f"""
SELECT platform,
       {mean_rounded_sql('estimated_delivery_minutes', 1)} AS mean_delivery_minutes,
       round_even(median(estimated_delivery_minutes::DOUBLE) * 10, 0) / 10 AS median_delivery_minutes,
       min(estimated_delivery_minutes) AS min_delivery_minutes,
       max(estimated_delivery_minutes) AS max_delivery_minutes,
       count(*) AS sample_count
FROM observations
WHERE scrape_success AND platform IS NOT NULL AND estimated_delivery_minutes IS NOT NULL
GROUP BY platform
"""


def total_cost_comparison(obs: DataFrame) -> DataFrame:
    """Total cost (as stored) per (platform, product_name): mean, exact median, count."""
    total = clean_double("total_final_price")
    return (
        _ok(obs)
        .where(total.isNotNull())
        .groupBy("platform", "product_name")
        .agg(
            mean_rounded(total, 2).alias("mean_total_price"),
            _r2(F.median(total)).alias("median_total_price"),
            F.count(F.lit(1)).alias("sample_count"),
        )
    )


TOTAL_COST_COMPARISON_SQL = f"""
SELECT platform, product_name,
       {mean_rounded_sql('t', 2)} AS mean_total_price,
       round_even(median(t) * 100, 0) / 100 AS median_total_price,
       count(*) AS sample_count
FROM (SELECT platform, product_name,
             CASE WHEN isnan(total_final_price) THEN NULL ELSE total_final_price END AS t
      FROM observations WHERE scrape_success AND platform IS NOT NULL)
WHERE t IS NOT NULL
GROUP BY platform, product_name
"""


def _place_means(obs: DataFrame, key: str, key_expr: Column) -> DataFrame:
    price = clean_double("product_price")
    return (
        _ok(obs)
        .groupBy("platform", key_expr.alias(key))
        .agg(
            mean_rounded(price, 2).alias("mean_product_price"),
            mean_rounded(clean_double("delivery_fee"), 2).alias("mean_delivery_fee"),
            mean_rounded(clean_double("total_final_price"), 2).alias("mean_total_price"),
            mean_rounded(F.col("estimated_delivery_minutes"), 2).alias("mean_delivery_minutes"),
            F.count(price).alias("sample_count"),
        )
    )


def geographic_comparison(obs: DataFrame) -> DataFrame:
    """Mean price, fee, total and ETA per (platform, city); all at 2 places."""
    return _place_means(obs, "city", F.col("city"))


def zone_comparison(obs: DataFrame) -> DataFrame:
    """As geographic_comparison, by zone type (trimmed, lower-cased)."""
    return _place_means(obs, "zone_type", normalize_zone("zone_type"))


_PLACE_MEANS_SQL = f"""
SELECT platform, {{key_expr}} AS {{key}},
       {mean_rounded_sql('p', 2)} AS mean_product_price,
       {mean_rounded_sql('f', 2)} AS mean_delivery_fee,
       {mean_rounded_sql('t', 2)} AS mean_total_price,
       {mean_rounded_sql('estimated_delivery_minutes', 2)} AS mean_delivery_minutes,
       count(p) AS sample_count
FROM (SELECT *,
             CASE WHEN isnan(product_price) THEN NULL ELSE product_price END AS p,
             CASE WHEN isnan(delivery_fee) THEN NULL ELSE delivery_fee END AS f,
             CASE WHEN isnan(total_final_price) THEN NULL ELSE total_final_price END AS t
      FROM observations WHERE scrape_success AND platform IS NOT NULL)
GROUP BY ALL
"""
GEOGRAPHIC_COMPARISON_SQL = _PLACE_MEANS_SQL.format(key="city", key_expr="city")
ZONE_COMPARISON_SQL = _PLACE_MEANS_SQL.format(
    key="zone_type", key_expr="lower(regexp_replace(zone_type, '^\\s+|\\s+$', '', 'g'))"
)


def promotion_summary(obs: DataFrame) -> DataFrame:
    """Share of successful rows carrying any promotion (an empty text counts), per platform."""
    return (
        _ok(obs)
        .groupBy("platform")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count("active_promotions").alias("records_with_promo"),
        )
        .withColumn(
            "promotion_rate_pct",
            _r1(F.col("records_with_promo") / F.col("total_records") * F.lit(100.0)),
        )
    )


PROMOTION_SUMMARY_SQL = """
SELECT platform, count(*) AS total_records, count(active_promotions) AS records_with_promo,
       round_even(count(active_promotions) / count(*) * 100 * 10, 0) / 10 AS promotion_rate_pct
FROM observations WHERE scrape_success AND platform IS NOT NULL
GROUP BY platform
"""


POSITION_MEASURES = (
    ("product_price", "product_price", 2),
    ("delivery_fee", "delivery_fee", 2),
    ("total_price", "total_final_price", 2),
    ("delivery_minutes", "estimated_delivery_minutes", 1),
)
# Percentage gap beyond which the focal platform is no longer priced like its rivals.
SIMILAR_PRICE_BAND = 2.0


def price_position(gap_pct: Column, band: float = SIMILAR_PRICE_BAND) -> Column:
    """'cheaper' below -band, 'more_expensive' above band, else 'similar'; null stays null."""
    return (
        F.when(gap_pct.isNull(), F.lit(None).cast("string"))
        .when(gap_pct < F.lit(-band), F.lit("cheaper"))
        .when(gap_pct > F.lit(band), F.lit("more_expensive"))
        .otherwise(F.lit("similar"))
    )


def competitive_position(obs: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Exactly one row: the focal platform's pooled means against all rivals pooled.

    One global aggregate with conditional means; a null platform is a rival.
    """
    ok = successful(obs).withColumn("_focal", is_focal(focal))
    aggs = [
        F.count_if(F.col("_focal")).alias("_n_focal"),
        F.count_if(~F.col("_focal")).alias("_n_rival"),
    ]
    for name, column, _ in POSITION_MEASURES:
        value = clean_double(column) if column != "estimated_delivery_minutes" else F.col(column)
        aggs.append(exact_mean(F.when(F.col("_focal"), value)).alias(f"_f_{name}"))
        aggs.append(exact_mean(F.when(~F.col("_focal"), value)).alias(f"_r_{name}"))
    pooled = ok.agg(*aggs)
    computed = (F.col("_n_focal") > 0) & (F.col("_n_rival") > 0)
    f_price = F.col("_f_product_price").cast("double")
    r_price = F.col("_r_product_price").cast("double")
    gap = safe_pct(f_price - r_price, r_price)
    cols = []
    for name, _, places in POSITION_MEASURES:
        cols.append(F.when(computed, round_decimal(F.col(f"_f_{name}"), places)).alias(f"focal_avg_{name}"))
        cols.append(
            F.when(computed, round_decimal(F.col(f"_r_{name}"), places)).alias(f"competitor_avg_{name}")
        )
    cols.append(F.when(computed, round_half_even(gap, 1)).alias("price_difference_pct"))
    cols.append(F.when(computed, price_position(gap)).alias("price_position"))
    cols.append(F.when(computed, F.lit("computed")).otherwise(F.lit("insufficient_data")).alias("status"))
    return pooled.select(*cols)


def _position_sql() -> str:
    sides = {"f": "is_focal", "r": "NOT is_focal"}
    measures = {"p": ("product_price", 2), "f": ("delivery_fee", 2), "t": ("total_price", 2), "m": ("delivery_minutes", 1)}
    aggs = ["count(*) FILTER (WHERE is_focal) AS nf", "count(*) FILTER (WHERE NOT is_focal) AS nr"]
    for side, cond in sides.items():
        for col, (_, places) in measures.items():
            x = f"CASE WHEN {cond} THEN {col} END"
            aggs.append(f"{mean_rounded_sql(x, places)} AS {side}{col}_r")
            aggs.append(f"{mean_raw_sql(x)} AS {side}{col}")
    outs = []
    for col, (name, _) in measures.items():
        outs.append(f"CASE WHEN ok_ THEN f{col}_r END AS focal_avg_{name}")
        outs.append(f"CASE WHEN ok_ THEN r{col}_r END AS competitor_avg_{name}")
    return f"""
WITH ok AS (
  SELECT platform IS NOT DISTINCT FROM 'Prontito' AS is_focal,
         CASE WHEN isnan(product_price) THEN NULL ELSE product_price END AS p,
         CASE WHEN isnan(delivery_fee) THEN NULL ELSE delivery_fee END AS f,
         CASE WHEN isnan(total_final_price) THEN NULL ELSE total_final_price END AS t,
         estimated_delivery_minutes AS m
  FROM observations WHERE scrape_success),
agg AS (SELECT {", ".join(aggs)} FROM ok),
g AS (SELECT *, nf > 0 AND nr > 0 AS ok_, (fp - rp) / nullif(rp, 0) * 100 AS gap FROM agg)
SELECT {", ".join(outs)},
       CASE WHEN ok_ THEN round_even(gap * 10, 0) / 10 END AS price_difference_pct,
       CASE WHEN NOT ok_ OR gap IS NULL THEN NULL WHEN gap < -2 THEN 'cheaper'
            WHEN gap > 2 THEN 'more_expensive' ELSE 'similar' END AS price_position,
       CASE WHEN ok_ THEN 'computed' ELSE 'insufficient_data' END AS status
FROM g
"""


COMPETITIVE_POSITION_SQL = _position_sql()


def coverage(obs: DataFrame) -> DataFrame:
    """One row: total rows, successful rows and success rate (0.0 when empty)."""
    counts = obs.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("scrape_success")).alias("successful_records"),
    )
    return counts.withColumn(
        "success_rate_pct",
        F.coalesce(
            _r1(safe_pct(F.col("successful_records").cast("double"), F.col("total_records").cast("double"))),
            F.lit(0.0),
        ),
    )


COVERAGE_SQL = """
SELECT count(*) AS total_records,
       CAST(count(*) FILTER (WHERE scrape_success) AS BIGINT) AS successful_records,
       coalesce(round_even(count(*) FILTER (WHERE scrape_success) / nullif(count(*), 0) * 1000, 0) / 10, 0.0)
         AS success_rate_pct
FROM observations
"""


def coverage_by_platform_city(obs: DataFrame) -> DataFrame:
    """Collection success per (platform, city); a null platform is its own group."""
    return (
        obs.groupBy("platform", "city")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col("scrape_success")).alias("successful_records"),
        )
        .withColumn(
            "success_rate_pct",
            _r1(F.col("successful_records") / F.col("total_records") * F.lit(100.0)),
        )
    )


COVERAGE_BY_PLATFORM_CITY_SQL = """
SELECT platform, city, count(*) AS total_records,
       CAST(count(*) FILTER (WHERE scrape_success) AS BIGINT) AS successful_records,
       round_even(count(*) FILTER (WHERE scrape_success) / count(*) * 1000, 0) / 10 AS success_rate_pct
FROM observations GROUP BY platform, city
"""


FACETS = ("platform", "city", "product_name", "zone_type")


def facet_values(obs: DataFrame) -> DataFrame:
    """Distinct filter choices per facet, numbered in code-point order.

    The values are made distinct (a shuffle of a few hundred keys) before the
    numbering window, so the window partitions hold one facet's values only.
    """
    values = obs.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("facet"),
                        (normalize_zone(f) if f == "zone_type" else F.col(f)).alias("value"),
                    )
                    for f in FACETS
                ]
            )
        ).alias("fv")
    ).select("fv.facet", "fv.value")
    distinct = values.where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("facet").orderBy("value")
    return distinct.withColumn("sort_order", F.row_number().over(order))


FACET_VALUES_SQL = """
WITH v AS (
  SELECT 'platform' AS facet, platform AS value FROM observations
  UNION SELECT 'city', city FROM observations
  UNION SELECT 'product_name', product_name FROM observations
  UNION SELECT 'zone_type', lower(regexp_replace(zone_type, '^\\s+|\\s+$', '', 'g')) FROM observations)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS sort_order
FROM v WHERE value IS NOT NULL
"""


def failure_reasons(obs: DataFrame) -> DataFrame:
    """Failed rows per (platform, error_message) and the distinct products they touch."""
    return (
        obs.where(F.col("scrape_success") == F.lit(False))
        .groupBy("platform", "error_message")
        .agg(
            F.count(F.lit(1)).alias("failed_records"),
            F.countDistinct("product_name").alias("products"),
        )
    )


FAILURE_REASONS_SQL = """
SELECT platform, error_message, count(*) AS failed_records, count(DISTINCT product_name) AS products
FROM observations WHERE NOT scrape_success GROUP BY platform, error_message
"""


def price_gap_by_product(obs: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Per product: focal mean price against the pooled rival mean, with the percent gap."""
    price = clean_double("product_price")
    side = is_focal(focal)
    per_product = (
        successful(obs)
        .groupBy("product_name")
        .agg(
            exact_mean(F.when(side, price)).alias("_f"),
            exact_mean(F.when(~side, price)).alias("_r"),
            F.count(F.when(side, price)).alias("focal_count"),
            F.count(F.when(~side, price)).alias("rival_count"),
        )
        .where((F.col("focal_count") > 0) & (F.col("rival_count") > 0))
    )
    f = F.col("_f").cast("double")
    r = F.col("_r").cast("double")
    return per_product.select(
        "product_name",
        round_decimal(F.col("_f"), 2).alias("focal_mean_price"),
        round_decimal(F.col("_r"), 2).alias("rival_mean_price"),
        _r1(safe_pct(f - r, r)).alias("gap_pct"),
        "focal_count",
        "rival_count",
    )


PRICE_GAP_BY_PRODUCT_SQL = f"""
WITH a AS (
  SELECT product_name,
         {mean_raw_sql("CASE WHEN f THEN p END")} AS fm, {mean_raw_sql("CASE WHEN NOT f THEN p END")} AS rm,
         {mean_rounded_sql("CASE WHEN f THEN p END", 2)} AS fm_r, {mean_rounded_sql("CASE WHEN NOT f THEN p END", 2)} AS rm_r,
         count(p) FILTER (WHERE f) AS focal_count, count(p) FILTER (WHERE NOT f) AS rival_count
  FROM (SELECT product_name, platform IS NOT DISTINCT FROM 'Prontito' AS f,
               CASE WHEN isnan(product_price) THEN NULL ELSE product_price END AS p
        FROM observations WHERE scrape_success)
  GROUP BY product_name)
SELECT product_name, fm_r AS focal_mean_price, rm_r AS rival_mean_price,
       round_even((fm - rm) / nullif(rm, 0) * 100 * 10, 0) / 10 AS gap_pct,
       CAST(focal_count AS BIGINT) AS focal_count, CAST(rival_count AS BIGINT) AS rival_count
FROM a WHERE focal_count > 0 AND rival_count > 0
"""


# Relative rank error allowed by the approximate percentiles (1 / accuracy).
APPROX_ACCURACY = 10000


def approx_price_comparison(obs: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """price_comparison with a sketch-based median: memory per group is bounded by
    ``accuracy`` whatever the number of distinct prices."""
    price = clean_double("product_price")
    return (
        _ok(obs)
        .groupBy("platform", "product_name")
        .agg(
            mean_rounded(price, 2).alias("mean_price"),
            _r2(F.percentile_approx(price, 0.5, accuracy)).alias("median_price"),
            _r2(F.min(price)).alias("min_price"),
            _r2(F.max(price)).alias("max_price"),
            F.count(price).alias("sample_count"),
        )
    )


def approx_delivery_time_comparison(obs: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """delivery_time_comparison with sketch-based median and 90th percentile."""
    eta = F.col("estimated_delivery_minutes")
    quantiles = F.percentile_approx(eta, [0.5, 0.9], accuracy)
    return (
        _ok(obs)
        .where(eta.isNotNull())
        .groupBy("platform")
        .agg(
            mean_rounded(eta, 1).alias("mean_delivery_minutes"),
            quantiles.alias("_q"),
            F.min(eta).alias("min_delivery_minutes"),
            F.max(eta).alias("max_delivery_minutes"),
            F.count(F.lit(1)).alias("sample_count"),
        )
        .select(
            "platform",
            "mean_delivery_minutes",
            F.col("_q")[0].cast("int").alias("median_delivery_minutes"),
            F.col("_q")[1].cast("int").alias("p90_delivery_minutes"),
            "min_delivery_minutes",
            "max_delivery_minutes",
            "sample_count",
        )
    )


def weekly_price_index(obs: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Focal against pooled rival mean price per week of scrape time (weeks start
    on Monday, UTC), with the percent gap: the price position followed over time.

    One grouped pass with conditional exact means; weeks with prices on only
    one side keep a null gap.
    """
    price = clean_double("product_price")
    side = is_focal(focal)
    weekly = (
        successful(obs)
        .groupBy(F.date_trunc("week", F.col("scrape_timestamp")).alias("week_start"))
        .agg(
            exact_mean(F.when(side, price)).alias("_f"),
            exact_mean(F.when(~side, price)).alias("_r"),
            F.count(F.when(side, price)).alias("focal_count"),
            F.count(F.when(~side, price)).alias("rival_count"),
        )
    )
    f = F.col("_f").cast("double")
    r = F.col("_r").cast("double")
    return weekly.select(
        "week_start",
        round_decimal(F.col("_f"), 2).alias("focal_mean_price"),
        round_decimal(F.col("_r"), 2).alias("rival_mean_price"),
        _r1(safe_pct(f - r, r)).alias("gap_pct"),
        "focal_count",
        "rival_count",
    )


WEEKLY_PRICE_INDEX_SQL = f"""
WITH a AS (
  SELECT date_trunc('week', scrape_timestamp AT TIME ZONE 'UTC') AS week_start,
         {mean_raw_sql("CASE WHEN f THEN p END")} AS fm, {mean_raw_sql("CASE WHEN NOT f THEN p END")} AS rm,
         {mean_rounded_sql("CASE WHEN f THEN p END", 2)} AS fm_r,
         {mean_rounded_sql("CASE WHEN NOT f THEN p END", 2)} AS rm_r,
         count(p) FILTER (WHERE f) AS focal_count, count(p) FILTER (WHERE NOT f) AS rival_count
  FROM (SELECT scrape_timestamp, platform IS NOT DISTINCT FROM 'Prontito' AS f,
               CASE WHEN isnan(product_price) THEN NULL ELSE product_price END AS p
        FROM observations WHERE scrape_success)
  GROUP BY 1)
SELECT week_start, fm_r AS focal_mean_price, rm_r AS rival_mean_price,
       round_even((fm - rm) / nullif(rm, 0) * 100 * 10, 0) / 10 AS gap_pct,
       CAST(focal_count AS BIGINT) AS focal_count, CAST(rival_count AS BIGINT) AS rival_count
FROM a
"""


def matched_basket_comparison(obs: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Focal against rival prices on matched baskets only: cells of (address,
    product, week) priced on the focal platform and on at least one rival.

    Pooled means compare whatever each platform happened to list; here each
    matched cell weighs once, with the focal mean price of the cell against
    the pooled rival mean of the same cell. Two grouped passes, both combined
    map-side, so the hot address adds no skew. One row: matched_cells, the
    unweighted means over cells (2 places) and the percent gap (1 place).
    """
    price = clean_double("product_price")
    side = is_focal(focal)
    cells = (
        successful(obs)
        .groupBy(
            "address_label",
            "product_name",
            F.date_trunc("week", F.col("scrape_timestamp")).alias("week_start"),
        )
        .agg(
            exact_mean(F.when(side, price)).alias("f"),
            exact_mean(F.when(~side, price)).alias("r"),
        )
        .where(F.col("f").isNotNull() & F.col("r").isNotNull())
    )
    pooled = cells.agg(
        F.count(F.lit(1)).alias("matched_cells"),
        exact_mean(F.col("f")).alias("_f"),
        exact_mean(F.col("r")).alias("_r"),
    )
    f = F.col("_f").cast("double")
    r = F.col("_r").cast("double")
    return pooled.select(
        "matched_cells",
        round_decimal(F.col("_f"), 2).alias("focal_mean_price"),
        round_decimal(F.col("_r"), 2).alias("rival_mean_price"),
        _r1(safe_pct(f - r, r)).alias("gap_pct"),
    )


def _units_round_sql(m: str, places: int) -> str:
    d = 10 ** (9 - places)
    q = f"({m} // {d})"
    r = f"({m} % {d})"
    bump = f"CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"(CAST({q} + {bump} AS DOUBLE) / {10**places})"


MATCHED_BASKET_COMPARISON_SQL = f"""
WITH o AS (
  SELECT address_label, product_name, date_trunc('week', scrape_timestamp AT TIME ZONE 'UTC') AS w,
         platform IS NOT DISTINCT FROM 'Prontito' AS f,
         CASE WHEN isnan(product_price) THEN NULL ELSE product_price END AS p
  FROM observations WHERE scrape_success),
c AS (
  SELECT {mean_units_sql("CASE WHEN f THEN p END")} AS fu, {mean_units_sql("CASE WHEN NOT f THEN p END")} AS ru
  FROM o GROUP BY address_label, product_name, w),
m AS (
  SELECT count(*) AS n, (sum(fu) * 2 + count(*)) // (count(*) * 2) AS fm,
         (sum(ru) * 2 + count(*)) // (count(*) * 2) AS rm
  FROM c WHERE fu IS NOT NULL AND ru IS NOT NULL)
SELECT CAST(n AS BIGINT) AS matched_cells,
       CASE WHEN n > 0 THEN {_units_round_sql("fm", 2)} END AS focal_mean_price,
       CASE WHEN n > 0 THEN {_units_round_sql("rm", 2)} END AS rival_mean_price,
       round_even((CAST(fm AS DOUBLE) / 1e9 - CAST(rm AS DOUBLE) / 1e9) / nullif(CAST(rm AS DOUBLE) / 1e9, 0)
                  * 100 * 10, 0) / 10 AS gap_pct
FROM m
"""
