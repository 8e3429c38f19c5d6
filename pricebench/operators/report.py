"""Report-ready tables: worded findings, display labels, matrix, chart series,
headline rows and availability flags. All of them read the small comparison
tables, never the observations directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebench.functions import round_half_even
from pricebench.operators import compare as C
from pricebench.operators.insights import top_insights
from pricebench.schema import DEFAULT_FOCAL

# Display labels of the zone codes (socio-economic level of the area).
ZONE_LABELS = {"wealthy": "Alta", "middle": "Media", "popular": "Popular"}

# Decimal places used when a rule's gap is written into text: minutes, money, else percent or points.
GAP_PLACES = {"delivery_time": 0, "zone_fee": 2}
DEFAULT_GAP_PLACES = 1

TEMPLATE_FIELDS = ("title", "finding", "impact", "recommendation")


def _gap_text(rule_id: Column, gap: Column) -> Column:
    text = F.format_string(f"%.{DEFAULT_GAP_PLACES}f", round_half_even(F.abs(gap), DEFAULT_GAP_PLACES))
    for rule, places in GAP_PLACES.items():
        text = F.when(
            rule_id == F.lit(rule), F.format_string(f"%.{places}f", round_half_even(F.abs(gap), places))
        ).otherwise(text)
    return text


def fill_template(template: Column, focal: Column, gap_text: Column, subject: Column, other: Column) -> Column:
    """Replaces {focal}, {gap}, {subject} and {other_subject} in a template text."""
    out = template
    for token, value in (
        ("{focal}", focal),
        ("{gap}", gap_text),
        ("{other_subject}", F.coalesce(other, F.lit(""))),
        ("{subject}", F.coalesce(subject, F.lit(""))),
    ):
        out = F.replace(out, F.lit(token), value)
    return out


def describe_insights(insights: DataFrame, templates: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Ranked findings with title, finding, impact and recommendation filled in.

    The fixed template table is de-duplicated on its key and broadcast.
    """
    tpl = F.broadcast(
        templates.select("rule_id", "outcome", *TEMPLATE_FIELDS).dropDuplicates(["rule_id", "outcome"])
    )
    joined = insights.join(tpl, ["rule_id", "outcome"], "left")
    gap_text = _gap_text(F.col("rule_id"), F.col("gap"))
    return joined.select(
        "insight_number",
        "rule_id",
        "outcome",
        "priority",
        "category",
        *[
            fill_template(F.col(f), F.lit(focal), gap_text, F.col("subject"), F.col("other_subject")).alias(f)
            for f in TEMPLATE_FIELDS
        ],
    )


def with_display_labels(zones: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Adds ``zone_label`` to the zone comparison; an unknown zone keeps its code."""
    labels = labels or ZONE_LABELS
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    label = F.coalesce(F.try_element_at(mapping, F.col("zone_type")), F.col("zone_type"))
    cols = [c for c in zones.columns if c not in ("platform", "zone_type")]
    return zones.select("platform", "zone_type", label.alias("zone_label"), *cols)


def city_platform_matrix(obs: DataFrame) -> DataFrame:
    """Mean total price per filled (city, platform) cell, read as a city x platform matrix."""
    return matrix_from_geographic(C.geographic_comparison(obs))


def matrix_from_geographic(geo: DataFrame) -> DataFrame:
    """The city x platform matrix cells taken from a geographic comparison."""
    filled = F.col("city").isNotNull() & F.col("mean_total_price").isNotNull()
    return geo.where(filled).select("city", "platform", "mean_total_price")


def chart_series(analysis: dict[str, DataFrame]) -> DataFrame:
    """The long table behind the report's seven bar charts:
    (chart, platform, category, value, err_minus, err_plus)."""
    none = F.lit(None).cast("double")

    def series(df: DataFrame, chart: str, category: Column, value: Column, lo=None, hi=None) -> DataFrame:
        return df.select(
            F.lit(chart).alias("chart"),
            "platform",
            category.cast("string").alias("category"),
            value.cast("double").alias("value"),
            (lo if lo is not None else none).alias("err_minus"),
            (hi if hi is not None else none).alias("err_plus"),
        )

    times = analysis["delivery_time_comparison"]
    mean = F.col("mean_delivery_minutes")
    parts = [
        series(analysis["price_comparison"], "price_comparison", F.col("product_name"), F.col("mean_price")),
        series(analysis["delivery_fee_comparison"], "delivery_fee_comparison", F.lit("delivery_fee"),
               F.col("mean_delivery_fee")),
        series(analysis["delivery_fee_comparison"], "delivery_fee_comparison", F.lit("service_fee"),
               F.coalesce(F.col("mean_service_fee"), F.lit(0.0))),
        series(times, "delivery_time_comparison", F.lit("delivery_minutes"), mean,
               round_half_even(mean - F.col("min_delivery_minutes"), 1),
               round_half_even(F.col("max_delivery_minutes") - mean, 1)),
        series(analysis["total_cost_comparison"], "total_cost_comparison", F.col("product_name"),
               F.col("mean_total_price")),
        series(analysis["geographic_comparison"], "geographic_heatmap", F.col("city"),
               F.col("mean_total_price")),
        series(analysis["zone_comparison"], "zone_comparison", F.col("zone_type"),
               F.col("mean_product_price")),
        series(analysis["promotion_summary"], "promotion_rates", F.lit("promotion_rate_pct"),
               F.col("promotion_rate_pct")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EXECUTIVE_METRICS = ("product_price", "delivery_fee", "total_price", "delivery_minutes")


def executive_summary(position: DataFrame) -> DataFrame:
    """Four headline rows (metric, focal_value, competitor_value, delta) when computed."""
    rows = []
    for m in EXECUTIVE_METRICS:
        f = F.col(f"focal_avg_{m}")
        r = F.col(f"competitor_avg_{m}")
        if m == "product_price":
            delta = F.col("price_difference_pct")
        elif m == "delivery_fee":
            delta = F.lit(None).cast("double")
        else:
            delta = f - r
        rows.append(
            F.struct(
                F.lit(m).alias("metric"),
                f.alias("focal_value"),
                r.alias("competitor_value"),
                delta.cast("double").alias("delta"),
            )
        )
    return position.where(F.col("status") == "computed").select(F.inline(F.array(*rows)))


def metric_availability(fees: DataFrame, zones: DataFrame) -> DataFrame:
    """One row of flags: fee data, zone fee data above 0, zone price data (false when none)."""
    none = F.lit(None).cast("boolean")
    flags = fees.select(
        F.col("mean_delivery_fee").isNotNull().alias("has_fee_data"),
        none.alias("has_zone_fee_data"),
        none.alias("has_zone_price_data"),
    ).unionByName(
        zones.select(
            none.alias("has_fee_data"),
            (F.col("mean_delivery_fee") > 0).alias("has_zone_fee_data"),
            F.col("mean_product_price").isNotNull().alias("has_zone_price_data"),
        )
    )
    return flags.agg(
        *[
            F.coalesce(F.bool_or(c), F.lit(False)).alias(c)
            for c in ("has_fee_data", "has_zone_fee_data", "has_zone_price_data")
        ]
    )


def zone_labels_sql() -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ZONE_LABELS.items())
    return f"""
SELECT platform, zone_type, CASE zone_type {cases} ELSE zone_type END AS zone_label,
       mean_product_price, mean_delivery_fee, mean_total_price, mean_delivery_minutes, sample_count
FROM ({C.ZONE_COMPARISON_SQL})"""


WITH_DISPLAY_LABELS_SQL = zone_labels_sql()

CITY_PLATFORM_MATRIX_SQL = f"""
SELECT city, platform, mean_total_price FROM ({C.GEOGRAPHIC_COMPARISON_SQL})
WHERE city IS NOT NULL AND mean_total_price IS NOT NULL"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH p AS ({C.COMPETITIVE_POSITION_SQL})
SELECT 'product_price' AS metric, focal_avg_product_price AS focal_value,
       competitor_avg_product_price AS competitor_value, price_difference_pct AS delta
FROM p WHERE status = 'computed'
UNION ALL SELECT 'delivery_fee', focal_avg_delivery_fee, competitor_avg_delivery_fee, NULL FROM p WHERE status = 'computed'
UNION ALL SELECT 'total_price', focal_avg_total_price, competitor_avg_total_price,
       focal_avg_total_price - competitor_avg_total_price FROM p WHERE status = 'computed'
UNION ALL SELECT 'delivery_minutes', focal_avg_delivery_minutes, competitor_avg_delivery_minutes,
       focal_avg_delivery_minutes - competitor_avg_delivery_minutes FROM p WHERE status = 'computed'
"""

METRIC_AVAILABILITY_SQL = f"""
SELECT coalesce((SELECT bool_or(mean_delivery_fee IS NOT NULL) FROM ({C.DELIVERY_FEE_COMPARISON_SQL})), false)
         AS has_fee_data,
       coalesce((SELECT bool_or(mean_delivery_fee > 0) FROM ({C.ZONE_COMPARISON_SQL})), false) AS has_zone_fee_data,
       coalesce((SELECT bool_or(mean_product_price IS NOT NULL) FROM ({C.ZONE_COMPARISON_SQL})), false)
         AS has_zone_price_data
"""


def describe_insights_sql(focal: str = DEFAULT_FOCAL) -> str:
    from pricebench.operators.insights import _rule_sql

    q = focal.replace("'", "''")

    def fill(field: str) -> str:
        gap = (
            "CASE t.rule_id WHEN 'delivery_time' THEN printf('%.0f', round_even(abs(t.gap), 0)) "
            "WHEN 'zone_fee' THEN printf('%.2f', round_even(abs(t.gap) * 100, 0) / 100) "
            "ELSE printf('%.1f', round_even(abs(t.gap) * 10, 0) / 10) END"
        )
        return (
            f"replace(replace(replace(replace(m.{field}, '{{focal}}', '{q}'), '{{gap}}', {gap}), "
            f"'{{other_subject}}', coalesce(t.other_subject, '')), '{{subject}}', coalesce(t.subject, '')) AS {field}"
        )

    return f"""
WITH t AS ({_rule_sql(focal)['top_insights']}),
m AS (SELECT DISTINCT rule_id, outcome, title, finding, impact, recommendation FROM insight_templates)
SELECT t.insight_number, t.rule_id, t.outcome, t.priority, t.category,
       {', '.join(fill(f) for f in TEMPLATE_FIELDS)}
FROM t LEFT JOIN m ON t.rule_id = m.rule_id AND t.outcome = m.outcome
"""


DESCRIBE_INSIGHTS_SQL = describe_insights_sql()


CHART_SERIES_SQL = f"""
WITH pc AS ({C.PRICE_COMPARISON_SQL}), fc AS ({C.DELIVERY_FEE_COMPARISON_SQL}),
     tc AS ({C.DELIVERY_TIME_COMPARISON_SQL}), cc AS ({C.TOTAL_COST_COMPARISON_SQL}),
     gc AS ({C.GEOGRAPHIC_COMPARISON_SQL}), zc AS ({C.ZONE_COMPARISON_SQL}), ps AS ({C.PROMOTION_SUMMARY_SQL})
SELECT 'price_comparison' AS chart, platform, product_name AS category, mean_price AS value,
       NULL::DOUBLE AS err_minus, NULL::DOUBLE AS err_plus FROM pc
UNION ALL SELECT 'delivery_fee_comparison', platform, 'delivery_fee', mean_delivery_fee, NULL, NULL FROM fc
UNION ALL SELECT 'delivery_fee_comparison', platform, 'service_fee', coalesce(mean_service_fee, 0), NULL, NULL FROM fc
UNION ALL SELECT 'delivery_time_comparison', platform, 'delivery_minutes', mean_delivery_minutes,
       round_even((mean_delivery_minutes - min_delivery_minutes) * 10, 0) / 10,
       round_even((max_delivery_minutes - mean_delivery_minutes) * 10, 0) / 10 FROM tc
UNION ALL SELECT 'total_cost_comparison', platform, product_name, mean_total_price, NULL, NULL FROM cc
UNION ALL SELECT 'geographic_heatmap', platform, city, mean_total_price, NULL, NULL FROM gc
UNION ALL SELECT 'zone_comparison', platform, zone_type, mean_product_price, NULL, NULL FROM zc
UNION ALL SELECT 'promotion_rates', platform, 'promotion_rate_pct', promotion_rate_pct, NULL, NULL FROM ps
"""
