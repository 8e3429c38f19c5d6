"""Analysis bundles over one observation input: every comparison, the headline
position, the findings and the report tables derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebench.operators import compare as C
from pricebench.operators import report as R
from pricebench.operators.insights import top_insights
from pricebench.operators.observations import filter_observations
from pricebench.functions import clean_double, mean_rounded, normalize_zone, round_half_even
from pricebench.schema import DEFAULT_FOCAL, OBSERVATION_COLUMNS
from pricebench.session import materialize


# Grouping sets of the fused comparison pass.
_TABLE_KEYS = {
    "product": ["platform", "product_name"],
    "platform": ["platform"],
    "city": ["platform", "city"],
    "zone": ["platform", "zone_type"],
}
_ALL_KEYS = ["platform", "product_name", "city", "zone_type"]


def _gid(name: str) -> int:
    bits = 0
    for i, k in enumerate(_ALL_KEYS):
        if k not in _TABLE_KEYS[name]:
            bits |= 1 << (len(_ALL_KEYS) - 1 - i)
    return bits


def comparison_measures(obs: DataFrame) -> DataFrame:
    """Every statistic of the seven comparison tables in one scan and one shuffle:
    a grouping-sets aggregate over successful rows with a platform, with the
    same exact means and medians as the single-table operators."""
    price = clean_double("product_price")
    fee = clean_double("delivery_fee")
    total = clean_double("total_final_price")
    rows = obs.where((F.col("scrape_success") == F.lit(True)) & F.col("platform").isNotNull()).select(
        "platform",
        "product_name",
        "city",
        normalize_zone("zone_type").alias("zone_type"),
        price.alias("p"),
        fee.alias("f"),
        F.when(fee.isNotNull(), clean_double("service_fee")).alias("s"),
        total.alias("t"),
        F.col("estimated_delivery_minutes").alias("m"),
        F.col("active_promotions").isNotNull().alias("promo"),
    )
    sets = [[F.col(k) for k in keys] for keys in _TABLE_KEYS.values()]
    return rows.groupingSets(sets, *_ALL_KEYS).agg(
        F.grouping_id(*_ALL_KEYS).alias("_gid"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("promo")).alias("n_promo"),
        mean_rounded("p", 2).alias("mean_price"),
        F.median("p").alias("median_price"),
        F.min("p").alias("min_price"),
        F.max("p").alias("max_price"),
        F.count("p").alias("n_price"),
        mean_rounded("f", 2).alias("mean_fee"),
        F.median("f").alias("median_fee"),
        F.min("f").alias("min_fee"),
        F.max("f").alias("max_fee"),
        mean_rounded("s", 2).alias("mean_svc"),
        F.count("f").alias("n_fee"),
        mean_rounded("m", 1).alias("mean_eta_1"),
        mean_rounded("m", 2).alias("mean_eta_2"),
        F.median("m").alias("median_eta"),
        F.min("m").alias("min_eta"),
        F.max("m").alias("max_eta"),
        F.count("m").alias("n_eta"),
        mean_rounded("t", 2).alias("mean_total"),
        F.median("t").alias("median_total"),
        F.count("t").alias("n_total"),
    )


def comparison_tables(measures: DataFrame) -> dict[str, DataFrame]:
    """The seven comparison tables sliced from :func:`comparison_measures`."""

    def of(name: str) -> DataFrame:
        return measures.where(F.col("_gid") == F.lit(_gid(name)))

    def r2(c: str) -> Column:
        return round_half_even(F.col(c), 2)

    place = [
        F.col("mean_price").alias("mean_product_price"),
        F.col("mean_fee").alias("mean_delivery_fee"),
        F.col("mean_total").alias("mean_total_price"),
        F.col("mean_eta_2").alias("mean_delivery_minutes"),
        F.col("n_price").alias("sample_count"),
    ]
    return {
        "price_comparison": of("product").select(
            "platform", "product_name", "mean_price", r2("median_price").alias("median_price"),
            r2("min_price").alias("min_price"), r2("max_price").alias("max_price"),
            F.col("n_price").alias("sample_count"),
        ),
        "delivery_fee_comparison": of("platform").where(F.col("n_fee") > 0).select(
            "platform", F.col("mean_fee").alias("mean_delivery_fee"),
            r2("median_fee").alias("median_delivery_fee"), r2("min_fee").alias("min_delivery_fee"),
            r2("max_fee").alias("max_delivery_fee"), F.col("mean_svc").alias("mean_service_fee"),
            F.col("n_fee").alias("sample_count"),
        ),
        "delivery_time_comparison": of("platform").where(F.col("n_eta") > 0).select(
            "platform", F.col("mean_eta_1").alias("mean_delivery_minutes"),
            round_half_even(F.col("median_eta"), 1).alias("median_delivery_minutes"),
            F.col("min_eta").alias("min_delivery_minutes"), F.col("max_eta").alias("max_delivery_minutes"),
            F.col("n_eta").alias("sample_count"),
        ),
        "total_cost_comparison": of("product").where(F.col("n_total") > 0).select(
            "platform", "product_name", F.col("mean_total").alias("mean_total_price"),
            r2("median_total").alias("median_total_price"), F.col("n_total").alias("sample_count"),
        ),
        "geographic_comparison": of("city").select("platform", "city", *place),
        "zone_comparison": of("zone").select("platform", "zone_type", *place),
        "promotion_summary": of("platform").select(
            "platform", F.col("n_rows").alias("total_records"), F.col("n_promo").alias("records_with_promo"),
            round_half_even(F.col("n_promo") / F.col("n_rows") * F.lit(100.0), 1).alias("promotion_rate_pct"),
        ),
    }


def full_analysis(obs: DataFrame, focal: str = DEFAULT_FOCAL) -> dict[str, DataFrame]:
    """The seven comparison tables and the competitive position.

    The seven tables come from one grouping-sets pass written once to the work
    folder, so a report reads the observations twice (that pass and the
    position) however many tables it shows.
    """
    narrow = obs.select(*OBSERVATION_COLUMNS)
    tables = comparison_tables(materialize(comparison_measures(narrow), "comparison_measures"))
    tables["competitive_position"] = C.competitive_position(narrow, focal)
    return tables


def report_tables(
    obs: DataFrame, templates: DataFrame, focal: str = DEFAULT_FOCAL, k: int = 5
) -> dict[str, DataFrame]:
    """Every table behind the report and its charts, by name."""
    analysis = full_analysis(obs, focal)
    insights = top_insights(obs, focal, k)
    tables = dict(analysis)
    tables.update(
        {
            "coverage": C.coverage(obs),
            "zone_labels": R.with_display_labels(analysis["zone_comparison"]),
            "city_platform_matrix": R.matrix_from_geographic(analysis["geographic_comparison"]),
            "chart_series": R.chart_series(analysis),
            "executive_summary": R.executive_summary(analysis["competitive_position"]),
            "metric_availability": R.metric_availability(
                analysis["delivery_fee_comparison"], analysis["zone_comparison"]
            ),
            "top_insights": insights,
            "described_insights": R.describe_insights(insights, templates, focal),
        }
    )
    return tables


def flatten_bundle(tables: dict[str, DataFrame]) -> DataFrame:
    """One long table (table_name, row_json) holding every row of every table."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_view(
    obs: DataFrame,
    templates: DataFrame,
    focal: str = DEFAULT_FOCAL,
    platforms: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
    products: Sequence[str] | None = None,
    zone_types: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """What the dashboard shows: facets from all rows, then coverage, analyses
    and findings over the filtered rows (filters apply before analysis, so
    filtering out the focal platform gives an insufficient-data position)."""
    chosen = filter_observations(obs, platforms, cities, products, zone_types)
    tables = {"facet_values": C.facet_values(obs)}
    tables.update(report_tables(chosen, templates, focal))
    return tables


def publish(spark, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Writes each table to ``path/<name>`` as Parquet and returns an index of
    (table_name, path, rows) read back from what was written."""
    import os

    index = None
    for name, df in tables.items():
        target = os.path.join(path, name)
        df.write.mode("overwrite").parquet(target)
        part = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(target).alias("path"), "rows"
        )
        index = part if index is None else index.unionByName(part)
    return index


def observations_from_pages(snapshots, rules, addresses, products, platforms) -> DataFrame:
    """Observation rows (with visit_id) from stored pages: extraction, then assembly."""
    from pricebench.operators import assemble as AS
    from pricebench.operators import extract as X

    chosen = X.match_selectors(X.page_elements(snapshots), rules, products, skip_unreadable=True)
    ok = snapshots.where(F.col("status") == "ok")
    offers = X.extract_offers(ok, chosen, products, platforms)
    delivery = X.extract_delivery_info(chosen)
    return AS.assemble_observations(snapshots, addresses, products, offers, delivery)
