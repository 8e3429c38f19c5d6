"""Runnable jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the stored tables as ``<name>.parquet``.
Every job reads whole tables and returns a DataFrame; jobs that write files
(exports, published tables, ingestion, streams) write under the session's
work folder (see :mod:`pricebench.session`) and return what they wrote,
read back. Streams and the table of current observations continue where the
last run with the same ``data_dir`` and work folder stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebench.operators import assemble as AS
from pricebench.operators import compare as C
from pricebench.operators import confidence as CF
from pricebench.operators import extract as X
from pricebench.operators import insights as I
from pricebench.operators import monitoring as M
from pricebench.operators import normalize as N
from pricebench.operators import observations as O
from pricebench.operators import order_cost as OC
from pricebench.operators import price_levels as PL
from pricebench.operators import product_names as PN
from pricebench.operators import report as R
from pricebench.operators import rivals as RV
from pricebench.operators import schedule as SC
from pricebench.operators import selector_repair as SR
from pricebench.plans import analysis as A
from pricebench.plans import collection as CR
from pricebench.schema import DEFAULT_FOCAL, OBSERVATION_COLUMNS
from pricebench.session import lasting_dir, materialize, new_work_dir
from pricebench.sources import exports as EX
from pricebench.sources import records as RR
from pricebench.sources.tables import read_observations, read_table, read_version, table_stream_path, write_version
from pricebench.streaming import current_prices as CP
from pricebench.streaming import ingest as SI
from pricebench.streaming import observations as SO
from pricebench.streaming import price_summaries as PS
from pricebench.streaming import undercut as SU


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, data_dir)


# Comparisons
def price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.price_comparison(_obs(spark, data_dir))


def ordered_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ordered_price_comparison(_obs(spark, data_dir))


def delivery_fee_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.delivery_fee_comparison(_obs(spark, data_dir))


def delivery_time_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.delivery_time_comparison(_obs(spark, data_dir))


def total_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.total_cost_comparison(_obs(spark, data_dir))


def geographic_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.geographic_comparison(_obs(spark, data_dir))


def zone_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.zone_comparison(_obs(spark, data_dir))


def promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.promotion_summary(_obs(spark, data_dir))


def competitive_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.competitive_position(_obs(spark, data_dir), DEFAULT_FOCAL)


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.coverage(_obs(spark, data_dir))


def coverage_by_platform_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.coverage_by_platform_city(_obs(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.facet_values(_obs(spark, data_dir))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.failure_reasons(_obs(spark, data_dir))


def price_gap_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.price_gap_by_product(_obs(spark, data_dir), DEFAULT_FOCAL)


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.weekly_price_index(_obs(spark, data_dir), DEFAULT_FOCAL)


def matched_basket_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.matched_basket_comparison(_obs(spark, data_dir), DEFAULT_FOCAL)


def approx_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_price_comparison(_obs(spark, data_dir))


def approx_delivery_time_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_delivery_time_comparison(_obs(spark, data_dir))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_change_history(_obs(spark, data_dir))


def price_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_by_weekday_and_hour(_obs(spark, data_dir))


def misread_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.misread_prices(read_table(spark, data_dir, "offer_texts"))


def page_field_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.page_field_health(
        read_table(spark, data_dir, "snapshots"),
        read_table(spark, data_dir, "selector_rules"),
        read_table(spark, data_dir, "products"),
    )


def suggest_selector_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.suggest_selector_rules(
        read_table(spark, data_dir, "snapshots"),
        read_table(spark, data_dir, "selector_rules"),
        read_table(spark, data_dir, "products"),
    )


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.price_level_shifts(_obs(spark, data_dir))


def price_against_last_rival_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.price_against_last_rival_price(_obs(spark, data_dir), DEFAULT_FOCAL)


def price_change_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    return RV.price_change_followers(_obs(spark, data_dir))


def visits_due(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.visits_due(
        read_table(spark, data_dir, "platforms"), read_table(spark, data_dir, "addresses"), _obs(spark, data_dir)
    )


# Findings
def price_position_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rule_for(_obs(spark, data_dir), "price_position", DEFAULT_FOCAL)


def delivery_time_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rule_for(_obs(spark, data_dir), "delivery_time", DEFAULT_FOCAL)


def fee_structure_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rule_for(_obs(spark, data_dir), "fee_structure", DEFAULT_FOCAL)


def promotion_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rule_for(_obs(spark, data_dir), "promotion", DEFAULT_FOCAL)


def city_spread_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rule_for(_obs(spark, data_dir), "city_spread", DEFAULT_FOCAL)


def total_cost_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rule_for(_obs(spark, data_dir), "total_cost", DEFAULT_FOCAL)


def zone_fee_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rule_for(_obs(spark, data_dir), "zone_fee", DEFAULT_FOCAL)


def top_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.top_insights(_obs(spark, data_dir), DEFAULT_FOCAL)


def describe_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    insights = I.top_insights(_obs(spark, data_dir), DEFAULT_FOCAL)
    return R.describe_insights(insights, read_table(spark, data_dir, "insight_templates"), DEFAULT_FOCAL)


def insights_for_every_focal(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.insights_for_every_focal(_obs(spark, data_dir), read_table(spark, data_dir, "platforms"))


def insights_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.insights_by_city(_obs(spark, data_dir), DEFAULT_FOCAL)


# Row-level operators
def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.conform(_obs(spark, data_dir))


def successful_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.successful(_obs(spark, data_dir))


def filter_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.filter_observations(_obs(spark, data_dir))


def tag_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.tag_side(_obs(spark, data_dir), DEFAULT_FOCAL)


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.dedupe_observations(_obs(spark, data_dir))


# Report tables
def with_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.with_display_labels(C.zone_comparison(_obs(spark, data_dir)))


def city_platform_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.city_platform_matrix(_obs(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.chart_series(A.full_analysis(_obs(spark, data_dir), DEFAULT_FOCAL))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.executive_summary(C.competitive_position(_obs(spark, data_dir), DEFAULT_FOCAL))


def metric_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = _obs(spark, data_dir)
    return R.metric_availability(C.delivery_fee_comparison(obs), C.zone_comparison(obs))


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.flatten_bundle(A.full_analysis(_obs(spark, data_dir), DEFAULT_FOCAL))


def stored_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = A.report_tables(_obs(spark, data_dir), read_table(spark, data_dir, "insight_templates"))
    return A.flatten_bundle(tables)


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = A.dashboard_view(_obs(spark, data_dir), read_table(spark, data_dir, "insight_templates"))
    return A.flatten_bundle(tables)


# Landed records and captured text
def read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.read_json_records(read_table(spark, data_dir, "raw_records"))


def read_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.read_csv_export(read_table(spark, data_dir, "raw_records"))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_prices(read_table(spark, data_dir, "offer_texts"))


def normalize_etas(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_etas(read_table(spark, data_dir, "offer_texts"))


def normalize_delivery_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_delivery_fees(read_table(spark, data_dir, "offer_texts"))


def normalize_service_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_service_fees(read_table(spark, data_dir, "offer_texts"))


def with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.with_totals(read_table(spark, data_dir, "offer_texts"))


# Checks and merges that store their result
def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean rows, the quarantined rows (with the rules each breaks) and
    the list of violations apart; returns the violations as stored."""
    out = new_work_dir(spark, "validate_observations")
    checked = O.with_broken_rules(_obs(spark, data_dir))
    clean = checked.where(F.size("broken_rules") == 0).drop("broken_rules")
    clean.write.mode("overwrite").parquet(os.path.join(out, "clean"))
    checked.where(F.size("broken_rules") > 0).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).drop("broken_rules")
    O.validate_observations(quarantine).write.mode("overwrite").parquet(os.path.join(out, "violations"))
    return spark.read.parquet(os.path.join(out, "violations"))


def latest_observation_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the observations into the stored current-per-cell table and returns it as stored."""
    path = lasting_dir(spark, "current_cells", data_dir)
    obs = _obs(spark, data_dir)
    current = read_version(spark, path)
    return write_version(O.merge_latest(obs.limit(0) if current is None else current, obs), path)


def ingest_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conforms landed records, writing the observation table and the quarantine."""
    out = new_work_dir(spark, "ingest_raw_records")
    accepted, quarantine = RR.ingest_raw_records(read_table(spark, data_dir, "raw_records"))
    accepted.drop("payload_hash").write.mode("overwrite").parquet(os.path.join(out, "observations"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "observations"))


def ingest_raw_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams newly landed records into the stored observation table and returns it."""
    out = lasting_dir(spark, "ingest_stream", data_dir)
    stream = SI.record_stream(spark, table_stream_path(data_dir, "raw_records"))
    SI.run_ingest(stream, out, os.path.join(out, "_checkpoint"))
    return SI.read_ingested(spark, out)


def combine_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = RR.ingest_raw_records(read_table(spark, data_dir, "raw_records"))
    return AS.combine_batches(_obs(spark, data_dir), accepted.drop("record_id"))


def fallback_if_no_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.fallback_if_no_success(_obs(spark, data_dir), DEFAULT_FOCAL, "Comal Express")


# Exports
def write_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "json_export")
    EX.write_json(_obs(spark, data_dir), out)
    return EX.read_json(spark, out)


def write_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "csv_export")
    EX.write_csv(_obs(spark, data_dir), out)
    return EX.read_csv(spark, out)


def write_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "by_platform")
    EX.write_by_platform(_obs(spark, data_dir), out)
    return EX.records_per_platform(spark, out)


def save_combined_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the per-platform batches as one JSON output, one CSV export and one
    JSON output per platform; returns every row with its platform_slug as written."""
    out = new_work_dir(spark, "combined_results")
    obs = _obs(spark, data_dir)
    EX.write_json(obs, os.path.join(out, "combined_json"))
    EX.write_csv(obs, os.path.join(out, "combined_csv"))
    EX.write_by_platform(obs, os.path.join(out, "by_platform"))
    return EX.read_by_platform(spark, os.path.join(out, "by_platform")).select(*OBSERVATION_COLUMNS, "platform_slug")


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every report table as Parquet; returns (table_name, path, rows) as stored."""
    out = new_work_dir(spark, "report_tables")
    tables = A.report_tables(_obs(spark, data_dir), read_table(spark, data_dir, "insight_templates"))
    return A.publish(spark, tables, out)


# Collection from stored pages
def collection_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.collection_grid(
        read_table(spark, data_dir, "platforms"),
        read_table(spark, data_dir, "addresses"),
        read_table(spark, data_dir, "products"),
    )


def failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.failure_rows(
        read_table(spark, data_dir, "snapshots"),
        read_table(spark, data_dir, "addresses"),
        read_table(spark, data_dir, "products"),
    )


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_elements(read_table(spark, data_dir, "snapshots"))


def _chosen(spark: SparkSession, data_dir: str, skip_unreadable: bool = True) -> DataFrame:
    return X.match_selectors(
        X.page_elements(read_table(spark, data_dir, "snapshots")),
        read_table(spark, data_dir, "selector_rules"),
        read_table(spark, data_dir, "products"),
        skip_unreadable,
    )


def match_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chosen(spark, data_dir, skip_unreadable=False)


def extract_delivery_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_delivery_info(_chosen(spark, data_dir))


def extract_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = read_table(spark, data_dir, "snapshots").where(F.col("status") == "ok")
    return X.extract_offers(
        ok, _chosen(spark, data_dir), read_table(spark, data_dir, "products"), read_table(spark, data_dir, "platforms")
    )


def assemble_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.observations_from_pages(
        read_table(spark, data_dir, "snapshots"),
        read_table(spark, data_dir, "selector_rules"),
        read_table(spark, data_dir, "addresses"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "platforms"),
    )


def collect_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages to saved observation rows, end to end; returns them as stored."""
    out = new_work_dir(spark, "collected")
    assemble_observations(spark, data_dir).write.mode("overwrite").parquet(os.path.join(out, "observations"))
    saved = spark.read.parquet(os.path.join(out, "observations"))
    EX.write_by_platform(saved, os.path.join(out, "by_platform"))
    return saved


def collect_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole benchmark over the stored pages, saving and publishing all it finds."""
    return CR.collect_and_report(
        read_table(spark, data_dir, "snapshots"),
        read_table(spark, data_dir, "selector_rules"),
        read_table(spark, data_dir, "addresses"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "platforms"),
        _obs(spark, data_dir),
        read_table(spark, data_dir, "insight_templates"),
        new_work_dir(spark, "benchmark_run"),
    )


def price_gap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return CF.price_gap_confidence(_obs(spark, data_dir))


def order_cost_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return OC.order_cost_by_address(_obs(spark, data_dir))


def unify_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the observations under unified product names; returns which name stands for which."""
    obs, out = _obs(spark, data_dir), new_work_dir(spark, "unified_products")
    unified = materialize(PN.unify_product_names(obs), "unified_names")
    PN.with_unified_names(obs, unified).write.parquet(os.path.join(out, "observations"))
    return unified


# Streams
def _observation_source(data_dir: str) -> str:
    return table_stream_path(data_dir, "observations")


def _run_stream(spark: SparkSession, data_dir: str, name: str, aggregate: DataFrame) -> DataFrame:
    out = lasting_dir(spark, name, data_dir)
    SO.run_complete(aggregate, os.path.join(out, "result"), os.path.join(out, "_checkpoint"))
    return spark.read.parquet(os.path.join(out, "result"))


def streaming_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = SO.observation_stream(spark, _observation_source(data_dir))
    return _run_stream(spark, data_dir, "stream_price_comparison", SO.price_comparison_stream(stream))


def streaming_promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = SO.observation_stream(spark, _observation_source(data_dir))
    return _run_stream(spark, data_dir, "stream_promotion_summary", SO.promotion_summary_stream(stream))


def streaming_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = SO.observation_stream(spark, _observation_source(data_dir))
    return _run_stream(spark, data_dir, "stream_hourly_coverage", SO.hourly_coverage_stream(stream))


def refresh_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges new observations and landed records into the stored current prices and returns these."""
    return CP.refresh_current_prices(
        SO.observation_stream(spark, _observation_source(data_dir)),
        SI.record_stream(spark, table_stream_path(data_dir, "raw_records")),
        lasting_dir(spark, "current_prices", data_dir),
    )


def price_medians_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds new observations to the stored daily summaries and answers all months from these."""
    stream = SO.observation_stream(spark, _observation_source(data_dir))
    return PS.price_medians_by_period(PS.update_summaries(stream, lasting_dir(spark, "price_summaries", data_dir)))


def undercut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes in newly landed records and returns every alert raised so far."""
    records = SI.record_stream(spark, table_stream_path(data_dir, "raw_records"))
    return SU.undercut_alerts(records, lasting_dir(spark, "undercut_alerts", data_dir), DEFAULT_FOCAL)
