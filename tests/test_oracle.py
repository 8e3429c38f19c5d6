"""Every query with reference SQL, against DuckDB on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

import oracle
from pricebench.operators import assemble as AS
from pricebench.operators import compare as C
from pricebench.operators import insights as I
from pricebench.operators import normalize as N
from pricebench.operators import observations as O
from pricebench.operators import report as R
from pricebench.sources import records as RR
from pricebench.sources.tables import read_observations, read_table

FOCALS = ["Prontito", "Comal Express", "Vía Rápida", "Canasta Go", "Pedidos Luna", "Tlali Food"]
DATASETS = ["sf0.001", "odd"]

OBS_CASES = {
    "price_comparison": (C.price_comparison, C.PRICE_COMPARISON_SQL),
    "ordered_price_comparison": (C.ordered_price_comparison, C.ORDERED_PRICE_COMPARISON_SQL),
    "delivery_fee_comparison": (C.delivery_fee_comparison, C.DELIVERY_FEE_COMPARISON_SQL),
    "delivery_time_comparison": (C.delivery_time_comparison, C.DELIVERY_TIME_COMPARISON_SQL),
    "total_cost_comparison": (C.total_cost_comparison, C.TOTAL_COST_COMPARISON_SQL),
    "geographic_comparison": (C.geographic_comparison, C.GEOGRAPHIC_COMPARISON_SQL),
    "zone_comparison": (C.zone_comparison, C.ZONE_COMPARISON_SQL),
    "promotion_summary": (C.promotion_summary, C.PROMOTION_SUMMARY_SQL),
    "competitive_position": (C.competitive_position, C.COMPETITIVE_POSITION_SQL),
    "coverage": (C.coverage, C.COVERAGE_SQL),
    "coverage_by_platform_city": (C.coverage_by_platform_city, C.COVERAGE_BY_PLATFORM_CITY_SQL),
    "facet_values": (C.facet_values, C.FACET_VALUES_SQL),
    "failure_reasons": (C.failure_reasons, C.FAILURE_REASONS_SQL),
    "price_gap_by_product": (C.price_gap_by_product, C.PRICE_GAP_BY_PRODUCT_SQL),
    "weekly_price_index": (C.weekly_price_index, C.WEEKLY_PRICE_INDEX_SQL),
    "matched_basket_comparison": (C.matched_basket_comparison, C.MATCHED_BASKET_COMPARISON_SQL),
    "conform_records": (O.conform, O.CONFORM_RECORDS_SQL),
    "dedupe_observations": (O.dedupe_observations, O.DEDUPE_OBSERVATIONS_SQL),
    "validate_observations": (O.validate_observations, O.VALIDATE_OBSERVATIONS_SQL),
    "latest_observation_per_cell": (O.latest_observation_per_cell, O.LATEST_OBSERVATION_PER_CELL_SQL),
    "tag_side": (lambda o: O.tag_side(o, "Prontito"), O.TAG_SIDE_SQL),
    "with_display_labels": (lambda o: R.with_display_labels(C.zone_comparison(o)), R.WITH_DISPLAY_LABELS_SQL),
    "city_platform_matrix": (R.city_platform_matrix, R.CITY_PLATFORM_MATRIX_SQL),
    "executive_summary": (lambda o: R.executive_summary(C.competitive_position(o)), R.EXECUTIVE_SUMMARY_SQL),
    "metric_availability": (
        lambda o: R.metric_availability(C.delivery_fee_comparison(o), C.zone_comparison(o)),
        R.METRIC_AVAILABILITY_SQL,
    ),
    "fallback_if_no_success": (
        lambda o: AS.fallback_if_no_success(o, "Prontito", "Comal Express"),
        AS.FALLBACK_IF_NO_SUCCESS_SQL,
    ),
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(OBS_CASES))
def test_observation_queries(spark, data_root, dataset, name):
    d = os.path.join(data_root, dataset)
    fn, sql = OBS_CASES[name]
    oracle.assert_same_rows(fn(read_observations(spark, d)), oracle.duckdb_result(sql, d))


TEXT_CASES = {
    "normalize_prices": (N.normalize_prices, N.NORMALIZE_PRICES_SQL),
    "normalize_etas": (N.normalize_etas, N.NORMALIZE_ETAS_SQL),
    "normalize_delivery_fees": (N.normalize_delivery_fees, N.NORMALIZE_DELIVERY_FEES_SQL),
    "normalize_service_fees": (N.normalize_service_fees, N.NORMALIZE_SERVICE_FEES_SQL),
    "with_totals": (N.with_totals, N.WITH_TOTALS_SQL),
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(TEXT_CASES))
def test_text_queries(spark, data_root, dataset, name):
    d = os.path.join(data_root, dataset)
    fn, sql = TEXT_CASES[name]
    oracle.assert_same_rows(fn(read_table(spark, d, "offer_texts")), oracle.duckdb_result(sql, d))


RECORD_CASES = {
    "read_json_records": (RR.read_json_records, RR.READ_JSON_RECORDS_SQL),
    "read_csv_export": (RR.read_csv_export, RR.READ_CSV_EXPORT_SQL),
    "ingest_raw_records": (lambda raw: RR.ingest_raw_records(raw)[0].drop("payload_hash"), RR.INGEST_RAW_RECORDS_SQL),
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(RECORD_CASES))
def test_record_queries(spark, data_root, dataset, name):
    d = os.path.join(data_root, dataset)
    fn, sql = RECORD_CASES[name]
    oracle.assert_same_rows(fn(read_table(spark, d, "raw_records")), oracle.duckdb_result(sql, d))


@pytest.mark.parametrize("dataset", DATASETS)
def test_collection_grid_and_failure_rows(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    grid = AS.collection_grid(
        read_table(spark, d, "platforms"), read_table(spark, d, "addresses"), read_table(spark, d, "products")
    )
    oracle.assert_same_rows(grid, oracle.duckdb_result(AS.COLLECTION_GRID_SQL, d))
    failures = AS.failure_rows(
        read_table(spark, d, "snapshots"), read_table(spark, d, "addresses"), read_table(spark, d, "products")
    )
    oracle.assert_same_rows(failures, oracle.duckdb_result(AS.FAILURE_ROWS_SQL, d))


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("focal", FOCALS)
def test_rules_for_each_focal(spark, data_root, dataset, focal):
    d = os.path.join(data_root, dataset)
    obs = read_observations(spark, d)
    sqls = I._rule_sql(focal)
    for rule in I.RULE_ORDER:
        oracle.assert_same_rows(I.rule_for(obs, rule, focal), oracle.duckdb_result(sqls[rule], d))
    oracle.assert_same_rows(I.top_insights(obs, focal), oracle.duckdb_result(sqls["top_insights"], d))


def test_describe_insights(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    obs = read_observations(spark, d)
    described = R.describe_insights(I.top_insights(obs), read_table(spark, d, "insight_templates"))
    oracle.assert_same_rows(described, oracle.duckdb_result(R.DESCRIBE_INSIGHTS_SQL, d))


def test_every_focal_equals_each_focal_in_turn(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = I.insights_for_every_focal(read_observations(spark, d), read_table(spark, d, "platforms"))
    names = [r["name"] for r in read_table(spark, d, "platforms").collect()]
    cols = ["insight_number", *I.INSIGHT_COLUMNS]
    expected = []
    for name in names:
        res = oracle.duckdb_result(I._rule_sql(name)["top_insights"], d)
        expected += [(name, *r) for r in oracle.expected_rows(res, cols)]
    assert oracle.spark_rows(got, ["focal", *cols]) == sorted(
        expected, key=lambda r: tuple((x is None, str(x)) for x in r)
    )


def test_insights_by_city_equals_city_filtered_runs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    obs = read_observations(spark, d)
    got = I.insights_by_city(obs)
    cities = [r["city"] for r in obs.select("city").distinct().collect() if r["city"] is not None]
    cols = ["insight_number", *I.INSIGHT_COLUMNS]
    expected = []
    for city in cities:
        one = oracle.spark_rows(I.top_insights(O.filter_observations(obs, cities=[city])), cols)
        expected += [(city, *r) for r in one]
    assert oracle.spark_rows(got, ["city", *cols]) == sorted(
        expected, key=lambda r: tuple((x is None, str(x)) for x in r)
    )


def test_fused_analysis_equals_single_tables(spark, data_root):
    from pricebench.plans.analysis import full_analysis

    obs = read_observations(spark, os.path.join(data_root, "odd"))
    fused = full_analysis(obs)
    singles = {
        "price_comparison": C.price_comparison,
        "delivery_fee_comparison": C.delivery_fee_comparison,
        "delivery_time_comparison": C.delivery_time_comparison,
        "total_cost_comparison": C.total_cost_comparison,
        "geographic_comparison": C.geographic_comparison,
        "zone_comparison": C.zone_comparison,
        "promotion_summary": C.promotion_summary,
    }
    for name, fn in singles.items():
        expected = fn(obs)
        assert fused[name].columns == expected.columns, name
        assert sorted(map(repr, fused[name].collect())) == sorted(map(repr, expected.collect())), name


def test_chart_series(spark, data_root):
    from pricebench.plans.analysis import full_analysis

    for dataset in DATASETS:
        d = os.path.join(data_root, dataset)
        series = R.chart_series(full_analysis(read_observations(spark, d)))
        oracle.assert_same_rows(series, oracle.duckdb_result(R.CHART_SERIES_SQL, d))
