"""Results do not depend on row order or partitioning; plans prune, push down and stay in the JVM."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from pricebench.operators import compare as C
from pricebench.operators import insights as I
from pricebench.operators import report as R
from pricebench.sources.tables import read_observations, read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_partitioning_and_order_do_not_change_results(spark, data_root):
    obs = read_observations(spark, os.path.join(data_root, "sf0.01"))
    shuffled = obs.repartition(7).orderBy(F.rand(seed=3))
    for fn in (C.price_comparison, C.geographic_comparison, C.zone_comparison, C.total_cost_comparison):
        assert _rows(fn(obs)) == _rows(fn(shuffled))
    assert _rows(I.top_insights(obs)) == _rows(I.top_insights(shuffled))


def test_failed_rows_never_change_comparisons(spark, data_root):
    obs = read_observations(spark, os.path.join(data_root, "sf0.001"))
    noise = obs.where(F.col("scrape_success")).withColumn("scrape_success", F.lit(False)).withColumn(
        "product_price", F.lit(99999.0)
    )
    both = obs.unionByName(noise)
    for fn in (C.price_comparison, C.delivery_fee_comparison, C.promotion_summary, C.competitive_position):
        assert _rows(fn(obs)) == _rows(fn(both))


def test_filters_and_columns_reach_the_scan(spark, data_root):
    obs = read_observations(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(C.price_comparison(obs))
    assert "PushedFilters: [IsNotNull(scrape_success), EqualTo(scrape_success,true)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("service_fee", "error_message", "restaurant_name", "address_label"):
        assert unused not in read_schema


def test_no_python_in_comparisons_and_rules(spark, data_root):
    obs = read_observations(spark, os.path.join(data_root, "sf0.001"))
    for df in (C.price_comparison(obs), C.facet_values(obs), I.top_insights(obs)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_templates_are_broadcast(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    obs = read_observations(spark, d)
    plan = _plan(R.describe_insights(I.top_insights(obs), read_table(spark, d, "insight_templates")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _within_rank(values, got, target_rank, n):
    """True when some occurrence of ``got`` among the sorted values sits within
    max(1, 0.01 n) of ``target_rank`` (1-based ranks)."""
    tol = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target_rank) <= tol for r in ranks)


def test_approximate_percentiles_are_within_rank_bounds(spark, data_root):
    obs = read_observations(spark, os.path.join(data_root, "sf0.01"))
    ok = obs.where(F.col("scrape_success") & F.col("platform").isNotNull())
    prices = {}
    for r in ok.where(~F.isnan("product_price") & F.col("product_price").isNotNull()).select(
        "platform", "product_name", "product_price"
    ).collect():
        prices.setdefault((r[0], r[1]), []).append(r[2])
    for r in C.approx_price_comparison(obs).collect():
        values = sorted(prices.get((r["platform"], r["product_name"]), []))
        if not values:
            assert r["median_price"] is None
            continue
        n = len(values)
        rounded = sorted({round(v, 2) for v in values})
        assert r["median_price"] in rounded
        raw = [v for v in values if round(v, 2) == r["median_price"]][0]
        assert _within_rank(values, raw, (n + 1) / 2, n)
    etas = {}
    for r in ok.where(F.col("estimated_delivery_minutes").isNotNull()).select(
        "platform", "estimated_delivery_minutes"
    ).collect():
        etas.setdefault(r[0], []).append(r[1])
    for r in C.approx_delivery_time_comparison(obs).collect():
        values = sorted(etas[r["platform"]])
        n = len(values)
        assert _within_rank(values, r["median_delivery_minutes"], 0.5 * n, n)
        assert _within_rank(values, r["p90_delivery_minutes"], 0.9 * n, n)
        assert r["sample_count"] == n
