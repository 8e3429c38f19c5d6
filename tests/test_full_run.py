"""The whole benchmark run on made-up pages: everything it saves is read back."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from rows import make_obs, row
from test_extract import _inputs

from pricebench.operators import compare as C
from pricebench.operators import insights as I
from pricebench.operators import report as R
from pricebench.plans.collection import collect_and_report
from pricebench.session import new_work_dir
from pricebench.sources import exports as EX

TEMPLATES = "rule_id string, outcome string, title string, finding string, impact string, recommendation string"


def _run(spark, snapshots, earlier):
    _, rules, products, platforms, addresses = _inputs(spark)
    templates = spark.createDataFrame([("promotion", "below", "{focal}", "f", "i", "r")], TEMPLATES)
    out = new_work_dir(spark, "test_full_run")
    found = collect_and_report(snapshots, rules, addresses, products, platforms, earlier, templates, out, "Alfa")
    return [tuple(r) for r in found.collect()], out, templates


def _same(stored, wanted):
    assert sorted(map(str, stored.select(*wanted.columns).collect())) == sorted(map(str, wanted.collect()))


def test_run_saves_and_reports_every_visit(spark):
    snapshots, *_ = _inputs(spark)
    # A made-up third page shows one product without a readable price.
    page = '<div data-testid="store-item"><h3>Taco</h3><span data-qa="price">Agotado</span></div>'
    third = snapshots.where("visit_id = 1").withColumns({"visit_id": F.lit(3).cast("long"), "html": F.lit(page)})
    figures, out, templates = _run(spark, snapshots.unionByName(third), make_obs(spark, [row("Alfa", 5.0)]))
    assert figures == [("Alfa", 3, 1, 9, 2, False)]
    saved = spark.read.parquet(f"{out}/observations")
    assert saved.where("visit_id = 3 and product_id = 'taco'").first()["error_message"] == "no readable price for Taco on store page"
    assert saved.where("error_message is null and not scrape_success").isEmpty()
    for export in (EX.read_json(spark, f"{out}/json"), EX.read_csv(spark, f"{out}/csv")):
        assert export.count() == 9 and export.where("scrape_success").count() == 2
    assert EX.read_by_platform(spark, f"{out}/by_platform").count() == 9
    stored = lambda name: spark.read.parquet(os.path.join(out, "report", name))
    for name in ("price_comparison", "delivery_fee_comparison", "delivery_time_comparison", "total_cost_comparison",
                 "geographic_comparison", "zone_comparison", "promotion_summary", "coverage"):
        _same(stored(name), getattr(C, name)(saved))
    _same(stored("competitive_position"), C.competitive_position(saved, "Alfa"))
    _same(stored("city_platform_matrix"), R.city_platform_matrix(saved))
    insights = I.top_insights(saved, "Alfa")
    _same(stored("top_insights"), insights)
    _same(stored("described_insights"), R.describe_insights(insights, templates, "Alfa"))


def test_run_without_any_price_reports_earlier_observations(spark):
    snapshots, *_ = _inputs(spark)
    earlier = make_obs(spark, [row("Alfa", 5.0), row("Beta", 6.0)])
    figures, out, _ = _run(spark, snapshots.where("visit_id = 2"), earlier)
    assert figures == [("Alfa", 1, 1, 3, 0, True)]
    _same(spark.read.parquet(f"{out}/report/price_comparison"), C.price_comparison(earlier))
