"""One rounding rule for means and medians, and strict types of collected records."""

from __future__ import annotations

import json

from rows import make_obs, row

from pricebench.operators.compare import competitive_position, delivery_fee_comparison, price_comparison
from pricebench.operators.insights import top_insights
from pricebench.sources.records import read_json_records


def test_means_round_like_medians(spark):
    # Made-up prices with the means 151.075 and 154.425, which doubles hold just below and above the tie.
    rows = [row(product=name, price=p) for name, two in (("A", (151.07, 151.08)), ("B", (154.42, 154.43))) for p in two]
    found = {r["product_name"]: r.asDict() for r in price_comparison(make_obs(spark, rows)).collect()}
    expected = {name: round(mean * 100) / 100 for name, mean in (("A", 151.075), ("B", 154.425))}
    assert {name: r["mean_price"] for name, r in found.items()} == expected
    assert expected["B"] == 154.43


def test_impossible_amounts_neither_stop_nor_spoil_means(spark):
    rows = [row(price=p, fee=f, total=p) for p, f in ((100.0, 10.0), (200.0, 1e999), (1e30, 20.0), (float("inf"), 30.0))]
    obs = make_obs(spark, [*rows, row("Beta", 90.0, 5.0)])
    prices = {r["platform"]: r["mean_price"] for r in price_comparison(obs).collect()}
    assert prices == {"Alfa": 150.0, "Beta": 90.0}
    fees = {r["platform"]: r["mean_delivery_fee"] for r in delivery_fee_comparison(obs).collect()}
    assert fees == {"Alfa": 20.0, "Beta": 5.0}
    assert competitive_position(obs, "Alfa").first()["focal_avg_product_price"] == 150.0
    assert top_insights(obs, "Alfa").count() > 0


def test_numbers_in_text_fields_are_null(spark):
    payload = {"product_id": "p", "platform": 12, "city": {"a": 1}, "product_name": "12", "scrape_timestamp": 2026}
    raw = spark.createDataFrame([(1, json.dumps(payload))], "record_id long, payload string")
    found = read_json_records(raw).first()
    assert [found[c] for c in ("product_id", "platform", "city", "product_name", "scrape_timestamp")] == ["p", None, None, "12", None]


def test_text_in_typed_fields_is_null(spark):
    base = {"product_id": "p", "platform": "Alfa", "scrape_timestamp": "2026-03-01T12:00:00"}
    fields = ("product_price", "estimated_delivery_minutes", "scrape_success")
    payloads = [base | dict(zip(fields, v, strict=True)) for v in ((12.5, 25, True), ("12.5", "25", "true"), ("NaN", 25.5, 1))]
    raw = spark.createDataFrame([(k, json.dumps(p)) for k, p in enumerate(payloads)], "record_id long, payload string")
    found = [tuple(r[f] for f in fields) for r in read_json_records(raw).orderBy("record_id").collect()]
    assert found == [(12.5, 25, True), (None, None, None), (None, None, None)]
