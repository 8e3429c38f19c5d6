"""Rule thresholds and edge cases on small invented observation sets."""

from __future__ import annotations

from rows import make_obs, row

from pricebench.operators import compare as C
from pricebench.operators import insights as I


def _rule(spark, rows, rule, focal="Alfa"):
    return [r.asDict() for r in I.rule_for(make_obs(spark, rows), rule, focal).collect()]


def _position(spark, rows, focal="Alfa"):
    return C.competitive_position(make_obs(spark, rows), focal).collect()[0].asDict()


def test_price_position_bands(spark):
    assert _position(spark, [row("Alfa", 102.0), row("Beta", 100.0)])["price_position"] == "similar"
    assert _position(spark, [row("Alfa", 98.0), row("Beta", 100.0)])["price_position"] == "similar"
    p = _position(spark, [row("Alfa", 102.04), row("Beta", 100.0)])
    assert p["price_position"] == "more_expensive" and p["price_difference_pct"] == 2.0
    assert _position(spark, [row("Alfa", 97.0), row("Beta", 100.0)])["price_position"] == "cheaper"


def test_position_needs_both_sides_and_counts_null_platform_as_rival(spark):
    only_focal = _position(spark, [row("Alfa", 100.0)])
    assert only_focal["status"] == "insufficient_data" and only_focal["focal_avg_product_price"] is None
    empty = C.competitive_position(make_obs(spark, []), "Alfa").collect()
    assert len(empty) == 1 and empty[0]["status"] == "insufficient_data"
    with_null = _position(spark, [row("Alfa", 100.0), row(None, 50.0)])
    assert with_null["status"] == "computed" and with_null["competitor_avg_product_price"] == 50.0
    failed_only = _position(spark, [row("Alfa", 100.0), row("Beta", None)])
    assert failed_only["status"] == "insufficient_data"


def test_price_position_rule_fires_when_computed(spark):
    got = _rule(spark, [row("Alfa", 110.0), row("Beta", 100.0)], "price_position")
    assert got[0]["outcome"] == "more_expensive" and got[0]["priority"] == "high" and got[0]["gap"] == 10.0
    got = _rule(spark, [row("Alfa", 100.0), row("Beta", 100.0)], "price_position")
    assert got[0]["outcome"] == "similar" and got[0]["priority"] == "medium"


def test_delivery_time_thresholds_and_fastest_rival(spark):
    base = [row("Beta", 10.0, eta=20), row("Gama", 10.0, eta=30)]
    assert _rule(spark, [row("Alfa", 10.0, eta=23), *base], "delivery_time") == []
    assert _rule(spark, [row("Alfa", 10.0, eta=17), *base], "delivery_time") == []
    slow = _rule(spark, [row("Alfa", 10.0, eta=24), *base], "delivery_time")
    assert slow[0]["outcome"] == "slower" and slow[0]["priority"] == "high" and slow[0]["subject"] == "Beta"
    fast = _rule(spark, [row("Alfa", 10.0, eta=16), *base], "delivery_time")
    assert fast[0]["outcome"] == "faster" and fast[0]["priority"] == "medium"
    tied = [row("Zeta", 10.0, eta=20), row("Beta", 10.0, eta=20), row("Alfa", 10.0, eta=30)]
    assert _rule(spark, tied, "delivery_time")[0]["subject"] == "Beta"
    rounded = [row("Alfa", 10.0, eta=16), row("Alfa", 10.0, eta=16), row("Alfa", 10.0, eta=17),
               row("Alfa", 10.0, eta=15), row("Alfa", 10.0, eta=16), row("Alfa", 10.0, eta=16),
               row("Alfa", 10.0, eta=16), row("Alfa", 10.0, eta=16), row("Alfa", 10.0, eta=17),
               row("Alfa", 10.0, eta=16), row("Beta", 10.0, eta=13), row("Beta", 10.0, eta=13),
               row("Beta", 10.0, eta=13), row("Beta", 10.0, eta=13), row("Beta", 10.0, eta=13),
               row("Beta", 10.0, eta=13), row("Beta", 10.0, eta=13), row("Beta", 10.0, eta=13),
               row("Beta", 10.0, eta=13), row("Beta", 10.0, eta=14)]
    fired = _rule(spark, rounded, "delivery_time")
    assert fired[0]["focal_value"] == 16.1 and fired[0]["benchmark_value"] == 13.1 and fired[0]["gap"] > 3


def test_fee_structure(spark):
    rivals = [row("Beta", 10.0, fee=100.0)]
    assert _rule(spark, [row("Alfa", 10.0, fee=105.0), *rivals], "fee_structure") == []
    assert _rule(spark, [row("Alfa", 10.0, fee=95.0), *rivals], "fee_structure") == []
    assert _rule(spark, [row("Alfa", 10.0, fee=106.0), *rivals], "fee_structure")[0]["priority"] == "high"
    assert _rule(spark, [row("Alfa", 10.0, fee=94.0), *rivals], "fee_structure")[0]["priority"] == "medium"
    free = [row("Alfa", 10.0, fee=10.0), row("Beta", 10.0, fee=0.0)]
    assert _rule(spark, free, "fee_structure") == []


def test_promotion(spark):
    def rows(focal_promos, rival_promos):
        out = [row("Alfa", 10.0, promo="x" if i < focal_promos else None, address=f"a{i}") for i in range(1000)]
        out += [row("Beta", 10.0, promo="x" if i < rival_promos else None, address=f"b{i}") for i in range(1000)]
        return out

    assert _rule(spark, rows(150, 200), "promotion") == []
    assert _rule(spark, rows(250, 200), "promotion") == []
    assert _rule(spark, rows(149, 200), "promotion")[0]["outcome"] == "fewer"
    assert _rule(spark, rows(251, 200), "promotion")[0]["outcome"] == "more"
    empty_text = [row("Alfa", 10.0, promo=""), row("Beta", 10.0)]
    assert _rule(spark, empty_text, "promotion")[0]["focal_value"] == 100.0


def test_city_spread(spark):
    one_city = [row("Alfa", 90.0, city="X"), row("Alfa", 110.0, city="X")]
    assert _rule(spark, one_city, "city_spread") == []
    narrow = [row("Alfa", 95.0, city="X"), row("Alfa", 105.0, city="Y")]
    assert _rule(spark, narrow, "city_spread") == []
    wide = [row("Alfa", 94.0, city="X"), row("Alfa", 106.0, city="Y")]
    got = _rule(spark, wide, "city_spread")[0]
    assert got["subject"] == "Y" and got["other_subject"] == "X" and got["priority"] == "medium"


def test_total_cost(spark):
    rivals = [row("Beta", 100.0)]
    assert _rule(spark, [row("Alfa", 103.0), *rivals], "total_cost") == []
    assert _rule(spark, [row("Alfa", 97.0), *rivals], "total_cost") == []
    assert _rule(spark, [row("Alfa", 104.0), *rivals], "total_cost")[0]["outcome"] == "higher"
    low = _rule(spark, [row("Alfa", 96.0), *rivals], "total_cost")[0]
    assert low["outcome"] == "lower" and low["priority"] == "high"


def test_zone_fee(spark):
    equal = [row("Alfa", 10.0, fee=20.0, zone="popular"), row("Alfa", 10.0, fee=20.0, zone="Wealthy")]
    assert _rule(spark, equal, "zone_fee") == []
    missing = [row("Alfa", 10.0, fee=20.0, zone="popular"), row("Alfa", 10.0, fee=None, zone="wealthy")]
    assert _rule(spark, missing, "zone_fee") == []
    higher = [row("Alfa", 10.0, fee=20.01, zone="POPULAR"), row("Alfa", 10.0, fee=20.0, zone="wealthy ")]
    got = _rule(spark, higher, "zone_fee")[0]
    assert got["priority"] == "high" and got["subject"] == "popular"


def test_top_insights_orders_by_priority_then_rule(spark):
    rows = [
        row("Alfa", 120.0, fee=30.0, eta=40, promo="x", city="X"),
        row("Alfa", 80.0, fee=10.0, eta=40, city="Y", zone="wealthy"),
        row("Alfa", 100.0, fee=50.0, eta=40, zone="popular"),
        row("Beta", 90.0, fee=10.0, eta=20),
    ]
    got = [r.asDict() for r in I.top_insights(make_obs(spark, rows), "Alfa", 5).orderBy("insight_number").collect()]
    prios = [r["priority"] for r in got]
    assert prios == sorted(prios, key=["high", "medium", "low"].index)
    assert [r["insight_number"] for r in got] == list(range(1, len(got) + 1))
    assert len(got) <= 5
    assert I.top_insights(make_obs(spark, [row("Alfa", 10.0)]), "Alfa").collect() == []


def test_matched_basket_counts_only_cells_priced_on_both_sides(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 7)
    rows = [
        row("Alfa", 10.0, ts=t), row("Beta", 8.0, ts=t), row("Gama", 14.0, ts=t),
        row("Alfa", 30.0, ts=t, address="B"), row("Beta", 20.0, ts=t, address="B"),
        row("Alfa", 99.0, ts=t, product="Solo"),
        row("Beta", 5.0, ts=t, address="Z"),
        row("Alfa", 50.0, ts=t + dt.timedelta(days=7)), row("Beta", None, ts=t + dt.timedelta(days=7)),
    ]
    got = C.matched_basket_comparison(make_obs(spark, rows), "Alfa").collect()[0]
    assert got["matched_cells"] == 2
    assert got["focal_mean_price"] == 20.0 and got["rival_mean_price"] == 15.5
    assert got["gap_pct"] == 29.0
