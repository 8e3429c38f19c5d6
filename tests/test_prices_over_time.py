"""Current prices, visit planning, rival prices, summaries and price levels."""

from __future__ import annotations

import datetime as dt
import json
import os
from itertools import combinations

import numpy as np
import oracle
import pytest
from rows import T0, make_obs, row

from pricebench import jobs
from pricebench.operators import current_prices as CP
from pricebench.operators import rivals as RV
from pricebench.operators import schedule as SC
from pricebench.operators.price_levels import price_level_shifts, split_levels
from pricebench.session import new_work_dir
from pricebench.streaming import current_prices as SCP
from pricebench.streaming import ingest as SI
from pricebench.streaming import observations as SO
from pricebench.streaming import price_summaries as PS

CASES = {
    "refresh_current_prices": (jobs.refresh_current_prices, CP.CURRENT_PRICES_SQL),
    "visits_due": (jobs.visits_due, SC.VISITS_DUE_SQL),
    "price_against_last_rival_price": (jobs.price_against_last_rival_price, RV.PRICE_AGAINST_LAST_RIVAL_PRICE_SQL),
    "price_change_followers": (jobs.price_change_followers, RV.PRICE_CHANGE_FOLLOWERS_SQL),
}
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, data_root, name, dataset):
    job, sql = CASES[name]
    folder = os.path.join(data_root, dataset)
    oracle.assert_same_rows(job(spark, folder), oracle.duckdb_result(sql, folder))


# Current prices
def _payload(price, hour, success=True, platform="Alfa"):
    # Made-up collector record; without an hour it has no time of its own.
    time = {} if hour is None else {"scrape_timestamp": f"2026-03-01T{hour:02}:00:00+00:00"}
    return json.dumps({"platform": platform, "address_label": "A-1", "product_id": "t", "product_name": "Taco",
                       "product_price": price, "scrape_success": success, **time})


def test_current_prices_over_restarts(spark):
    base = new_work_dir(spark, "test_current_prices")
    landed = [
        [(1, _payload(90.0, 13)), (2, _payload(95.0, 11)), (3, "{broken")],
        [(4, _payload(None, 15, success=False)), (5, _payload(70.0, None, platform="Beta")), (6, _payload(90.0, 13))],
        [(7, _payload(70.0, None, platform="Beta")), (8, _payload(99.0, 13))],
    ]
    make_obs(spark, [row(price=100.0), row(price=float("nan"), success=True, product="Agua")]).write.parquet(f"{base}/history")
    versions = []
    for k, records in enumerate(landed):
        rows = [(i, "f", dt.datetime(2026, 3, 2 + k), p) for i, p in records]
        spark.createDataFrame(rows, SI.RAW_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/landed")
        for _ in range(2):
            found = SCP.refresh_current_prices(
                SO.observation_stream(spark, f"{base}/history"), SI.record_stream(spark, f"{base}/landed", 1), f"{base}/out"
            )
            versions.append(found.inputFiles())
        assert versions[-1] == versions[-2]
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    assert sorted(map(tuple, found.collect())) == [
        ("Alfa", "A-1", "Agua", None, None, T0),
        ("Alfa", "A-1", "Taco", 99.0, at(13), at(15)),
        ("Beta", "A-1", "Taco", 70.0, dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 3)),
    ]
    assert [r["record_id"] for r in spark.read.parquet(f"{base}/out/quarantine").collect()] == [3]


# Visits
def test_visits_due(spark):
    platforms = spark.createDataFrame([("Alfa", True), ("Beta", True), ("Zeta", False)], "name string, enabled boolean")
    addresses = spark.createDataFrame([("B", 1), ("A", 2), ("A", 9)], "label string, position long")
    day = dt.timedelta(days=1)
    seen = [row("Alfa", address="A", ts=T0), row("Alfa", address="A", ts=T0), row("Beta", address="A", ts=T0 - 7 * day),
            row("Beta", address="B", ts=T0 - 8 * day), row("Beta", None, address="B", ts=T0)]
    found = SC.visits_due(platforms, addresses, make_obs(spark, seen)).orderBy("visit_order").collect()
    assert list(map(tuple, found)) == [(1, "Alfa", "B", 1, None, None), (2, "Beta", "B", 1, T0 - 8 * day, T0)]
    found = SC.visits_due(platforms, addresses, make_obs(spark, [])).orderBy("visit_order").collect()
    assert [r[:4] for r in map(tuple, found)] == [(1, "Alfa", "B", 1), (2, "Beta", "B", 1), (3, "Alfa", "A", 2), (4, "Beta", "A", 2)]


# Rivals
def test_last_rival_price_is_carried_over_periods(spark):
    rows = [row("Beta", 80.0, ts=T0 - 2000 * HOUR), row("Beta", 90.0, ts=T0), row("Zeta", 50.0, ts=T0 + HOUR), row("Beta", 70.0, ts=T0)]
    rows += [row("Alfa", 100.0, ts=T0 + k * HOUR) for k in (-2001, -1500, -1, 0, 900)]
    found = RV.price_against_last_rival_price(make_obs(spark, rows), "Alfa").orderBy("scrape_timestamp", "rival_platform")
    assert [(r["scrape_timestamp"], r["rival_platform"], r["rival_price"]) for r in found.collect()] == [
        (T0 - 1500 * HOUR, "Beta", 80.0), (T0 - HOUR, "Beta", 80.0), (T0, "Beta", 90.0),
        (T0 + 900 * HOUR, "Beta", 90.0), (T0 + 900 * HOUR, "Zeta", 50.0),
    ]


def test_followers_meet_without_comparing_all_pairs(spark):
    rows = [row("Alfa", p, ts=T0 + h * HOUR) for h, p in [(0, 10.0), (100, 12.0), (400, 11.0)]]
    rows += [row("Beta", p, ts=T0 + h * HOUR) for h, p in [(0, 10.0), (268, 13.0), (569, 9.0)]]
    found = RV.price_change_followers(make_obs(spark, rows))
    assert sorted(map(tuple, found.collect())) == [("Alfa", "Beta", 2, 1, 0, 168.0), ("Beta", "Alfa", 2, 0, 1, None)]
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


# Summaries
def test_medians_from_summaries(spark):
    base, rng = new_work_dir(spark, "test_summaries"), np.random.default_rng(3)
    read = lambda: PS.update_summaries(SO.observation_stream(spark, f"{base}/in", 1), f"{base}/out")
    prices: dict[int, list[float]] = {day: [] for day in range(5)}
    for _ in range(3):
        batch = [(int(day), float(p)) for day, p in zip(rng.integers(0, 5, 4000), rng.lognormal(4, 1, 4000), strict=True)]
        for day, p in batch:
            prices[day].append(p)
        rows = [row(price=p, ts=T0 + 24 * day * HOUR) for day, p in batch] + [row(price=None), row(price=float("inf"))]
        make_obs(spark, rows).coalesce(1).write.mode("append").parquet(f"{base}/in")
        summaries = read()
    assert read().count() == summaries.count() == 5
    days = [T0.date() + dt.timedelta(days=k) for k in range(5)]
    found = PS.price_medians_by_period(summaries, [(days[0], days[4]), (days[1], days[1]), (days[1], days[1]), (days[3], days[4])])
    rows = found.collect()
    assert len(rows) == 3
    for r in rows:
        held = sorted(p for day, ps in prices.items() if r["first_day"] <= days[day] <= r["last_day"] for p in ps)
        assert r["sample_count"] == len(held)
        assert abs(held.index(r["median_price"]) + 1 - (len(held) + 1) / 2) <= max(1, 0.01 * len(held))
    assert {(r["first_day"], r["last_day"]) for r in PS.price_medians_by_period(summaries).collect()} == {
        (dt.date(2026, 3, 1), dt.date(2026, 3, 31)), (days[0], days[4])
    }


# Levels
def _best_split(values, min_weeks=4, penalty=0.3):
    def cost(starts):
        runs = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)], strict=True)]
        if len(runs) > 1 and min(map(len, runs)) < min_weeks:
            return float("inf")
        return sum(np.abs(r - np.median(r)).sum() / np.median(values) + penalty for r in runs)

    splits = [(0, *rest) for k in range(4) for rest in combinations(range(1, len(values)), k)]
    least = min(map(cost, splits))
    return list(min((s for s in splits if cost(s) <= least + 1e-9), key=lambda s: (len(s), s)))


@pytest.mark.parametrize("seed", range(12))
def test_levels_are_the_cheapest_split(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.integers(8, 14, 4), rng.integers(1, 6, 4)) + rng.integers(0, 2, 1)[0] * rng.random(1)[0]
    values = values + rng.integers(0, 3, len(values))
    assert split_levels(values.astype(float)) == _best_split(values.astype(float))


def test_price_level_shifts(spark):
    prices = [100.0] * 5 + [300.0] + [100.0] * 4 + [120.0] * 6
    rows = [row(price=p, ts=T0 + 168 * k * HOUR) for k, p in enumerate(prices)]
    found = price_level_shifts(make_obs(spark, rows + [row("Beta", 5.0), row("Beta", float("nan"))])).orderBy("platform", "first_week")
    monday = dt.date(2026, 2, 23)
    weeks = lambda k: monday + dt.timedelta(weeks=k)
    got = [tuple(r) for r in found.collect()]
    assert got == [
        ("Alfa", "Taco", weeks(0), weeks(9), 100.0, None), ("Alfa", "Taco", weeks(10), weeks(15), 120.0, 20.0),
        ("Beta", "Taco", monday, monday, 5.0, None),
    ]
