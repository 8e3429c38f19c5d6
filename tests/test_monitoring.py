"""Prices and pages over time: against SQL on stored tables, and on small made-up ones."""

from __future__ import annotations

import datetime as dt
import os

import oracle
import pytest
from rows import T0, make_obs, row
from test_extract import _inputs

from pricebench import jobs
from pricebench.operators import monitoring as M

CASES = {
    "price_change_history": (jobs.price_change_history, M.PRICE_CHANGE_HISTORY_SQL),
    "price_by_weekday_and_hour": (jobs.price_by_weekday_and_hour, M.PRICE_BY_WEEKDAY_AND_HOUR_SQL),
    "misread_prices": (jobs.misread_prices, M.MISREAD_PRICES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, data_root, name):
    job, sql = CASES[name]
    folder = os.path.join(data_root, "sf0.01")
    oracle.assert_same_rows(job(spark, folder), oracle.duckdb_result(sql, folder))


def test_price_periods(spark):
    hour = lambda k: T0 + dt.timedelta(hours=k)
    prices = [(0, 10.0), (1, 10.0), (1, 9.0), (2, None), (3, 10.0), (4, 12.0), (5, 10.0), (5, 10.0), (6, float("nan"))]
    found = M.price_change_history(make_obs(spark, [row("Alfa", p, ts=hour(k)) for k, p in prices])).orderBy("valid_from")
    assert [(r["product_price"], r["valid_from"], r["valid_to"], r["check_count"]) for r in found.collect()] == [
        (10.0, hour(0), hour(4), 3), (12.0, hour(4), hour(5), 1), (10.0, hour(5), None, 1)
    ]
    assert [r["change_pct"] for r in found.collect()][:2] == [None, 20.0]


def test_page_field_health(spark):
    snapshots, rules, products, *_ = _inputs(spark)
    found = {r["field"]: (r["pages"], r["pages_read"], r["pages_by_fallback"])
             for r in M.page_field_health(snapshots, rules, products).collect()}
    assert found == {"card": (1, 1, 1), "price": (1, 1, 1), "promotion": (1, 1, 0), "eta": (1, 1, 0), "delivery_fee": (1, 1, 0)}


def test_price_changes_sort_the_checks_once(spark, capsys):
    M.price_change_history(make_obs(spark, [row()])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == plan.count("Sort ") == 1
