"""Suggested selector rules on made-up pages before and after a redesign."""

from __future__ import annotations

import datetime as dt

import pytest

from pricebench.operators import extract as X
from pricebench.operators.selector_repair import suggest_selector_rules

RULE_SCHEMA = (
    "platform string, field string, rank int, tag string, "
    "attrs array<struct<name:string,op:string,value:string>>, text_contains array<string>"
)
RULES = [
    ("Alfa", "card", 1, "div", [("class", "contains", "card")], ["{product_name}"]),
    ("Alfa", "eta", 1, "div", [("id", "equals", "eta")], []),
    ("Alfa", "delivery_fee", 1, "div", [("class", "contains", "old-fee")], []),
    ("Alfa", "price", 1, "span", [("class", "contains", "price")], []),
]
CARD = '<div class="card"><h3>Taco</h3><span class="price">${price}</span></div>'
OLD = '<div id="eta">{eta} min</div><div class="old-fee">Envío ${fee}</div><p class="note big">Abierto</p>' + CARD
# The class "big" also marks other texts, so it can't stand for the fee.
NEW = '<p data-wait="x">{eta}  min</p><b class="big cost-v2">Envío ${fee}</b><b class="note big">Abierto</b>' + CARD


def _pages(spark, layouts):
    rows = [
        (i, "Alfa", "A-1", dt.datetime(2026, 1, 1), "ok", layout and layout.replace("{eta}", str(20 + i)).replace("{fee}", f"{i}.50").replace("{price}", str(90 + i)))
        for i, layout in enumerate(layouts)
    ]
    return spark.createDataFrame(rows, "visit_id long, platform string, address_label string, captured_at timestamp, status string, html string")


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(RULES, RULE_SCHEMA), spark.createDataFrame([("t", "Taco")], "product_id string, product_name string")


def test_suggested_rules_read_the_redesigned_pages(spark, tables):
    rules, products = tables
    pages = _pages(spark, [OLD] * 5 + [NEW] * 4 + [None, ""])
    found = suggest_selector_rules(pages, rules, products)
    rows = {r["field"]: r for r in found.collect()}
    assert set(rows) == {"eta", "delivery_fee"}
    assert [(r["rank"], r["tag"], [tuple(a) for a in r["attrs"]]) for r in (rows["eta"], rows["delivery_fee"])] == [
        (2, "p", [("data-wait", "equals", "x")]),
        (2, "b", [("class", "contains", "cost-v2")]),
    ]
    assert (rows["eta"]["pages_regained"], rows["eta"]["precision"]) == (4, 1.0)

    mended = rules.unionByName(found.select(*rules.columns))
    info = X.extract_delivery_info(X.match_selectors(X.page_elements(pages), mended, products)).orderBy("visit_id")
    assert [tuple(r) for r in info.select("visit_id", "delivery_fee", "estimated_delivery_minutes").collect()] == [
        (i, i + 0.5, 20 + i) for i in range(9)
    ]


def test_nothing_to_suggest(spark, tables):
    rules, products = tables
    for layouts in ([], [OLD] * 4, [NEW] * 4, [OLD] * 4 + [NEW] * 2):
        assert suggest_selector_rules(_pages(spark, layouts), rules, products).count() == 0


def test_lost_pages_are_chosen_once(spark, tables, monkeypatch):
    # Whatever is spread has its partitions counted, which runs the joins it holds.
    spread, joins = X.spread, []
    monkeypatch.setattr(X, "spread", lambda pages: joins.append("Join" in pages._jdf.queryExecution().toString()) or spread(pages))
    suggest_selector_rules(_pages(spark, [OLD, NEW]), *tables)
    assert joins == [False, False]
