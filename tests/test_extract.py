"""Extraction from stored pages on small made-up pages with planted values."""

from __future__ import annotations

import datetime as dt
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from pricebench.functions import has_delivery_fee, has_price, parse_delivery_fee, parse_price
from pricebench.operators import assemble as AS
from pricebench.operators import extract as X
from pricebench.plans.analysis import observations_from_pages

RULE_SCHEMA = (
    "platform string, field string, rank int, tag string, "
    "attrs array<struct<name:string,op:string,value:string>>, text_contains array<string>"
)


def _a(name, op, value):
    return {"name": name, "op": op, "value": value}


RULES = [
    ("Alfa", "card", 1, "div", [_a("data-testid", "equals", "store-item")], ["{product_name}"]),
    ("Alfa", "card", 2, "div", [_a("class", "contains", "card")], ["{product_name}"]),
    ("Alfa", "price", 1, "span", [_a("data-qa", "equals", "price")], []),
    ("Alfa", "price", 2, None, [_a("class", "contains", "price")], []),
    ("Alfa", "price", 3, "span", [], ["$"]),
    ("Alfa", "promotion", 1, "span", [_a("class", "contains", "badge-promo")], []),
    ("Alfa", "eta", 1, "div", [_a("data-qa", "equals", "eta-badge")], []),
    ("Alfa", "eta", 2, None, [], ["min"]),
    ("Alfa", "delivery_fee", 1, "div", [_a("data-qa", "equals", "delivery-fee")], []),
    ("Alfa", "delivery_fee", 2, None, [_a("class", "contains", "fee")], []),
]

# Made-up store page: hidden template card first, an unreadable price before a
# readable one, an unreadable fee before a readable one, an empty promotion
# badge, unclosed <p> and <li>, entities, and no card for one product.
PAGE = """<!DOCTYPE html><html><head><script>var s = "Taco $1";</script></head><body>
<ul><li>Inicio<li>Ayuda</ul>
<div class="meta"><div data-qa="eta-badge">25 - 35 min</div>
<div data-qa="delivery-fee">Envío</div><div data-qa="delivery-fee">Envío $19</div></div>
<section>
<div data-testid="store-item" style="display: none"><h3>Taco</h3><span data-qa="price">$1</span></div>
<div class="card x"><h3>Taco</h3><p class="desc">Rico<br><span class="price">Consultar</span><span>$ 25.50</span></div>
<div data-testid="store-item"><h3>S&aacute;ndwich D&#39;Luca</h3><p>Pan<p><span data-qa="price">$1,299.50</span>
<span class="badge-promo"></span></div>
</section></body></html>"""

PRODUCTS = [("taco", "Taco"), ("sandwich", "Sándwich D'Luca"), ("sopa", "Sopa")]
T = dt.datetime(2026, 1, 1, 12)


def _inputs(spark):
    snapshots = spark.createDataFrame(
        [
            (1, "Alfa", "A-1", T, "ok", None, PAGE),
            (2, "Alfa", "A-2", T, "address_failed", "address rejected", None),
        ],
        "visit_id long, platform string, address_label string, captured_at timestamp, status string, "
        "error_message string, html string",
    )
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    products = spark.createDataFrame(
        [(p, n, "fast_food", "Casa") for p, n in PRODUCTS], "product_id string, product_name string, category string, restaurant string"
    )
    platforms = spark.createDataFrame([("Alfa", "https://alfa.example", "Casa", True)],
                                      "name string, base_url string, search_restaurant string, enabled boolean")
    addresses = spark.createDataFrame([(0, "A-1", "Calle 1", "Norte", "wealthy", None, None)],
                                      "position long, label string, address string, city string, zone_type string, "
                                      "latitude double, longitude double")
    return snapshots, rules, products, platforms, addresses


def test_page_elements_survive_messy_html(spark):
    snapshots, *_ = _inputs(spark)
    elements = X.page_elements(snapshots).collect()
    assert all(e["visit_id"] == 1 for e in elements)
    hidden = [e for e in elements if e["attrs"].get("style") == "display: none"]
    assert hidden and not hidden[0]["visible"]
    names = [e["text"] for e in elements if e["tag"] == "h3"]
    assert "Sándwich D'Luca" in names
    lis = [e for e in elements if e["tag"] == "li"]
    assert [e["text"] for e in lis] == ["Inicio", "Ayuda"]
    script = [e for e in elements if e["tag"] == "script"][0]
    assert not script["visible"]


def test_pages_are_parsed_one_at_a_time(monkeypatch):
    # Made-up pages; parsing the second one before the first is handed over would fail.
    def page(html):
        assert html == "first"
        return parse("<p>1</p>")

    parse = X.parse_page
    monkeypatch.setattr(X, "parse_page", page)
    monkeypatch.setattr(X, "ELEMENTS_PER_BATCH", 1)
    pages = pa.RecordBatch.from_pydict({"visit_id": [1, 2], "platform": ["Alfa"] * 2, "html": ["first", "second"]})
    assert next(X._elements_of_batches(iter([pages]))).to_pylist() == [
        {"visit_id": 1, "platform": "Alfa", "node_id": 0, "last_descendant_id": 0, "tag": "p", "attrs": [], "text": "1", "visible": True}
    ]


def test_only_pages_need_python_workers(spark, capsys):
    snapshots, rules, products, *_ = _inputs(spark)
    X.rule_candidates(X.page_elements(snapshots), rules, products).explain()
    # Only the made-up tables come from Python: pages, products, and the rules twice.
    assert capsys.readouterr().out.count("ExistingRDD") == 4


def test_plain_tags_are_read_in_runs(monkeypatch):
    calls = []
    library = X.HTMLParser.parse_starttag
    monkeypatch.setattr(X.HTMLParser, "parse_starttag", lambda self, i: calls.append(i) or library(self, i))
    X.parse_page('<div class="card"><h3>Taco &amp; Sopa</h3><span data-qa="price">$1</span></div>')
    assert not calls


def test_runs_of_plain_tags_give_the_same_elements(monkeypatch):
    # Made-up pieces of well-formed and broken markup.
    pieces = [
        "<p>", "</p>", '<DIV Class="a hidden">', "<div hidden>", "</div>", "<li>", "<ul>", "</ul>", "<br/>", "<img src=a>",
        '<a href="?x&amp;y">', "</a >", "<!-- <b> -->", "<?pi?>", "<script>a<b</script>", "<title>a<b></title>", "a &lt; b", "&", "<",
        '"', " ", '<b a="1" A="<2>">', '<b a="1"b="2">', "</", '<p\n id="q">', '<i style="display:none">',
    ]
    dice = random.Random(7)
    pages = ["".join(dice.choices(pieces, k=12)) for _ in range(3000)] + [PAGE]
    in_runs = [X.parse_page(page) for page in pages]
    monkeypatch.setattr(X, "_PLAIN_TAG", re.compile("(?!)"))
    assert in_runs == [X.parse_page(page) for page in pages]


def test_texts_with_an_amount(spark):
    texts = ["$1,299.50", "2 x $99", "Gratis", "", None, "12.", "9" * 400, "٣", "Consultar", "envío FREE", "$ , 5"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(
        has_price("t").alias("price"), parse_price("t").isNotNull().alias("read_price"),
        has_delivery_fee("t").alias("fee"), parse_delivery_fee("t").isNotNull().alias("read_fee"),
    )
    for r in found.collect():
        assert bool(r["price"]) == r["read_price"] and bool(r["fee"]) == r["read_fee"]


def test_rules_with_several_conditions(spark):
    # Made-up page and rules.
    page = '<p class="a b" id="x">Costo  de\u00a0Envío $5</p><p class="a">Costo de envío $6</p>'
    rules = [
        ("Alfa", "delivery_fee", 1, "p", [_a("class", "contains", "a"), _a("id", "equals", "y")], []),
        ("Alfa", "delivery_fee", 2, None, [_a("class", "contains", "a"), _a("id", "equals", "x")], ["costo DE envío", "$5"]),
        ("Alfa", "delivery_fee", 3, "p", [], ["Costo", "$6"]),
    ]
    snapshots, _, products, *_ = _inputs(spark)
    elements = X.page_elements(snapshots.where("visit_id = 1").withColumn("html", F.lit(page)))
    found = X.rule_candidates(elements, spark.createDataFrame(rules, RULE_SCHEMA), products).collect()
    assert sorted((r["rank"], r["node_id"]) for r in found) == [(2, 0), (3, 1)]


def test_choices_are_stored_for_the_jobs_that_read_them(spark):
    snapshots, rules, products, *_ = _inputs(spark)
    for skip_unreadable in (False, True):
        files = X.match_selectors(X.page_elements(snapshots), rules, products, skip_unreadable).inputFiles()
        assert files and all("_choices/" in f for f in files)


def test_cascade_and_assembly(spark):
    snapshots, rules, products, platforms, addresses = _inputs(spark)
    obs = {(r["visit_id"], r["product_id"]): r for r in
           observations_from_pages(snapshots, rules, addresses, products, platforms).collect()}
    taco = obs[(1, "taco")]
    assert taco["product_price"] == 25.5 and taco["scrape_success"]
    assert taco["delivery_fee"] == 19
    assert taco["estimated_delivery_minutes"] == 30
    assert taco["total_final_price"] == 44.5 and taco["city"] == "Norte" and taco["restaurant_name"] == "Casa"
    sandwich = obs[(1, "sandwich")]
    assert sandwich["product_price"] == 1299.5 and sandwich["active_promotions"] == ""
    sopa = obs[(1, "sopa")]
    assert sopa["product_price"] is None and not sopa["scrape_success"]
    assert sopa["error_message"] == "Sopa not found on store page" and sopa["estimated_delivery_minutes"] == 30
    failed = [r for k, r in obs.items() if k[0] == 2]
    assert len(failed) == 3 and all(r["error_message"] == "address rejected" and r["delivery_fee"] is None
                                    for r in failed)


def test_readable_values_behind_hidden_and_unreadable_ones(spark):
    # Made-up card: hidden and sold-out prices of the same rule before the real one.
    page = """<div data-testid="store-item" hidden><h3>Taco</h3></div>
    <div data-testid="store-item"><h3>Taco</h3><span data-qa="price" hidden>$1</span>
    <span data-qa="price">Agotado</span><span data-qa="price">$30</span></div>"""
    snapshots, rules, products, platforms, _ = _inputs(spark)
    snapshots = snapshots.where("visit_id = 1").withColumn("html", F.lit(page))
    elements = X.page_elements(snapshots)
    read = {r["product_id"]: r for r in X.extract_offers(
        snapshots, X.match_selectors(elements, rules, products, skip_unreadable=True), products, platforms).collect()}
    assert read["taco"]["product_price"] == 30 and read["taco"]["error_message"] is None
    plain = X.match_selectors(elements, rules, products).where("field = 'card' and product_id = 'taco'")
    assert plain.count() == 0


def test_unreadable_page_is_reported(spark):
    # Made-up page with a declaration that is not HTML.
    snapshots, rules, products, platforms, addresses = _inputs(spark)
    snapshots = snapshots.where("visit_id = 1").withColumn("html", F.concat("html", F.lit("<![junk[ x")))
    rows = observations_from_pages(snapshots, rules, addresses, products, platforms).collect()
    assert len(rows) == 3
    assert all(r["error_message"].startswith("page could not be read") and not r["scrape_success"] for r in rows)


def test_failure_rows_and_grid(spark):
    snapshots, rules, products, platforms, addresses = _inputs(spark)
    assert AS.failure_rows(snapshots, addresses, products).count() == 3
    grid = AS.collection_grid(platforms, addresses, products, max_addresses=3).collect()
    assert len(grid) == 3 and {r["position"] for r in grid} == {0}
