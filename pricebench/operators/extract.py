"""Extraction from stored store pages.

``page_elements`` is the only step that runs Python on the executors: the
standard library's HTML parser turns each page into element rows (document
order, subtree range, tag, attributes, text, visibility) inside
``mapInArrow``, page by page. Everything after it is built-in Spark:

* selector rules (a fixed table) are broadcast and matched against elements
  with ``forall`` predicates, *before* any shuffle, so only matching
  elements travel;
* each rule's first match in document order is a grouped ``min`` of a
  struct keyed on ``node_id``; the cascade across ranks is a second ``min``
  over the ranks whose first match is accepted (visible, and for prices and
  delivery times, parseable). Extraction passes over matches that are hidden
  or unreadable first, so they never hide a readable one behind them;
* prices and promotions are searched inside the chosen product card with an
  equi-join on ``visit_id`` plus a subtree range condition.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebench.functions import has_delivery_fee, has_price, parse_delivery_fee, parse_eta_minutes, parse_price
from pricebench.session import materialize

ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("last_descendant_id", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("text", T.StringType()),
        T.StructField("visible", T.BooleanType()),
    ]
)
ELEMENT_TYPES = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string(), None, pa.string(), pa.bool_())

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered text.
NON_RENDERED_TAGS = frozenset("head script style template noscript title".split())
# Starting one of these closes an open paragraph (HTML's implied end of <p>).
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
    "main nav ol p pre section table ul li".split()
)
# Elements closed by the start of a sibling of the same kind.
SELF_CLOSING_SIBLINGS = frozenset(["li", "p", "option", "dt", "dd", "tr", "td", "th"])
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Elements whose content may not be read as markup.
RAW_TAGS = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())
# A tag as most are written, with the text before it: an end tag, or a start tag whose attributes are all quoted
# and free of character references. Everything else is left to the library's parser.
_PLAIN_TAG = re.compile(
    r'([^<]*)<(?:/([a-zA-Z][a-zA-Z0-9]*)|([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\r\n]+[a-zA-Z][a-zA-Z0-9_:-]*="[^"&]*")*))>'
)
_PLAIN_ATTRIBUTE = re.compile(r'([a-zA-Z][a-zA-Z0-9_:-]*)="([^"&]*)"')


class _PageParser(HTMLParser):
    """Builds element rows of one page, tolerating unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list] = []
        self.stack: list[tuple[int, str, int, bool, bool]] = []
        self.chunks: list[str] = []
        self.open_tags: Counter[str] = Counter()

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        amap = {k.lower(): (v if v is not None else "") for k, v in attrs} if attrs else {}
        hidden, unrendered = self.stack[-1][3:] if self.stack else (False, False)
        if amap and not hidden:
            hidden = (
                "hidden" in amap
                or ("style" in amap and bool(_HIDDEN_STYLE.search(amap["style"])))
                or ("class" in amap and "hidden" in amap["class"].split())
            )
        unrendered = unrendered or tag in NON_RENDERED_TAGS
        node_id = len(self.rows)
        self.rows.append([node_id, node_id, tag, amap, "", not (hidden or unrendered)])
        if tag not in VOID_TAGS:
            self.stack.append((node_id, tag, len(self.chunks), hidden, unrendered))
            self.open_tags[tag] += 1

    def _close_top(self) -> None:
        node_id, tag, start, _, _ = self.stack.pop()
        self.open_tags[tag] -= 1
        row = self.rows[node_id]
        row[1] = len(self.rows) - 1
        row[4] = "".join(self.chunks[start:])

    def parse_starttag(self, i):
        """Reads plain tags and the texts between them, up to the first tag of another form."""
        page, at = self.rawdata, i
        while found := _PLAIN_TAG.match(page, at):
            text, closed, opened, attrs = found.groups()
            if opened and opened.lower() in RAW_TAGS:
                break
            if text:
                self.handle_data(unescape(text) if "&" in text else text)
            if closed:
                self.handle_endtag(closed)
            else:
                self.handle_starttag(opened, _PLAIN_ATTRIBUTE.findall(attrs) if attrs else ())
            at = found.end()
        return at if at > i else super().parse_starttag(i)

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag in CLOSES_PARAGRAPH and self.open_tags["p"]:
            while self.stack and self.stack[-1][1] != "p" and self.stack[-1][1] not in ("div", "section", "article", "li", "main", "body"):
                self._close_top()
            if self.stack and self.stack[-1][1] == "p":
                self._close_top()
        if tag in SELF_CLOSING_SIBLINGS and self.stack and self.stack[-1][1] == tag:
            self._close_top()
        if tag == "li":
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i][1]
                if t == "li":
                    while len(self.stack) > i:
                        self._close_top()
                    break
                if t in ("ul", "ol"):
                    break
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self._open(tag.lower(), attrs)
        if tag.lower() not in VOID_TAGS:
            self._close_top()

    def handle_endtag(self, tag):
        tag = tag.lower()
        if not self.open_tags[tag]:
            return
        while self.stack:
            top_tag = self.stack[-1][1]
            self._close_top()
            if top_tag == tag:
                break

    def handle_data(self, data):
        if self.stack and self.stack[-1][1] in ("script", "style"):
            return
        self.chunks.append(data)

    def finish(self) -> list[list]:
        self.close()
        while self.stack:
            self._close_top()
        return self.rows


# Tag and field of the single row that stands for a page that could not be parsed.
UNREADABLE = "#unreadable"
# Elements handed over at once.
ELEMENTS_PER_BATCH = 5_000


def parse_page(html: str) -> list[list]:
    """[node_id, last_descendant_id, tag, attrs, text, visible] for each element of a page.

    A page that the parser rejects gives one ``UNREADABLE`` row with the reason as text."""
    parser = _PageParser()
    try:
        parser.feed(html)
        return parser.finish()
    except AssertionError as error:  # raised for declarations that aren't HTML
        return [[0, 0, UNREADABLE, {}, f"page could not be read: {error}", False]]


def _as_maps(attrs: Iterable[dict[str, str]]) -> pa.MapArray:
    starts = pa.array([0, *accumulate(map(len, attrs))], pa.int32())
    names = pa.array([name for a in attrs for name in a], pa.string())
    return pa.MapArray.from_arrays(starts, names, pa.array([value for a in attrs for value in a.values()], pa.string()))


def _as_batch(elements: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(values, kind) if kind else _as_maps(values) for values, kind in zip(zip(*elements), ELEMENT_TYPES)]
    return pa.RecordBatch.from_arrays(columns, [field.name for field in ELEMENT_SCHEMA.fields])


def _elements_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements of the pages, which become Python objects one page at a time."""
    for batch in batches:
        out: list[tuple] = []
        for place in range(batch.num_rows):
            visit_id, platform, html = (column[place].as_py() for column in batch.columns)
            out.extend((visit_id, platform, *element) for element in parse_page(html))
            if len(out) >= ELEMENTS_PER_BATCH:
                yield _as_batch(out)
                out = []
        if out:
            yield _as_batch(out)


def page_elements(snapshots: DataFrame, visits: DataFrame | None = None) -> DataFrame:
    """One row per element of each stored page (pages without HTML give none), or only of the pages of ``visits``.

    The parser is shipped to the executors by value, so workers need only
    the standard library and Arrow, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pages = snapshots.where(F.col("html").isNotNull()).select("visit_id", "platform", "html")
    pages = spread(pages)
    if visits is not None:  # joined only now, as counting the partitions of a join would run it
        pages = pages.join(visits.select("visit_id"), "visit_id", "left_semi")
    return pages.mapInArrow(_elements_of_batches, ELEMENT_SCHEMA)


def spread(pages: DataFrame) -> DataFrame:
    """Pages spread over at least the cluster's default parallelism.

    Parsing costs far more per row than reading, and a small table of large
    pages may arrive as one split. A fixed partition count (rather than
    ``repartition(col)``) keeps adaptive execution from coalescing the
    partitions back together; tables already split wider are left as they are.
    """
    target = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= target:
        return pages
    return pages.repartition(target, "visit_id")


# Fields searched on the whole page and inside a product card.
PAGE_FIELDS = ("card", "eta", "delivery_fee", "service_fee", UNREADABLE)
CARD_FIELDS = ("price", "promotion")
# Fields whose cascade continues past a visible match that does not parse.
MUST_PARSE = {"price": has_price, "eta": lambda text: parse_eta_minutes(text).isNotNull()}
# The same when unreadable matches are passed over.
READABLE = {**MUST_PARSE, "delivery_fee": has_delivery_fee, "service_fee": has_price}
PRODUCT_TOKEN = "{product_name}"


def _one_spaced(text: Column) -> Column:
    """Text with single spaces for all white space, and none around it."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def _meets(attrs: Column, condition: Column) -> Column:
    """Whether an element's attributes meet one condition of a rule."""
    value = F.element_at(attrs, condition["name"])
    met = F.when(condition["op"] == F.lit("equals"), value == condition["value"]).otherwise(value.contains(condition["value"]))
    return F.coalesce(met, F.lit(False))


def _rule_predicate() -> Column:
    """The conditions of a rule, the cheapest first. Most rules have one condition on attributes
    and on the text at most, so functions over arrays are only called for the others."""
    tag_ok = F.col("r_tag").isNull() | (F.col("r_tag") == F.col("tag"))
    attrs_ok = (F.size("r_attrs") == 0) | (
        _meets(F.col("attrs"), F.col("r_attr"))
        & ((F.size("r_attrs") == 1) | F.forall("r_attrs", lambda a: _meets(F.col("attrs"), a)))
    )
    # White space matters only to words that hold some.
    text = F.when(F.col("r_spaced"), _one_spaced(F.col("lower_text"))).otherwise(F.col("lower_text"))
    text_ok = (F.size("r_words") == 0) | (
        text.contains(F.col("r_word")) & ((F.size("r_words") == 1) | F.forall("r_words", lambda w: text.contains(w)))
    )
    return tag_ok & attrs_ok & text_ok


def rule_candidates(elements: DataFrame, rules: DataFrame, products: DataFrame) -> DataFrame:
    """Elements matching a selector rule of their platform, before any shuffle.

    Rules and products are fixed tables and are broadcast. A rule that names
    the product is matched once per product whose name the element contains;
    other rules pair with the extra "no product" row of the product side, so
    one join serves both kinds and each page is parsed once.
    """
    unreadable = rules.select("platform").distinct().select(
        "platform", F.lit(UNREADABLE).alias("field"), F.lit(1).alias("rank"), F.lit(UNREADABLE).alias("tag"),
        F.array().cast(rules.schema["attrs"].dataType).alias("attrs"), F.array().cast("array<string>").alias("text_contains"),
    )
    words = F.transform(F.filter("text_contains", lambda t: ~t.eqNullSafe(F.lit(PRODUCT_TOKEN))), F.lower)
    r = F.broadcast(
        rules.unionByName(unreadable, allowMissingColumns=True).select(
            F.col("platform").alias("r_platform"),
            "field",
            "rank",
            F.col("tag").alias("r_tag"),
            F.col("attrs").alias("r_attrs"),
            F.get("attrs", F.lit(0)).alias("r_attr"),
            words.alias("r_words"),
            F.get(words, F.lit(0)).alias("r_word"),
            F.exists(words, lambda w: w.rlike(r"(?U)\s")).alias("r_spaced"),
            F.array_contains("text_contains", F.lit(PRODUCT_TOKEN)).alias("needs_product"),
        ).dropDuplicates(["r_platform", "field", "rank"])
    )
    el = elements.withColumn("lower_text", F.lower("text"))
    matched = el.join(r, el["platform"] == r["r_platform"]).where(_rule_predicate())
    no_product = elements.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("product_id"), F.lit(None).cast("string").alias("name"), F.lit(False).alias("is_product")
    )
    names = products.select("product_id", F.lower(_one_spaced(F.col("product_name"))).alias("name"), F.lit(True).alias("is_product"))
    p = F.broadcast(names.unionByName(no_product))
    shown = matched.withColumn("shown", F.when(F.col("needs_product"), _one_spaced(F.col("lower_text"))))
    pairs = shown.join(p, (shown["needs_product"] == p["is_product"]) & (~p["is_product"] | shown["shown"].contains(p["name"])))
    keep = ["visit_id", "platform", "field", "rank", "product_id", "node_id", "last_descendant_id", "text", "visible"]
    return pairs.select(*keep)


def _accepted(field: Column, text: Column, visible: Column, readable: dict) -> Column:
    ok = F.lit(True)
    for name, test in readable.items():
        ok = F.when(field == F.lit(name), test(text)).otherwise(ok)
    return (visible & ok) | (field == F.lit(UNREADABLE))


def _cascade(cands: DataFrame, keys: list[str], skip_unreadable: bool) -> DataFrame:
    """First match per rule rank in document order, then the first accepted rank.

    With ``skip_unreadable`` all candidates are readable, so the first match of the first rank is accepted."""
    match = F.struct("node_id", "last_descendant_id", "text", "visible")
    if skip_unreadable:
        best = cands.groupBy(*keys).agg(F.min(F.struct("rank", match.alias("m"))).alias("b"))
    else:
        first = cands.groupBy(*keys, "rank").agg(F.min(match).alias("m"))
        accepted = first.where(_accepted(F.col("field"), F.col("m.text"), F.col("m.visible"), MUST_PARSE))
        best = accepted.groupBy(*keys).agg(F.min(F.struct("rank", "m")).alias("b"))
    return best.select(
        *keys,
        F.col("b.rank").alias("rank"),
        F.col("b.m.node_id").alias("node_id"),
        F.col("b.m.last_descendant_id").alias("last_descendant_id"),
        F.col("b.m.text").alias("text"),
    )


def match_selectors(
    elements: DataFrame, rules: DataFrame, products: DataFrame, skip_unreadable: bool = False
) -> DataFrame:
    """The element each cascade chooses: per page for cards (per product), ETA and
    fees; per product card for price and promotion.

    Columns: visit_id, platform, field, product_id, rank, node_id, last_descendant_id, text.
    A page that could not be parsed has one row, of field ``UNREADABLE``.

    A rule stands for its first match, and is passed over if that is hidden or
    (prices and delivery times) doesn't parse. With ``skip_unreadable`` it stands
    for its first visible match that can be read, fees included.

    The matched candidates (a small fraction of the elements) are written once
    to the shared work folder: both cascades read them, the page parse runs
    once, and a lost executor does not send the pages back through Python.
    What is chosen is written as well, since most jobs read it several times.
    """
    if skip_unreadable:
        elements = elements.where(F.col("visible") | (F.col("tag") == F.lit(UNREADABLE)))
    cands = rule_candidates(elements, rules, products)
    if skip_unreadable:
        cands = cands.where(_accepted(F.col("field"), F.col("text"), F.col("visible"), READABLE))
    cands = materialize(cands, "selector_candidates")
    keys = ["visit_id", "platform", "field", "product_id"]
    page = materialize(_cascade(cands.where(F.col("field").isin(*PAGE_FIELDS)), keys, skip_unreadable), "page_choices")
    cards = page.where(F.col("field") == "card").select(
        "visit_id",
        F.col("product_id").alias("card_product"),
        F.col("node_id").alias("card_node"),
        F.col("last_descendant_id").alias("card_last"),
    )
    inner = cands.where(F.col("field").isin(*CARD_FIELDS)).drop("product_id")
    in_card = inner.join(
        cards,
        (inner["visit_id"] == cards["visit_id"])
        & (inner["node_id"] > cards["card_node"])
        & (inner["node_id"] <= cards["card_last"]),
    ).select(
        inner["visit_id"], "platform", "field", "rank", F.col("card_product").alias("product_id"),
        "node_id", "last_descendant_id", "text", "visible",
    )
    return page.unionByName(materialize(_cascade(in_card, keys, skip_unreadable), "card_choices"))


def extract_delivery_info(chosen: DataFrame) -> DataFrame:
    """One row per page with a choice: delivery fee, service fee and delivery
    minutes, each null if the chosen text doesn't parse."""
    page = chosen.where(F.col("field").isin("eta", "delivery_fee", "service_fee"))
    return page.groupBy("visit_id").agg(
        F.max(F.when(F.col("field") == "delivery_fee", parse_delivery_fee(F.col("text")))).alias("delivery_fee"),
        F.max(F.when(F.col("field") == "service_fee", parse_price(F.col("text")))).alias("service_fee"),
        F.max(F.when(F.col("field") == "eta", parse_eta_minutes(F.col("text")))).alias("estimated_delivery_minutes"),
    )


def not_found_message(product_name: Column) -> Column:
    return F.concat(product_name, F.lit(" not found on store page"))


def extract_offers(visits: DataFrame, chosen: DataFrame, products: DataFrame, platforms: DataFrame) -> DataFrame:
    """One row per successful visit and product: price, promotion (text as shown),
    restaurant searched for, and a 'not found' message when no card holds the product.
    ``crashed`` marks the products of pages that could not be parsed; their message is the reason.

    ``visits`` are the visits whose page was read; products is the fixed
    product list (broadcast), so the result has exactly visits x products rows.
    """
    per_product = chosen.where(F.col("field").isin("card", "price", "promotion")).groupBy(
        "visit_id", "product_id"
    ).agg(
        F.max(F.when(F.col("field") == "card", F.lit(True))).alias("has_card"),
        F.max(F.when(F.col("field") == "price", parse_price(F.col("text")))).alias("product_price"),
        F.max(F.when(F.col("field") == "promotion", F.col("text"))).alias("active_promotions"),
    )
    unreadable = chosen.where(F.col("field") == UNREADABLE).select("visit_id", F.col("text").alias("page_error"))
    names = F.broadcast(platforms.select(F.col("name").alias("platform"), F.col("search_restaurant")))
    pages = visits.select("visit_id", "platform").join(unreadable, "visit_id", "left").join(names, "platform", "left")
    grid = pages.crossJoin(F.broadcast(products.select("product_id", "product_name")))
    joined = grid.join(per_product, ["visit_id", "product_id"], "left")
    found = F.coalesce(F.col("has_card"), F.lit(False))
    return joined.select(
        "visit_id",
        "product_id",
        F.when(found, F.col("product_price")).alias("product_price"),
        F.when(found, F.col("active_promotions")).alias("active_promotions"),
        F.col("search_restaurant").alias("restaurant_name"),
        F.when(~found, F.coalesce("page_error", not_found_message(F.col("product_name")))).alias("error_message"),
        F.col("page_error").isNotNull().alias("crashed"),
    )
