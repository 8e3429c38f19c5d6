"""New selector rules for page fields that a redesign moved.

A redesign changes tags and attributes, but a field is still worded as before ("Envío $#",
"#-# min"). So the wording of each field is learned on pages where its first rule still
reads it, and the markup that now carries such texts becomes the suggested rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebench.operators import extract as X
from pricebench.session import materialize

# Fields whose own text tells them apart. Cards are found by the product's name.
WORDED_FIELDS = ("eta", "delivery_fee", "service_fee", "price", "promotion")
# Longer texts are whole parts of a page, not the wording of a field.
LONGEST_WORDING = 80


def wording(text: Column) -> Column:
    """A text with ``#`` for every number, in lower case; null if it is empty or too long."""
    plain = F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))
    return F.when(F.length(plain).between(1, LONGEST_WORDING), F.regexp_replace(plain, r"\d+(?:[.,]\d+)*", "#"))


def _marks(attrs: Column) -> Column:
    """The conditions on one attribute that an element meets: one per class, or the whole value."""

    def mark(name: Column, op: str, value: Column) -> Column:
        return F.struct(name.alias("name"), F.lit(op).alias("op"), value.alias("value"))

    def of_attribute(a: Column) -> Column:
        classes = F.transform(F.split(a["value"], r"\s+"), lambda c: mark(a["key"], "contains", c))
        return F.when(a["key"] == "class", classes).otherwise(F.array(mark(a["key"], "equals", a["value"])))

    found = F.array_distinct(F.flatten(F.transform(F.map_entries(attrs), of_attribute)))
    return F.filter(found, lambda m: m["value"] != "")


def field_wordings(read: DataFrame, min_share: float) -> DataFrame:
    """The wordings (platform, field, wording) that stand for one field in at least
    ``min_share`` of the cases; a bare "$#" may be a price as well as a fee."""
    counts = read.where(F.col("wording").isNotNull()).groupBy("platform", "wording", "field").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("platform", "wording"))
    return counts.withColumn("total", total).where(F.col("n") >= min_share * F.col("total")).select("platform", "field", "wording")


def suggest_selector_rules(
    snapshots: DataFrame, rules: DataFrame, products: DataFrame,
    min_pages: int = 3, min_share: float = 0.9, min_precision: float = 0.75,
) -> DataFrame:
    """At most one new rule per platform and field, in the columns of selector rules.

    ``pages_lost`` counts the pages on which the field's first rule reads nothing, and
    ``pages_regained`` those of them on which the new rule's markup holds a text worded like
    the field. It must do so on ``min_pages`` pages, and ``precision``, the share of such texts
    among all that the markup holds there, must reach ``min_precision``: even the right markup
    sometimes holds a text without a value. For ``min_share`` see :func:`field_wordings`. A rule
    that exists already isn't suggested. Without lost or readable pages there are no rows."""
    stored = snapshots.where((F.col("status") == "ok") & F.col("html").isNotNull())
    chosen = X.match_selectors(X.page_elements(stored), rules, products, skip_unreadable=True)
    by_first_rule = chosen.where((F.col("rank") == 1) & F.col("field").isin(*WORDED_FIELDS))
    read = materialize(by_first_rule.select("visit_id", "platform", "field", wording(F.col("text")).alias("wording")), "fields_read")

    fields = rules.where(F.col("field").isin(*WORDED_FIELDS)).groupBy("platform", "field").agg((F.max("rank") + 1).alias("rank"))
    pages = stored.select("visit_id", "platform").join(fields.select("platform", "field"), "platform")
    lost = materialize(pages.join(read, ["visit_id", "field"], "left_anti"), "fields_lost")

    # Only pages that lost a field are parsed again.
    elements = X.page_elements(stored, lost).where("visible")
    held = (
        elements.select("visit_id", "tag", wording(F.col("text")).alias("wording"), F.explode(_marks(F.col("attrs"))).alias("mark"))
        .groupBy("visit_id", "tag", "mark", "wording")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = field_wordings(read, min_share).withColumn("fits", F.lit(True))
    fitting = F.sum(F.when(F.col("fits"), F.col("n")).otherwise(0))
    per_page = (
        held.join(lost, "visit_id")
        .join(known, ["platform", "field", "wording"], "left")
        .groupBy("platform", "field", "tag", "mark", "visit_id")
        .agg(fitting.alias("fitting"), F.sum("n").alias("n"))
    )
    scored = per_page.groupBy("platform", "field", "tag", "mark").agg(
        F.count_if(F.col("fitting") > 0).alias("pages_regained"), (F.sum("fitting") / F.sum("n")).alias("precision")
    )
    good = scored.where((F.col("pages_regained") >= min_pages) & (F.col("precision") >= min_precision))
    existing = rules.where(F.size("attrs") == 1).select("platform", "field", F.col("tag").alias("old_tag"), F.col("attrs")[0].alias("old"))
    same_rule = [
        good["platform"] == existing["platform"], good["field"] == existing["field"],
        F.coalesce("old_tag", "tag") == F.col("tag"),
        *[F.col(f"old.{part}") == F.col(f"mark.{part}") for part in ("name", "op", "value")],
    ]
    best = Window.partitionBy("platform", "field").orderBy(F.desc("pages_regained"), F.desc("precision"), "tag", "mark")
    top = good.join(existing, same_rule, "left_anti").withColumn("place", F.row_number().over(best)).where("place = 1")
    lost_pages = lost.groupBy("platform", "field").agg(F.count(F.lit(1)).alias("pages_lost"))
    return top.join(fields, ["platform", "field"]).join(lost_pages, ["platform", "field"]).select(
        "platform", "field", "rank", "tag", F.array("mark").alias("attrs"),
        F.array().cast("array<string>").alias("text_contains"), "pages_lost", "pages_regained", "precision",
    )
