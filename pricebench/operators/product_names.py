"""Brings different spellings of one product together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricebench.operators.clusters import linked_groups
from pricebench.session import materialize


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def plain_form(name: Column) -> Column:
    """Lower case without accents; anything but letters and digits becomes one space."""
    bare = F.regexp_replace(_decomposed(F.lower(name)), r"\p{M}+", "")
    return F.trim(F.regexp_replace(bare, r"[^\p{L}\p{Nd}]+", " "))


def alike_names(names: DataFrame, min_likeness: float = 0.7) -> DataFrame:
    """Pairs ``first`` < ``second`` of the distinct texts in column ``plain`` that hold the same
    numbers in the same order and share ``min_likeness`` of their runs of three characters.

    Two such names must share one of their rarest runs, so only names that do are compared."""
    padded = F.concat(F.lit(" "), "plain", F.lit(" "))
    triples = F.transform(F.sequence(F.lit(1), F.length("plain")), lambda k: F.substring(padded, k, F.lit(3)))
    numbers = F.array_join(F.regexp_extract_all("plain", F.lit(r"\p{Nd}+"), F.lit(0)), " ")
    known = names.where(F.length("plain") > 0).select("plain", numbers.alias("numbers"), F.array_distinct(triples).alias("triples"))
    known = materialize(known.withColumn("size", F.size("triples")), "name_triples")

    each = known.select("plain", "numbers", "size", F.explode("triples").alias("triple"))
    counts = each.groupBy("numbers", "triple").agg(F.count(F.lit(1)).alias("names"))
    rarest = Window.partitionBy("plain").orderBy("names", "triple")
    # A partner shares at least this many runs, so one of them is among the others and one more.
    shared = F.ceil(F.col("size") * min_likeness - 1e-9)
    asked = each.join(counts, ["numbers", "triple"]).withColumn("place", F.row_number().over(rarest))
    asked = asked.where(F.col("place") <= F.col("size") - shared + 1)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("plain").alias(name), F.col("size").alias(f"{name}_size"), "numbers", "triple")

    met = side(asked, "first").join(side(asked, "second"), ["numbers", "triple"]).where(
        (F.col("first") < F.col("second"))
        & (F.least("first_size", "second_size") >= F.greatest("first_size", "second_size") * min_likeness - 1e-9)
    )
    held = lambda name: known.select(F.col("plain").alias(name), F.col("triples").alias(f"{name}_triples"))
    pairs = met.select("first", "second").distinct().join(held("first"), "first").join(held("second"), "second")
    common = F.size(F.array_intersect("first_triples", "second_triples"))
    everything = F.size("first_triples") + F.size("second_triples") - common
    return pairs.where(common / everything >= min_likeness).select("first", "second")


def unify_product_names(obs: DataFrame, min_likeness: float = 0.7) -> DataFrame:
    """``product_name``, ``unified_name`` and ``row_count`` for every spelling in ``obs``.

    Spellings of one plain form, and those alike directly or through others, are one
    product. It goes by its most frequent spelling, the first in order if tied. A
    missing name is no spelling."""
    counted = obs.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = materialize(counted.withColumn("plain", plain_form(F.col("product_name"))), "product_names")
    groups = linked_groups(alike_names(names.select("plain").distinct(), min_likeness))
    grouped = names.join(groups, F.col("plain") == F.col("node"), "left").withColumn("group", F.coalesce("group", "plain"))
    chosen = grouped.groupBy("group").agg(F.min(F.struct(-F.col("row_count"), "product_name"))["product_name"].alias("unified_name"))
    return grouped.join(chosen, "group").select("product_name", "unified_name", "row_count")


def with_unified_names(obs: DataFrame, unified: DataFrame) -> DataFrame:
    """The observations under the unified names of their products."""
    names = unified.select(F.col("product_name").alias("_spelling"), "unified_name")
    found = obs.join(names, F.col("product_name") == F.col("_spelling"), "left")
    return found.withColumn("product_name", F.coalesce("unified_name", "product_name")).select(*obs.columns)
