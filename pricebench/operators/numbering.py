"""Numbering rows in a global order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebench.session import materialize

_PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``, counting rows from 1 in ``order``.

    Rows are dealt into ranges of the order and sorted there. Only the number of
    rows per range is summed in one task, to tell where each range begins."""
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = materialize(placed, "numbered").withColumn("_range", F.shiftright("_place", _PLACE_BITS))
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1) + 1
    return placed.join(F.broadcast(before), "_range").select(number.alias(name), *df.columns)
