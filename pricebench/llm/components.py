"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.session import materialize


def _contract(links: DataFrame, upwards: bool) -> DataFrame:
    """Links ``(a, b)`` with ``a > b`` redrawn to the least neighbour: of larger
    neighbours (``upwards``), or of the node itself and its smaller ones."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = links.unionByName(turned) if upwards else links
    least = sides.groupBy("a").agg(F.min("b").alias("least"))
    if upwards:
        least = least.select("a", F.least("a", "least").alias("least"))
        drawn = turned.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        drawn = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return drawn.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the least of each
    component, which names it. ``links`` has two comparable columns.

    Each round writes its links down, so lost executors cost one round. The
    number of rounds grows with the logarithm of the longest chain; the table
    never grows beyond the given links."""
    first, second = links.columns
    drawn = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    drawn = materialize(drawn.where("a > b").distinct(), "components")
    seen = None
    while True:
        total = drawn.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == seen or not total[0]:
            return drawn.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = total
        drawn = materialize(_contract(_contract(drawn, True), False), "components")
