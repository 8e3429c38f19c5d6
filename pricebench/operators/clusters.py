"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its least member) for all nodes of ``links``, which has two comparable columns.

    Every step takes the least group among the neighbours, then the group of that
    group, so long chains shorten quickly. Each step is written down: a lost executor
    costs one step."""
    a, b = links.columns
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = materialize(pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))), "links")
    found = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("group"), F.lit(True).alias("moved"))
    while True:
        found = materialize(found, "linked_groups")
        if found.where("moved").isEmpty():
            return found.select("node", "group")
        known = found.select(F.col("node").alias("_node"), F.col("group").alias("_group"))
        near = both.join(known, F.col("other") == F.col("_node")).groupBy("node").agg(F.min("_group").alias("near"))
        least = found.join(near, "node").select("node", "group", F.least("group", "near").alias("least"))
        further = least.join(known, F.col("least") == F.col("_node"))
        found = further.select("node", F.col("_group").alias("group"), (F.col("_group") != F.col("group")).alias("moved"))
