"""How sure a price gap is, by redrawing the visited addresses.

Prices at one address belong together, so whole addresses are redrawn. Every
redraw takes as many addresses as there are, with replacement. How often an
address comes up follows from its place in the order of addresses alone: the draws
are split over ever smaller ranges of addresses, each split with a seed of its own.
So tasks agree on the draws without sharing them, and the result doesn't depend on
the order or partitioning of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebench.functions.numeric import EXACT_TYPE, clean_double, exact_amount, safe_pct
from pricebench.operators.numbering import number_rows
from pricebench.operators.observations import is_focal, successful
from pricebench.schema import DEFAULT_FOCAL
from pricebench.session import materialize

#: Redraws are made in so many batches of so many each.
BATCHES, PER_BATCH = 8, 250
#: Addresses whose draws one task holds at once.
BLOCK = 4096
SUMS = ("focal_sum", "focal_count", "rival_sum", "rival_count")


def address_draws(block: int, total: int, seed: int, redraws: int = PER_BATCH, size: int = BLOCK) -> np.ndarray:
    """How often each address of a block of ``size`` is drawn, one row per redraw of ``total`` addresses."""
    first, last = 0, -(-total // size)
    drawn = np.full(redraws, total)
    end = lambda k: min(k * size, total)
    while last - first > 1:
        middle = (first + last) // 2
        share = (end(middle) - end(first)) / (end(last) - end(first))
        left = np.random.default_rng([seed, first, last]).binomial(drawn, share)
        drawn, first, last = (left, first, middle) if block < middle else (drawn - left, middle, last)
    held = end(last) - end(first)
    return np.random.default_rng([seed, first, last]).multinomial(drawn, np.full(held, 1 / held))


def _redraw(cells: pd.DataFrame) -> pd.DataFrame:
    """The sums of each product over one block of addresses, for one batch of redraws."""
    block, batch, total = (int(cells[c].iloc[0]) for c in ("block", "batch", "total"))
    draws = address_draws(block, total, batch)
    found = []
    for product, rows in cells.sort_values("place").groupby("product_name", dropna=False):
        sums = pd.DataFrame(draws[:, rows["place"] - block * BLOCK] @ rows[list(SUMS)].to_numpy(float), columns=SUMS)
        found.append(sums.assign(product_name=None if pd.isna(product) else product, redraw=batch * PER_BATCH + sums.index))
    return pd.concat(found)


def _gap_pct() -> Column:
    """Aggregate: percent gap between the focal and the rival mean; null without either."""
    mean = lambda side: F.try_divide(F.sum(f"{side}_sum"), F.sum(f"{side}_count")).cast("double")
    return safe_pct(mean("focal") - mean("rival"), mean("rival"))


def price_gap_confidence(obs: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Per product the percent gap between the focal platform's mean price and that of its
    rivals, with the range that holds the middle 95 % of gaps over redrawn addresses.

    A gap ``is_clear`` if that range lies on one side of 0. Redraws without a price on
    either side don't count for a product."""
    amount, side = exact_amount(clean_double("product_price")), is_focal(focal)
    priced = successful(obs).where(amount.isNotNull())
    cells = materialize(
        priced.groupBy("address_label", "product_name").agg(
            *[
                F.coalesce(found, F.lit(0)).cast(kind).alias(name)
                for name, found, kind in zip(
                    SUMS,
                    (F.sum(F.when(side, amount)), F.count_if(side), F.sum(F.when(~side, amount)), F.count_if(~side)),
                    (EXACT_TYPE, "long") * 2,
                    strict=True,
                )
            ]
        ),
        "price_cells",
    )
    gaps = cells.groupBy("product_name").agg(_gap_pct().alias("gap_pct"), F.count(F.lit(1)).alias("address_count"))

    numbered = number_rows(cells.select(F.col("address_label").alias("_label")).distinct(), [F.col("_label")], "place")
    numbered = materialize(numbered.withColumn("place", F.col("place") - 1), "address_places")
    placed = cells.join(numbered, F.col("address_label").eqNullSafe(F.col("_label"))).select(
        "product_name", "place", F.floor(F.col("place") / BLOCK).alias("block"), F.lit(numbered.count()).alias("total"),
        F.explode(F.sequence(F.lit(0), F.lit(BATCHES - 1))).alias("batch"), *[F.col(c).cast("double") for c in SUMS],
    )
    sums = placed.groupBy("block", "batch").applyInPandas(
        _redraw, "focal_sum double, focal_count double, rival_sum double, rival_count double, product_name string, redraw long"
    )
    exact = sums.select("product_name", "redraw", *[F.col(c).cast(EXACT_TYPE if "sum" in c else "long") for c in SUMS])
    redrawn = exact.groupBy("product_name", "redraw").agg(_gap_pct().alias("gap"))
    ranges = redrawn.groupBy(F.col("product_name").alias("_product")).agg(
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY gap)").alias("low_pct"),
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY gap DESC)").alias("high_pct"),
    )
    return (
        gaps.where(F.col("gap_pct").isNotNull())
        .join(ranges, F.col("product_name").eqNullSafe(F.col("_product")), "left")
        .select(
            "product_name", "gap_pct", "low_pct", "high_pct",
            ((F.col("low_pct") > 0) | (F.col("high_pct") < 0)).alias("is_clear"), "address_count",
        )
    )
