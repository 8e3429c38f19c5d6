"""Lasting shifts in a platform's price level.

A series is the median price of a product on a platform, week by week. Of all ways to
split it into levels, the one is taken whose weekly prices lie closest to their level's
median, where each level has a price of its own. A single odd week is cheaper to bear
than to split off, so it isn't reported.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE = 1e-9
LEVELS = "platform string, product_name string, first_week date, last_week date, price_level double, change_pct double"


def split_levels(values: np.ndarray, min_weeks: int = 4, penalty: float = 0.3) -> list[int]:
    """Where the levels of a series begin. Of equally good splits the one with the
    fewest levels counts, then the one whose first differing level begins earlier."""
    n = len(values)
    most = max(1, n // min_weeks)
    # What a level from week a up to week b costs, and the least cost of cutting the weeks from a on into k levels.
    cost = np.full((n + 1, n + 1), np.inf)
    for a in range(n):
        for b in range(a + 1, n + 1):
            if b - a >= min_weeks or b - a == n:
                part = values[a:b]
                cost[a, b] = np.abs(part - np.median(part)).sum() / np.median(values) + penalty
    left = np.full((most + 1, n + 1), np.inf)
    left[0, n] = 0
    for k in range(1, most + 1):
        left[k] = (cost + left[k - 1]).min(axis=1)
    count = int(np.flatnonzero(left[:, 0] <= left[:, 0].min() + TIE)[0])
    starts, spent = [0], 0.0
    for k in range(count - 1, 0, -1):
        total = spent + cost[starts[-1]] + left[k]
        chosen = int(np.flatnonzero(total <= left[count, 0] + TIE)[0])
        spent += cost[starts[-1], chosen]
        starts.append(chosen)
    return starts


def price_level_shifts(obs: DataFrame, min_weeks: int = 4, penalty: float = 0.3) -> DataFrame:
    """One row per price level of each platform and product, with the change from the level before.

    Weeks start on Monday (UTC), and weeks without prices are passed over. Prices are counted
    before the median is taken, and only one number per week reaches the splitting."""
    price = F.col("product_price")
    priced = obs.where(F.col("scrape_success") & F.col("platform").isNotNull() & (price > 0) & (price < float("inf")))
    week = F.date_trunc("week", "scrape_timestamp").cast("date").alias("week")
    weekly = priced.groupBy("platform", "product_name", week).agg(F.percentile(price, 0.5).alias("value"))

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week")
        values, weeks = series["value"].to_numpy(), series["week"].tolist()
        starts = split_levels(values, min_weeks, penalty)
        found = pd.DataFrame({"start": starts, "end": [*starts[1:], len(values)]})
        level = pd.Series([float(np.median(values[a:b])) for a, b in zip(found["start"], found["end"], strict=True)])
        return pd.DataFrame(
            {
                "platform": series["platform"].iloc[0],
                "product_name": series["product_name"].iloc[0],
                "first_week": [weeks[a] for a in found["start"]],
                "last_week": [weeks[b - 1] for b in found["end"]],
                "price_level": level,
                "change_pct": (level - level.shift()) / level.shift() * 100,
            }
        )

    found = weekly.groupBy("platform", "product_name").applyInPandas(levels, LEVELS)
    return found.withColumn("change_pct", F.nanvl("change_pct", F.lit(None).cast("double")))
