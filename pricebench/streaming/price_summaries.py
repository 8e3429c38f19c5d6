"""Median prices of any period from stored daily summaries.

Each day, platform and product has one small quantile sketch. Sketches merge, so
new and late rows are added to the summaries without reading older rows again, and
a period of any length is answered from the summaries alone. A median taken from a
sketch is a price that occurred, with a rank within 1 % of the middle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.sources.tables import read_version, write_version
from pricebench.streaming.ingest import run_available

SUMMARY = ("day", "platform", "product_name")
#: Accuracy of the sketches: ranks are off by about 0.2 %, and exact for few prices.
SKETCH_SIZE = 2000


def daily_summaries(obs: DataFrame) -> DataFrame:
    """A quantile sketch and the number of the finite prices of successful rows, per UTC day, platform and product."""
    price = F.col("product_price")
    finite = (price > float("-inf")) & (price < float("inf"))
    priced = obs.where(F.col("scrape_success") & F.col("platform").isNotNull() & finite)
    return priced.groupBy(F.to_date("scrape_timestamp").alias("day"), "platform", "product_name").agg(
        F.kll_sketch_agg_double(price, SKETCH_SIZE).alias("sketch"), F.count(F.lit(1)).alias("prices")
    )


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.sum("prices").alias("prices")
    )


def update_summaries(stream: DataFrame, out_dir: str) -> DataFrame:
    """Adds what is new in a stream of observations since the last run with ``out_dir``
    to the summaries stored there, and returns them.

    Every version of the summaries tells the last batch it holds, so a batch that is
    repeated after a failure isn't counted twice."""
    spark, path = stream.sparkSession, f"{out_dir}/summaries"

    def add(batch: DataFrame, batch_id: int) -> None:
        new, stored = daily_summaries(batch), read_version(spark, path)
        if stored is not None:
            last = stored.agg(F.max("batch_id")).first()[0]
            if last is not None and last >= batch_id:
                return
            new = _merged(stored.select(new.columns).unionByName(new), *SUMMARY)
        write_version(new.withColumn("batch_id", F.lit(batch_id)), path)

    run_available(stream, add, f"{out_dir}/_checkpoint")
    stored = read_version(spark, path)
    return daily_summaries(spark.createDataFrame([], stream.schema)) if stored is None else stored.drop("batch_id")


def months_and_whole_span(summaries: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """Each calendar month with prices, and the span from the first to the last day with prices."""
    months = summaries.groupBy(F.trunc("day", "month").alias("first")).agg(
        F.last_day("first").alias("last"), F.min("day").alias("low"), F.max("day").alias("high")
    )
    rows = months.collect()
    spans = {(r["first"], r["last"]) for r in rows}
    return sorted(spans | {(min(r["low"] for r in rows), max(r["high"] for r in rows))}) if rows else []


def price_medians_by_period(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Median price and number of prices per period, platform and product.

    ``periods`` are pairs of a first and a last day, both included; they may overlap.
    The default is :func:`months_and_whole_span`."""
    asked = sorted(set(months_and_whole_span(summaries) if periods is None else periods))
    spans = [F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in asked]
    none = F.array().cast("array<struct<first_day:date,last_day:date>>")
    held = F.filter(F.array(*spans) if spans else none, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
    placed = summaries.withColumn("period", F.explode(held)).select("period.*", "platform", "product_name", "sketch", "prices")
    keys = ("first_day", "last_day", "platform", "product_name")
    middle = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))
    return _merged(placed, *keys).select(*keys, middle.alias("median_price"), F.col("prices").alias("sample_count"))
