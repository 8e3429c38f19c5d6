"""The whole benchmark in one run: from stored pages to saved observations and a published report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.plans.analysis import observations_from_pages, publish, report_tables
from pricebench.schema import DEFAULT_FOCAL, OBSERVATION_COLUMNS
from pricebench.sources import exports as EX


def with_reading_errors(rows: DataFrame) -> DataFrame:
    """Gives products without a price the reason, where none is known yet: the page
    showed the product, but no price that could be read."""
    reason = F.concat(F.lit("no readable price for "), F.coalesce("product_name", F.lit("product")), F.lit(" on store page"))
    missing = ~F.col("scrape_success") & F.col("error_message").isNull()
    return rows.withColumn("error_message", F.when(missing, reason).otherwise(F.col("error_message")))


def collect_and_report(
    snapshots: DataFrame,
    rules: DataFrame,
    addresses: DataFrame,
    products: DataFrame,
    platforms: DataFrame,
    earlier: DataFrame,
    templates: DataFrame,
    out_dir: str,
    focal: str = DEFAULT_FOCAL,
) -> DataFrame:
    """Reads every stored page, saves one observation per visit and product under
    ``out_dir`` and publishes the report on them. Returns the run's figures per platform.

    Saved are ``observations`` (Parquet), ``json``, ``csv``, ``by_platform`` and every
    report table, findings included, in ``report``. If no product of the whole run has a
    price, the report is about the ``earlier`` observations instead (``used_fallback``)."""
    spark = snapshots.sparkSession
    rows = with_reading_errors(observations_from_pages(snapshots, rules, addresses, products, platforms))
    rows.write.parquet(f"{out_dir}/observations")
    saved = spark.read.parquet(f"{out_dir}/observations")
    EX.write_json(saved, f"{out_dir}/json")
    EX.write_csv(saved, f"{out_dir}/csv")
    EX.write_by_platform(saved, f"{out_dir}/by_platform")
    used_fallback = saved.where("scrape_success").isEmpty()
    reported = earlier if used_fallback else saved
    publish(spark, report_tables(reported.select(*OBSERVATION_COLUMNS), templates, focal), f"{out_dir}/report")
    visits = snapshots.groupBy("platform").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("status") != "ok").alias("failed_visits")
    )
    results = saved.groupBy(F.col("platform").alias("_platform")).agg(
        F.count(F.lit(1)).alias("saved_rows"), F.count_if("scrape_success").alias("successful_rows")
    )
    none = F.lit(0).cast("long")
    return visits.join(results, F.col("platform").eqNullSafe(F.col("_platform")), "left").select(
        "platform", "visits", "failed_visits", F.coalesce("saved_rows", none).alias("saved_rows"),
        F.coalesce("successful_rows", none).alias("successful_rows"), F.lit(used_fallback).alias("used_fallback"),
    )
