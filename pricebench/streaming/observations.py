"""Comparisons kept current while observations arrive as a stream.

Each job is a streaming aggregation with a checkpoint in the shared work
folder: offsets and aggregation state survive a stop or a lost executor, so
a restart resumes where it stopped and never counts a row twice. Late rows
are aggregated like any other (no watermark drops them); the state holds one
buffer per group (platform x product, platform, or platform x hour), so it
is bounded by the dimensions and the time range, not by the row count.

The result table is rewritten from the complete aggregate at each
micro-batch, which makes the sink idempotent when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebench.operators import compare as C
from pricebench.schema import OBSERVATION_SCHEMA


def observation_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observations landed as Parquet under ``source``, read as an append-only stream."""
    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def price_comparison_stream(stream: DataFrame) -> DataFrame:
    """The price comparison as a streaming aggregate."""
    return C.price_comparison(stream)


def promotion_summary_stream(stream: DataFrame) -> DataFrame:
    """The promotion summary as a streaming aggregate."""
    return C.promotion_summary(stream)


def hourly_coverage_stream(stream: DataFrame) -> DataFrame:
    """Rows and successful rows per platform and UTC hour of scrape time."""
    hour = F.window("scrape_timestamp", "1 hour")
    return (
        stream.where(F.col("platform").isNotNull())
        .groupBy("platform", hour.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col("scrape_success")).alias("successful_records"),
        )
        .select(
            "platform",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "total_records",
            "successful_records",
        )
    )


def run_complete(aggregate: DataFrame, result_path: str, checkpoint: str) -> None:
    """Processes everything available, keeping ``result_path`` equal to the
    complete aggregate; resumable from ``checkpoint``."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Reference SQL (DuckDB) for the final state of the streams.
STREAMING_PRICE_COMPARISON_SQL = C.PRICE_COMPARISON_SQL
STREAMING_PROMOTION_SUMMARY_SQL = C.PROMOTION_SUMMARY_SQL
STREAMING_HOURLY_COVERAGE_SQL = """
SELECT platform, date_trunc('hour', scrape_timestamp) AS window_start,
       date_trunc('hour', scrape_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_records, CAST(count(*) FILTER (WHERE scrape_success) AS BIGINT) AS successful_records
FROM observations WHERE platform IS NOT NULL GROUP BY ALL
"""
