"""Continuous ingestion of landed records into the observation table.

Each micro-batch is conformed (see :mod:`pricebench.sources.records`),
de-duplicated within itself (lowest record_id per payload), and appended
only for payloads the table does not hold yet; rejected records go to a
quarantine table keyed on record_id. Both appends are anti-joins against
what is already stored, so replaying a batch after a failure writes
nothing twice, and the stream's checkpoint makes a restart resume at the
first unprocessed file. The stored table carries a SHA-256 of the payload
as the de-duplication key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricebench.schema import OBSERVATION_COLUMNS
from pricebench.sources.records import ingest_raw_records
from pricebench.sources.tables import table_exists

RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def record_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records under ``source`` (Parquet), read as a stream with the declared schema."""
    reader = spark.readStream.schema(RAW_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def ingest_batch(batch: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Appends one micro-batch's new observations and rejected records, idempotently."""
    spark = batch.sparkSession
    new_rows, rejected = ingest_raw_records(batch)
    if table_exists(spark, table_path):
        seen = spark.read.parquet(table_path).select("payload_hash")
        new_rows = new_rows.join(seen, "payload_hash", "left_anti")
    new_rows.select("record_id", *OBSERVATION_COLUMNS, "payload_hash").write.mode("append").parquet(table_path)
    append_rejected(rejected, quarantine_path)


def append_rejected(rejected: DataFrame, quarantine_path: str) -> None:
    """Appends rejected records that the quarantine doesn't hold yet."""
    if table_exists(rejected.sparkSession, quarantine_path):
        done = rejected.sparkSession.read.parquet(quarantine_path).select("record_id")
        rejected = rejected.join(done, "record_id", "left_anti")
    rejected.write.mode("append").parquet(quarantine_path)


def run_available(stream: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hands everything available from ``stream`` to ``take``, batch by batch, and remembers
    in ``checkpoint`` how far it came."""
    query = stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_ingest(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Ingests everything available from ``stream`` into ``out_dir``/observations and
    ``out_dir``/quarantine; resumable from ``checkpoint``."""
    table_path = os.path.join(out_dir, "observations")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def write(batch: DataFrame, _batch_id: int) -> None:
        ingest_batch(batch, table_path, quarantine_path)

    run_available(stream, write, checkpoint)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested observation table (record_id and the 16 fields)."""
    return spark.read.parquet(os.path.join(out_dir, "observations")).select("record_id", *OBSERVATION_COLUMNS)
