"""Keeps the stored table of current prices up to date from streams.

The table is small next to the history, since it has one row per cell. Each batch is
reduced to its own current prices and merged into the next version of the table.
Merging takes maxima, so a batch that is repeated after a failure changes nothing.

A record without a readable time counts from when it landed. If it lands again, only
the first time holds, so the hashes of such payloads are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebench.operators.current_prices import current_prices, merge_current_prices
from pricebench.sources.records import ingest_raw_records
from pricebench.sources.tables import read_version, table_exists, write_version
from pricebench.streaming.ingest import append_rejected, run_available


def merge_observations(obs: DataFrame, path: str) -> None:
    """Merges observations into the table under ``path``; writes nothing if there are none."""
    updates = current_prices(obs)
    stored = read_version(obs.sparkSession, path)
    if stored is None or not obs.isEmpty():
        write_version(updates if stored is None else merge_current_prices(stored, updates), path)


def refresh_current_prices(history: DataFrame, records: DataFrame, out_dir: str) -> DataFrame:
    """Takes in what is new in the streams ``history`` (observations) and ``records`` (landed
    records) since the last run with ``out_dir``, and returns the table.

    Rejected records go to ``out_dir``/quarantine with their id and the reason."""
    path = f"{out_dir}/current"

    def merge_landed(batch: DataFrame, _batch_id: int) -> None:
        accepted, rejected = ingest_raw_records(batch)
        landed = accepted.join(batch.select("record_id", "loaded_at"), "record_id")
        undated = landed.where(F.col("scrape_timestamp") == F.col("loaded_at")).select("payload_hash")
        if table_exists(batch.sparkSession, f"{out_dir}/undated"):
            known = batch.sparkSession.read.parquet(f"{out_dir}/undated")
            accepted = accepted.join(undated.join(known, "payload_hash", "left_semi"), "payload_hash", "left_anti")
        merge_observations(accepted, path)
        undated.write.mode("append").parquet(f"{out_dir}/undated")
        append_rejected(rejected, f"{out_dir}/quarantine")

    run_available(history, lambda batch, _batch_id: merge_observations(batch, path), f"{out_dir}/_history")
    run_available(records, merge_landed, f"{out_dir}/_records")
    return _stored(history.sparkSession, path, history)


def _stored(spark: SparkSession, path: str, history: DataFrame) -> DataFrame:
    """The table, which is empty if no stream had a batch yet."""
    stored = read_version(spark, path)
    return current_prices(spark.createDataFrame([], history.schema)) if stored is None else stored
