"""Raises alerts from a stream of landed records when rivals undercut the focal platform.

Every batch writes its alerts and the state after it to folders of its own. A last entry
in the list of batches makes both count at once: a batch that failed half way leaves
nothing behind that is read, and one that is handed over again is passed over.

The state holds the known price per platform, address and product, and the hashes of
payloads that would still change it if they landed again: those at the latest time of
their series, and those without a time of their own, which count from when they landed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.operators.undercut import SERIES, newest_prices, undercut_starts
from pricebench.sources.records import ingest_raw_records
from pricebench.sources.tables import table_exists
from pricebench.streaming.ingest import append_rejected, run_available

KNOWN_SCHEMA = (
    "address_label string, product_name string, platform string, "
    "newest struct<scrape_timestamp: timestamp, record_id: bigint, product_price: double>"
)
SEEN_SCHEMA = "payload_hash string, address_label string, product_name string, platform string, dated timestamp"
ALERT_SCHEMA = (
    "record_id long, address_label string, product_name string, focal_price double, "
    "rival_platform string, rival_price double, gap_pct double"
)
BATCH_SCHEMA = "number long, batch string"


def take_batch(batch: DataFrame, number: int, out_dir: str, focal: str, min_gap_pct: float) -> None:
    """Raises the alerts of one batch of landed records; does nothing if ``number`` was taken before."""
    spark, log = batch.sparkSession, f"{out_dir}/batches"
    last = spark.read.parquet(log).orderBy(F.desc("number")).first() if table_exists(spark, log) else None
    if last and last["number"] >= number:
        return
    if last:
        known = spark.read.parquet(f"{out_dir}/known/{last['batch']}")
        seen = spark.read.parquet(f"{out_dir}/seen/{last['batch']}")
    else:
        known, seen = spark.createDataFrame([], KNOWN_SCHEMA), spark.createDataFrame([], SEEN_SCHEMA)

    accepted, rejected = ingest_raw_records(batch)
    append_rejected(rejected, f"{out_dir}/quarantine")
    price = F.col("product_price")
    checks = (
        accepted.where(F.col("scrape_success") & (price > 0) & (price < float("inf")))
        .join(seen.select("payload_hash"), "payload_hash", "left_anti")
        .select("payload_hash", "record_id", *SERIES, "scrape_timestamp", "product_price")
    )
    name = f"run-{uuid.uuid4().hex}"
    undercut_starts(known, checks, focal, min_gap_pct).write.parquet(f"{out_dir}/alerts/batch={name}")
    newest_prices(known, checks).write.parquet(f"{out_dir}/known/{name}")

    landed = checks.join(batch.select("record_id", "loaded_at"), "record_id")
    dated = F.when(F.col("scrape_timestamp") != F.col("loaded_at"), F.col("scrape_timestamp")).alias("dated")
    latest = spark.read.parquet(f"{out_dir}/known/{name}").select(*SERIES, F.col("newest.scrape_timestamp").alias("latest"))
    payloads = seen.unionByName(landed.select("payload_hash", *SERIES, dated)).join(latest, [*SERIES])
    payloads.where(F.col("dated").isNull() | (F.col("dated") == F.col("latest"))).drop("latest").write.parquet(
        f"{out_dir}/seen/{name}"
    )
    spark.createDataFrame([(number, name)], BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def undercut_alerts(records: DataFrame, out_dir: str, focal: str, min_gap_pct: float = 2.0) -> DataFrame:
    """Takes in what the stream ``records`` (landed records, in record_id order) holds since
    the last run with ``out_dir``, and returns all alerts raised so far, one per record.

    Rejected records go to ``out_dir``/quarantine with their id and the reason."""
    run_available(records, lambda batch, number: take_batch(batch, number, out_dir, focal, min_gap_pct), f"{out_dir}/_records")
    spark = records.sparkSession
    if not table_exists(spark, f"{out_dir}/batches"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    taken = spark.read.parquet(f"{out_dir}/batches").select("batch")
    return spark.read.schema(f"{ALERT_SCHEMA}, batch string").parquet(f"{out_dir}/alerts").join(taken, "batch", "left_semi").drop("batch")
