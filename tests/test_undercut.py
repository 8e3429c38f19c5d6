"""Alerts when rivals undercut the focal platform."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import oracle
import pytest

from pricebench import jobs
from pricebench.operators.undercut import UNDERCUT_ALERTS_SQL
from pricebench.session import new_work_dir
from pricebench.streaming import ingest as SI
from pricebench.streaming import undercut as SU


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    oracle.assert_same_rows(jobs.undercut_alerts(spark, folder), oracle.duckdb_result(UNDERCUT_ALERTS_SQL, folder))


def _records(count: int) -> list[tuple]:
    """Made-up records: few prices and times, so that ties, late records and repeated payloads are common."""
    rng = random.Random(4)
    rows = []
    for i in range(1, count + 1):
        time = rng.choice([None, "00", "30"])
        payload = {"platform": rng.choice(["Prontito", "Alfa", "Beta"]), "address_label": "A-1", "product_id": "t",
                   "product_name": rng.choice(["Taco", "Agua"]), "product_price": rng.choice([90.0, 91.0, 100.0, 110.0, 0.0, None]),
                   "scrape_success": rng.random() < 0.9}
        if time:
            payload["scrape_timestamp"] = f"2026-03-01T{10 + i // 20}:{time}:00+00:00"
        loaded = dt.datetime(2026, 3, 1, 9) + dt.timedelta(minutes=i)
        rows.append((i, "f", loaded, "{broken" if i % 40 == 0 else json.dumps(payload)))
    return rows


def test_batches_and_restarts_do_not_matter(spark):
    base, rows = new_work_dir(spark, "test_undercut"), _records(160)
    os.makedirs(f"{base}/whole")
    spark.createDataFrame(rows, SI.RAW_RECORD_SCHEMA).coalesce(1).write.parquet(f"{base}/whole/raw_records.parquet")
    for start, end in [(0, 1), (1, 60), (60, 75), (75, 160)]:
        part = spark.createDataFrame(rows[start:end], SI.RAW_RECORD_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(f"{base}/landed")
        found = SU.undercut_alerts(SI.record_stream(spark, f"{base}/landed", 1), f"{base}/out", "Prontito")
    expected = oracle.duckdb_result(UNDERCUT_ALERTS_SQL, f"{base}/whole")
    assert found.count() > 5
    oracle.assert_same_rows(found, expected)
    # A batch that is handed over again raises nothing twice.
    SU.take_batch(part, 3, f"{base}/out", "Prontito", 2.0)
    again = SU.undercut_alerts(SI.record_stream(spark, f"{base}/landed", 1), f"{base}/out", "Prontito")
    oracle.assert_same_rows(again, expected)
    assert sorted(r["record_id"] for r in spark.read.parquet(f"{base}/out/quarantine").collect()) == [40, 80, 120, 160]


def test_no_records(spark):
    base = new_work_dir(spark, "test_no_undercut")
    spark.createDataFrame([], SI.RAW_RECORD_SCHEMA).write.parquet(f"{base}/landed")
    assert SU.undercut_alerts(SI.record_stream(spark, f"{base}/landed"), f"{base}/out", "Prontito").count() == 0
