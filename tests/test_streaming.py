"""Streams stopped and restarted over landing folders end equal to the batch result."""

from __future__ import annotations

import datetime as dt
import json
import os

from rows import make_obs, row

from pricebench import jobs
from pricebench.operators import compare as C
from pricebench.operators import observations as O
from pricebench.session import lasting_dir, new_work_dir
from pricebench.sources import records as RR
from pricebench.sources.tables import read_observations
from pricebench.streaming import ingest as SI
from pricebench.streaming import observations as SO

T = dt.datetime(2026, 1, 1, 10, 30)


def _batches():
    late = T - dt.timedelta(days=3)
    return [
        [row("Alfa", 10.0, ts=T), row("Beta", 12.0, promo="", ts=T), row(None, 3.0)],
        [row("Alfa", 11.0, ts=T + dt.timedelta(hours=2)), row("Alfa", None, ts=T)],
        [row("Alfa", 10.0, ts=late), row("Beta", 14.0, promo="x", ts=late)],
    ]


def _land(spark, folder, rows, i):
    make_obs(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(map(repr, [r.asDict() for r in df.collect()]))


def test_streamed_aggregates_survive_restart(spark):
    base = new_work_dir(spark, "test_stream")
    landing = os.path.join(base, "landing")
    batches = _batches()
    results = {}
    for name, fn in (("price", SO.price_comparison_stream), ("hourly", SO.hourly_coverage_stream),
                     ("promo", SO.promotion_summary_stream)):
        results[name] = (os.path.join(base, name), os.path.join(base, name + "_ckpt"), fn)
    for i, rows in enumerate(batches):
        _land(spark, landing, rows, i)
        for out, ckpt, fn in results.values():
            SO.run_complete(fn(SO.observation_stream(spark, landing, 1)), out, ckpt)
    everything = make_obs(spark, [r for b in batches for r in b])
    assert _sorted(spark.read.parquet(results["price"][0])) == _sorted(C.price_comparison(everything))
    assert _sorted(spark.read.parquet(results["promo"][0])) == _sorted(C.promotion_summary(everything))
    hourly = {(r["platform"], r["window_start"]): (r["total_records"], r["successful_records"])
              for r in spark.read.parquet(results["hourly"][0]).collect()}
    assert hourly[("Alfa", dt.datetime(2026, 1, 1, 10))] == (2, 1)
    assert hourly[("Alfa", dt.datetime(2025, 12, 29, 10))] == (1, 1)
    assert sum(v[0] for v in hourly.values()) == 6


def _payload(platform, label, price):
    # Made-up collector record.
    return json.dumps({"platform": platform, "address_label": label, "product_id": "t", "product_name": "Taco",
                       "product_price": price, "scrape_success": True,
                       "scrape_timestamp": "2026-01-01T00:00:00+00:00"})


def test_ingest_stream_exactly_once_across_restarts(spark):
    base = new_work_dir(spark, "test_ingest_stream")
    landing = os.path.join(base, "landing")
    out = os.path.join(base, "out")
    ckpt = os.path.join(base, "ckpt")
    loaded = dt.datetime(2026, 1, 2)
    files = [
        [(1, _payload("Alfa", "A", 1.0)), (2, _payload("Alfa", "B", 2.0)), (3, "{broken")],
        [(4, _payload("Alfa", "A", 1.0)), (5, _payload("Beta", "C", 3.0))],
        [(6, _payload("Alfa", "B", 2.0)), (7, json.dumps({"platform": "", "product_name": "x"}))],
    ]
    all_rows = []
    for i, recs in enumerate(files):
        rows = [(rid, f"f{i}.json", loaded + dt.timedelta(days=i), p) for rid, p in recs]
        all_rows += rows
        spark.createDataFrame(rows, SI.RAW_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        SI.run_ingest(SI.record_stream(spark, landing, 1), out, ckpt)
        SI.run_ingest(SI.record_stream(spark, landing, 1), out, ckpt)
    got = SI.read_ingested(spark, out)
    batch, _ = RR.ingest_raw_records(spark.createDataFrame(all_rows, SI.RAW_RECORD_SCHEMA))
    assert sorted(r["record_id"] for r in got.collect()) == [1, 2, 5]
    assert _sorted(got) == _sorted(batch.select(*got.columns))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sorted(r["record_id"] for r in quarantine.collect()) == [3, 7]


def _tables(spark, folder, rows, recs):
    make_obs(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/observations.parquet")
    spark.createDataFrame(recs, SI.RAW_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/raw_records.parquet")


def test_jobs_continue_where_the_last_run_stopped(spark):
    folder = new_work_dir(spark, "test_jobs")
    pairs = [
        (jobs.streaming_price_comparison, jobs.price_comparison),
        (jobs.ingest_raw_records_stream, jobs.ingest_raw_records),
        (jobs.latest_observation_per_cell, lambda s, d: O.latest_observation_per_cell(read_observations(s, d))),
    ]
    for k, rows in enumerate(_batches()):
        _tables(spark, folder, rows, [(k, "f", T, _payload("Alfa", "A", 1.0)), (10 + k, "f", T, _payload("Alfa", "B", k))])
        for continued, whole in pairs:
            want = whole(spark, folder)
            assert _sorted(continued(spark, folder).select(*want.columns)) == _sorted(want)
    progress = spark.read.text(f"{lasting_dir(spark, 'stream_price_comparison', folder)}/_checkpoint/sources/0/*")
    assert progress.where("value like '%.parquet%'").count() == 3
