"""Landed-record parsing and export round trips on invented rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from rows import make_obs, row

from pricebench.operators import assemble as AS
from pricebench.operators import observations as O
from pricebench.session import new_work_dir
from pricebench.sources import exports as EX
from pricebench.sources import records as RR

LOADED = dt.datetime(2026, 2, 1, 0, 0, 0)

# Made-up landed payloads, including broken and re-delivered ones.
COLLECTOR = json.dumps(
    {
        "platform": "Alfa", "address_label": "A-1", "city": "Norte", "zone_type": "Wealthy",
        "product_id": "taco", "product_name": "Taco", "product_price": 10.5, "delivery_fee": None,
        "estimated_delivery_minutes": 25, "total_final_price": 10.5, "restaurant_name": "Casa",
        "scrape_timestamp": "2026-01-05T10:00:00.123456+00:00", "scrape_success": True, "error_message": None,
    }
)
EXPORT = json.dumps(
    {
        "platform": "Beta", "address_label": "B-1", "city": "Sur", "zone_type": " Popular", "product_name": "Taco",
        "product_price": "NaN", "delivery_fee": "0.0", "service_fee": "", "estimated_delivery_minutes": "13.0",
        "active_promotions": "", "total_final_price": "", "restaurant_name": "Casa",
        "scrape_timestamp": "2026-01-05T10:00:00.5", "scrape_success": "False", "error_message": "gone",
    }
)
NO_PLATFORM = json.dumps({"address_label": "C-1", "product_name": "Taco", "product_id": "taco"})
BAD_TIME = json.dumps(
    {"platform": "Alfa", "address_label": "A-2", "product_name": "Taco", "product_id": "taco",
     "scrape_timestamp": "yesterday", "scrape_success": "TRUE", "product_price": "12"}
)


def _raw(spark, payloads):
    rows = [(i + 1, "f.json", LOADED + dt.timedelta(hours=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "record_id long, source_file string, loaded_at timestamp, payload string")


def test_readers_split_the_two_shapes(spark):
    raw = _raw(spark, [COLLECTOR, EXPORT, '{"platform": "Alfa", "product_id": "x', "null"])
    collector = RR.read_json_records(raw).collect()
    assert len(collector) == 1 and collector[0]["zone_type"] == "Wealthy" and collector[0]["product_price"] == 10.5
    assert collector[0]["scrape_timestamp"] == dt.datetime(2026, 1, 5, 10, 0, 0, 123456)
    export = RR.read_csv_export(raw).collect()
    assert len(export) == 1
    e = export[0]
    assert e["product_price"] is None and e["delivery_fee"] == 0.0 and e["service_fee"] is None
    assert e["estimated_delivery_minutes"] == 13 and e["active_promotions"] is None and e["scrape_success"] is False
    assert e["scrape_timestamp"] == dt.datetime(2026, 1, 5, 10, 0, 0, 500000)


def test_ingest_keeps_each_payload_once_and_quarantines(spark):
    raw = _raw(spark, [EXPORT, COLLECTOR, NO_PLATFORM, COLLECTOR, "not json", BAD_TIME, EXPORT])
    accepted, quarantine = RR.ingest_raw_records(raw)
    got = {r["record_id"]: r for r in accepted.collect()}
    assert sorted(got) == [1, 2, 6]
    assert got[1]["zone_type"] == "popular" and got[1]["active_promotions"] is None
    assert got[6]["scrape_success"] is True and got[6]["product_price"] == 12.0
    assert got[6]["scrape_timestamp"] == LOADED + dt.timedelta(hours=5)
    reasons = {r["record_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {3: "missing_platform", 5: "not_a_json_object"}


# Made-up observations with awkward text: commas, quotes, newlines, leading spaces, accents, NaN.
ODD_TEXT = [
    row("Alfa", 10.0, promo="", error=None, city="Río, Norte"),
    row("Alfa", None, error='he said "no"\nthen left', address="  spaced"),
    row("Vía Rápida", 12.25, promo="2x1 ✓", fee=0.0, ts=dt.datetime(2026, 1, 1, 0, 0, 0, 1)),
    row(None, 1.0, product="Sándwich D'Luca"),
    row("Alfa", float("nan"), success=False, product="x" * 5000),
]


def test_json_export_round_trip(spark):
    obs = make_obs(spark, ODD_TEXT + ODD_TEXT[:1])
    path = new_work_dir(spark, "test_json")
    EX.write_json(obs, path)
    EX.write_json(obs, path)
    back = EX.read_json(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, obs.collect()))


def test_csv_export_round_trip(spark):
    obs = make_obs(spark, ODD_TEXT)
    path = new_work_dir(spark, "test_csv")
    EX.write_csv(obs, path)
    back = EX.read_csv(spark, path).collect()
    expected = [r.asDict() for r in obs.collect()]
    for r in expected:
        if r["active_promotions"] == "":
            r["active_promotions"] = None
    assert sorted(map(repr, [r.asDict() for r in back])) == sorted(map(repr, expected))
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().startswith("platform,address_label,city")


def test_by_platform_outputs(spark):
    obs = make_obs(spark, ODD_TEXT)
    path = new_work_dir(spark, "test_by_platform")
    EX.write_by_platform(obs, path)
    counts = {r["platform_slug"]: r["records"] for r in EX.records_per_platform(spark, path).collect()}
    assert counts == {"alfa": 3, "vía_rápida": 1, None: 1}


def test_fallback_and_combine(spark):
    obs = make_obs(spark, [row("Alfa", None), row("Beta", 5.0), row("Beta", None)])
    chosen = AS.fallback_if_no_success(obs, "Alfa", "Beta").collect()
    assert len(chosen) == 2 and all(r["is_fallback"] and r["platform"] == "Beta" for r in chosen)
    kept = AS.fallback_if_no_success(obs, "Beta", "Alfa").collect()
    assert len(kept) == 2 and not any(r["is_fallback"] for r in kept)
    assert AS.combine_batches(obs, obs.drop("service_fee")).count() == 6


def test_conform_is_idempotent_and_dedupe_keeps_distinct_rows(spark):
    obs = make_obs(spark, ODD_TEXT + ODD_TEXT)
    once = O.conform(obs)
    assert sorted(map(repr, O.conform(once).collect())) == sorted(map(repr, once.collect()))
    assert O.dedupe_observations(obs).count() == len(ODD_TEXT)


def test_latest_per_cell_prefers_newest_then_success(spark):
    t1 = dt.datetime(2026, 1, 1)
    t2 = dt.datetime(2026, 1, 2)
    obs = make_obs(
        spark,
        [
            row("Alfa", 10.0, ts=t1),
            row("Alfa", None, ts=t2, error="b"),
            row("Alfa", None, ts=t2, error="a"),
            row("Alfa", 7.0, ts=t2, product="Other"),
            row("Alfa", 9.0, ts=t2, product="Other"),
        ],
    )
    got = {r["product_name"]: r for r in O.latest_observation_per_cell(obs).collect()}
    assert got["Taco"]["error_message"] == "a" and got["Other"]["product_price"] == 9.0
    merged = O.merge_latest(O.latest_observation_per_cell(obs), make_obs(spark, [row("Alfa", 11.0, ts=t1)]))
    assert {r["product_name"]: r["error_message"] for r in merged.collect()}["Taco"] == "a"


def test_read_first_existing_and_export_csv(spark, tmp_path):
    missing = str(tmp_path / "missing")
    empty = EX.read_json_first(spark, missing)
    assert empty.count() == 0 and empty.columns[0] == "platform"
    array_file = tmp_path / "sample.json"
    # Made-up records in the collector's JSON array form.
    array_file.write_text(json.dumps([{"platform": "Alfa", "product_name": "Taco", "product_price": 9.5}]))
    got = EX.read_json_first(spark, missing, str(array_file), multi_line=True).collect()
    assert len(got) == 1 and got[0]["product_price"] == 9.5
    csv_file = tmp_path / "export.csv"
    # Made-up export in the shipped CSV layout (no product_id, text values).
    csv_file.write_text(
        "platform,address_label,city,zone_type,product_name,product_price,delivery_fee,service_fee,"
        "estimated_delivery_minutes,active_promotions,total_final_price,restaurant_name,scrape_timestamp,"
        "scrape_success,error_message\n"
        'Alfa,"Centro, 1",Norte,Wealthy,Taco,12.5,,,13.0,,12.5,Casa,2026-01-05T23:46:05.697822,True,\n',
        encoding="utf-8",
    )
    r = EX.read_export_csv(spark, str(csv_file)).collect()[0]
    assert r["address_label"] == "Centro, 1" and r["product_id"] is None and r["estimated_delivery_minutes"] == 13
    assert r["scrape_success"] is True and r["delivery_fee"] is None and r["zone_type"] == "Wealthy"


def test_json_exports_are_compressed(spark):
    path = new_work_dir(spark, "test_json_size")
    obs = make_obs(spark, [row()]).crossJoin(spark.range(2000)).drop("id").coalesce(1)
    EX.write_json(obs, path)
    size = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
    assert size < 2000 * 100 and EX.read_json(spark, path).count() == 2000


def test_large_csv_exports_have_several_files(spark):
    path = new_work_dir(spark, "test_csv_files")
    EX.write_csv(make_obs(spark, [row()]).crossJoin(spark.range(0, 600_000, 1, 1)).drop("id").coalesce(1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 2
    assert EX.read_csv(spark, path).count() == 600_000
