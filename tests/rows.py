"""Made-up observations for tests."""

from __future__ import annotations

import datetime as dt

from pricebench.schema import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def row(
    platform="Alfa",
    price=100.0,
    fee=None,
    svc=None,
    eta=None,
    promo=None,
    total=None,
    city="Norte",
    zone="middle",
    product="Taco",
    success=None,
    address="A-1",
    ts=T0,
    error=None,
    product_id=None,
):
    """One made-up observation; success defaults to "has a price", total to price plus known fees."""
    if success is None:
        success = price is not None
    if total is None and price is not None:
        total = price + (fee or 0.0) + (svc or 0.0)
    return {
        "platform": platform,
        "address_label": address,
        "city": city,
        "zone_type": zone,
        "product_id": product_id,
        "product_name": product,
        "product_price": price,
        "delivery_fee": fee,
        "service_fee": svc,
        "estimated_delivery_minutes": eta,
        "active_promotions": promo,
        "total_final_price": total,
        "restaurant_name": "Casa",
        "scrape_timestamp": ts,
        "scrape_success": success,
        "error_message": error,
    }


def make_obs(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in OBSERVATION_COLUMNS) for r in rows], OBSERVATION_SCHEMA)
