"""Rounding and text parsers, on the boundary vectors of the record format."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricebench.functions import (
    normalize_zone,
    parse_delivery_fee,
    parse_eta_minutes,
    parse_price,
    platform_slug,
    round_half_even,
)


def _eval(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def test_round_half_even_on_the_scaled_double(spark):
    got = _eval(spark, lambda c: round_half_even(c, 2), [0.125, 1.015, 8.345, None], "double")
    assert got == [0.12, 1.01, 8.35, None]
    assert _eval(spark, lambda c: round_half_even(c, 1), [14.45, 2.04], "double") == [14.4, 2.0]
    assert _eval(spark, lambda c: round_half_even(c, 0), [14.5, 15.5], "double") == [14.0, 16.0]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("$1,299.50", 1299.5),
        ("MX$ 89", 89.0),
        ("$12.", 12.0),
        ("$.50", 50.0),
        ("-$20", 20.0),
        ("$45,50", 4550.0),
        ("2 x $99", 2.0),
        ("$120 $99", 120.0),
        ("Gratis", None),
        ("", None),
        (None, None),
        ("１２３", None),
    ],
)
def test_parse_price(spark, text, expected):
    assert _eval(spark, parse_price, [text]) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("25-35 min", 30),
        ("10 - 15 min", 12),
        ("10 - 15 min", 12),
        ("25–35 min", 25),
        ("1 h 10 min", 1),
        ("4.8 · 20-30 min", 25),
        ("Pronto", None),
        ("soon", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_eta(spark, text, expected):
    assert _eval(spark, parse_eta_minutes, [text]) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Envío GRATIS", 0.0),
        ("Free over $200", 0.0),
        ("Free delivery", 0.0),
        ("Envío $19", 19.0),
        ("Costo de envío: $24.90", 24.9),
        ("Envío", None),
        (None, None),
    ],
)
def test_parse_delivery_fee(spark, text, expected):
    assert _eval(spark, parse_delivery_fee, [text]) == [expected]


def test_zone_and_slug(spark):
    assert _eval(spark, normalize_zone, [" Wealthy ", "WEALTHY", "popular\t", None]) == [
        "wealthy",
        "wealthy",
        "popular",
        None,
    ]
    assert _eval(spark, platform_slug, ["Vía Rápida", "Comal Express", None]) == ["vía_rápida", "comal_express", None]
