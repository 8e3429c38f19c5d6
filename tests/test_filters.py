"""Which observations the row filters keep."""

from __future__ import annotations

import pytest
from rows import make_obs, row

from pricebench.operators import observations as O


def kept(obs):
    return sorted(r["address_label"] for r in obs.select("address_label").collect())


def test_successful_requires_a_value_of_each_metric(spark):
    obs = make_obs(
        spark,
        [
            row(address="both", fee=5.0),
            row(address="no fee"),
            row(address="fee is not a number", fee=float("nan")),
            row(address="failed", fee=5.0, success=False),
            row(address="no price", price=None, fee=5.0, success=True),
        ],
    )
    assert kept(O.successful(obs)) == ["both", "fee is not a number", "no fee", "no price"]
    assert kept(O.successful(obs, ["delivery_fee"])) == ["both", "no price"]
    assert kept(O.successful(obs, ["delivery_fee", "product_price"])) == ["both"]


@pytest.mark.parametrize(
    ("argument", "field"), [("platforms", "platform"), ("cities", "city"), ("products", "product"), ("zone_types", "zone")]
)
def test_each_list_keeps_its_values_only(spark, argument, field):
    obs = make_obs(spark, [row(address=str(value), **{field: value}) for value in ("One", "one", "Two", None)])
    assert kept(O.filter_observations(obs, **{argument: None})) == ["None", "One", "Two", "one"]
    assert kept(O.filter_observations(obs, **{argument: ["One", "Two"]})) == ["One", "Two"]
    assert kept(O.filter_observations(obs, **{argument: []})) == []


def test_all_lists_must_hold(spark):
    obs = make_obs(spark, [row(address="a", city="One"), row(address="b", city="Two"), row(address="c", city="One", zone="far")])
    assert kept(O.filter_observations(obs, cities=["One"], zone_types=["far"])) == ["c"]
    assert kept(O.filter_observations(obs, platforms=[], cities=["One"])) == []
