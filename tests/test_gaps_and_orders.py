"""Confidence of price gaps, cost of whole orders and unified product names."""

from __future__ import annotations

import os
import unicodedata
from itertools import combinations, product

import numpy as np
import oracle
import pytest
import regex
from rows import T0, make_obs, row

from pricebench import jobs
from pricebench.operators import confidence as CF
from pricebench.operators import order_cost as OC
from pricebench.operators import product_names as PN


# Confidence
def test_draws_of_all_blocks_make_up_each_redraw():
    total, size, redraws = 23, 5, 4000
    draws = np.hstack([CF.address_draws(k, total, 7, redraws, size) for k in range(5)])
    assert draws.shape == (redraws, total)
    assert (draws.sum(axis=1) == total).all()
    assert np.allclose(draws.mean(axis=0), 1, atol=0.08)
    assert np.allclose(draws.var(axis=0), 1 - 1 / total, atol=0.15)
    assert np.allclose(np.corrcoef(draws.T)[np.triu_indices(total, 1)], -1 / (total - 1), atol=0.08)


def _all_gaps(prices, addresses):
    """Gaps of all equally likely redraws; ``prices`` holds address, whether focal, and price."""
    found = []
    for drawn in product(addresses, repeat=len(addresses)):
        sides = [[p for a in drawn for b, focal, p in prices if a == b and focal == side] for side in (True, False)]
        if all(sides) and np.mean(sides[1]):
            found.append((np.mean(sides[0]) / np.mean(sides[1]) - 1) * 100)
    return np.array(found)


@pytest.mark.parametrize("partitions", [1, 7])
def test_confidence_encloses_the_middle_of_all_redraws(spark, partitions):
    rng = np.random.default_rng(5)
    addresses = [f"A-{k}" for k in range(5)]
    prices = {
        "Taco": [(a, f, float(rng.integers(80, 120))) for a in addresses for f in (True, False, False)],
        "Agua": [(a, f, 30.0 if f else 20.0 + k) for k, a in enumerate(addresses[:3]) for f in (True, False)],
        "Pan": [(addresses[0], True, 9.0)],
    }
    rows = [row("Alfa" if f else "Beta", p, address=a, product=name) for name, ps in prices.items() for a, f, p in ps]
    rows += [row("Alfa", float("nan"), address="A-9"), row("Beta", 1.0, address="A-8", success=False)]
    obs = make_obs(spark, rows).repartition(partitions)
    found = {r["product_name"]: r for r in CF.price_gap_confidence(obs, "Alfa").collect()}
    assert set(found) == {"Taco", "Agua"}
    for name, r in found.items():
        gaps, slack = _all_gaps(prices[name], addresses), 1e-6
        focal, rival = (np.mean([p for _, f, p in prices[name] if f == side]) for side in (True, False))
        assert r["gap_pct"] == pytest.approx((focal - rival) / rival * 100)
        assert np.mean(gaps < r["low_pct"] - slack) <= 0.05 and np.mean(gaps <= r["low_pct"] + slack) >= 0.01
        assert np.mean(gaps > r["high_pct"] + slack) <= 0.05 and np.mean(gaps >= r["high_pct"] - slack) >= 0.01
        assert r["is_clear"] == (r["low_pct"] > 0 or r["high_pct"] < 0)
        assert r["address_count"] == len({a for a, *_ in prices[name]})
    assert found["Agua"]["is_clear"]


def test_confidence_is_the_same_for_any_partitioning(spark, data_root):
    obs = spark.read.parquet(os.path.join(data_root, "sf0.001", "observations.parquet"))
    once, again = (sorted(map(tuple, CF.price_gap_confidence(o, "Prontito").collect())) for o in (obs, obs.repartition(5)))
    assert once == again and once
    assert not CF.price_gap_confidence(obs.limit(0), "Prontito").collect()


# Orders
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_order_cost_against_sql(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    oracle.assert_same_rows(jobs.order_cost_by_address(spark, folder), oracle.duckdb_result(OC.ORDER_COST_BY_ADDRESS_SQL, folder))


def test_order_cost_takes_latest_known_amounts(spark):
    later = T0.replace(hour=20)
    rows = [
        row("Alfa", 50.0, fee=9.0), row("Alfa", 60.0, ts=later), row("Alfa", 55.0, ts=later), row("Alfa", float("nan"), ts=later),
        row("Alfa", 10.0, product="Agua", svc=2.0), row("Beta", 60.0, ts=later), row("Beta", 21.5, product="Agua"),
        row("Zeta", 1.0), row("Alfa", 1.0, address="B"),
    ]
    found = OC.order_cost_by_address(make_obs(spark, rows + rows), {"Taco": 1, "Agua": 2}).orderBy("platform").collect()
    assert [tuple(r)[:7] for r in found] == [
        ("Alfa", "A-1", 80.0, 9.0, 2.0, 91.0, True), ("Beta", "A-1", 103.0, 0.0, 0.0, 103.0, False)
    ]
    assert {r["oldest_price_at"] for r in found} == {T0}
    with pytest.raises(ValueError):
        OC.order_cost_by_address(make_obs(spark, rows), {})


# Names
def _plain(name):
    bare = regex.sub(r"\p{M}", "", unicodedata.normalize("NFD", name.lower()))
    return regex.sub(r"[^\p{L}\p{Nd}]+", " ", bare).strip(" ")


def _alike(a, b, least=0.7):
    if a == b:
        return True
    runs = [{f" {p} "[k : k + 3] for k in range(len(p))} for p in (a, b)]
    same = regex.findall(r"\p{Nd}+", a) == regex.findall(r"\p{Nd}+", b)
    return same and bool(runs[0] | runs[1]) and len(runs[0] & runs[1]) / len(runs[0] | runs[1]) >= least


def _unified(counts):
    group = {name: name for name in counts}
    for a, b in combinations(counts, 2):
        if _alike(_plain(a), _plain(b)):
            old, new = group[a], group[b]
            group = {name: new if g == old else g for name, g in group.items()}
    best = {g: min((n for n in counts if group[n] == g), key=lambda n: (-counts[n], n)) for g in group.values()}
    return {name: (best[group[name]], counts[name]) for name in counts}


def test_unified_names_equal_all_pairs_comparison(spark):
    rng = np.random.default_rng(11)
    stems = ["Hamburguesa Clásica", "Nuggets 6 pzas", "Nuggets 10 pzas", "Sándwich D'Luca", "Refresco de Cola 500ml", "Té", "!?", ""]
    names = set(stems) | {"TE", "...", "hamburguesa  clasica ", "Sandwich D-Luca", "NUGGETS 6 PZAS.", "x" * 3000}
    for _ in range(150):
        stem = list(stems[rng.integers(0, 5)])
        for _ in range(rng.integers(1, 4)):
            stem[rng.integers(0, len(stem))] = "abcdeé 6"[rng.integers(0, 8)]
        names.add("".join(stem))
    counts = {name: int(rng.integers(1, 4)) for name in sorted(names)}
    rows = [row(product=name, price=None) for name, n in counts.items() for _ in range(n)] + [row(product=None)]
    found = PN.unify_product_names(make_obs(spark, rows))
    assert {r["product_name"]: (r["unified_name"], r["row_count"]) for r in found.collect()} == _unified(counts)


def test_chain_of_alike_names_is_one_product(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    chain = [letters[k : k + 18] for k in range(9)]
    found = PN.unify_product_names(make_obs(spark, [row(product=name) for name in chain]))
    assert {r["unified_name"] for r in found.collect()} == {chain[0]}


def test_observations_are_stored_under_unified_names(spark):
    obs = make_obs(spark, [row(product="Té"), row(product="Té"), row(product="TE"), row(product="Pan"), row(product=None)])
    stored = PN.with_unified_names(obs, PN.unify_product_names(obs))
    assert stored.columns == obs.columns
    assert sorted(str(r["product_name"]) for r in stored.collect()) == ["None", "Pan", "Té", "Té", "Té"]
    assert not PN.unify_product_names(obs.limit(0)).collect()
