"""Whitening, similarity groups and ranked search against plain versions, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pricebench.llm import jaccard_join, ranked_search, whitening

DOCUMENTS = "doc_id long, text string, n long, node string, rank int, shingle string"


def documents(spark, rows):
    """Rows of id and text with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, -1, "x", 0, "y") for i, t in rows], DOCUMENTS).repartition(3)


# Whitening
def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows], "vec_id long, embedding array<float>, n int, x double")


def test_whitening_equals_dense_algebra(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [1.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    found = whitening.whiten(embeddings(spark, rows + odd).repartition(5), most=4).toPandas()
    x = np.floor(64 * np.array([v for _, v in rows], float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * n and set(found["n"]) == {n}
    assert (found["identity_error"] < 1e-6).all()
    for component, part in found.groupby("component"):
        wanted = centred @ directions[:, -component] / np.sqrt(values[-component])
        part = part.sort_values(["vec_id", "whitened"])
        wanted = np.array([w for _, w in sorted(zip([i for i, _ in rows], wanted.tolist(), strict=True))])
        sign = np.sign(part["whitened"].iloc[0] * wanted[0])
        np.testing.assert_allclose(part["whitened"] * sign, wanted, atol=1e-6)
        np.testing.assert_allclose(part["explained"], values[-component] / values.sum(), rtol=1e-9)
    deviation = {i: int(((n * v - sums) ** 2).sum()) for (i, _), v in zip(rows, x, strict=True)}
    assert dict(zip(found["vec_id"], found["deviation"], strict=True)) == deviation


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    found = whitening.whiten(embeddings(spark, rows))
    assert found.collect() == [] and found.columns[:3] == ["vec_id", "component", "n"]


def test_whitening_leaves_out_directions_without_variance(spark):
    rows = [(k, [float(k), 2.0 * k, 5.0]) for k in range(9)]
    assert {r["component"] for r in whitening.whiten(embeddings(spark, rows)).collect()} == {1}


# Similarity groups
def plain_groups(rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), ids[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)), key=str)


def near_copies(seed, count):
    """Texts that share passages, and copies of copies with some words changed."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    common = [word() for _ in range(25)]
    texts = [[word() for _ in range(rng.choice([30, 60, 61, 90]))] for _ in range(6)]
    while len(texts) < count:
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy if rng.random() < 0.9 else common + copy[:20])
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("seed", range(3))
def test_similarity_groups_equal_all_pairs(spark, seed):
    rows = [(k * 7 % 211, t) for k, t in enumerate(near_copies(seed, 120))]
    rows += [(1000, None), (1001, ""), (1002, " \t"), (1003, "Two Words"), (1004, "two\nwords"), (1005, "two words more"), rows[3]]
    rows += [(None, rows[5][1]), (None, "known by nobody"), (1006, "É a b c d e"), (1007, "é a b c d e")]
    found = jaccard_join.similar_documents(documents(spark, rows)).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain_groups(rows)


def test_members_similar_to_each_other_but_not_to_the_lead_of_their_group(spark):
    # Made-up texts: four share their rarest passage, and two and two of them most of the rest.
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    rare, texts = words("rare", 40), []
    for part in "ab":
        for end in "xy":
            rest = words(part, 60) + words(part + end, 6)
            texts.append(rare + rest)
            texts += [rare[-4:] + rest + words(f"{part}{end}{k}other", 200) for k in range(6)]
    rows = list(enumerate(map(" ".join, texts)))
    found = sorted((tuple(r) for r in jaccard_join.similar_documents(documents(spark, rows)).collect()), key=str)
    assert found == plain_groups(rows)
    assert {i: c for i, _, c in found if i % 7 == 0} == {0: 0, 7: 0, 14: 14, 21: 14}


def test_similarity_groups_of_no_documents(spark):
    assert jaccard_join.similar_documents(documents(spark, [])).collect() == []


# Ranked search
def plain_search(rows, queries, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in rows]
    n_docs, n_words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 25 + 75 * c.total() * n_docs // n_words if c else 0
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_search_equals_scoring_every_document(spark, monkeypatch, seed):
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    rng = random.Random(seed)
    text = lambda most: " ".join(f"T{int(rng.paretovariate(0.6)) % 500}" for _ in range(rng.randrange(most)))
    rows = [(k, text(90)) for k in range(400)]
    rows += [(500, None), (501, ""), (502, "t1 " * 900), (503, "T1, t2!"), (504, "t1 t2"), (None, "t1 t2"), rows[9]]
    queries = [(k, text(30)) for k in range(12)] + [(20, None), (21, ""), (22, "unseen"), (23, "t1 t1 t300")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    index = ranked_search.build_index(documents(spark, rows)).cache()
    found = ranked_search.search(index, asked, k=5)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, queries, 5)
    in_blocks = ranked_search.search(index, asked, k=5, block_words=100)
    assert sorted(map(tuple, in_blocks.collect())) == plain_search(rows, queries, 5)


def test_shards_agree_with_one_another():
    """Many small shards, searched one after the other with a rising bound, find what a single one finds."""
    rng = random.Random(1)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 300}" for _ in range(1 + rng.randrange(60))) for _ in range(3000)]
    terms = [ranked_search.term_hashes(t) for t in texts]
    total = sum(map(len, terms))

    def shard(ids):
        arrays = ranked_search.build_shard(ids, [terms[i] for i in ids])
        row = type("Row", (), {k: arrays[k].astype(t).tobytes() for k, t in ranked_search.ARRAYS.items()})
        return ranked_search.Shard(row, len(texts), total)

    whole, parts = shard(range(3000)), [shard(range(k, 3000, 10)) for k in range(10)]
    for query in range(20):
        weights = {int(t): 1 + int(t) % 5000 for t in terms[query]}
        best: list[tuple[int, int]] = []
        for part in parts:
            found = best + part.best(weights, 10, best[-1][0] if len(best) == 10 else 1)
            best = sorted(found, key=lambda pair: (-pair[0], pair[1]))[:10]
        assert best == whole.best(weights, 10, 1)


def test_search_in_no_documents(spark):
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(documents(spark, [])), queries).collect() == []
