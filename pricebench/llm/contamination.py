"""Benchmark decontamination by winnowing.

Of every six neighbouring five-word sequences of a text the one with the
smallest hash is its fingerprint. Any ten words that a document shares with a
benchmark item hold six such sequences, so both texts choose the same one: no
shared passage of ten words is missed. Documents look up their fingerprints
among those of the items, and each hit is extended word by word to the ten-word
windows around it. An item of fewer than ten words is one window of its own
length, and every sequence of that length is looked up.

The items are a stated query set. They are taken in blocks of at most
``block_words`` words (a longer item is a block of its own); each block is sent
to all executors, and between blocks the findings are written down. Documents
are never shuffled.

Defined cases: a null or empty text has no words and no hits; items without
words match nothing; hits of an item without an id count, but the item is not
listed; items that repeat an id count once; equal documents get equal results.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebench.llm.batches import text_function
from pricebench.session import materialize

WINDOW = 10
GRAM = 5
GRAMS = WINDOW - GRAM + 1
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII marks separate them."""
    return WORD.findall((text or "").encode().lower())


def _gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring word numbers."""
    out = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size):
        out = (out ^ codes[k : len(out) + k]) * FACTOR
        out ^= out >> np.uint64(29)
    return out


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """The places whose hash is the least of some window of ``GRAMS`` places; ties all count."""
    if len(hashes) < GRAMS:
        return np.arange(0)
    windows = len(hashes) - GRAMS + 1
    least = hashes[:windows].copy()
    for k in range(1, GRAMS):
        np.minimum(least, hashes[k : k + windows], out=least)
    chosen = np.zeros(len(hashes), bool)
    for k in range(GRAMS):
        chosen[k : k + windows] |= hashes[k : k + windows] == least
    return np.flatnonzero(chosen)


class BenchmarkBlock:
    """Fingerprints and windows of a block of ``(item id, text)`` rows."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[bytes, set[str]] = defaultdict(set)
        prints: dict[int, list[np.ndarray]] = defaultdict(list)
        for item, text in items:
            found = words(text)
            codes = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in found], np.uint64)
            size = min(WINDOW, len(codes))
            for k in range(len(codes) - size + 1 if size else 0):
                self.windows[codes[k : k + size].tobytes()].update(() if item is None else (str(item),))
            if size == WINDOW:
                hashes = _gram_hashes(codes, GRAM)
                prints[WINDOW].append(hashes[_fingerprints(hashes)])
            elif size:
                prints[size].append(_gram_hashes(codes, size))
        self.prints = {size: np.unique(np.concatenate(found)) for size, found in prints.items()}

    def _starts(self, codes: np.ndarray, size: int) -> np.ndarray:
        """Where windows of ``size`` words may begin: around each fingerprint that the block shares."""
        hashes = _gram_hashes(codes, GRAM if size == WINDOW else size)
        at = _fingerprints(hashes) if size == WINDOW else np.arange(len(hashes))
        place = np.searchsorted(self.prints[size], hashes[at])
        at = at[self.prints[size][np.minimum(place, len(self.prints[size]) - 1)] == hashes[at]]
        if size == WINDOW:
            at = np.unique(at[:, None] - np.arange(GRAMS))
        return at[(at >= 0) & (at + size <= len(codes))]

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the runs of hit words and the items found in one text."""
        found = words(text)
        codes = np.fromiter((self.numbers.get(w, 0) for w in found), np.uint64, len(found))
        runs, items = [], set()
        for size in self.prints:
            for at in self._starts(codes, size).tolist():
                held = self.windows.get(codes[at : at + size].tobytes())
                if held is not None:
                    items |= held
                    runs.append((at, at + size))
        return len(found), merged(runs), items


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching runs joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


FOUND = "n_words long, runs array<array<long>>, items array<string>"


def _search(text: Column, block: Broadcast) -> Column:
    def found(t: str | None) -> tuple[int, list[list[int]], list[str]]:
        count, runs, items = block.value.search(t)
        return count, [list(r) for r in runs], sorted(items)

    return text_function(FOUND, lambda: found)(text)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", found: str = "found", block_words: int = 2_000_000
) -> DataFrame:
    """``documents`` with a column ``found``: ``n_words``, the ``runs`` of hit
    words (start and exclusive end) and the sorted ids of the ``items`` found.
    ``benchmark`` has ``item_id`` and ``text``."""
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.length("text") / 5).alias("words")).first()["words"] or 0
    count = int(size // block_words) + 1
    for k in range(count):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        sent = documents.sparkSession.sparkContext.broadcast(BenchmarkBlock([tuple(r) for r in block]))
        now = _search(F.col(text), sent)
        if k == 0:
            documents = documents.withColumn(found, now)
        else:
            documents = documents.withColumn("_now", now).withColumn(
                found,
                F.struct(
                    F.col(f"{found}.n_words"),
                    F.concat(f"{found}.runs", "_now.runs").alias("runs"),
                    F.array_sort(F.array_union(f"{found}.items", "_now.items")).alias("items"),
                ),
            ).drop("_now")
        if count > 1:
            documents = materialize(documents, "contamination")
            sent.destroy()
    return documents


def hit_words(runs: Column) -> Column:
    """The number of words inside any of the runs, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("end"))
    step = lambda a, r: F.struct(
        (a["count"] + F.greatest(F.lit(0), r[1] - F.greatest(a["end"], r[0]))).alias("count"),
        F.greatest(a["end"], r[1]).alias("end"),
    )
    return F.aggregate(F.array_sort(runs), start, step, lambda a: a["count"])
