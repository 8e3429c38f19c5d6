"""Language identification with bit-sliced Bloom filters of n-grams.

One table of bitmasks holds a Bloom filter for every language at once: bit *l*
of a cell belongs to the filter of language *l*. The bitwise "and" of the cells
of an n-gram therefore returns all languages that contain it. The n-grams of a
text are counted for each language, the expected number of false positives is
taken off, and the language with the largest corrected share decides.

An n-gram is stored for a language if at least ``document_share`` of the
sampled documents of that language hold it, so the filters keep their size
however large the corpus is. The sample takes at most ``sample_rows`` documents
for each language, chosen by a hash of the text.

Defined cases: null texts and texts without a letter are ``und`` with score 0;
if no stored n-gram occurs, or on a tie, the more frequent language wins, then
the smaller name; rows without a language or text are not learned from; with
nothing to learn from every text is ``und``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebench.llm.batches import text_function

UNKNOWN = "und"
NGRAM = 4
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
CHUNK = 1 << 20
#: ASCII bytes that are not letters separate words; all others count as letters.
TO_SPACES = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageFilters:
    """``masks`` has ``2**bits`` cells; ``false_positives`` and ``names`` follow the order of the bits."""

    names: list[str]
    masks: np.ndarray
    false_positives: np.ndarray
    bits: int


def ngrams(text: str):
    """The n-grams of a text as integers, in pieces of bounded size."""
    data = re.sub(rb" +", b" ", b" " + text.lower().encode().translate(TO_SPACES) + b" ")
    for at in range(0, len(data) - NGRAM + 1, CHUNK):
        piece = np.frombuffer(data[at : at + CHUNK + NGRAM - 1], np.uint8).astype(np.uint64)
        grams = piece[: len(piece) - NGRAM + 1].copy()
        for k in range(1, NGRAM):
            grams |= piece[k : len(piece) - NGRAM + 1 + k] << np.uint64(8 * k)
        yield grams


def _cells(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(grams * np.uint64(h)) >> np.uint64(64 - bits) for h in HASHES]


def learn_languages(
    labelled: DataFrame, sample_rows: int = 2_000, document_share: float = 0.01, bits: int = 18
) -> LanguageFilters:
    """Filters from the ``text`` and ``lang`` columns of ``labelled``; at most 64 languages."""
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if len(counts) > 64:
        raise ValueError(f"{len(counts)} languages; a mask holds 64")
    names = sorted(counts, key=lambda name: (-counts[name], name))
    if not names:
        return LanguageFilters([], np.zeros(1 << bits, np.uint64), np.zeros(0), bits)
    share = F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, sample_rows / counts[name]))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    distinct = text_function(
        "grams array<long>",
        lambda: lambda t: (np.unique(np.concatenate([np.unique(g) for g in ngrams(t)] or [[]])).astype(np.int64),),
    )
    held = known.where(place < share[F.col("lang")]).select("lang", distinct("text")["grams"].alias("grams"))
    sampled = {r["lang"]: r["n"] for r in held.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    least = F.create_map(*[F.lit(x) for name in names for x in (name, document_share * sampled.get(name, 0))])
    frequent = (
        held.select("lang", F.explode("grams").alias("gram"))
        .groupBy("lang", "gram")
        .count()
        .where(F.col("count") >= least[F.col("lang")])
        .groupBy("lang")
        .agg(F.collect_list("gram").alias("grams"))
    )
    masks = np.zeros(1 << bits, np.uint64)
    for r in frequent.collect():
        for cells in _cells(np.array(r["grams"], np.int64).astype(np.uint64), bits):
            masks[cells] |= np.uint64(1 << names.index(r["lang"]))
    filled = np.array([np.mean(masks >> np.uint64(k) & np.uint64(1)) for k in range(len(names))])
    return LanguageFilters(names, masks, filled ** len(HASHES), bits)


def identify(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    """The language of one text and its share of all corrected counts."""
    if not text or not filters.names or not LETTER.search(text):
        return UNKNOWN, 0.0
    hits, total = np.zeros(len(filters.names)), 0
    for grams in ngrams(text):
        first, *rest = (filters.masks[cells] for cells in _cells(grams, filters.bits))
        for other in rest:
            first &= other
        hits += [np.count_nonzero(first & np.uint64(1 << k)) for k in range(len(hits))]
        total += len(grams)
    corrected = np.maximum(hits - total * filters.false_positives, 0) / (1 - filters.false_positives)
    best = int(np.argmax(corrected))
    return filters.names[best], float(corrected[best] / (corrected.sum() or 1))


def predict_language(text: Column, filters: Broadcast) -> Column:
    """``struct<lang string, score double>`` for a text column; ``filters`` is a broadcast of :class:`LanguageFilters`."""
    return text_function("lang string, score double", lambda: lambda t: identify(t, filters.value))(text)
