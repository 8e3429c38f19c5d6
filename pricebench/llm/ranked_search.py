"""Ranked search over documents by Block-Max MaxScore.

The index is a table with one row for each shard of some million words. A shard
numbers its documents by rising length, so the neighbours in a posting list are
about equally long, and the highest term count of a block of postings together
with the length of its first document bounds every score in the block closely.

A search takes a query's terms by falling upper bound and adds up full lists
until the terms left can't lift a new document over the score of the *k*-th best
one so far. Only documents already met stay candidates then; for each term left
the block maxima reject candidates first, and only blocks that still hold some
are decoded. Every task keeps the best of its shards, and a window merges them.

The score of a document with *n* of the corpus' *L* terms sums, over the terms of
the query, ``w * (10**9 * tf div (1000 * tf + 8 * m))`` with
``m = 25 + 75 * n * N div L`` and ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.

Queries are a stated set. They are sent to all tasks in blocks of at most
``block_words`` words. Documents are never shuffled.

Defined cases: terms are runs of letters A-Z, digits and characters beyond ASCII,
letters A-Z in lower case; null and empty texts have no terms, count nowhere and
find nothing; of equal scores the lower ``doc_id`` ranks first; documents without an
id count in the statistics but are never listed; a document stored twice is listed
twice; equal query rows count once; extra columns don't matter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pricebench.llm.contamination import words
from pricebench.session import materialize

SHARD_WORDS = 4_000_000
SHARD_DOCUMENTS = 1 << 16
BLOCK = 128
#: Term counts from here on are stored apart.
MANY = 255
ARRAYS = {
    "doc_ids": np.int64, "named": np.bool_, "lengths": np.int64, "terms": np.uint64, "starts": np.int64,
    "docs": np.uint16, "counts": np.uint8, "many_at": np.int64, "many": np.int64,
    "block_starts": np.int64, "block_counts": np.int64,
}
INDEX = "n_docs long, n_words long, " + ", ".join(f"{name} binary" for name in ARRAYS)


def term_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every term of a text."""
    found = words(text)
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def build_shard(doc_ids: list[int | None], terms: list[np.ndarray]) -> dict[str, np.ndarray]:
    """The posting lists of some documents, given the hashes of their terms."""
    order = sorted(range(len(terms)), key=lambda k: len(terms[k]))
    lengths = np.array([len(terms[k]) for k in order], np.int64)
    hashes = np.concatenate([terms[k] for k in order])
    by_term = np.argsort(hashes, kind="stable")
    hashes, docs = hashes[by_term], np.repeat(np.arange(len(order)), lengths)[by_term]
    new_term = np.append(True, hashes[1:] != hashes[:-1])
    postings = np.flatnonzero(new_term | np.append(True, docs[1:] != docs[:-1]))
    counts = np.diff(np.append(postings, len(hashes)))
    starts = np.flatnonzero(new_term[postings])
    sizes = np.diff(np.append(starts, len(postings)))
    # Blocks: the postings of each list in runs of BLOCK; those of list k begin at block_starts[k].
    blocks = -(-sizes // BLOCK)
    block_starts = np.append(0, np.cumsum(blocks))
    firsts = np.repeat(starts, blocks) + BLOCK * (np.arange(block_starts[-1]) - np.repeat(block_starts[:-1], blocks))
    many = np.flatnonzero(counts >= MANY)
    ids = [doc_ids[k] for k in order]
    return {
        "doc_ids": np.array([i or 0 for i in ids], np.int64),
        "named": np.array([i is not None for i in ids], bool),
        "lengths": lengths,
        "terms": hashes[postings][starts],
        "starts": np.append(starts, len(postings)),
        "docs": docs[postings].astype(np.uint16),
        "counts": np.minimum(counts, MANY).astype(np.uint8),
        "many_at": many,
        "many": counts[many],
        "block_starts": block_starts,
        "block_counts": np.maximum.reduceat(counts, firsts),
    }


def build_index(documents: DataFrame) -> DataFrame:
    """The shards of all rows of ``doc_id`` and ``text`` that have terms."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int | None] = []
        terms: list[np.ndarray] = []
        size = 0

        def shard() -> pd.DataFrame:
            arrays = build_shard(ids, terms)
            row = {"n_docs": len(ids), "n_words": size}
            return pd.DataFrame([row | {k: arrays[k].astype(t).tobytes() for k, t in ARRAYS.items()}])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                found = term_hashes(text)
                if len(found):
                    ids.append(None if pd.isna(doc_id) else int(doc_id))
                    terms.append(found)
                    size += len(found)
                if size >= SHARD_WORDS or len(ids) == SHARD_DOCUMENTS:
                    yield shard()
                    ids, terms, size = [], [], 0
        if ids:
            yield shard()

    return documents.select("doc_id", "text").mapInPandas(build, INDEX)


class Shard:
    """One row of the index, and the scores of its documents."""

    def __init__(self, row, n_docs: int, n_words: int):
        for name, kind in ARRAYS.items():
            setattr(self, name, np.frombuffer(getattr(row, name), kind))
        self.norms = np.array([8 * (25 + 75 * n * n_docs // n_words) for n in self.lengths.tolist()], np.int64)

    def find(self, term: int) -> int | None:
        """The list of a term."""
        at = int(np.searchsorted(self.terms, np.uint64(term)))
        return at if at < len(self.terms) and self.terms[at] == term else None

    def block_bounds(self, at: int) -> np.ndarray:
        """No posting of a block scores higher, for a weight of one."""
        counts = self.block_counts[self.block_starts[at] : self.block_starts[at + 1]]
        firsts = self.docs[self.starts[at] : self.starts[at + 1] : BLOCK]
        return 10**9 * counts // (1000 * counts + self.norms[firsts])

    def decode(self, places: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of postings, for a weight of one."""
        docs, counts = self.docs[places].astype(np.int64), self.counts[places].astype(np.int64)
        large = np.flatnonzero(counts == MANY)
        if len(large):
            at = np.arange(places.start, places.stop)[large] if isinstance(places, slice) else places[large]
            counts[large] = self.many[np.searchsorted(self.many_at, at)]
        return docs, 10**9 * counts // (1000 * counts + self.norms[docs])

    def best(self, weights: dict[int, int], k: int, least: int) -> list[tuple[int, int]]:
        """``(score, doc_id)`` of the best ``k`` documents that score at least ``least``."""
        lists = [(at, w, self.block_bounds(at)) for t, w in weights.items() if w and (at := self.find(t)) is not None]
        lists.sort(key=lambda found: found[1] * int(found[2].max()), reverse=True)
        left = np.cumsum([w * int(bounds.max()) for _, w, bounds in reversed(lists)])[::-1].tolist()
        scores = np.zeros(len(self.lengths), np.int64)
        essential = 0
        for at, w, _ in lists:
            if left[essential] < least:
                break
            docs, found = self.decode(slice(int(self.starts[at]), int(self.starts[at + 1])))
            scores[docs] += w * found
            essential += 1
            if essential < len(lists) and len(scores) > k:
                listed = np.where(self.named, scores, 0)
                least = max(least, int(np.partition(listed, -k)[-k]))
        left.append(0)
        candidates = np.flatnonzero((scores > 0) & self.named)
        for place in range(essential, len(lists)):
            at, w, bounds = lists[place]
            candidates = candidates[scores[candidates] + left[place] >= least]
            start, end = int(self.starts[at]), int(self.starts[at + 1])
            block = np.searchsorted(self.docs[start:end:BLOCK], candidates, "right") - 1
            most = np.where(block >= 0, w * bounds[block], 0)
            near = scores[candidates] + most + left[place + 1] >= least
            candidates, block = candidates[near], block[near]
            held = np.unique(block[block >= 0])
            if len(held):
                places = (start + BLOCK * held[:, None] + np.arange(BLOCK)).ravel()
                docs, found = self.decode(places[places < end])
                where = np.minimum(np.searchsorted(docs, candidates), len(docs) - 1)
                scores[candidates] += np.where(docs[where] == candidates, w * found[where], 0)
        candidates = candidates[scores[candidates] >= max(least, 1)]
        order = np.lexsort((self.doc_ids[candidates], -scores[candidates]))[:k]
        return list(zip(scores[candidates[order]].tolist(), self.doc_ids[candidates[order]].tolist(), strict=True))


def _document_counts(index: DataFrame, terms: Broadcast) -> dict[int, int]:
    """In how many documents each of the terms occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                known, starts = np.frombuffer(row.terms, np.uint64), np.frombuffer(row.starts, np.int64)
                held = np.flatnonzero(np.isin(known, terms.value))
                yield pd.DataFrame({"term": known[held].view(np.int64), "df": np.diff(starts)[held]})

    rows = index.select("terms", "starts").mapInPandas(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    return {r["term"] % 2**64: r["df"] for r in rows.collect()}


def _search_block(index: DataFrame, queries: list[tuple[object, str | None]], k: int, n_docs: int, n_words: int) -> DataFrame:
    context = index.sparkSession.sparkContext
    asked = [Counter(term_hashes(text).tolist()) for _, text in queries]
    terms = np.array(sorted(set().union(*asked)), np.uint64)
    df = _document_counts(index, context.broadcast(terms))
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1))) for t, count in df.items()}
    sent = context.broadcast([{t: c * weight[t] for t, c in found.items() if t in weight} for found in asked])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in sent.value]
        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(row, n_docs, n_words)
                for q, weights in enumerate(sent.value):
                    least = best[q][-1][0] if len(best[q]) == k else 1
                    found = best[q] + shard.best(weights, k, least)
                    best[q] = sorted(found, key=lambda pair: (-pair[0], pair[1]))[:k]
        rows = [(q, doc_id, score) for q, found in enumerate(best) for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    return index.select(*ARRAYS).mapInPandas(search, "query int, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, k: int = 10, block_words: int = 1_000_000) -> DataFrame:
    """The ``k`` best documents of every row of ``queries`` (``item_id``, ``text``) as ``item_id``,
    ``rank``, ``doc_id`` and ``score``. ``index`` comes from :func:`build_index`, best stored."""
    spark = index.sparkSession
    items = queries.select("item_id", "text").where("text is not null").distinct()
    total = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    size = items.agg(F.sum(F.length("text") / 5).alias("words")).first()["words"] or 0
    count = int(size // block_words) + 1
    results = []
    for b in range(count):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == b).collect()]
        found = _search_block(index, block, k, total["docs"] or 0, total["words"] or 0)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(block)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        named = found.join(names, "query").select("item_id", "rank", "doc_id", "score")
        results.append(materialize(named, "ranked-search") if count > 1 else named)
    joined = results[0]
    for result in results[1:]:
        joined = joined.unionByName(result)
    return joined
