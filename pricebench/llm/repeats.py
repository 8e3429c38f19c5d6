"""Removal of passages that already occur in an earlier document.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in
a document with a smaller id. Suffix arrays find those strings, over shards of
the corpus that hold all copies of a string together:

1. Of every ``LENGTH``-byte string the 24-byte piece with the smallest hash is
   its anchor, so equal strings have equal anchors. Neighbouring strings with
   one anchor form a segment. Anchors of one document only can't repeat; the
   others are found by comparing anchor hashes in buckets.
2. Segments with a shared anchor go to the shard of that anchor. Each shard
   gets a suffix array by induced sorting and its permuted common prefixes;
   suffixes that share ``LENGTH`` bytes stand together, and all but those of the
   least document are removed.
3. The removed ranges return to their documents.

Before each shuffle a task settles what it can: of equal segments only those of
the least document travel, as the others are repeats already. So a passage that
fills a third of the corpus reaches its shard once for each task, not for each copy.
At the edges of such a passage the segments differ from document to document.
So segments of an anchor that has more of them than fill a shard are cut into
their strings of ``LENGTH`` bytes, and each string goes to the shard of its own hash.

Defined cases: a null text is empty; texts shorter than ``LENGTH`` keep all
bytes; rows that repeat an id don't count as earlier than each other; rows
without an id keep all bytes and are earlier than none.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.llm.suffix_array import permuted_prefixes, suffix_array
from pricebench.session import materialize

LENGTH = 50
ANCHOR = 24
REACH = LENGTH - ANCHOR + 1
CHUNK = 1 << 20
LETTERS = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = 21
#: What a task gathers before it sends: anchors, and bytes of segments.
ANCHORS_HELD = 2_000_000
BYTES_HELD = 16 << 20
#: What one bucket and one shard should hold at most.
BUCKET_ANCHORS = 4_000_000
SHARD_BYTES = 4 << 20


def _segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and anchor hash of every segment; it holds the strings that begin from start up to end."""
    parts = []
    for at in range(0, len(data) - LENGTH + 1, CHUNK):
        codes = LETTERS[np.frombuffer(data[at : at + CHUNK + LENGTH - 1], np.uint8)]
        hashes, eight = codes, codes
        for size in (1, 2, 4, 8):
            hashes = (hashes[:-size] * FACTOR) ^ (hashes[size:] + (hashes[size:] >> np.uint64(31)))
            eight = hashes if size == 4 else eight
        hashes = (hashes[: len(codes) - ANCHOR + 1] * FACTOR) ^ eight[16:]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * FACTOR
        # The place in the low bits makes the leftmost of equal anchors the smallest.
        least = (hashes >> np.uint64(PLACE_BITS)) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        for size in (1, 2, 4, 8):
            least = np.minimum(least[:-size], least[size:])
        least = np.minimum(least[: len(codes) - LENGTH + 1], least[REACH - 16 :])
        places = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        parts.append((starts + at, np.append(starts[1:], len(places)) + at, hashes[places[starts]]))
    if not parts:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _packed(*arrays: object) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(arrays))


def _unpacked(content: bytes) -> tuple:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(content))


def _by_document(ids: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """One row for each ``(doc_id, key)`` with its values as packed bytes; equal documents may come in several rows."""
    if not len(ids):
        return pd.DataFrame({"doc_id": [], "key": [], "found": []}).astype({"doc_id": "int64", "key": "int64"})
    order = np.lexsort((keys, ids))
    ids, keys, values = ids[order], keys[order], values[order]
    edges = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])]))
    found = [x.astype(np.int64).tobytes() for x in np.split(values, edges[1:])]
    return pd.DataFrame({"doc_id": ids[edges], "key": keys[edges], "found": found})


def _shared(prints: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which entries have a print that another id has too; one entry of each such print; and how many have it."""
    order = np.argsort(prints, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], prints[order][1:] != prints[order][:-1]]))
    several = np.minimum.reduceat(ids[order], edges) < np.maximum.reduceat(ids[order], edges)
    counts = np.diff(np.append(edges, len(prints)))
    mask = np.zeros(len(prints), bool)
    mask[order] = np.repeat(several, counts)
    return mask, order[edges[several]], counts[several]


def _anchor_codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of every anchor and, in the low half, its print there."""
    return (hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _send_anchors(buckets: int):
    """Anchors of each document by bucket: the open ones, and one print of each that is known to be shared with
    its count. The places of the latter need no bucket of their own, so they are dealt out by document."""

    def flush(held: list[tuple[int, int, np.ndarray]]) -> pd.DataFrame:
        counts = [len(h) for _, _, h in held]
        ids = np.repeat([i for i, _, _ in held], counts)
        keys = np.repeat([k for _, k, _ in held], counts)
        hashes = np.concatenate([h for _, _, h in held])
        number = np.concatenate([np.arange(c) for c in counts])
        known, one, times = _shared(hashes, ids)
        codes = _anchor_codes(hashes, buckets)
        home, prints = codes >> np.uint64(32), codes.astype(np.uint32)
        by_document = (ids.astype(np.uint64) * FACTOR >> np.uint64(32)) % np.uint64(buckets)
        target = np.where(known, by_document, home)
        rows = []
        by_target, by_home = np.argsort(target, kind="stable"), np.argsort(home[one], kind="stable")
        edges = np.searchsorted(target[by_target], np.arange(buckets + 1))
        one_edges = np.searchsorted(home[one][by_home], np.arange(buckets + 1))
        for bucket in np.flatnonzero(np.diff(edges) + np.diff(one_edges)):
            here = by_target[edges[bucket] : edges[bucket + 1]]
            settled, still = here[known[here]], here[~known[here]]
            first = by_home[one_edges[bucket] : one_edges[bucket + 1]]
            columns = [(np.diff(x, prepend=0)) for s in (settled, still) for x in (ids[s], keys[s], number[s])]
            rows.append((int(bucket), _packed(*columns, prints[still], prints[one[first]], times[first])))
        return pd.DataFrame(rows, columns=["bucket", "content"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc_id, key, text in zip(batch["doc_id"], batch["key"], batch["text"], strict=True):
                hashes = _segments(text.encode())[2]
                if len(hashes):
                    held.append((doc_id, key, hashes))
                    size += len(hashes)
                if size > ANCHORS_HELD:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    return send


def _match_anchors(most: int):
    """The numbers of all segments of a bucket whose anchor is in two documents or more; and, as rows
    with a count of ``segments``, the codes of anchors that have more than ``most``."""

    def match(bucket: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpacked(content) for content in bucket["content"]]
        join = lambda k: np.concatenate([p[k] if k > 5 else np.cumsum(p[k]) for p in parts])
        ids, keys, numbers, prints, known = join(3), join(4), join(5), join(6), join(7)
        shared = np.isin(prints, known)
        if len(prints):
            shared |= _shared(prints, ids)[0]
        found = _by_document(
            np.concatenate([join(0), ids[shared]]), np.concatenate([join(1), keys[shared]]), np.concatenate([join(2), numbers[shared]])
        )
        anchors, of = np.unique(np.concatenate([known, prints[shared]]), return_inverse=True)
        counts = np.bincount(of, np.concatenate([join(8), np.ones(shared.sum())]), len(anchors)).astype(np.int64)
        large = counts > most
        codes = anchors[large].astype(np.int64) | int(bucket["bucket"].iloc[0]) << 32
        hot = pd.DataFrame({"doc_id": 0, "key": codes, "found": b"", "segments": counts[large]})
        return pd.concat([found.assign(segments=0), hot]) if len(hot) else found.assign(segments=0)

    return match


def _string_hash(string: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "little")


def _send_segments(shards: int, buckets: int, hot: np.ndarray):
    """Segments with shared anchors by shard; of equal ones those of the least document, the others are removed at once.
    Those whose anchor code is in ``hot`` (ascending) are cut into their strings."""

    def flush(held: dict[bytes, list], removed: list[tuple[int, int, int, int]]) -> pd.DataFrame:
        by_shard: dict[int, list] = defaultdict(list)
        for text, (anchor, doc_id, places) in held.items():
            by_shard[(anchor >> 20) % shards] += [(text, doc_id, key, start, anchor >> 32) for key, start in places]
        rows = []
        for shard, found in by_shard.items():
            texts, ids, keys, starts, prints = zip(*found, strict=True)
            columns = [np.array(x) for x in ([len(t) for t in texts], ids, keys, starts)]
            rows.append((shard, _packed(b"".join(texts), *columns, np.array(prints, np.uint32))))
        if removed:
            # Any shard will do; the hash of a text deals them out.
            rows.append((removed[0][1] % shards, _packed(np.array(removed))))
        return pd.DataFrame(rows, columns=["shard", "content"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bytes, list] = {}
        removed: list[tuple[int, int, int, int]] = []
        cut_up: dict[bytes, int] = {}
        size = 0
        for batch in batches:
            for doc_id, key, text, found in zip(batch["doc_id"], batch["key"], batch["text"], batch["found"], strict=True):
                data = text.encode()
                starts, ends, hashes = _segments(data)
                chosen = np.unique(np.concatenate([np.frombuffer(f, np.int64) for f in found]))
                codes = _anchor_codes(hashes[chosen], buckets).astype(np.int64)
                is_hot = np.searchsorted(hot, codes) < np.searchsorted(hot, codes, side="right")
                columns = (starts[chosen].tolist(), ends[chosen].tolist(), hashes[chosen].tolist(), is_hot.tolist())
                for first, last, anchor, divided in zip(*columns, strict=True):
                    pieces = ((first, last + LENGTH - 1, anchor),)
                    if divided:
                        segment = data[first : last + LENGTH - 1]
                        if doc_id > cut_up.get(segment, doc_id):
                            removed.append((doc_id, key, first, last + LENGTH - 1))
                            pieces = ()
                        else:
                            cut_up[segment] = doc_id
                            size += len(segment) + 100
                            pieces = [(k, k + LENGTH, _string_hash(data[k : k + LENGTH])) for k in range(first, last)]
                    for start, end, place in pieces:
                        segment = data[start:end]
                        entry = held.get(segment)
                        if entry is None:
                            held[segment] = [place, doc_id, [(key, start)]]
                            size += len(segment) + 100
                        elif doc_id > entry[1]:
                            removed.append((doc_id, key, start, end))
                        elif doc_id == entry[1]:
                            entry[2].append((key, start))
                            size += len(segment)
                        else:
                            removed += [(entry[1], k, s, s + len(segment)) for k, s in entry[2]]
                            entry[1:] = doc_id, [(key, start)]
                    if size + 32 * len(removed) > BYTES_HELD:
                        yield flush(held, removed)
                        held, removed, cut_up, size = {}, [], {}, 0
        if held:
            yield flush(held, removed)

    return send


def repeated_strings(text: bytes, lengths: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of ``LENGTH`` bytes begin that also begin in a segment of a
    smaller id: the number of the segment and the place in it. ``text`` is all segments joined."""
    ends = np.cumsum(lengths + 1) - 1
    joined = np.zeros(len(text) + len(lengths), np.uint16)
    inside = np.ones(len(joined), bool)
    inside[ends] = False
    joined[inside] = np.frombuffer(text, np.uint8) + np.uint16(1)
    order = suffix_array(joined)
    prefixes = permuted_prefixes(joined, order)[order]
    segment = np.repeat(np.arange(len(lengths)), lengths + 1)
    edges = np.flatnonzero(prefixes < LENGTH)
    owner = ids[segment[order]]
    least = np.repeat(np.minimum.reduceat(owner, edges), np.diff(np.append(edges, len(order))))
    places = order[owner > least].astype(np.int64)
    return segment[places], places - (ends - lengths)[segment[places]]


def _match_segments(shard: pd.DataFrame) -> pd.DataFrame:
    """The removed ranges of the documents of a shard, as pairs of start and end.

    Of equal segments only one of the least document enters the suffix array,
    and only where its anchor has other segments too; its findings hold for all."""
    parts = [_unpacked(content) for content in shard["content"]]
    ranges = [p[0] for p in parts if len(p) == 1]
    segments = [p for p in parts if len(p) > 1]
    if segments:
        lengths, ids, keys, starts, prints = (np.concatenate([p[k] for p in segments]) for k in range(1, 6))
        text, ends = b"".join(p[0] for p in segments), np.cumsum(lengths).tolist()
        numbers: dict[bytes, int] = {}
        code = np.array([numbers.setdefault(text[a:b], len(numbers)) for a, b in zip([0, *ends], ends, strict=False)])
        texts = list(numbers)
        least = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(least, code, ids)
        later = ids > least[code]
        ranges.append(np.column_stack([ids, keys, starts, starts + lengths])[later])
        anchor = np.zeros(len(texts), np.uint32)
        anchor[code] = prints
        _, of, count = np.unique(anchor, return_inverse=True, return_counts=True)
        compared = np.flatnonzero(count[of] > 1)
        if len(compared):
            joined = [texts[k] for k in compared.tolist()]
            segment, place = repeated_strings(b"".join(joined), np.array([len(t) for t in joined]), least[compared])
            order = np.lexsort((place, segment))
            segment, place = compared[segment[order]], place[order]
            new = np.ones(len(place), bool)
            new[1:] = (segment[1:] != segment[:-1]) | (place[1:] != place[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(new))[: len(first)] - 1
            # Every range holds for all places of its segment in the least document.
            places = np.flatnonzero(~later)
            places = places[np.argsort(code[places], kind="stable")]
            begin = np.searchsorted(code[places], segment[first])
            copies = np.searchsorted(code[places], segment[first], side="right") - begin
            step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            at = places[np.repeat(begin, copies) + step]
            start, end = np.repeat(place[first], copies), np.repeat(place[last] + LENGTH, copies)
            ranges.append(np.column_stack([ids[at], keys[at], starts[at] + start, starts[at] + end]))
    found = np.concatenate(ranges) if ranges else np.zeros((0, 4), np.int64)
    return _by_document(found[:, 0], found[:, 1], found[:, 2:])


def cut(text: str | None, found: list[bytes] | None) -> tuple[bytes, int, int]:
    """The remaining bytes of a text, and the number of bytes and of stretches removed."""
    data = (text or "").encode()
    parts, done, removed, spans = [], 0, 0, 0
    stored = [np.frombuffer(f, np.int64) for f in (() if found is None else found)]
    ranges = np.concatenate([np.zeros(0, np.int64), *stored]).reshape(-1, 2)
    for start, end in ranges[np.argsort(ranges[:, 0], kind="stable")].tolist():
        if start > done or not spans:
            parts.append(data[done:start])
            spans += 1
        removed += max(0, end - max(start, done))
        done = max(done, end)
    return b"".join(parts) + data[done:], removed, spans


def _cut_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [cut(t, f) for t, f in zip(batch["text"], batch["found"], strict=True)]
        kept = pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), kept], axis=1)


def remove_repeats(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` for each row of ``doc_id`` and ``text``."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = rows.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("key"), "text")
    size = named.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    buckets = 12 + size * 2 // (REACH + 1) // BUCKET_ANCHORS
    found = "doc_id long, key long, found binary"
    shared = (
        named.mapInPandas(_send_anchors(buckets), "bucket long, content binary")
        .groupBy("bucket")
        .applyInPandas(_match_anchors(shard_bytes // (LENGTH + REACH)), f"{found}, segments long")
    )
    shared = materialize(shared, "shared-anchors")
    count = shared.agg(F.sum(F.length("found") / 8).alias("count")).first()["count"] or 0
    large = shared.where("segments > 0").select("key", "segments").collect()
    shared = shared.where("segments = 0")
    hot = np.array(sorted(r["key"] for r in large), np.int64)
    # A segment that is cut gives half of REACH strings on average.
    count += sum(r["segments"] for r in large) * (REACH // 2)
    shards = 12 + int(count * (LENGTH + REACH // 2)) // shard_bytes
    together = lambda table: table.groupBy("doc_id", "key").agg(F.collect_list("found").alias("found"))
    removed = (
        named.join(together(shared), ["doc_id", "key"])
        .mapInPandas(_send_segments(shards, buckets, hot), "shard long, content binary")
        .groupBy("shard")
        .applyInPandas(_match_segments, found)
    )
    cut_schema = "doc_id long, kept binary, n_removed long, n_spans long"
    unnamed = rows.where("doc_id is null").select(
        "doc_id", F.encode("text", "utf-8").alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans")
    )
    return (
        named.join(together(removed), ["doc_id", "key"], "left")
        .select("doc_id", "text", "found")
        .mapInPandas(_cut_rows, cut_schema)
        .unionByName(unnamed)
    )
