"""Groups of documents with similar sets of word shingles, by a grouped prefix join.

Two sets with a Jaccard similarity of 0.8 or more share a shingle among the first
fifth of each, in any order that holds for all sets. The order used puts rare
shingles first, so most prefixes meet no other set. Counts for the order are kept
for a fixed number of hash slots, as only the order depends on them.

Equal texts are one set. Sets with the same prefix and size form one group, which
the join handles as one row. Each shingle's list of groups has a hub, the group
that holds it first. Members are compared with the lead of their group, and leads
with their hubs. What links then left apart in one list is expanded into members and compared as
well, so no link between components is missed, yet a large group of near copies
costs one comparison for each member instead of one for each pair.

Defined cases: letters A-Z are lower-cased; a text with fewer words than a shingle
is one shingle; null texts and texts without words have an empty set and link with
nothing; a document without an id takes the component of its set and never names
one; repeated rows are one set; an empty table gives an empty result; extra columns
don't matter. Sets are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh3_64_intdigest

from pricebench.llm.batches import text_function
from pricebench.llm.components import connected_components
from pricebench.session import materialize

SHINGLE = 5
PERCENT = 80
#: Hash slots with a count each, dealt over so many rows while they are added up.
SLOT_BITS = 21
SLICES = 64
#: Slots of the filter that keeps texts nobody asks for out of shuffles.
FILTER_SLOTS = 1 << 26
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, in ascending order."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    found = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
    for k in range(size):
        found = (found ^ hashes[k : k + len(found)]) * MIX
        found ^= found >> np.uint64(32)
    return np.unique(found)


def similar(first: np.ndarray, second: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sets have at least this Jaccard similarity; empty ones never do."""
    both = len(np.intersect1d(first, second, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(first) + len(second) - both)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def count_slots(texts: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each hash slot occur, over all of ``texts``."""

    def count(rows: Iterator) -> Iterator[tuple[int, np.ndarray]]:
        counts = np.zeros(1 << SLOT_BITS, np.uint32)
        for row in rows:
            np.add.at(counts, _slots(shingles(row[0])), np.uint32(1))
        yield from enumerate(np.split(counts, SLICES))

    slices = dict(texts.rdd.mapPartitions(count).reduceByKey(np.add, SLICES).collect())
    return np.concatenate([slices.get(k, np.zeros((1 << SLOT_BITS) // SLICES, np.uint32)) for k in range(SLICES)])


def _marked(text: Column, counts: Broadcast, percent: int) -> Column:
    """``n_shingles``, a hash of the set (``node``) and its ``prefix``, rare shingles first."""

    def mark(t: str | None) -> tuple[int, int, np.ndarray]:
        found = shingles(t)
        length = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
        order = np.lexsort((found, counts.value[_slots(found)]))[:length]
        node = np.uint64(xxh3_64_intdigest(found.tobytes())).astype(np.int64)
        return len(found), int(node), found[order].view(np.int64)

    return text_function("n_shingles long, node long, prefix array<long>", lambda: mark)(text)


def _texts_of(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """One text for each of the distinct ``nodes``. A filter of fixed size, sent to
    all tasks, leaves out most other texts before any is shuffled."""
    slot = F.pmod("node", F.lit(FILTER_SLOTS)) + 1
    slots = nodes.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
    held = np.zeros(FILTER_SLOTS // 8, np.uint8)
    for row in slots.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect():
        bits = np.frombuffer(row["bits"], np.uint8)
        held[(row["bucket"] - 1) * len(bits) :][: len(bits)] = bits
    asked = documents.sparkSession.sparkContext.broadcast(held)

    def node(text: str | None) -> tuple[int, bool]:
        found = int(np.uint64(xxh3_64_intdigest(shingles(text).tobytes())).astype(np.int64))
        at = found % FILTER_SLOTS
        return found, bool(asked.value[at >> 3] >> (at & 7) & 1)

    found = text_function("node long, asked boolean", lambda: node)(F.col("text"))
    known = documents.select(found.alias("found"), "text").where("found.asked").select("found.node", "text")
    return known.dropDuplicates(["node"]).join(nodes, "node", "left_semi")


def _links(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose sets are similar, compared in full."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = materialize(pairs, "jaccard-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = materialize(_texts_of(nodes, documents), "jaccard-texts")

    @pandas_udf("boolean")
    def compare(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([similar(shingles(a), shingles(b), percent) for a, b in zip(first, second, strict=True)], dtype=bool)

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("first"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("second"))
    held = pairs.join(first, "a").join(second, "b")
    return materialize(held.where(compare("first", "second")).select("a", "b"), "jaccard-links")


def _can_match(n: str, at: str, other_n: str, other_at: str, percent: int) -> Column:
    """Whether two sets of these sizes can be similar if the first shingle they share stands at these places."""
    n, at, other_n, other_at = map(F.col, (n, at, other_n, other_at))
    most = F.least(n - at, other_n - other_at)
    return (100 + percent) * most >= percent * (n + other_n)


def similar_documents(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` reachable over
    links of at least ``percent`` similarity, for each row of ``doc_id`` and ``text``."""
    documents = documents.select("doc_id", "text")
    counts = documents.sparkSession.sparkContext.broadcast(count_slots(documents.select("text")))
    found = documents.select("doc_id", _marked(F.col("text"), counts, percent).alias("found"))
    marked = found.select("doc_id", "found.*").withColumn("group", F.xxhash64("n_shingles", "prefix"))
    marked = materialize(marked, "jaccard-sets")

    sets = marked.where("n_shingles > 0")
    members = sets.select("node", "group").distinct()
    many = (F.min("node") < F.max("node")).alias("many")
    groups = sets.groupBy("group").agg(F.min("node").alias("lead"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"), many)
    # Dealt by shingle once; finding the hubs and joining them back both keep to that.
    lists = groups.select("lead", "n", "many", F.posexplode("prefix").alias("at", "shingle")).repartition("shingle")
    hubs = lists.groupBy("shingle").agg(F.min(F.struct("at", "n", "lead", "many")).alias("hub"), F.count("*").alias("held"))
    # The first list of a group counts even if no other group is in it: members may be
    # similar to one another, but not to their lead.
    hubs = hubs.where("held > 1 or (hub.at = 0 and hub.many)").drop("held")
    shared = materialize(lists.drop("many").join(hubs, "shingle"), "jaccard-lists")

    leads = members.groupBy("group").agg(F.min("node").alias("lead"))
    members = materialize(members.join(leads, "group").select("node", "lead"), "jaccard-members")
    within = members.select(F.col("node").alias("a"), F.col("lead").alias("b"))
    across = shared.where(_can_match("n", "at", "hub.n", "hub.at", percent)).select(F.col("lead").alias("a"), F.col("hub.lead").alias("b"))
    links = _links(within.unionByName(across), documents, percent)
    parts = materialize(connected_components(links), "jaccard-parts")

    # What one list holds in several components: rows outside the hub's component against all others.
    part = F.coalesce("component", "node").alias("part")
    placed = members.join(parts, "node", "left").select("lead", "node", part)
    rows = shared.join(placed, "lead").select("shingle", "node", "n", "at", "part", (F.col("node") == F.col("hub.lead")).alias("is_hub"))
    main = F.max(F.when(F.col("is_hub"), F.col("part"))).alias("main")
    split = rows.groupBy("shingle").agg(main, F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    rows = materialize(rows.join(split.select("shingle", "main"), "shingle"), "jaccard-apart")
    others = rows.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "at", "part")])
    apart = rows.where("part <> main").join(others, "shingle").where(
        (F.col("part") < F.col("other_part")) | (F.col("other_part") == F.col("main"))
    )
    apart = apart.where((F.col("part") != F.col("other_part")) & _can_match("n", "at", "other_n", "other_at", percent))
    more = _links(apart.select(F.col("node").alias("a"), F.col("other_node").alias("b")), documents, percent)
    if not more.isEmpty():
        parts = materialize(connected_components(links.unionByName(more)), "jaccard-parts")

    # A set without words stands alone for each document.
    rooted = marked.drop("prefix", "group").join(parts, "node", "left").withColumn("root", F.coalesce("component", "node")).drop("component", "node")
    least = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    own = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return rooted.join(least, "root", "left").select("doc_id", "n_shingles", own.alias("component_id"))
