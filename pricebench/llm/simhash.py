"""Near-duplicate documents by SimHash with multi-index hashing.

A fingerprint has 64 bits; each is set if it is set in more than half of the
hashes of the text's word shingles. Two fingerprints that differ in at most *r*
bits differ in at most *r // 2* bits in one of their halves. So each half of a
fingerprint is looked up in a table of all halves together with every value
that differs from it in up to *r // 2* bits, and the full distance of each match
is verified. All of this runs on distinct fingerprints: copies are never paired.

Defined cases: letters A-Z are lower-cased; a text with fewer words than a
shingle is one shingle; null texts and texts without words have fingerprint 0,
which is linked like any other; a document without an id takes the component of
its fingerprint and never names one; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricebench.llm.batches import text_function
from pricebench.llm.components import connected_components
from pricebench.session import materialize

SEED = 42
HALF = 1 << 32
CHUNK = 1 << 14


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), ">u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, CHUNK):
        ones += np.unpackbits(hashes[at : at + CHUNK].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a (signed) long."""
    signed = lambda t: (simhash(t, shingle) + 2**63) % 2**64 - 2**63
    return text_function("fingerprint long", lambda: lambda t: (signed(t),))(text)["fingerprint"]


def near_fingerprints(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs ``(a, b)`` of the distinct column ``fingerprint`` that differ in 1 to ``distance`` bits."""
    near = distance // 2
    low = lambda x: x.bitwiseAND(HALF - 1)
    high = lambda x: F.shiftrightunsigned(x, 32).bitwiseOR(HALF)
    flips = [sum(1 << bit for bit in bits) for size in range(near + 1) for bits in combinations(range(32), size)]
    flipped = F.array(*[F.lit(x).cast("long") for x in flips])
    own = F.col("fingerprint")
    table = distinct.select(own.alias("b"), F.explode(F.array(low(own), high(own))).alias("half"))
    balls = F.concat(
        F.transform(flipped, lambda x: low(own).bitwiseXOR(x)), F.transform(flipped, lambda x: high(own).bitwiseXOR(x))
    )
    probes = distinct.select(own.alias("a"), F.explode(balls).alias("half"))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    # A pair that is near in both halves meets twice; the lower half reports it.
    once = (F.col("half") < HALF) | (F.bit_count(low(apart)) > near)
    return probes.join(table, "half").where((F.col("a") < F.col("b")) & (F.bit_count(apart) <= distance) & once).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the least ``doc_id``
    reachable over links of at most ``distance`` bits, for each row of ``doc_id`` and ``text``."""
    marked = materialize(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    roots = connected_components(near_fingerprints(distinct, distance))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    members = materialize(named.join(smallest, "root").select("fingerprint", "component_id"), "simhash-members")
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with one row of every group of near-duplicates: the one with
    the least ``doc_id``, or any one of equal rows. Rows without an id yield to others."""
    rows = materialize(documents.withColumn("_row", F.monotonically_increasing_id()), "simhash-rows")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    found = near_duplicates(rows.select(order.alias("doc_id"), "text"), shingle, distance)
    kept = found.where(F.col("doc_id.row") == F.col("component_id.row")).select(F.col("doc_id.row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")
