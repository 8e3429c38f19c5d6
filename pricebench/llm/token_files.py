"""Token-id files: documents compressed one by one with a shared dictionary.

The ids of a document are unsigned 32-bit little-endian integers. A zstandard
dictionary is trained on the id arrays of sampled documents, so even short
documents compress well on their own and can be read without their neighbours.

A data set is a folder with two Parquet tables. ``dictionary`` has one row: the
dictionary and its SHA-256. ``blocks`` has rows of many documents in ascending
order of id: their ``doc_ids``, the ``offsets`` of their frames in ``frames``
(one more than documents), their numbers of ids, the part of the data set and
the number of ids in that part before the block, and the hash of the dictionary
that the frames need. Spark commits, moves and recovers these files like any
table, on every store that it can reach.

Defined cases: a null or empty text has only the end id; null document ids come
first; rows with the same id are ordered by a hash of their text; an empty table
gives an empty data set.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricebench.llm.batches import sample_documents
from pricebench.llm.tokens import IDS, WordEncoder, cut_lists, text_groups

END = 0
BLOCK_BYTES = 1 << 18
REMEMBERED = 400_000
#: Words that the library encodes as one string.
TOGETHER = 100
BLOCKS = (
    "part int, first_id long, n_ids long, doc_ids array<long>, counts array<long>, offsets array<long>,"
    " frames binary, dictionary string"
)


class LibraryEncoder(WordEncoder):
    """Encodes texts with the tokenizers library, every distinct word once."""

    def __init__(self, vocabulary: str):
        super().__init__(REMEMBERED)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Token files write each byte as one letter, but added tokens as they are.
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab().items()}
        sizes |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.token_bytes = np.zeros(max(sizes, default=0) + 1, np.int64)
        self.token_bytes[list(sizes)] = list(sizes.values())

    def _ids(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def encode_first(self, parts: pa.StringArray) -> pa.ListArray:
        return pa.array(self._ids(parts.to_pylist()), IDS)

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """The library gets lines of many words, as each call for a string costs more than a word; the sizes
        of the tokens in bytes tell where a word ends."""
        sizes = pc.binary_length(words).to_numpy()
        bare = pc.binary_length(pc.utf8_rtrim_whitespace(words)).to_numpy()
        # White space at the end of a word could join the next space, so such a word ends its line.
        last = np.flatnonzero((bare < sizes) | (sizes == 0)) + 1
        cuts = np.unique(np.concatenate([np.arange(0, len(words), TOGETHER), last, [len(words)]]))
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words), " ").to_pylist()
        ids = np.concatenate([np.array(found, np.uint32) for found in self._ids([" " + line for line in lines])])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes + 1)) + 1
        return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers, with the end id."""
        for ids in cut_lists(self.encode_lists(texts)):
            yield ids.tobytes() + END.to_bytes(4, "little")


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> LibraryEncoder:
    return LibraryEncoder(vocabulary)


def pieces(ids: bytes, most: int, size: int = 1024) -> bytes:
    """Evenly spread pieces of an id array, of ``most`` bytes together; short arrays whole."""
    if len(ids) <= most:
        return ids
    count = max(1, most // size)
    starts = np.linspace(0, (len(ids) - size) // 4, count).astype(int) * 4
    return b"".join(ids[at : at + size] for at in starts.tolist())


def train_dictionary(
    documents: DataFrame, vocabulary: Broadcast, sample_rows: int = 2_000, sample_bytes: int = 16_384, size: int = 65_536
) -> bytes:
    """A dictionary from the ids of ``sample_rows`` different texts, chosen by a hash. Of longer
    ones, pieces from all their parts count, ``sample_bytes`` together."""
    sample = sample_documents(documents, sample_rows).select("_place", "text")

    def ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pieces(ids, sample_bytes) for ids in _encoder(vocabulary.value).encode(batch["text"].tolist())]
            yield pd.DataFrame({"place": batch["_place"], "ids": found})

    rows = sample.mapInPandas(ids, "place long, ids binary").collect()
    samples = [bytes(r["ids"]) for r in sorted(rows, key=lambda r: r["place"])]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they serve as they are
        return (b"".join(samples) or bytes(8))[-size:]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_AUTO)


def write_token_files(documents: DataFrame, path: str, vocabulary: str, level: int = 3) -> None:
    """Writes ``doc_id`` and ``text`` as a data set of token ids in ascending order of ``doc_id``.
    ``vocabulary`` is the content of a tokenizer file."""
    spark = documents.sparkSession
    sent = spark.sparkContext.broadcast(vocabulary)
    content = train_dictionary(documents, sent)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "hash string, content binary").write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(content))
        part, before = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        counts: list[int] = []
        frames: list[bytes] = []

        def block() -> pd.DataFrame:
            nonlocal before
            offsets = [0, *np.cumsum([len(f) for f in frames]).tolist()]
            row = (part, before, sum(counts), ids[:], counts[:], offsets, b"".join(frames), digest)
            before += sum(counts)
            for x in (ids, counts, frames):
                x.clear()
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        size = 0
        for batch in batches:
            doc_ids = iter(None if pd.isna(i) else int(i) for i in batch["doc_id"].astype(object))
            for texts in text_groups(batch["text"].tolist()):
                for found in _encoder(sent.value).encode(texts):
                    ids.append(next(doc_ids))
                    counts.append(len(found) // 4)
                    frames.append(compressor.compress(found))
                    size += len(frames[-1])
                    if size >= BLOCK_BYTES:
                        yield block()
                        size = 0
        if ids:
            yield block()

    placed = documents.select("doc_id", "text", F.xxhash64("text").alias("place"))
    ordered = placed.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place").select("doc_id", "text")
    ordered.mapInPandas(pack, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary) of every document of a data set."""
    stored = spark.read.parquet(f"{path}/dictionary").first()
    digest, content = stored["hash"], bytes(stored["content"])
    blocks = spark.read.parquet(f"{path}/blocks")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for batch in batches:
            for row in batch.itertuples():
                if row.dictionary != digest:
                    raise ValueError(f"a block needs dictionary {row.dictionary}, the data set has {digest}")
                starts = row.first_id + np.cumsum(row.counts) - row.counts
                frames = (row.frames[a:b] for a, b in zip(row.offsets[:-1], row.offsets[1:], strict=True))
                ids = pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids], "Int64")
                found = [reader.decompress(frame) for frame in frames]
                yield pd.DataFrame({"part": row.part, "doc_id": ids, "start": starts, "ids": found})

    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    rows = blocks.select("part", "first_id", "doc_ids", "counts", "offsets", "frames", "dictionary")
    return (
        rows.mapInPandas(unpack, "part int, doc_id long, start long, ids binary")
        .join(F.broadcast(before), "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
    )
