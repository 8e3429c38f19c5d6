"""Exact byte-pair encoding and decoding with a lexicon of frequent words.

The words of the whole corpus are counted; the most frequent are encoded once
and compiled into a minimal acyclic transducer, which every Python worker
memory-maps. Words that it lacks are merged pair by pair in the order of the
vocabulary's merge ranks, many words at a time, so ids never depend on what the
lexicon holds.

The vocabulary is a tokenizer file with a byte-level BPE model. Special tokens
written in a text become their ids, as in the tokenizer's own default; no
tokens are added, and truncation and padding aren't applied.

Defined cases: a null or empty text has no tokens and decodes to an empty text;
equally frequent words are in the lexicon together or not at all; an empty table
gives an empty lexicon; extra columns don't matter.
"""

from __future__ import annotations

import heapq
import json
import os
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebench.llm.tokens import IDS, WordEncoder, cut_lists, split_texts, text_groups
from pricebench.llm.transducer import Lexicon, compile_lexicon
from pricebench.session import materialize, new_work_dir

#: How byte-level tokenizers split a text before merging.
PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pretokens of up to so many characters are merged together, so many at a time; longer ones with a queue each.
SHORT = 40
TOGETHER = 20_000
#: Characters of texts that are encoded together.
GROUP = 2 << 20
#: Words kept with their ids; when there are more, only those just met again stay.
REMEMBERED = 200_000
#: The rank of pairs that don't merge.
APART = (1 << 31) - 1
PLACE_BITS = 32
#: Characters of texts whose words are counted together before they are sent on.
COUNTED = 16 << 20
#: Counts that differ by less than about 1 % are one class when frequent words are chosen.
CLASSES_PER_DOUBLING = 64


def _byte_letters() -> dict[str, int]:
    """Tokenizer files write each byte as a printable letter: printable ones as themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def join_pieces(pieces: pa.LargeBinaryArray, ids: pa.ListArray) -> Iterator[memoryview]:
    """For each list of ids, the pieces at these places in a row."""
    found = pieces.take(ids.values)
    ends = np.append(0, np.cumsum(pc.binary_length(found).to_numpy()))
    content, cuts = memoryview(found.buffers()[2] or b""), ends[ids.offsets.to_numpy()].tolist()
    return (content[start:end] for start, end in zip(cuts, cuts[1:], strict=False))


def interleave(chosen: np.ndarray, yes: Iterable[pa.ListArray], no: Iterable[pa.ListArray]) -> pa.ListArray:
    """Lists in one order, of which those ``chosen`` come from ``yes`` and the others from ``no``."""
    places = np.where(chosen, np.cumsum(chosen) - 1, np.count_nonzero(chosen) + np.cumsum(~chosen) - 1)
    return pa.concat_arrays([*yes, *no]).take(pa.array(places))


class BytePairCoder(WordEncoder):
    """Encodes and decodes with the vocabulary file's content, and an optional lexicon."""

    def __init__(self, vocabulary: str, lexicon: Lexicon | None = None):
        super().__init__(REMEMBERED)
        stored = json.loads(vocabulary)
        letters, tokens = _byte_letters(), stored["model"]["vocab"]
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in tokens.items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.bytes.update((i, content.encode()) for content, i in self.special.items())
        self.spelled = pa.array([self.bytes.get(i) for i in range(max(self.bytes, default=0) + 1)], pa.large_binary())
        self.letter_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.letter_ids[byte] = tokens[letter]
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in stored["model"]["merges"]]
        self.joined = np.array([tokens[a + b] for a, b in pairs] or [0], np.int64)
        self.merges = {(tokens[a], tokens[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.width = len(self.spelled)
        keys = np.array([a * self.width + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pairs = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.array([*self.merges.values()], np.int64)[order], APART)
        longest = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")").split if longest else None
        self.lexicon = lexicon

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.ranks[at], APART)

    def _merge_together(self, words: list[str]) -> pa.ListArray:
        """In every step each word joins its pair of lowest rank, the leftmost of equal ones, until none is left."""
        spelled = [word.encode() for word in words]
        ends = np.cumsum([len(s) for s in spelled])
        result = self.letter_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        kept = np.ones(len(result), bool)
        # Of the words still merging: their tokens, the places of these, which end a word, and the ranks with the next.
        ids, place, last = result, np.arange(len(result)), np.zeros(len(result), bool)
        last[ends - 1] = True
        rank = np.append(self._rank(ids[:-1], ids[1:]), APART)
        rank[last] = APART
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            best = np.minimum.reduceat(rank << PLACE_BITS | np.arange(len(ids)), starts)
            merging = best >> PLACE_BITS != APART
            at = best[merging] & ((1 << PLACE_BITS) - 1)
            ids = ids.copy()
            ids[at] = result[place[at]] = self.joined[best[merging] >> PLACE_BITS]
            kept[place[at + 1]] = False
            last[at] = last[at + 1]
            stay = np.repeat(merging, np.diff(np.append(starts, len(ids))))
            stay[at + 1] = False
            at = (np.cumsum(stay) - 1)[at]
            ids, place, last, rank = ids[stay], place[stay], last[stay], rank[stay]
            rank[at[last[at]]] = APART
            left = np.concatenate([at[at > 0] - 1, at])
            left = left[~last[left]]
            rank[left] = self._rank(ids[left], ids[left + 1])
        cuts = np.append(0, np.cumsum(kept)[ends - 1])
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(result[kept], pa.uint32()))

    def _merge_long(self, word: str) -> list[int]:
        """Keeps the pairs in a queue, so time grows little more than the length."""
        ids = self.letter_ids[np.frombuffer(word.encode(), np.uint8)].tolist()
        following, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [
            (found, at, pair)
            for at, pair in enumerate(zip(ids, ids[1:], strict=False))
            if (found := self.merges.get(pair)) is not None
        ]
        heapq.heapify(queue)
        while queue:
            found, at, pair = heapq.heappop(queue)
            right = following[at]
            if ids[at] != pair[0] or right >= len(ids) or ids[right] != pair[1]:
                continue
            ids[at], ids[right], following[at] = int(self.joined[found]), -1, following[right]
            if following[at] < len(ids):
                before[following[at]] = at
            for left, here in ((before[at], at), (at, following[at])):
                if left >= 0 and here < len(ids) and (new := self.merges.get((ids[left], ids[here]))) is not None:
                    heapq.heappush(queue, (new, left, (ids[left], ids[here])))
        return [i for i in ids if i >= 0]

    def _pretokens(self, parts: list[str]) -> list[list[str]]:
        """The pretokens and special tokens of each part."""
        joined = "\0".join(parts)
        if not any(special in joined for special in self.special):
            return [[part] if part[1:].isalpha() and part[0] == " " else PRETOKENS.findall(part) for part in parts]
        pieces = (self.split_special(part) for part in parts)
        return [[t for p in found for t in ([p] if p in self.special else PRETOKENS.findall(p))] for found in pieces]

    def _merge(self, pretokens: list[str]) -> pa.ListArray:
        """The ids of different pretokens and special tokens."""
        alone = np.array([len(pretoken) > SHORT or pretoken in self.special for pretoken in pretokens], bool)
        short = [pretoken for pretoken, is_alone in zip(pretokens, alone.tolist(), strict=True) if not is_alone]
        others = [pretokens[at] for at in np.flatnonzero(alone).tolist()]
        found = [[self.special[other]] if other in self.special else self._merge_long(other) for other in others]
        groups = (short[at : at + TOGETHER] for at in range(0, len(short), TOGETHER))
        return interleave(alone, [pa.array(found, IDS)], map(self._merge_together, groups))

    def _part_lists(self, parts: list[str]) -> pa.ListArray:
        found = self.lexicon.find(parts) if self.lexicon else [None] * len(parts)
        split = self._pretokens([part for part, ids in zip(parts, found, strict=True) if ids is None])
        pretokens = pa.array(list(chain.from_iterable(split)), pa.string()).dictionary_encode()
        merged = self._merge(pretokens.dictionary.to_pylist()).take(pretokens.indices)
        cuts = merged.offsets.take(pa.array(np.cumsum([0, *map(len, split)])))
        known = [np.frombuffer(ids, np.uint32) for ids in found if ids is not None]
        is_known = np.array([ids is not None for ids in found], bool)
        return interleave(is_known, [pa.array(known, IDS)], [pa.ListArray.from_arrays(cuts, merged.values)])

    def encode_first(self, parts: pa.StringArray) -> pa.ListArray:
        return self._part_lists(parts.to_pylist())

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        return self._part_lists([" " + word for word in words.to_pylist()])

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids, as 32-bit integers, of parts of texts that no token crosses."""
        return [ids.tobytes() for ids in cut_lists(self._part_lists(parts))]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        for group in text_groups(texts, GROUP):
            yield from cut_lists(self.encode_lists(group))

    def encode(self, text: str | None) -> list[int]:
        """The token ids of one text."""
        return next(self.encode_all([text])).tolist()

    def decode_lists(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of token ids; bytes that aren't valid UTF-8 become replacement characters."""
        return [str(text, "utf-8", "replace") for text in join_pieces(self.spelled, ids)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that aren't valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``count`` over the first column of ``texts``; words keep the space before them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(0).to_pylist(), COUNTED):
                split = split_texts(group)
                follows = np.ones(len(split.values), bool)
                follows[split.offsets.to_numpy()[:-1]] = False
                found = split.values.filter(pa.array(follows)).value_counts()
                yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "count"])

    present = texts.where(F.col(texts.columns[0]).isNotNull())
    counted = present.mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))
    return counted.select(F.concat(F.lit(" "), "word").alias("word"), "count")


def frequent_words(counts: DataFrame, size: int) -> DataFrame:
    """The most frequent words that occur more than once, at most ``size`` of them.

    Words are taken by classes of nearly equal counts, and a class that doesn't fit whole
    stays out with all below it. So only the sizes of the classes, at most a few
    thousand numbers, are needed to choose, and only chosen words leave their tasks."""
    known = materialize(counts.where(F.col("count") > 1), "word_counts")
    frequency = F.floor(F.log2("count") * CLASSES_PER_DOUBLING)
    classes = known.groupBy(frequency.alias("class")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("class")).collect()
    fitting = [c["class"] for c, total in zip(classes, accumulate(c["words"] for c in classes), strict=True) if total <= size]
    return known.where(frequency >= fitting[-1]) if fitting else known.limit(0)


def publish_lexicon(texts: DataFrame, vocabulary_path: str, size: int = 50_000, longest: int = 64) -> str:
    """Compiles the most frequent words of up to ``longest`` characters, at most ``size``,
    and gives the file to all executors; returns its name for :func:`coder`."""
    spark = texts.sparkSession
    top = frequent_words(count_words(texts).where(F.length("word") <= longest), size)
    with open(vocabulary_path, encoding="utf-8") as file:
        plain = BytePairCoder(file.read())
    words = sorted(r["word"] for r in top.select("word").collect())
    content = compile_lexicon(zip(words, (array("I", ids) for ids in plain.encode_parts(words)), strict=True))
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'lexicon')}/{name}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


@lru_cache(maxsize=2)
def coder(vocabulary: str, lexicon: str) -> BytePairCoder:
    """The coder of this Python worker for a vocabulary file's content and a published lexicon."""
    return BytePairCoder(vocabulary, Lexicon(SparkFiles.get(lexicon)))


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment names in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
