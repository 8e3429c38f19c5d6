"""Splitting texts where a byte-level tokenizer splits them too, and encoding every different word once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UNSAFE = re.compile(r"\s (?:\s|\Z)")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
IDS = pa.list_(pa.uint32())


def split_words(text: str) -> list[str]:
    """Splits at single spaces, which are left out.

    Byte-level tokenizers join a space to the word behind it, so the tokens of
    a text are those of the first part followed by those of ``" " + part`` for
    each further part. Spaces inside longer runs of white space may belong to
    one token; such texts are split between words only.
    """
    return _BETWEEN.split(text) if _UNSAFE.search(text) else text.split(" ")


def split_texts(texts: list[str]) -> pa.ListArray:
    """The parts that :func:`split_words` finds in each text, as an Arrow array."""
    unsafe = [at for at, text in enumerate(texts) if _UNSAFE.search(text)]
    found = pc.split_pattern(pa.array(texts, pa.string()), " ")
    if not unsafe:
        return found
    places = np.arange(len(texts))
    places[unsafe] = len(texts) + np.arange(len(unsafe))
    return pa.concat_arrays([found, pa.array([split_words(texts[at]) for at in unsafe], found.type)]).take(pa.array(places))


def text_groups(texts: Iterable[str | None], most: int = 4 << 20) -> Iterator[list[str | None]]:
    """Neighbouring texts in groups of bounded length, or single longer ones."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


def cut_lists(ids: pa.ListArray) -> Iterator[np.ndarray]:
    """Each list of ids as an array of its own."""
    content, cuts = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
    return (content[start:end] for start, end in zip(cuts, cuts[1:], strict=False))


class WordEncoder:
    """Encodes texts word by word. Subclasses encode the words that aren't known yet.

    Words and their ids are kept in Arrow arrays, so that no step here handles single words. When there are
    more than ``remembered``, only those just met again stay.
    """

    def __init__(self, remembered: int):
        self.remembered = remembered
        self.words, self.word_ids = pa.array([], pa.string()), pa.array([], IDS)

    def encode_first(self, parts: pa.StringArray) -> pa.ListArray:
        """The ids of parts as they are."""
        raise NotImplementedError

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word with a space before it."""
        raise NotImplementedError

    def _places(self, words: pa.StringArray) -> np.ndarray:
        """Where each of some different words stands among the known ones, to which new words are added."""
        found = pc.index_in(words, value_set=self.words)
        if len(self.words) > self.remembered:
            met = found.drop_null()
            self.words, self.word_ids = self.words.take(met), self.word_ids.take(met)
            found = pc.index_in(words, value_set=self.words)
        missing = found.is_null()
        new = words.filter(missing)
        if len(new):
            added = pa.array(np.arange(len(self.words), len(self.words) + len(new)), pa.int32())
            found = pc.replace_with_mask(found, missing, added)
            self.word_ids = pa.concat_arrays([self.word_ids, self.encode_words(new)])
            self.words = pa.concat_arrays([self.words, new])
        return found.to_numpy()

    def encode_lists(self, texts: list[str | None]) -> pa.ListArray:
        """The token ids of each text."""
        split = split_texts([text or "" for text in texts])
        starts, ends = split.offsets.to_numpy()[:-1], split.offsets.to_numpy()
        first = self.encode_first(split.values.take(pa.array(starts)))
        # The first part of a text has no space before it: an empty word holds its place.
        is_first = np.zeros(len(split.values), bool)
        is_first[starts] = True
        words = pc.if_else(pa.array(is_first), "", split.values).dictionary_encode()
        places = self._places(words.dictionary)[words.indices.to_numpy()]
        places[starts] = len(self.words) + np.arange(len(split))
        found = pa.concat_arrays([self.word_ids, first]).take(pa.array(places))
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(ends)), found.values)
