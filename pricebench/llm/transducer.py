"""A minimal acyclic transducer from words to token ids, held in one flat file.

Words that end alike share states. Every arc carries a number; the numbers on
the path of a word add up to its place in sorted order, which points to its
token ids. Arcs are stored in order of their state and byte, so many words are
looked up together, byte by byte, with a binary search for each. The file is read
through a memory map, so all Python workers of a machine share one copy.
"""

from __future__ import annotations

import mmap
import struct
from array import array
from collections.abc import Iterable

import numpy as np

#: Stands behind the last arc, so that every search ends at an arc.
BEYOND = (1 << 32) - 1


def compile_lexicon(entries: Iterable[tuple[str, tuple[int, ...]]]) -> bytes:
    """The file content for ``(word, ids)`` entries; of repeated words the last counts."""
    words = sorted((word.encode(), ids) for word, ids in dict(entries).items())
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def settle(state: list) -> int:
        """The number of a finished state; equal states are one."""
        key = (state[0], tuple(state[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
        return known[key]

    # Each open state is [final, finished arcs]; open states lie along the last word.
    opened, last = [[False, []]], b""
    for word, _ in [*words, (b"", ())]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        for at in range(len(last), shared, -1):
            target = settle(opened.pop())
            opened[-1][1].append((last[at - 1], target))
        opened += [[False, []] for _ in word[shared:]]
        if word or words and not words[0][0]:
            opened[-1][0] = True
        last = word
    root = settle(opened[0])
    counts: list[int] = []
    arcs, targets, steps = array("I"), array("I"), array("I")
    for state, (final, following) in enumerate(states):
        below = int(final)
        for label, target in following:
            arcs.append(state << 8 | label)
            targets.append(target)
            steps.append(below)
            below += counts[target]
        counts.append(below)
    arcs.append(BEYOND)
    starts, ids = array("I", [0]), array("I")
    for _, found in words:
        ids.extend(found)
        starts.append(len(ids))
    parts = [*(x.tobytes() for x in (arcs, targets, steps, starts, ids)), bytes(final for final, _ in states)]
    return struct.pack("<7Q", root, *map(len, parts)) + b"".join(parts)


class Lexicon:
    """Looks words up in a compiled file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, *sizes = struct.unpack_from("<7Q", self.map)
        view, at, parts = memoryview(self.map), 56, []
        for size in sizes:
            parts.append(view[at : at + size])
            at += size
        self.arcs, self.targets, self.steps, self.starts = (np.frombuffer(p, np.uint32) for p in parts[:4])
        self.ids, self.final = parts[4], np.frombuffer(parts[5], bool)

    def find(self, words: list[str]) -> list[bytes | None]:
        """The token ids of each word as 32-bit integers, or None if it isn't in the lexicon."""
        spelled = [word.encode() for word in words]
        lengths = np.array([len(s) for s in spelled], np.int64)
        letters, first = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(lengths) - lengths
        state, place = np.full(len(words), self.root, np.uint32), np.zeros(len(words), np.int64)
        present, walking, depth = np.ones(len(words), bool), np.flatnonzero(lengths), 0
        while len(walking):
            step = state[walking] << np.uint32(8) | letters[first[walking] + depth]
            arc = np.searchsorted(self.arcs, step)
            right = self.arcs[arc] == step
            present[walking[~right]] = False
            walking, arc = walking[right], arc[right]
            place[walking] += self.steps[arc]
            state[walking] = self.targets[arc]
            depth += 1
            walking = walking[lengths[walking] > depth]
        present &= self.final[state]
        found: list[bytes | None] = [None] * len(words)
        at = np.flatnonzero(present)
        ends = (4 * self.starts[place[at] + 1].astype(np.int64)).tolist()
        for word, start, end in zip(at.tolist(), (4 * self.starts[place[at]].astype(np.int64)).tolist(), ends, strict=True):
            found[word] = bytes(self.ids[start:end])
        return found
