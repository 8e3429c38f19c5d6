"""Suffix arrays of joined strings by induced sorting, in whole-array steps.

Every string ends with a 0 of its own: an earlier 0 is the smaller one, so no
comparison reaches beyond a string's end. Symbols are 1 to 256.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 257


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one behind it; a 0 is."""
    rises = np.zeros(len(text), bool)
    step = np.flatnonzero(text[:-1] != text[1:])
    rises[step] = text[step] < text[step + 1]
    # Inside a run of equal symbols the end of the run decides.
    nearest = np.full(len(text), len(text) - 1)
    nearest[step] = step
    rises = rises[np.minimum.accumulate(nearest[::-1])[::-1]]
    rises[text == 0] = True
    return rises


def _append(order: np.ndarray, ends: np.ndarray, text: np.ndarray, found: np.ndarray, step: int) -> None:
    """Puts suffixes, in their order, at the open end of the bucket of their first symbol."""
    symbols = text[found]
    by_symbol = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=SYMBOLS)
    behind = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
    order[ends[symbols[by_symbol]] + step * behind] = found[by_symbol]
    ends += step * counts


def _induce(text: np.ndarray, rises: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Orders all suffixes from ordered ``anchors``, the starts of rising stretches."""
    sizes = np.bincount(text, minlength=SYMBOLS)
    last = np.cumsum(sizes) - 1
    heads = last - sizes + 1
    order = np.full(len(text), -1, np.int32)
    anchor_counts = np.bincount(text[anchors], minlength=SYMBOLS)
    anchor_ends = np.cumsum(anchor_counts)
    ends = heads.copy()
    for c in range(SYMBOLS):  # falling suffixes follow from smaller ones behind them
        done = heads[c]
        while done < ends[c]:
            batch = order[done : ends[c]]
            done = ends[c]
            before = batch[batch > 0] - 1
            _append(order, ends, text, before[~rises[before]], 1)
        batch = anchors[anchor_ends[c] - anchor_counts[c] : anchor_ends[c]]
        before = batch[batch > 0] - 1
        _append(order, ends, text, before[~rises[before]], 1)
    falling = ends
    ends = last.copy()
    for c in range(SYMBOLS - 1, 0, -1):  # rising suffixes follow from larger ones behind them
        done = last[c]
        while done > ends[c]:
            batch = order[ends[c] + 1 : done + 1][::-1]
            done = ends[c]
            before = batch[batch > 0] - 1
            _append(order, ends, text, before[rises[before] & (text[before] > 0)], -1)
        batch = order[heads[c] : falling[c]][::-1]
        before = batch[batch > 0] - 1
        _append(order, ends, text, before[rises[before] & (text[before] > 0)], -1)
    order[: sizes[0]] = anchors[: sizes[0]]
    return order


def _ranks(names: np.ndarray) -> np.ndarray:
    """Ranks of the suffixes of a string of names: names are paired with those
    behind them, and the pairs ranked again, until all differ."""

    def paired(ranks: np.ndarray, reach: int) -> np.ndarray:
        following = np.zeros(len(ranks), np.int64)
        following[: len(ranks) - reach] = ranks[reach:] + 1
        distinct, ranks = np.unique(ranks * (len(ranks) + 1) + following, return_inverse=True)
        return ranks if len(distinct) == len(ranks) or reach * 2 > len(ranks) else paired(ranks, reach * 2)

    return paired(names, 1) if len(names) > 1 else names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``text`` (uint16), which ends with 0."""
    rises = _smaller_than_next(text)
    starts = np.flatnonzero(rises & ~np.concatenate([[True], rises[:-1]]) | (text == 0))
    by_symbol = starts[np.argsort(text[starts], kind="stable")]
    order = _induce(text, rises, by_symbol)
    # Name the stretches from one start to the next: equal ones alike, each 0 on its own.
    number = np.full(len(text), -1)
    number[starts] = np.arange(len(starts))
    sorted_starts = order[number[order] >= 0]
    lengths = np.diff(np.append(starts, len(text) - 1))[number[sorted_starts]] + 1
    differs = np.ones(len(starts), bool)
    same = np.flatnonzero((lengths[1:] == lengths[:-1]) & (text[sorted_starts[1:]] > 0)) + 1
    offset = 0
    while len(same):
        here, there = sorted_starts[same] + offset, sorted_starts[same - 1] + offset
        same = same[text[here] == text[there]]
        offset += 1
        ended = lengths[same] == offset
        differs[same[ended]] = False
        same = same[~ended]
    names = np.empty(len(starts), np.int64)
    names[number[sorted_starts]] = np.cumsum(differs) - 1
    return _induce(text, rises, starts[np.argsort(_ranks(names), kind="stable")])


def permuted_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every place of the text, how many symbols its suffix shares with the one before it in ``order``.

    Where both suffixes continue equal symbols to their left, the length is one
    less than that of the place before; only the others are compared."""
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(len(text))
    known = (place > 0) & (before > 0)
    known[known] = text[place[known] - 1] == text[before[known] - 1]
    known &= np.concatenate([[False], text[:-1] > 0])
    compared = np.flatnonzero(~known)
    shared = np.zeros(len(text), np.int64)
    active, offset = compared[before[compared] >= 0], 0
    while len(active):
        symbols = text[active + offset]
        active = active[(symbols > 0) & (symbols == text[before[active] + offset])]
        offset += 1
        shared[active] = offset
    source = np.maximum.accumulate(np.where(known, 0, place))
    return shared[source] - (place - source)
