"""Quality filtering by weak supervision.

Simple rules look at measures of a text and vote "good", "bad" or abstain. No
rule decides alone: expectation-maximisation estimates how often each rule
votes which way on good and on bad documents, from the votes alone, and the
posterior probability of "good" replaces an all-must-pass filter. The votes of
all documents are counted first; the estimate then works on the distinct vote
patterns, of which there are ``3 ** len(RULES)`` at most, whatever the corpus
size.

Defined cases: a null or empty text has measures of zero, every rule abstains
on it and it gets the share of good documents as its probability; equal texts
get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebench.llm.batches import text_function

WINDOW = 8
SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?#*$%&|<>{}[]=+~^@/\\_"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_upper long, n_marks long, n_doubled long, n_sentences long"
)


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words inside ``width``-word windows that occur twice or more; ``width`` is a power of two."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    span = 1
    while span < width:
        # Equal codes mean equal runs of words; two runs side by side give one of twice the length.
        distinct, codes = np.unique(codes[:-span] * (len(words) + 1) + codes[span:], return_inverse=True)
        span *= 2
        if len(distinct) == len(codes):
            return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges[again] += 1
    edges[again + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(text.count(chr(c)) for c in SPACES),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(str.isupper, text)),
        len(data) - len(data.translate(None, MARKS)),
        sum(map(eq, words, words[1:])),
        sum(line.rstrip().endswith((b".", b"!", b"?", b":", b'"')) for line in lines),
    )


def measures(text: Column) -> Column:
    """The measures of a text column as a struct."""
    return text_function(MEASURES, lambda: measure)(text)


def _rules(m: Column) -> dict[str, Column]:
    """Every rule by name as a column of votes. Most rules can only object; one speaks for plain prose."""
    share = lambda part, whole: m[part] / F.when(m[whole] > 0, m[whole])
    objects = lambda when: F.when(when, -1).otherwise(0)
    length, marks = share("word_chars", "n_words"), share("n_marks", "word_chars")
    return {
        "symbols": objects(share("n_symbols", "n_words") >= 0.1),
        "marks": objects(marks >= 0.05),
        "capitals": objects(share("n_upper", "word_chars") >= 0.3),
        "doubled_words": objects(share("n_doubled", "n_words") >= 0.2),
        "repeated_lines": objects(share("n_dup_lines", "n_lines") >= 0.5),
        "repeated_words": objects(share("n_repeat_words", "n_words") >= 0.3),
        "word_length": objects((m["n_words"] >= 20) & ((length < 2.5) | (length > 15))),
        "prose": F.when(
            (share("n_sentences", "n_lines") >= 0.6) & (marks < 0.02) & (share("n_doubled", "n_words") < 0.05), 1
        ).otherwise(0),
    }


RULES = ("symbols", "marks", "capitals", "doubled_words", "repeated_lines", "repeated_words", "word_length", "prose")


def votes(measured: Column) -> Column:
    """The vote of every rule, in the order of ``RULES``: 1 good, -1 bad, 0 abstains."""
    rules = _rules(measured)
    return F.array(*[rules[name].cast("int") for name in RULES])


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents and how often each rule is right when it votes."""

    prior: float
    accuracies: list[float]

    def probability(self, cast: Column) -> Column:
        """The posterior probability of "good" for a column of votes."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for k, accuracy in enumerate(self.accuracies):
            odds = odds + cast[k] * F.lit(math.log(accuracy / (1 - accuracy)))
        return 1 / (1 + F.exp(-odds))


def fit_votes(cast: DataFrame, column: str = "votes", rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over the counted vote patterns of all rows.

    Abstaining carries no evidence. The first guess is that any "bad" vote means
    a bad document; a rule counts as right four times out of five before its
    votes are seen, so a rule that never votes changes nothing."""
    counted = cast.groupBy(column).count().collect()
    if not counted:
        return VoteModel(0.5, [0.8] * len(RULES))
    patterns = np.array([r[column] for r in counted])
    sizes = np.array([r["count"] for r in counted], float)
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        prior = float(np.clip(np.average(good, weights=sizes), 0.01, 0.99))
        right = np.where(patterns > 0, good[:, None], np.where(patterns < 0, 1 - good[:, None], 0.0))
        accuracies = (sizes @ right + 4) / (sizes @ (patterns != 0) + 5)
        odds = np.log(prior / (1 - prior)) + patterns @ np.log(accuracies / (1 - accuracies))
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return VoteModel(prior, accuracies.tolist())
