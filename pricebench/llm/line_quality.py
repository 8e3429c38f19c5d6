"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad. A line is described by shares of
its characters and words and by those of the lines before and after it; the
chain adds weights for each pair of neighbouring labels. Forward-backward gives
the probability of "good" for every line, and their mean, weighted by line
length, is the score of the document.

The field is fitted on at most ``max_documents`` labelled documents with
different texts, chosen by a hash of the text, as far as they have ``max_lines``
lines together. All lines of a chosen document count, each with the document's
label; chains are cut every ``CHAIN`` lines while fitting. Scoring reads whole texts.

Defined cases: a null or empty text is one empty line; blank lines weigh as one
character; equal texts score alike; with no usable labels every score is 0.5.
"""

from __future__ import annotations

import math
from operator import eq

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebench.llm.batches import sample_documents, text_function

MARKS = b"#*$%&|<>{}[]=+~^@\\_"
DIGITS = b"0123456789"
FEATURES = 11
CHAIN = 40


def _line(line: str, seen: set[int]) -> tuple[float, ...]:
    data = line.encode()
    words = data.split()
    n, chars = max(1, len(words)), max(1, len(data))
    key = hash(line)
    again = float(bool(words) and key in seen)
    seen.add(key)
    return (
        1.0,
        min(1.0, (len(data) - len(data.translate(None, MARKS))) / n),
        min(1.0, line.count("!") / n),
        sum(map(str.isupper, line)) / chars,
        (len(data) - len(data.translate(None, DIGITS))) / chars,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n if words else 0.0,
        again,
        min(1.0, len(words) / 50),
        min(2.0, chars / n / 8),
        float(line.rstrip().endswith((".", "?", "!", ":", '"'))),
    )


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """One row for each line: its features, those of both neighbours; and its length."""
    lines = (text or "").split("\n")
    seen: set[int] = set()
    own = np.array([_line(line, seen) for line in lines], np.float64)
    around = np.zeros((len(own) + 2, FEATURES))
    around[1:-1] = own
    return np.hstack([own, around[:-2], around[2:]]), np.array([max(1, len(line)) for line in lines], float)


def _marginals(scores: list[float], pairs: tuple[float, float, float, float]) -> list[float]:
    """Probability of "good" for each line. ``scores`` are log-odds of "good";
    ``pairs`` the weights of bad-bad, bad-good, good-bad and good-good."""
    bb, bg, gb, gg = map(math.exp, pairs)
    odds = [math.exp(max(-30.0, min(30.0, s))) for s in scores]
    ahead, forward = 1.0, []
    for k, o in enumerate(odds):
        ahead = o * ((bg + ahead * gg) / (bb + ahead * gb) if k else 1.0)
        forward.append(ahead)
    behind, out = 1.0, []
    for k in range(len(odds) - 1, -1, -1):
        both = forward[k] * behind
        out.append(both / (1 + both))
        good = odds[k] * behind
        behind = (gb + gg * good) / (bb + bg * good)
    return out[::-1]


def score_text(text: str | None, weights: np.ndarray) -> float:
    """Quality of one text from 0 to 1; the last four weights are those of label pairs."""
    rows, lengths = line_features(text)
    good = _marginals((rows @ weights[:-4]).tolist(), tuple(weights[-4:]))
    return float(min(1.0, max(0.0, np.average(good, weights=lengths))))


def _gradient(x, mask, label, weights):
    """Mean gradient of the log-likelihood over padded documents ``x[document, line, feature]``."""
    count, length, _ = x.shape
    emit = np.clip(x @ weights[:-4], -30, 30)
    step = np.exp(weights[-4:]).reshape(2, 2)
    local = np.stack([np.ones_like(emit), np.exp(emit)], axis=2)
    forward, back = np.ones((length, count, 2)), np.ones((length, count, 2))
    forward[0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        f = (forward[t - 1] @ step) * local[:, t]
        forward[t] = np.where(mask[:, t, None], f / f.sum(axis=1, keepdims=True), forward[t - 1])
    for t in range(length - 2, -1, -1):
        b = (back[t + 1] * local[:, t + 1]) @ step.T
        back[t] = np.where(mask[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1.0)
    both = forward * back
    good = (both[..., 1] / both.sum(axis=2)).T
    error = np.where(mask, label[:, None] - good, 0.0)
    out = np.zeros_like(weights)
    out[:-4] = np.einsum("dt,dtf->f", error, x)
    if length > 1:
        pair = forward[:-1, :, :, None] * step * (local.transpose(1, 0, 2)[1:] * back[1:])[:, :, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        inner = mask[:, 1:].T[..., None, None]
        seen = np.zeros((count, 2, 2))
        seen[np.arange(count), label, label] = 1
        out[-4:] = np.where(inner, seen - pair, 0.0).sum(axis=(0, 1)).ravel()
    return out / count


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 200_000,
    rounds: int = 300,
    decay: float = 1e-3,
) -> np.ndarray:
    """Weights from ``documents`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad)."""
    known = labels.where("quality is not null").select("doc_id", "quality")
    rows = sample_documents(documents, max_documents, known)
    length = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    so_far = F.sum(length).over(Window.orderBy("_place", "quality"))
    rows = rows.withColumn("_lines", so_far).where(F.col("_lines") <= max_lines)
    describe = text_function("lines array<array<double>>", lambda: lambda t: ([r.tolist() for r in line_features(t)[0]],))
    described = rows.select("_place", "quality", describe(F.col("text"))["lines"].alias("lines"))
    sample = [
        {"quality": r["quality"], "lines": r["lines"][at : at + CHAIN]}
        for r in sorted(described.collect(), key=lambda r: (r["_place"], r["quality"]))
        for at in range(0, len(r["lines"]), CHAIN)
    ]
    weights = np.zeros(3 * FEATURES + 4)
    if len({r["quality"] for r in sample}) < 2:
        return weights
    longest = max(len(r["lines"]) for r in sample)
    x = np.zeros((len(sample), longest, 3 * FEATURES))
    mask = np.zeros((len(sample), longest), bool)
    for k, r in enumerate(sample):
        x[k, : len(r["lines"])], mask[k, : len(r["lines"])] = r["lines"], True
    label = np.array([int(r["quality"] > 0) for r in sample])
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        g = _gradient(x, mask, label, weights) - decay * weights
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        weights += 0.05 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return weights


def quality_score(text: Column, weights: Broadcast) -> Column:
    """The score of a text column; ``weights`` is a broadcast of the result of :func:`learn_quality`."""
    return text_function("score double", lambda: lambda t: (score_text(t, weights.value),))(text)["score"]
