"""Ends of page elements against a scan from each of them, and the choice of lexicon words."""

from __future__ import annotations

import random
import time

import pytest

from pricebench.llm import bpe
from pricebench.llm import main_text as MT

NAMES = "div article main p li ul td tr table nav span section form h1 dl dt dd aside".split()


def _scan(tags, k, length):
    """The end of the element that the ``k``-th tag starts, by looking at every tag behind it."""
    kind = tags[k][0]
    followers, around = MT.OPTIONAL_END.get(kind, ((), ()))
    same, inner = 1, 0
    for name, ending, start, end in tags[k + 1 :]:
        if kind in MT.OPTIONAL_END:
            if not inner and name == kind:
                return end if ending else start
            if not inner and name in followers and (not ending or name in MT.CELLS):
                return start
        elif name == kind:
            same += -1 if ending else 1
            if not same:
                return end
            continue
        if name in around or name in MT.ARTICLE:
            if ending and not inner:
                return start
            inner += -1 if ending else 1
    return length


@pytest.mark.parametrize("seed", range(30))
def test_element_ends_equal_a_scan_from_each(seed):
    rng = random.Random(seed)
    for _ in range(20):
        page = "".join(rng.choice(["<", "<", "</"]) + rng.choice(NAMES) + ">text" for _ in range(rng.randint(1, 40)))
        ends = MT.Ends(page)
        for k, (name, ending, start, _) in enumerate(ends.tags):
            if not ending:
                assert ends.behind(name, start) == _scan(ends.tags, k, len(page)), (page, start)


def test_time_grows_with_the_page_only():
    def seconds(times):
        began = time.process_time()
        assert MT.main_text("<div class=menu><article>x</article>" * times) == "x"
        return time.process_time() - began

    seconds(100)
    assert seconds(16_000) < 40 * max(seconds(2_000), 0.02)


def test_frequent_words_are_whole_classes_of_counts(spark):
    counts = {" a": 900, " b": 500, " c": 40, " d": 40, " e": 40, " f": 2, " once": 1}
    table = spark.createDataFrame(list(counts.items()), "word string, count long")
    chosen = lambda size: {r["word"] for r in bpe.frequent_words(table, size).collect()}
    assert chosen(1) == {" a"}
    assert chosen(2) == chosen(4) == {" a", " b"}
    assert chosen(5) == {" a", " b", " c", " d", " e"}
    assert chosen(100) == set(counts) - {" once"}
    assert chosen(0) == set()
    assert not bpe.frequent_words(table.limit(0), 5).collect()
