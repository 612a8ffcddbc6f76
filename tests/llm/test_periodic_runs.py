"""Periodic runs against a search over all periods, on made-up word sequences."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(codes: list[int], shortest: int) -> list[list[int]]:
    found: dict = {}
    for period in range(1, len(codes) // 2 + 1):
        i = 0
        while i + period < len(codes):
            end = i
            while end + period < len(codes) and codes[end] == codes[end + period]:
                end += 1
            if end > i and end - i >= period and end + period - i >= shortest:
                found.setdefault((i, end + period - i), period)
            i = end + 1
    return sorted(([s, n, p] for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 7), st.integers(0, 30), st.sampled_from([2, 12]))
def test_runs_equal_a_plain_search(codes, period, start, shortest):
    """A tail of the sequence repeats, so that longer runs occur too."""
    codes = [c if i < start else codes[start + (i - start) % period] for i, c in enumerate(codes)]
    assert find_runs(np.array(codes, np.int64), shortest).tolist() == plain_runs(codes, shortest)


def test_texts(spark):
    random.seed(3)
    varied = " ".join(str(random.randrange(50)) for _ in range(3000))
    texts = [None, "", " \n", "a " * 11, "a " * 12, "x " + "to be\n" * 6 + "or", varied + " é b c" * 5,
             "ab " * 40_000, "to be or not " * 2]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "q " * 20, 0)] * 2,
                                 "doc_id long, text string, runs int")
    rows = periodic_runs(docs).collect()
    assert [r.runs for r in rows if r.doc_id is None] == [[(0, 20, 1)]] * 2
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert got[0] == got[1] == got[2] == (0, [], "")
    assert got[3] == (11, [], " ".join("a" * 11)) and got[4] == (12, [(0, 12, 1)], "a")
    assert got[5] == (14, [(1, 12, 2)], "x to be or")
    assert got[6][1] == [(3000, 15, 3)] and got[6][2].endswith(" é b c")
    assert got[7] == (40_000, [(0, 40_000, 1)], "ab")
    assert got[8] == (8, [], "to be or not to be or not")
    assert periodic_runs(docs.limit(0)).count() == 0
