"""Source mixing against the targets worked out step by step, on made-up texts."""

from __future__ import annotations

from collections import Counter

import pytest

from marketlens.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string, slot int"


def targets(sizes: dict, weights=(5, 2, 1), laps: int = 3) -> dict:
    """Share all words by weight, again and again, until no source exceeds its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: laps * sizes[s] for s in free if share[s] > laps * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def _rows():
    """A hot source, small ones, a null one, odd texts and repeated rows."""
    rows = [(i, "big", "word " * (i % 7 * 40), 0) for i in range(300)]
    rows += [(1000 + i, f"s{i % 5}", "a\tb\n c" * (i % 4), 0) for i in range(60)]
    rows += [(2000 + i, None, "x y z", 0) for i in range(9)]
    rows += [(3000, "long", "w " * 30_000, 0), (3001, "void", "", 0), (3002, "void", None, 0)]
    return rows + [(None, "s1", "no id", 0), (4000, "twin", "a b c", 0), (4000, "twin", "a b c", 0)]


def test_sources_meet_their_targets(spark):
    rows = _rows()
    mixture, documents = mix_sources(spark.createDataFrame(rows, SCHEMA), block_words=64)
    got = documents.collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r[0], len((r[2] or "").split())) for r in rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), block_words=64)[1].collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_every_stretch_of_the_mixture_is_mixed(spark):
    docs = spark.createDataFrame([(i, "abc"[i % 3], "w " * 200) for i in range(600)],
                                 "doc_id long, source string, text string")
    mixture, _ = mix_sources(docs, block_words=100)
    pieces = mixture.toPandas()
    order = sorted(pieces.slot.unique())
    for a in range(0, len(order) - 160, 80):
        part = pieces[pieces.slot.isin(order[a:a + 160])]
        share = part.groupby("source").length.sum() / part.length.sum()
        # Weights 5, 2 and 1; the first source is held at three times its size.
        assert abs(share["a"] - 5 / 8) < 0.05 and abs(share["b"] - 2 / 8) < 0.05
    # Each word of a document is taken once in a lap, without gaps.
    for (doc, lap), own in pieces[pieces.source == "a"].sort_values("start").groupby(["doc_id", "lap"]):
        assert (own.start.shift(-1).dropna().values == (own.start + own.length).values[:-1]).all()


def test_tables_without_words(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mix_sources(none)[1].count() == 0
    blank = spark.createDataFrame([(1, "a", None, 0), (2, None, " \n", 0)], SCHEMA)
    mixture, documents = mix_sources(blank)
    assert mixture.count() == 0
    assert [(r.size, r.target, r.taken) for r in documents.collect()] == [(0, 0.0, 0)] * 2
