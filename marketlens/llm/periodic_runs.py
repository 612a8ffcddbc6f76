"""Periodic runs: stretches of a text that repeat themselves without a break.

A run with period q repeats its first q words twice or more.  Every run holds a
Lyndon word of q words, smaller than all its own endings, that cannot be
lengthened in one of the two orders of the vocabulary.  There are fewer than two
such words per place, and suffix trees of the sequence and its reversal tell at
once how far each repeats to the right and to the left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.suffix_tree import SuffixTree
from marketlens.llm.words import text_slices

SHORTEST_RUN = 12


def repeating_stretches(codes: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Parts (from, to) of the sequence that hold all its runs, as small as can be told.

    All words of a run occur in it twice or more, so no run holds a word that
    its part has only once.  Parts are split there until nothing changes.
    """
    place, part = np.arange(len(codes)), np.zeros(len(codes), np.int64)
    while len(place):
        _, which, count = np.unique(part * len(codes) + codes[place], return_inverse=True, return_counts=True)
        once = count[which] == 1
        done = not once.any()
        place = place[~once]
        part = np.cumsum(np.diff(place, prepend=-1) > 1)
        enough = (np.bincount(part) >= shortest)[part] if len(part) else part.astype(bool)
        place, part = place[enough], part[enough]
        if done:
            break
    first = np.flatnonzero(np.diff(part, prepend=-1))
    return [(int(place[a]), int(place[b - 1]) + 1) for a, b in zip(first, [*first[1:], len(place)])]


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller rank: the end of its longest Lyndon word."""
    out, stack = [0] * (len(rank) - 1), [len(rank) - 1]
    rank = rank.tolist()
    for i in range(len(rank) - 2, -1, -1):
        while rank[stack[-1]] > rank[i]:
            stack.pop()
        out[i] = stack[-1]
        stack.append(i)
    return np.array(out, np.int64)


def find_runs(codes: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """All runs of ``shortest`` codes or more: (start, length, period) by start, then period."""
    found = [np.zeros((0, 3), np.int64)]
    for first, last in repeating_stretches(codes, shortest):
        part = np.unique(codes[first:last], return_inverse=True)[1] + 1
        n, i = len(part), np.arange(len(part))
        forward, backward = SuffixTree(part), SuffixTree(part[::-1])
        for rank in (forward.rank, forward.descending_rank()):
            end = _next_smaller(rank)
            right = forward.extension(i, end)
            left = backward.extension(n - i, n - end)
            length = right + left + end - i
            good = (length >= 2 * (end - i)) & (length >= shortest)
            found.append(np.stack([first + i - left, end - i, length], 1)[good])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def collapse_runs(n: int, runs: np.ndarray) -> np.ndarray:
    """Mask of the places that stay when each run keeps only its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges)[:n] == 0


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """Periodic runs of every text, and the text with each run cut to one period.

    A run is a stretch of ``shortest`` words or more with smallest period q, at
    least 2 * q long, that neither neighbour extends.  Words are parted by ASCII
    white space and compared exactly.

    Returns per row of ``docs``: doc_id, n_words, ``runs`` (start and length in
    words, and period; by start, then period) and ``collapsed``, the words left,
    joined by blanks.  A null, empty or wordless text has no runs and collapses
    to an empty one.  Repeated rows and those without doc_id are treated like
    any other, and other columns are not read.
    """
    def run(batches):
        for batch in text_slices(batches):
            counts, offsets, rows, texts = [], [0], [], []
            for text in batch.column("text"):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                known: dict[bytes, int] = {}
                codes = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
                runs = find_runs(codes, shortest)
                if len(runs):
                    rows.extend(runs.tolist())
                    words = [words[i] for i in np.flatnonzero(collapse_runs(len(words), runs))]
                counts.append(len(codes))
                offsets.append(len(rows))
                texts.append(b" ".join(words))
            parts = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
            runs = pa.StructArray.from_arrays(parts, ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                pa.array(texts, pa.binary()).cast(pa.string(), safe=False)],
                ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
             "collapsed string")
