"""Words of Arrow text columns as numpy arrays, for work inside Spark tasks.

Texts are handled as UTF-8 bytes.  All word separators are ASCII characters,
whose bytes never occur inside another character, so no decoding is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def byte_set(chars: bytes) -> np.ndarray:
    """A lookup table over byte values, true for those in ``chars``."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


WHITE_SPACE = byte_set(b" \t\n\x0b\x0c\r")
SAME = np.arange(256, dtype=np.uint64) + np.uint64(1)
LOWER = SAME.copy()
LOWER[65:91] = LOWER[97:123]


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that each holds about ``size`` bytes of text.

    This bounds the arrays built from a slice; one longer text comes alone.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        group = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of several texts in order.

    ``data`` are the bytes of all texts, ``rows`` the offset of each text in
    it; word i lies at ``start[i]:end[i]`` and text r holds the words
    ``first[r]:first[r + 1]``.
    """

    data: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """One 64-bit hash per word, or per word's first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        value = (self.sums[end] - self.sums[self.start]) * _power(_INVERSE, len(self.sums))[self.start]
        return mix(value + (end - self.start).astype(np.uint64))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE,
                fold: np.ndarray = SAME) -> Words:
    """Words between ``separators``; null texts have none.

    ``fold`` gives each byte its value in hashes, so ``LOWER`` hashes ASCII
    capitals like small letters.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = (np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8))[offsets[0]:offsets[-1]]
    rows = offsets - offsets[0]
    word = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[rows] = True
    before = np.concatenate([[False], word[:-1]]) & ~cut[:-1] if len(data) else word
    after = np.concatenate([word[1:], [False]]) & ~cut[1:] if len(data) else word
    start, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(fold[data] * _power(_BASE, len(data)), out=sums[1:])
    return Words(data, rows, start, end, np.searchsorted(start, rows), sums)


def run_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbours of ``h``, in the order of their first.

    Runs of doubled length are made from two halves, so the cost grows with
    the logarithm of ``width``.
    """
    if len(h) < width:
        return np.zeros(0, np.uint64)
    done, out, part, size = 0, None, h, 1
    while True:
        if width & size:
            if out is None:
                out = part
            else:
                n = len(h) - done - size + 1
                out = mix(out[:n] * np.uint64(_BASE) + part[done:done + n])
            done += size
        if done == width:
            return out
        part = mix(part[:-size] * np.uint64(_INVERSE) + part[size:])
        size *= 2
