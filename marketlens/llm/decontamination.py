"""Search of training documents for benchmark items, allowing for small edits.

A document holds an item within k edits only if one of k + 1 pieces of the item
occurs in it unchanged.  All pieces are looked up in one pass over a text; a
hit is then verified by the edit distance around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalise(text: str) -> str:
    """Small letters, and one blank for every run of white space."""
    return " ".join(text.lower().split())


def edit_distance_within(pattern: str, text: str) -> int:
    """Least edit distance between ``pattern`` and any part of ``text``.

    Myers' algorithm: the columns of the distance table are bit vectors over
    the pattern, so each character of ``text`` takes a few integer operations.
    """
    m = len(pattern)
    if m == 0:
        return 0
    full, top = (1 << m) - 1, 1 << (m - 1)
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    up, down, now, best = full, 0, m, m
    for c in text:
        equal = at.get(c, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(across | up) & full, up & across
        if more & top:
            now += 1
        elif less & top:
            now -= 1
            best = min(best, now)
        more, less = more << 1 & full, less << 1 & full
        up = less | ~(vertical | more) & full
        down = more & vertical
    return best


def _inside_a_word(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` begins or ends in the middle of a word."""
    joined = lambda i: 0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum()
    return joined(start) or joined(end)


class ItemIndex:
    """Pieces of items in an automaton, with the edit budget of each item."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.items = dict(enumerate(items))
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text) in self.items.items():
            n = int(edit_rate * len(text)) + 1
            cuts = [len(text) * k // n for k in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((i, a))
        self.edit_rate = edit_rate
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Item id -> distance of the items that ``text`` holds."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.automaton.iter(text):
            for i, offset in places:
                item, pattern = self.items[i]
                budget = int(self.edit_rate * len(pattern))
                start = end + 1 - length - offset
                if found.get(item) == 0 or (i, start) in tried:
                    continue
                tried.add((i, start))
                if budget == 0 and _inside_a_word(text, start, end + 1):
                    continue
                distance = edit_distance_within(
                    pattern, text[max(0, start - budget):start + len(pattern) + budget])
                if distance <= budget:
                    found[item] = min(distance, found.get(item, distance))
        return found


def find_benchmark_items(docs: DataFrame, items: DataFrame, edit_rate: float = 0.05,
                         block: int = 20_000) -> DataFrame:
    """Per row of ``docs``: doc_id, ``items`` found and their ``distances``.

    ``items`` (item_id, text) are a stated set of queries; they are sent to
    the tasks in blocks of ``block``, each searched against all documents.  An
    item counts as found when some part of the whole text is within
    ``edit_rate`` edits per character of it, apart from capitals and white
    space; an item too short for a whole edit must occur unchanged, as words of
    its own.  Items without id or text are left out.  Null and empty texts hold no item, and repeated
    rows get the same answer; other columns are not read.
    """
    kept = (items.select("item_id", "text").dropna().dropDuplicates()
            .withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(
                max(1, -(-items.count() // block))))))
    kind = docs.schema["doc_id"].dataType.simpleString()
    item_kind = items.schema["item_id"].dataType.simpleString()
    shape = f"doc_id {kind}, text string, items array<{item_kind}>, distances array<int>"
    found = docs.select("doc_id", "text", F.array().cast(f"array<{item_kind}>").alias("items"),
                        F.array().cast("array<int>").alias("distances"))
    for b in [r.block for r in kept.select("block").distinct().collect()]:
        texts = [(r.item_id, normalise(r.text)) for r in kept.filter(F.col("block") == b).collect()]
        texts = sorted(t for t in texts if t[1])
        if texts:
            found = found.mapInArrow(_searcher(texts, edit_rate), shape)
    return found.drop("text")


def _searcher(texts: list[tuple[int, str]], edit_rate: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(texts, edit_rate)
        for batch in batches:
            hits = [sorted(index.search(normalise(t.as_py() or "")).items())
                    for t in batch.column("text")]
            before = zip(batch.column("items").to_pylist(), batch.column("distances").to_pylist())
            both = [(i + [h[0] for h in hit], d + [h[1] for h in hit])
                    for (i, d), hit in zip(before, hits)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text"),
                pa.array([b[0] for b in both], batch.schema.field("items").type),
                pa.array([b[1] for b in both], batch.schema.field("distances").type)],
                ["doc_id", "text", "items", "distances"])
    return search
