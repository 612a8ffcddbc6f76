"""Removal of long word passages that an earlier document already holds.

A window is a run of consecutive words.  Each stretch of windows has an anchor
phrase, and equal windows have equal anchors, so only stretches whose anchor
several documents share can hold a recurring passage.  Such stretches are dealt
out by anchor.  Each share compiles the windows that recur in it into an
automaton and streams its stretches through it, which locates every occurrence.
So no text meets the passages of another share, however many there are.  Of
equal texts only the first takes part, as its copies lose all their windows.
"""

from __future__ import annotations

import re
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import checkpointed
from marketlens.llm.words import Words, run_hashes, split_words, text_slices

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
MAX_STRETCH = 64  # windows
SHARE_ROWS = 1000  # stretches that one automaton serves, but for the rest of the last anchor
SALTS = 8


def _running_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:]) if width > size else x


def _windows(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """(text, first word, anchor, hash, whether a stretch begins) of every window in one text.

    The anchor is the least of the hashed phrases of half the width that the
    window contains.  Equal windows have equal anchors, and neighbours mostly
    share theirs: those form a stretch, cut after ``MAX_STRETCH`` windows.
    """
    h = words.hashes()
    if len(h) < width:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, bool),)
    row = np.repeat(np.arange(len(words.first) - 1), words.counts())
    half = width // 2
    anchor = _running_min(run_hashes(h, half), width - half + 1)
    inside = np.flatnonzero(row[:len(anchor)] == row[width - 1:])
    row, anchor = row[inside], anchor[inside].view(np.int64)
    new = np.ones(len(row), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    i = np.arange(len(row))
    new |= (i - np.maximum.accumulate(np.where(new, i, 0))) % MAX_STRETCH == 0
    return row, inside - words.first[row], anchor, run_hashes(h, width)[inside].view(np.int64), new


def _lists(values: pa.Array, row: np.ndarray, n: int) -> pa.ListArray:
    """``values`` as one list for each of ``n`` rows; ``row`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), values)


def _anchors(width: int):
    def run(batches):
        for batch in text_slices(batches):
            row, _, anchor, _, new = _windows(split_words(batch.column("text")), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"),
                 _lists(pa.array(anchor[new]), row[new], batch.num_rows)], ["id", "version", "anchors"])
    return run


def _stretches(width: int):
    """Stretches with a shared anchor as text; those with a crowded one as their windows' hashes."""
    def run(batches):
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            row, at, anchor, h, new = _windows(words, width)
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
            shared, crowded = np.zeros(len(row), bool), np.zeros(len(row), bool)
            for mask, name in ((shared, "shared"), (crowded, "crowded")):
                for r, wanted in enumerate(batch.column(name)):
                    if wanted.is_valid and len(wanted):
                        own = slice(edges[r], edges[r + 1])
                        mask[own] = np.isin(anchor[own], wanted.values.to_numpy())
            begin = np.flatnonzero(new)
            last = np.append(begin[1:], len(row)) - 1
            taken = (shared | crowded)[begin]
            begin, last = begin[taken], last[taken]
            many = crowded[begin]
            word = words.first[row] + at
            raw = words.data.tobytes()
            texts = [None if c else raw[a:b] for a, b, c in zip(
                words.start[word[begin]].tolist(), words.end[word[last] + width - 1].tolist(), many)]
            sizes = np.where(many, last - begin + 1, 0)
            found = pa.StructArray.from_arrays(
                [pa.array(anchor[begin]), pa.array(at[begin], pa.int32()), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(h[crowded]))],
                ["key", "at", "text", "windows"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"),
                 _lists(found, row[begin], batch.num_rows)], ["id", "version", "found"])
    return run


def _shares(batches):
    """Sorted rows in batches of about ``SHARE_ROWS`` that never part rows of one key."""
    held = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        keys = table["key"].to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        cuts = [0, *edges[np.diff(edges // SHARE_ROWS, prepend=0) > 0]]
        for a, b in zip(cuts, cuts[1:]):
            yield from table.slice(a, b - a).to_batches()
        held = table.slice(cuts[-1]).to_batches()
    yield from held


def _occurrences(width: int):
    """First words of the windows that a row with a smaller id has too; rows come by key and id."""
    def run(batches):
        for batch in _shares(batches):
            words = split_words(batch.column("text"))
            h, row = words.hashes(), np.repeat(np.arange(batch.num_rows), words.counts())
            # One character for each different word lets the automaton step from word to word.
            codes = np.unique(h, return_inverse=True)[1]
            text = (codes + 0x10000).astype("<u4").tobytes().decode("utf-32-le")
            inside = np.flatnonzero(row[:1 - width] == row[width - 1:])
            _, first, times = np.unique(run_hashes(h, width)[inside], return_index=True, return_counts=True)
            passages = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for i in inside[first[times > 1]].tolist():
                passages.add_word(text[i:i + width], i)
            if not len(passages):
                continue
            passages.make_automaton()
            end, owner = np.array(list(passages.iter(text))).T
            start = end - width + 1
            ids = batch.column("id")
            document = np.cumsum(np.append(0, pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)))
            later = (row[start] == row[end]) & (document[row[start]] != document[row[owner]])
            start = start[later]
            places = batch.column("at").to_numpy()[row[start]] + start - words.first[row[start]]
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column("version"),
                 _lists(pa.array(places, pa.int32()), row[start], batch.num_rows)], ["id", "version", "starts"])
    return run


def _cut(width: int):
    def run(batches):
        for batch in text_slices(batches):
            texts, counts, gone = [], [], []
            for text, starts, copy in zip(*map(batch.column, ("text", "starts", "copy"))):
                words = _WORD.findall((text.as_py() or "").encode())
                counts.append(len(words))
                if copy.as_py() and len(words) >= width:
                    words = []
                elif starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(starts.values.to_numpy())
                    change[starts] += 1
                    np.subtract.at(change, np.minimum(starts + width, len(words)), 1)
                    words = list(compress(words, np.cumsum(change[:-1]) == 0))
                gone.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])
    return run


def _with_earliest(rows: DataFrame) -> DataFrame:
    """``rows`` (key, id, ...) and as ``low`` the smallest id of their key, null if no other id has it."""
    ids = rows.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    repeated = ids.filter("low < high").select(
        "key", "low", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return rows.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(repeated, ["key", "salt"], "left")


def _crowded_starts(stretches: DataFrame) -> DataFrame:
    """First words (id, version, starts) of the windows that a smaller id has too.

    A stretch that a smaller id has as a whole loses all its windows.  So only
    the first of equal stretches is taken apart, and the number of windows to
    compare grows with the different stretches and not with their copies.
    """
    known = checkpointed(_with_earliest(
        stretches.select("id", "version", "at", "windows", F.xxhash64("windows").alias("key"))))
    copies = known.filter("id > low").select(
        "id", "version", F.sequence("at", F.col("at") + F.size("windows") - 1).alias("starts"))
    windows = known.filter("low IS NULL OR id = low").select(
        "id", "version", "at", F.posexplode("windows").alias("k", "key"))
    return copies.unionByName(_with_earliest(windows).filter("id > low").select(
        "id", "version", F.array(F.col("at") + F.col("k")).alias("starts")))


def remove_repeated_passages(docs: DataFrame, width: int = 50, crowd: int = 1000) -> DataFrame:
    """Remove the words of every ``width``-word window that an earlier document has.

    Earlier means a smaller doc_id.  Windows are compared in the texts as they
    came in, and overlapping ones remove their union.  Words are runs of
    anything but ASCII white space, compared unchanged.

    Returns per row doc_id, n_words, n_removed and text, the words left with
    one blank between them.  An anchor phrase with more than ``crowd`` stretches
    would make one share too large; the stretches around it, and then the
    windows of those that differ, are compared through their hashes instead,
    with the same result.  Null texts have no words.  Rows without doc_id lose
    nothing and take nothing from others; repeated rows are cut alike.  Other
    columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # The joins below all need ``own`` dealt out in the same way and leave its
    # rows and columns alone, so Spark shuffles the texts once.
    own = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text")
    key = f"id {kind}, version long"
    originals = (docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
                 .groupBy(F.xxhash64("text").alias("version"), F.hash("text").alias("check"))
                 .agg(F.min("doc_id").alias("id")).select("id", "version", F.lit(True).alias("original")))
    anchors = own.join(originals, ["id", "version"], "left").select(
        "id", "version", F.when(F.col("original"), F.col("text")).alias("text")).mapInArrow(
        _anchors(width), f"{key}, anchors array<long>").select(
        "id", "version", F.explode("anchors").alias("anchor"))
    spread = anchors.groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), (F.count("*") > crowd).alias("crowded"))
    pick = lambda kept: F.collect_set(F.when(kept, F.col("anchor")))
    shared = anchors.join(spread.filter("low < high").select("anchor", "crowded"), "anchor").groupBy(
        "id", "version").agg(pick(~F.col("crowded")).alias("shared"), pick(F.col("crowded")).alias("crowded"))
    found = checkpointed(own.join(shared, ["id", "version"], "left").select(
        "id", "version", F.when(F.col("shared").isNotNull(), F.col("text")).alias("text"),
        "shared", "crowded").mapInArrow(
        _stretches(width), f"{key}, found array<struct<key:long,at:int,text:string,windows:array<long>>>").select(
        "id", "version", F.explode("found").alias("f")).select("id", "version", "f.*"))
    located = found.filter("text IS NOT NULL").repartition("key").sortWithinPartitions("key", "id").mapInArrow(
        _occurrences(width), f"{key}, starts array<int>").filter("size(starts) > 0")
    starts = located.unionByName(_crowded_starts(found.filter("text IS NULL"))).groupBy(
        "id", "version").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    marks = originals.join(starts, ["id", "version"], "left")
    return own.join(marks, ["id", "version"], "left").select(
        "id", "text", "starts", (F.col("id").isNotNull() & F.col("original").isNull()).alias("copy")).mapInArrow(
        _cut(width), f"doc_id {kind}, n_words long, n_removed long, text string")
