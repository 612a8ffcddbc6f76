"""Packing of tokenised documents into training sequences of a fixed length.

Every partition packs on its own with a bounded number of open sequences: a
piece goes where it fits best, and when it fits nowhere the fullest sequence is
closed.  What the partitions leave open is merged at the end.
"""

from __future__ import annotations

import base64
import re
import uuid
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
END_OF_DOCUMENT = b"\0\0\0\0"
# White space so long that the pattern above can't be matched against it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
_PIECE = ("start long, length long, doc_tokens long, sequence_id long, offset long, "
          "open boolean, ids binary")


class _Irregular(Exception):
    """A text has white space next to a blank, so it must be encoded whole."""


class TokenBytes(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    The end-of-text marker is one token, whose id follows the last rank.

    A blank always begins a token of its own word, so words can be encoded
    apart and remembered, as most repeat.
    """

    def __init__(self, ranks: Iterable[str], limit: int = 400_000):
        pairs = (line.split() for line in ranks if line.strip())
        ranked = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks=ranked,
            special_tokens={END_OF_TEXT: max(ranked.values()) + 1})
        self.limit = limit

    def whole(self, text: str) -> bytes:
        long = LONG_SPACE.search(text) if len(text) >= 100_000 else None
        if long:
            # The last blank belongs to what follows; the others are one piece.
            start, end = long.start(), long.end() - (long.end() < len(text))
            piece = self.encoding._encode_single_piece(text[start:end])
            return self.whole(text[:start]) + np.array(piece, "<u4").tobytes() + self.whole(text[end:])
        ids = (self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text
               else self.encoding.encode_ordinary(text))
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word != word.strip() or not word:
            raise _Irregular
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids = self.whole(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or first != first.strip():
            return self.whole(text)
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except _Irregular:
            return self.whole(text)


class Packer:
    """Sequences of ``size`` tokens being filled, at most ``n_open`` at a time.

    A sequence with no more than ``slack`` free places counts as full.  When a
    piece fits nowhere and all sequences are in use, the fullest one is closed
    after it has taken the piece's beginning.
    """

    def __init__(self, size: int, n_open: int, slack: int, first_id: int):
        self.size, self.n_open, self.slack, self.next_id = size, n_open, slack, first_id
        self.free: list[tuple[int, int]] = []
        self.held: dict[int, list[tuple]] = {}

    def _put(self, place: tuple[int, int] | None, piece: tuple) -> Iterator[tuple]:
        """Place a piece that fits; yield the sequence's pieces once it is full."""
        if place is None:
            place, self.next_id = (self.size, self.next_id), self.next_id + 1
            self.held[place[1]] = []
        free, key = place
        doc, start, total, ids = piece
        length = len(ids) // 4
        self.held[key].append((doc, start, length, total, key, self.size - free, False, ids))
        if free - length <= self.slack:
            yield from self.held.pop(key)
        else:
            insort(self.free, (free - length, key))

    def add(self, doc, start: int, total: int, ids: bytes) -> Iterator[tuple]:
        while ids:
            length = len(ids) // 4
            i = bisect_left(self.free, (length, -1)) if length <= self.size else len(self.free)
            if i < len(self.free):
                place, take = self.free.pop(i), length
            elif length >= self.size or len(self.free) < self.n_open:
                place, take = None, min(length, self.size)
            else:
                place = self.free.pop(0)
                take = place[0]
            yield from self._put(place, (doc, start, total, ids[:4 * take]))
            start, ids = start + take, ids[4 * take:]

    def rest(self, is_open: bool) -> Iterator[tuple]:
        for pieces in self.held.values():
            for p in pieces:
                yield *p[:6], is_open, p[7]


def _batches(pieces: Iterable[tuple], schema: pa.Schema, size: int = 4096):
    rows: list[tuple] = []
    for piece in pieces:
        rows.append(piece)
        if len(rows) == size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _schema(doc_type: pa.DataType) -> pa.Schema:
    i = pa.int64()
    return pa.schema([("doc_id", doc_type), ("start", i), ("length", i), ("doc_tokens", i),
                      ("sequence_id", i), ("offset", i), ("open", pa.bool_()), ("ids", pa.binary())])


def pack_documents(docs: DataFrame, ranks_file: str, size: int = 1024, n_open: int = 32,
                   slack: int = 4, merge: int = 64) -> DataFrame:
    """Pack the whole texts of ``docs`` into sequences of at most ``size`` tokens.

    ``ranks_file`` is a byte-level BPE vocabulary in rank form.  Each document
    ends with token 0; a null or empty text is that token alone.  Documents
    are cut only where they exceed a sequence or would leave it unfilled.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, doc_tokens, sequence_id, offset within the sequence and
    ``ids``, the token ids as little-endian unsigned 32-bit integers.  Every
    row of ``docs`` is packed, also repeated ones and those without doc_id;
    other columns are not read.  The open sequences of ``merge`` partitions
    end in one task, which leaves a single unfilled sequence.
    """
    spark = docs.sparkSession
    ranks = [line.value for line in spark.read.text(ranks_file).toLocalIterator()] \
        if "://" in ranks_file else open(ranks_file).read().splitlines()
    ranks = spark.sparkContext.broadcast(ranks)

    def pack(batches):
        tokens, packer = TokenBytes(ranks.value), None
        part = TaskContext.get().partitionId()
        packer = Packer(size, n_open, slack, part << 36)

        def pieces():
            for batch in batches:
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = tokens.encode(text.as_py() or "") + END_OF_DOCUMENT
                    yield from packer.add(doc, 0, len(ids) // 4, ids)
            yield from packer.rest(True)
        first = next(batches, None)
        if first is not None:
            schema = _schema(first.schema.field("doc_id").type)
            batches = _chain(first, batches)
            yield from _batches(pieces(), schema)

    def join(batches):
        packer = Packer(size, 1, 0, (1 << 62) + (TaskContext.get().partitionId() << 36))
        first = next(batches, None)
        if first is not None:
            rows = (row for batch in _chain(first, batches) for row in zip(
                *(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))))
            pieces = (p for row in rows for p in packer.add(*row))
            yield from _batches(pieces, first.schema)
            yield from _batches(packer.rest(False), first.schema)

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_PIECE}"
    path = f"{shared_dir(spark).rstrip('/')}/packed-{uuid.uuid4().hex}"
    # Written once, as closed and open sequences must come from the same run.
    docs.select("doc_id", "text").mapInArrow(pack, kind).write.option(
        "compression", "zstd").partitionBy("open").parquet(path)
    packed = spark.read.schema(kind).parquet(path)
    packed = packed.select("doc_id", *[part.split()[0] for part in _PIECE.split(", ")])
    closed, left = packed.filter("NOT open"), packed.filter("open")
    group = F.shiftright("sequence_id", 36)
    groups = left.select(F.max(group)).first()[0]
    if groups is not None:
        left = left.repartition(groups // merge + 1, F.floor(group / merge))
        closed = closed.union(left.mapInArrow(join, kind))
    return closed.drop("open")


def _chain(first, rest):
    yield first
    yield from rest
