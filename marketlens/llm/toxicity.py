"""Toxicity of documents and of their sentences, learnt from document labels.

A label says that a document is toxic, not where.  Each sentence gets its own
probability, and the document is toxic if any sentence is: the noisy-or of the
sentences is fitted to the labels.  The same model then points at sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import LOWER, byte_set, mix, split_words, text_slices

BITS = 20
PREFIXES = (3, 4, 5)
_SEPARATORS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
_SENTENCE_END = byte_set(b".!?\n")
_SPANS = "array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicityModel:
    """Weight of each hashed word or word beginning, and the sentence bias."""

    weights: np.ndarray
    bias: float

    def sentences(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each sentence; ``first`` is where its words begin."""
        sums = np.zeros(len(features) + 1)
        np.cumsum(self.weights[features].sum(1), out=sums[1:])
        z = np.diff(sums[np.append(first, len(features))]) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _sentence_words(texts: pa.Array):
    """(words, features per word, first word per sentence, sentence of each text's start)."""
    words = split_words(texts, _SEPARATORS, LOWER)
    hashes = [words.hashes(), *[words.hashes(p) for p in PREFIXES]]
    features = np.stack([mix(h + np.uint64(i)) >> np.uint64(64 - BITS)
                         for i, h in enumerate(hashes)], 1).astype(np.int32)
    ends = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(_SENTENCE_END[words.data], out=ends[1:])
    new = np.ones(len(words.start), bool)
    new[1:] = np.diff(ends[words.start]) > 0
    new[words.first[:-1][words.counts() > 0]] = True
    first = np.flatnonzero(new)
    return words, features, first, np.searchsorted(first, words.first)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, features, first, at = _sentence_words(batch.column("text"))
        edges = np.append(first, len(features))
        rows = [(features[words.first[r]:words.first[r + 1]].tobytes(),
                 np.diff(edges[at[r]:at[r + 1] + 1]).astype(np.int32).tobytes())
                for r in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([r[0] for r in rows], pa.binary()),
             pa.array([r[1] for r in rows], pa.binary())], ["label", "features", "sizes"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 12_000, epochs: int = 10,
                 rate: float = 0.25, penalty: float = 1e-4, seed: int = 7) -> ToxicityModel:
    """Fit the sentence model to ``labels`` (doc_id, toxic 0/1).

    At most ``max_labels`` labelled documents, picked by the hash of their id,
    are used, with their whole texts; only hashed features of those reach the
    driver.  Null labels and labels of unknown documents are skipped.  Without
    usable labels every sentence scores near zero.
    """
    picked = (labels.select("doc_id", F.col("toxic").cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
    table = rows.mapInArrow(_training_rows, "label int, features binary, sizes binary").toArrow()
    y = table["label"].to_numpy().astype(float)
    bags = [(np.frombuffer(f, np.int32).reshape(-1, len(PREFIXES) + 1), np.frombuffer(s, np.int32))
            for f, s in zip(table["features"].to_pylist(), table["sizes"].to_pylist())]
    model = ToxicityModel(np.zeros(1 << BITS), -5.0)
    squares, bias_square = np.full(1 << BITS, 1e-2), 1.0
    rng = np.random.default_rng(seed)
    usable = np.array([i for i, (_, s) in enumerate(bags) if len(s)], np.int64)
    for _ in range(epochs):
        rng.shuffle(usable)
        for batch in np.array_split(usable, max(1, len(usable) // 64)) if len(usable) else []:
            features = np.concatenate([bags[i][0] for i in batch])
            sizes = np.concatenate([bags[i][1] for i in batch])
            of = np.repeat(np.arange(len(batch)), [len(bags[i][1]) for i in batch])
            p = model.sentences(features, np.cumsum(sizes) - sizes)
            clean = np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-9)))
            doc = np.maximum(-np.expm1(clean), 1e-9)
            slope = p * ((y[batch] - doc) / doc)[of] / len(batch)
            grad = np.bincount(features.ravel(), np.repeat(slope, sizes * features.shape[1]),
                               1 << BITS)
            used = np.flatnonzero(grad)
            grad = grad[used] - penalty * model.weights[used]
            squares[used] += (len(batch) * grad) ** 2
            model.weights[used] += rate * len(batch) * grad / np.sqrt(squares[used])
            bias_square += slope.sum() ** 2
            model.bias += rate * slope.sum() / np.sqrt(bias_square)
    return ToxicityModel(model.weights.astype(np.float32), float(model.bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """Per row of ``docs``: doc_id, score and the ``offending`` sentences.

    ``score`` is the noisy-or of the sentences of the whole text.  Sentences
    scoring ``offending`` or more are listed with their character positions
    (from their first to their last word).  Null, empty and wordless texts
    score 0.  No other column is read.
    """
    def score(batches):
        for batch in text_slices(batches):
            words, features, first, at = _sentence_words(batch.column("text"))
            p = model.sentences(features, first)
            clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(p, 1 - 1e-12)))])
            hit = np.flatnonzero(p >= offending)
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            base = chars[words.rows[:-1]][np.searchsorted(at, hit, "right") - 1]
            last = np.append(first[1:], len(features)) - 1
            spans = pa.StructArray.from_arrays([
                pa.array(chars[words.start[first[hit]]] - base, pa.int32()),
                pa.array(chars[words.end[last[hit]]] - base, pa.int32()),
                pa.array(p[hit], pa.float64())], ["start", "end", "score"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.abs(np.expm1(np.minimum(np.diff(clean[at]), 0)))),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, at), pa.int32()), spans)],
                ["doc_id", "score", "offending"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, offending {_SPANS}")
