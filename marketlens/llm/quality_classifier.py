"""Document quality by co-training a text view and a metadata view.

Each view has its own logistic model.  Over several rounds, a view labels the
unlabelled documents it is sure of for the other view.  All documents take part:
their measures stay in Spark, and only sums over them reach the driver.  A last small model,
fitted to labelled documents that neither view was trained on, weighs and
calibrates the two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import checkpointed
from marketlens.llm.words import byte_set, split_words, text_slices

_SYMBOLS = byte_set(b"#*$%&|<>{}[]\\^~=_@")
_DIGITS = byte_set(b"0123456789")
_PUNCTUATION = byte_set(b".,;:!?")
_NEW_LINE = byte_set(b"\n")
META_BUCKETS = 64


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of measures of form and repetition per text; no word identities."""
    words = split_words(texts)
    n = np.maximum(words.counts(), 1)
    row = np.repeat(np.arange(len(n)), words.counts())
    h = words.hashes()
    per_row = lambda x: np.bincount(row[:len(x)], x, len(n))
    same = np.append(h[1:] == h[:-1], False) & (np.append(row[1:], -1) == row) if len(h) else h
    order = np.lexsort((h, row))
    fresh = np.ones(len(h))
    if len(h):
        fresh[1:] = (np.diff(h[order].view(np.int64)) != 0) | (np.diff(row[order]) != 0)
    found = [np.zeros(len(words.data) + 1) for _ in range(4)]
    for sums, table in zip(found, (_SYMBOLS, _DIGITS, _PUNCTUATION, _NEW_LINE)):
        np.cumsum(table[words.data], out=sums[1:])
    symbols, digits, marks, lines = (np.diff(x[words.rows]) for x in found)
    letters = per_row((words.end - words.start).astype(float))
    return np.stack([
        np.log1p(words.counts()), per_row(same.astype(float)) / n,
        np.bincount(row[order], fresh, len(n)) / n, np.sqrt(symbols / n),
        np.minimum(symbols / n, 2), digits / np.maximum(letters, 1),
        np.minimum(marks / n, 2), np.minimum(lines / n, 1), np.minimum(letters / n, 30) / 10], 1)


def _meta_features(batch: pa.RecordBatch) -> np.ndarray:
    """Source and language as hashed indicators, and the declared length."""
    out = np.zeros((batch.num_rows, META_BUCKETS + 1))
    for name in ("source_bucket", "lang_bucket"):
        out[np.arange(batch.num_rows), batch.column(name).to_numpy(zero_copy_only=False)] = 1
    out[:, -1] = np.log1p(np.maximum(batch.column("n_chars").to_numpy(zero_copy_only=False), 0)) / 5
    return out


def _views(docs: DataFrame) -> DataFrame:
    bucket = lambda c, i: F.pmod(F.xxhash64(F.lit(i), c), F.lit(META_BUCKETS)).cast("int")
    return docs.select("doc_id", "text", bucket("source", 0).alias("source_bucket"),
                       bucket("lang", 1).alias("lang_bucket"),
                       F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0)).alias("n_chars"))


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -20, 20)


def _newton_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """What rows add to the curvature and, in the last column, to the slope of the likelihood."""
    x1 = np.column_stack([x, np.ones(len(x))])
    p = 1 / (1 + np.exp(-_logit(x, w)))
    return np.column_stack([(x1 * (p * (1 - p))[:, None]).T @ x1, x1.T @ (y - p)])


def _newton_step(w: np.ndarray, sums: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    ridge = penalty * np.eye(len(w))
    return np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1] - ridge @ w)


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    w = np.zeros(x.shape[1] + 1)
    for _ in range(25):
        step = _newton_step(w, _newton_sums(x, y, w), penalty)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class QualityModel:
    """Weights of both views and of their combination."""

    text: np.ndarray
    meta: np.ndarray
    both: np.ndarray

    def scores(self, text: np.ndarray, meta: np.ndarray):
        z = np.column_stack([_logit(text, self.text), _logit(meta, self.meta)])
        return [1 / (1 + np.exp(-v)) for v in (z[:, 0], z[:, 1], _logit(z, self.both))]


TEXT_MEASURES = text_features(pa.array([""])).shape[1]


def _measured(batches):
    for batch in text_slices(batches):
        texts = pa.array(text_features(batch.column("text")).ravel())
        offsets = pa.array(np.arange(batch.num_rows + 1) * TEXT_MEASURES, pa.int32())
        names = ["label", "fold", "source_bucket", "lang_bucket", "n_chars"]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, names), pa.ListArray.from_arrays(offsets, texts)], [*names, "measures"])


def _both_views(rows: pa.RecordBatch) -> list[np.ndarray]:
    """Measures of the texts and of the metadata, a row each."""
    return [rows.column("measures").flatten().to_numpy().reshape(-1, TEXT_MEASURES), _meta_features(rows)]


def _told(x: np.ndarray, teachers: list[np.ndarray], sure: float) -> np.ndarray:
    """The label of the first of a view's successive models that is sure of it, else -1."""
    labels = np.full(len(x), -1)
    for w in teachers:
        p = 1 / (1 + np.exp(-_logit(x, w)))
        labels = np.where((labels < 0) & (np.maximum(p, 1 - p) >= sure), p >= 0.5, labels)
    return labels


def _taught_sums(unlabelled: DataFrame, models: list[np.ndarray], teachers: list[list[np.ndarray]],
                 sure: float) -> list[np.ndarray]:
    """Newton sums of each view over all documents that the other view labels."""
    def add(batches):
        total = [np.zeros((len(w), len(w) + 1)) for w in models]
        for batch in batches:
            if batch.num_rows:
                views = _both_views(batch)
                for i, x in enumerate(views):
                    y = _told(views[1 - i], teachers[1 - i], sure)
                    total[i] += _newton_sums(x[y >= 0], y[y >= 0], models[i])
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.concatenate([t.ravel() for t in total])], pa.list_(pa.float64()))], ["sums"])

    rows = unlabelled.mapInArrow(add, "sums array<double>").select(F.posexplode("sums")).groupBy(
        "pos").agg(F.sum("col").alias("value")).toArrow()
    flat = np.zeros(sum(len(w) * (len(w) + 1) for w in models))
    flat[rows["pos"].to_numpy()] = rows["value"].to_numpy()
    cut = len(models[0]) * (len(models[0]) + 1)
    return [part.reshape(len(w), -1) for part, w in zip((flat[:cut], flat[cut:]), models)]


def fit_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 8000,
                rounds: int = 3, sure: float = 0.98, steps: int = 4) -> QualityModel:
    """Co-train on ``labels`` (doc_id, quality 0/1) and all unlabelled documents.

    At most ``max_labels`` labelled documents are used, picked by the hash of
    their id; their measures, not their texts, reach the driver.  A fifth of
    them only calibrates.  In each round a view passes on all the other
    documents of which it is ``sure``, and both views are refitted by up to
    ``steps`` Newton steps from where they stood.  Without labels of both
    classes, all documents are taken for good.
    """
    picked = (labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
              .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(5))))
    rows = checkpointed(_views(docs).join(F.broadcast(picked), "doc_id", "left").mapInArrow(
        _measured, "label int, fold long, source_bucket int, lang_bucket int, n_chars double, "
                   "measures array<double>"))
    table = rows.filter("label IS NOT NULL").toArrow()
    y, fold = table["label"].to_numpy(), table["fold"].to_numpy()
    held, known = fold == 0, fold > 0
    if len(set(y[known])) < 2 or len(set(y[held])) < 2:
        held = known = y >= 0
    if len(set(y[known])) < 2:
        return QualityModel(np.zeros(TEXT_MEASURES + 1), np.zeros(META_BUCKETS + 2), np.array([0., 0., 5.]))
    views = _both_views(table.combine_chunks().to_batches()[0])
    models = [_fit(x[known], y[known]) for x in views]
    teachers, unlabelled = [[], []], rows.filter("label IS NULL")
    for _ in range(rounds):
        for past, w in zip(teachers, models):
            past.append(w)
        for _ in range(steps):
            sums = _taught_sums(unlabelled, models, teachers, sure)
            moves = [_newton_step(w, s + _newton_sums(x[known], y[known], w))
                     for w, s, x in zip(models, sums, views)]
            models = [w + move for w, move in zip(models, moves)]
            if max(np.abs(move).max() for move in moves) < 1e-3:
                break
    z = np.column_stack([_logit(x, w) for x, w in zip(views, models)])
    return QualityModel(*models, _fit(z[held], y[held], 0.1))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` rows as doc_id, text_score, meta_score and score (1: good).

    Scores are between 0 and 1.  Nulls count as an empty text, as a source or
    language of their own, and as a declared length of 0.
    """
    def score(batches):
        for batch in text_slices(batches):
            scores = model.scores(text_features(batch.column("text")), _meta_features(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(s) for s in scores]],
                ["doc_id", "text_score", "meta_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _views(docs).mapInArrow(
        score, f"doc_id {kind}, text_score double, meta_score double, score double")
