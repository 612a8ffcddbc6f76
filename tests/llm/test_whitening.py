"""Whitening against a decomposition of all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm.spectrum import Spectrum
from marketlens.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int"


@pytest.mark.parametrize("size, rows, kind", [(1, 9, ""), (6, 80, ""), (24, 10, ""), (24, 300, "steps"),
                                              (12, 200, "equal")])
def test_updates_keep_the_scatter(size, rows, kind):
    random = np.random.default_rng(5)
    x = random.normal(size=(rows, size)) * np.linspace(1, 40, size)
    if kind == "steps":
        x = np.floor(x / 20)
    if kind == "equal":
        x[:, 3], x[:, 7] = x[:, 4], 0
    first, second = Spectrum(size), Spectrum(size)
    for v in x[:rows // 3]:
        first.add(v)
    for v in x[rows // 3:]:
        second.add(v)
    first.merge(second.n, second.mean, second.values, second.vectors)
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    np.testing.assert_allclose(first.vectors * first.values @ first.vectors.T, scatter,
                               atol=1e-12 * np.abs(scatter).max())
    np.testing.assert_allclose(first.vectors.T @ first.vectors, np.eye(size), atol=1e-12)
    np.testing.assert_allclose(first.mean, x.mean(0), atol=1e-12)


def test_whitened_vectors_equal_a_full_decomposition(spark):
    """Made-up vectors: a third are copies of one, and some cannot be used."""
    random = np.random.default_rng(6)
    vectors = random.normal(size=(400, 8)) * np.arange(1, 9) / 8
    vectors[:130] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1e38] * 8]
    df = spark.createDataFrame(rows + [(1000 + i, v, 0) for i, v in enumerate(odd)], SCHEMA)
    got = whitened_embeddings(df.repartition(20)).toPandas().sort_values(["component", "vec_id"])
    assert len(got) == 4 * 400 and got.vec_id.max() == 399
    x = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert (got.n == n).all() and got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9
    for k, (_, part) in enumerate(got.groupby("component"), 1):
        assert (part.deviation.values == ((n * x - sums) ** 2).sum(1)).all()
        want = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        np.testing.assert_allclose(part.whitened * np.sign(part.whitened.iloc[0] * want[0]), want, atol=1e-9)
        np.testing.assert_allclose(part.explained, values[-k] / values.sum(), rtol=1e-9)


def test_few_vectors(spark):
    assert whitened_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    assert whitened_embeddings(one).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0], 0), (None, [3.0, 2.0], 0)], SCHEMA)
    assert sorted(abs(r.whitened) for r in whitened_embeddings(line).collect()) == pytest.approx([1, 1])
