"""Whitening of embeddings along their principal axes.

Every partition keeps the axes of its vectors up to date by rank-one updates.
The partitions' spectra are merged in a tree, again by rank-one updates.  The
merged axes span the whole space, so one more pass that measures the covariance
along them gives the principal axes to full precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import checkpointed
from marketlens.llm.spectrum import Spectrum

SCALE = 256
# Entries from 2**52 on have no exact place on the whole-number grid.
LARGEST = 2.0 ** 52
# Spectra merged by one task at a time.
FAN_IN = 16
_SPECTRUM = "part long, n long, mean array<double>, `values` array<double>, `vectors` array<double>"


def on_grid(vector: Column, scale: int = SCALE) -> Column:
    """The vector in whole steps of 1 / ``scale``; null unless all entries are numbers."""
    steps = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = F.forall(steps, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    return F.when(usable & (F.size(steps) > 0), F.transform(steps, lambda c: F.floor(c)))


def _matrix(column: pa.Array) -> np.ndarray:
    """An array column whose rows are equally long, as a matrix."""
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(column), len(entries) // max(len(column), 1))


def _row(part: int, s: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"part": part, "n": s.n, "mean": s.mean, "values": s.values,
                                        "vectors": s.vectors.ravel()}])


def _spectra(size: int):
    def run(batches):
        spectrum = Spectrum(size)
        for batch in batches:
            for x in _matrix(batch.column("x")).astype(float):
                spectrum.add(x)
        if spectrum.n:
            yield _row(TaskContext.get().partitionId(), spectrum)
    return run


def _merged(size: int):
    def run(table: pa.Table) -> pa.Table:
        spectrum = Spectrum(size)
        for r in table.sort_by("part").to_pylist():
            spectrum.merge(r["n"], np.array(r["mean"]), np.array(r["values"]),
                           np.array(r["vectors"]).reshape(size, size))
        return pa.Table.from_batches([_row(r["part"] // FAN_IN, spectrum)])
    return run


def incremental_axes(fit: DataFrame, size: int) -> np.ndarray:
    """Principal axes of the vectors ``x``, as columns, to nearly full precision."""
    spectra = checkpointed(fit.select("x").mapInArrow(_spectra(size), _SPECTRUM))
    most = spectra.agg(F.max("part")).first()[0]
    while most:
        spectra = spectra.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(_merged(size), _SPECTRUM)
        most //= FAN_IN
    return np.linalg.qr(np.array(spectra.first()["vectors"]).reshape(size, size))[0]


def covariance_along(fit: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of ``fit`` along the columns of ``axes``, centred first."""
    def run(batches):
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                y = (n * _matrix(batch.column("x").slice(a, 4096)) - sums) / n @ axes
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "v"])

    cells = fit.select("x").mapInArrow(run, "i long, v double").groupBy("i").agg(F.sum("v")).collect()
    out = np.zeros(axes.shape[1] ** 2)
    for i, v in cells:
        out[i] = v / n
    return out.reshape(axes.shape[1], axes.shape[1])


@dataclass
class Whitening:
    """Principal axes of ``n`` distinct vectors whose entries add up to ``sums``.

    ``axes`` are scaled so that vectors have variance 1 along each; ``explained``
    is each one's share of the variance, and ``error`` the greatest difference
    of the covariance along the axes from the identity.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    error: float


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on each distinct vector ``x`` of ``vectors`` once.

    Axes without variance are left out, so there may be fewer than
    ``components``.  None if there are no vectors.  A matrix as wide as the
    vectors reaches the driver, never the vectors themselves.
    """
    fit = checkpointed(vectors.select("x").distinct())
    n = fit.count()
    if not n:
        return None
    cells = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).collect()
    sums = np.zeros(len(cells), np.int64)
    for pos, s in cells:
        sums[pos] = s
    basis = incremental_axes(fit, len(sums))
    values, turn = np.linalg.eigh(covariance_along(fit, n, sums, basis))
    order = np.argsort(-values)[:components]
    order = order[values[order] > len(sums) * np.finfo(float).eps * max(values.max(), 0)]
    axes = basis @ turn[:, order] / np.sqrt(values[order])
    apart = covariance_along(fit, n, sums, axes) - np.eye(len(order))
    return Whitening(n, sums, axes, values[order] / values.sum(), float(np.abs(apart).max(initial=0)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each vector's ``deviation`` from the mean and its ``whitened`` coordinates.

    ``deviation`` is the exact squared length of n * x - sums, or null where
    that exceeds a long.
    """
    def run(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 4096):
                part = batch.slice(a, 4096)
                # Whole numbers may wrap around on the way; a sum that fits is right again.
                apart = model.n * _matrix(part.column("x")) - model.sums
                exact = (apart * apart).sum(1)
                fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63
                y = apart / model.n @ model.axes
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id"), pa.array(exact, mask=~fits),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()),
                                             pa.array(y.ravel()))], ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(
        run, f"vec_id {kind}, deviation long, whitened array<double>")


def whitened_embeddings(embeddings: DataFrame, components: int = 4, scale: int = SCALE) -> DataFrame:
    """Whiten ``embeddings`` (vec_id, embedding) along their first principal axes.

    Returns per vector and component (from 1, by falling variance): vec_id,
    component, n, deviation, whitened, explained and identity_error.  Left out
    are vectors that are null, empty or hold null, infinite, undefined or huge
    entries, and those whose length is not the most frequent one (the greater
    on a tie).  Repeated rows are whitened each, but fitted once.  Other columns
    are not read, and an empty table gives an empty result.
    """
    vectors = embeddings.select("vec_id", on_grid(F.col("embedding"), scale).alias("x")).filter("x IS NOT NULL")
    sizes = vectors.groupBy(F.size("x").alias("size")).count()
    size = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    vectors = vectors.filter(F.size("x") == (size["size"] if size else 0))
    model = fit_whitening(vectors, components)
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("i")).alias("explained"),
        F.lit(model.error).alias("identity_error"))
