"""The market model: values several bars ahead from 60 rows of market features.

One linear model per horizon serves all symbols.  Each window is described in
its own terms - how far the latest values lie from the window's mean, in its
deviations - so symbols of any price level share it, also those with a short
history.  Fitting needs one pass: tasks add up products of the inputs over the
training windows, and only those sums, whose size depends on the number of
inputs, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.sequences import MARKET_SEQUENCE_FEATURES, SEQUENCE_LENGTH, TRAIN_SHARE

HORIZONS = (1, 5, 20)
# Each feature enters as the means of its latest 1, 5 and 20 rows.
SPANS = (1, 5, 20)
# Moves beyond this share of the price, such as splits, count as this in training.
LARGEST_MOVE = 0.25
RIDGE = 1.0
# Digits kept of a coefficient, so that the order of partial sums never shows.
DIGITS = 9


def market_windows(features: DataFrame, target: str = "close", horizons: Sequence[int] = HORIZONS,
                   length: int = SEQUENCE_LENGTH,
                   columns: Sequence[str] = MARKET_SEQUENCE_FEATURES) -> DataFrame:
    """One row per symbol and window of ``length`` rows that some horizon can judge.

    Returns symbol, k (the window's number from 0), n (the symbol's rows),
    ``now`` (the target column in the window's last row), ``later`` (its value
    each horizon ahead, null beyond the end) and the inputs ``x``.  A symbol's
    rows meet in one task; the calendar bounds their number.
    """
    columns, horizons = list(columns), list(horizons)

    def describe(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        n = len(table)
        k = np.arange(max(n - length + 1 - min(horizons), 0))
        value = table["_target"].to_numpy()
        x = np.zeros((len(k), 0), np.float32)
        if len(k):
            rows = np.stack([table[c].to_numpy().astype(float) for c in columns], 1)
            views = np.lib.stride_tricks.sliding_window_view(rows, length, axis=0)[:len(k)]
            middle, spread = views.mean(2), views.std(2)
            # A flat window has deviations of rounding size only.
            flat = spread <= 1e-9 * np.abs(middle)
            apart = [np.where(flat, 0, (views[:, :, -s:].mean(2) - middle) / np.where(flat, 1, spread))
                     for s in SPANS]
            x = np.nan_to_num(np.concatenate(apart, 1), posinf=0, neginf=0).astype(np.float32)
        at = k[:, None] + length - 1 + np.array(horizons)
        later = pa.array(value[np.minimum(at, n - 1)].ravel(), mask=(at >= n).ravel())
        lists = lambda values, width: pa.ListArray.from_arrays(
            pa.array(np.arange(len(k) + 1) * width, pa.int32()), values)
        return pa.table({
            "symbol": table["symbol"].combine_chunks()[:1].take(pa.array(np.zeros(len(k), int))),
            "k": k, "n": np.full(len(k), n), "now": value[k + length - 1],
            "later": lists(later, len(horizons)), "x": lists(pa.array(x.ravel()), x.shape[1])})

    rows = features.select("symbol", "ts", F.col(target).cast("double").alias("_target"), *columns)
    return rows.groupBy("symbol").applyInArrow(
        describe, "symbol string, k long, n long, now double, later array<double>, x array<float>")


def _by_horizon(windows: DataFrame, horizons: Sequence[int], length: int, share: float) -> DataFrame:
    """Add ``train``: per horizon, true for training samples and false for validation ones.

    It is null for windows without a value that far ahead, and for symbols with a
    single sample, which can't do both.
    """
    def part(h: int) -> Column:
        m = F.col("n") - (length - 1) - h
        return F.when((m >= 2) & (F.col("k") < m), F.col("k") < F.floor(F.lit(share) * m))
    return windows.withColumn("train", F.array(*map(part, horizons)))


def _inputs(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("x").flatten().to_numpy()
    return flat.reshape(batch.num_rows, len(flat) // max(batch.num_rows, 1)).astype(float)


def fit_market_model(windows: DataFrame, horizons: Sequence[int] = HORIZONS, length: int = SEQUENCE_LENGTH,
                     share: float = TRAIN_SHARE, ridge: float = RIDGE) -> DataFrame:
    """Fit one ridge regression per horizon on the first ``share`` of each symbol's samples.

    Returns horizon, samples, intercept and coefficients.  It predicts the move
    as a share of the present value.  Without training samples the model
    predicts no change.
    """
    horizons = list(horizons)

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            x, now = _inputs(batch), batch.column("now").to_numpy()
            train, later = batch.column("train").to_pylist(), batch.column("later").to_pylist()
            for j, h in enumerate(horizons):
                value = np.array([r[j] for r in later], float)
                with np.errstate(all="ignore"):
                    move = value / now - 1
                use = np.array([bool(r[j]) for r in train], bool) & np.isfinite(move)
                a = np.column_stack([np.ones(use.sum()), x[use],
                                     np.clip(move[use], -LARGEST_MOVE, LARGEST_MOVE)])
                sums[h] = sums.get(h, 0) + a.T @ a
        for h, total in sums.items():
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(total.size, h, np.int32)), pa.array(np.arange(total.size)),
                pa.array(total.ravel())], ["horizon", "i", "v"])

    cells = (_by_horizon(windows, horizons, length, share).mapInArrow(add_up, "horizon int, i long, v double")
             .groupBy("horizon", "i").agg(F.sum("v").alias("v")).toPandas())
    models = []
    for h in horizons:
        own = cells[cells.horizon == h].sort_values("i").v.to_numpy()
        size = int(len(own) ** 0.5)
        total = own.reshape(size, size)
        n = total[0, 0] if size else 0
        if not n:
            models.append((h, 0, 0.0, []))
            continue
        mean = total[0, 1:] / n
        spread = total[1:, 1:] / n - np.outer(mean, mean)
        scale = np.sqrt(np.maximum(np.diagonal(spread)[:-1], 0))
        scale[scale < 1e-9] = np.inf
        inner = spread[:-1, :-1] / np.outer(scale, scale) + ridge * np.eye(size - 2)
        weight = np.linalg.solve(inner, spread[:-1, -1] / scale) / scale
        models.append((h, int(n), round(float(mean[-1] - weight @ mean[:-1]), DIGITS),
                       np.round(weight, DIGITS).tolist()))
    return windows.sparkSession.createDataFrame(
        models, "horizon int, samples long, intercept double, coefficients array<double>")


def market_model_errors(windows: DataFrame, models: DataFrame, length: int = SEQUENCE_LENGTH,
                        share: float = TRAIN_SHARE) -> DataFrame:
    """Validation error per symbol and horizon, beside that of predicting no change.

    ``models`` has one row per horizon, in the order of ``later``.
    """
    stored = models.orderBy("horizon").collect()
    horizons = [m.horizon for m in stored]

    def predict(batches):
        for batch in batches:
            x, now = _inputs(batch), batch.column("now").to_numpy()
            train, later = batch.column("train").to_pylist(), batch.column("later").to_pylist()
            for j, m in enumerate(stored):
                use = np.flatnonzero([r[j] is False for r in train])
                move = m.intercept + (x[use] @ np.array(m.coefficients) if m.coefficients else 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column("symbol").take(pa.array(use)), pa.array(np.full(len(use), m.horizon, np.int32)),
                    pa.array([later[i][j] for i in use], pa.float64()), pa.array(now[use] * (1 + move)),
                    pa.array(now[use])], ["symbol", "horizon", "actual", "predicted", "now"])

    scored = _by_horizon(windows, horizons, length, share).mapInArrow(
        predict, "symbol string, horizon int, actual double, predicted double, now double")
    error, naive = F.col("predicted") - F.col("actual"), F.col("now") - F.col("actual")
    return scored.groupBy("symbol", "horizon").agg(
        F.count(F.lit(1)).alias("samples"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(naive * naive)).alias("naive_rmse"))
