"""Forecast scoring: realised next closes and per-symbol error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.sequences import CLOSE_FEATURES, SEQUENCE_LENGTH, scaled, windows
from marketlens.operators.series import by_symbol
from marketlens.operators.signals import latest_forecasts


def next_bar_close(forecasts: DataFrame, clean_bars: DataFrame,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Close of the first clean bar dated after each forecast's date.

    An as-of lookup written as one ordered pass per symbol: forecasts and
    bars are unioned and ordered from the newest to the oldest (a forecast
    before the bars of its date), so the nearest later bar is the last bar among
    the preceding rows; that running frame is evaluated incrementally.  Of
    several bars on that next date, the first by time counts.
    """
    carry = list(carry)
    f = forecasts.select("symbol", "date", "predicted_price", *carry,
                         F.lit(0).alias("is_bar"), F.lit(None).cast("timestamp").alias("ts"),
                         F.lit(None).cast("struct<close:double>").alias("bar"))
    b = clean_bars.select("symbol", "date", F.lit(None).cast("double").alias("predicted_price"),
                          *[F.lit(None).cast(forecasts.schema[c].dataType).alias(c)
                            for c in carry],
                          F.lit(1).alias("is_bar"), "ts", F.struct("close").alias("bar"))
    w = (Window.partitionBy("symbol").orderBy(F.desc("date"), "is_bar", F.desc("ts"))
         .rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.last("bar", ignorenulls=True).over(w)
    return (f.unionByName(b).select("symbol", "date", "predicted_price", *carry, "is_bar",
                                    nxt.alias("next_bar"))
            .where(F.col("is_bar") == 0)
            .select("symbol", "date", "predicted_price", *carry,
                    F.col("next_bar.close").alias("actual")))


def error_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                  key: str = "symbol") -> DataFrame:
    """Per key: rmse, mae, mape (percent, over non-zero actuals), r2 and samples."""
    a, p = F.col(actual), F.col(predicted)
    err = a - p
    sstot = F.var_pop(a) * F.count(F.lit(1))
    ssres = F.sum(err * err)
    r2 = F.when(sstot == 0, F.lit(0.0)).otherwise(F.lit(1.0) - ssres / sstot)
    return df.groupBy(key).agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(100.0) * F.avg(F.when(a != 0, F.abs(err) / F.abs(a)))).alias("mape"),
        r2.alias("r2"),
        F.count(F.lit(1)).alias("samples"),
    )


def forecast_accuracy(forecasts: DataFrame, clean_bars: DataFrame) -> DataFrame:
    """Per-symbol error of the latest stored forecasts against the next close."""
    latest = latest_forecasts(forecasts).where(F.col("predicted_price").isNotNull())
    scored = next_bar_close(latest, clean_bars).where(F.col("actual").isNotNull())
    return error_metrics(scored.withColumnRenamed("predicted_price", "predicted"))


def forecast_skill(forecasts: DataFrame, clean_bars: DataFrame) -> DataFrame:
    """Per symbol: error of the stored forecasts beside predicting no change.

    Both are scored on the same rows - the latest forecast per (symbol,
    date) with a prediction and a realised next close - and the no-change
    forecast is the close the model saw (``current_price``).  ``skill`` is
    1 - rmse / naive_rmse (NULL when the naive error is 0), so a model that
    adds nothing over the last close scores 0 or below.
    """
    latest = latest_forecasts(forecasts).where(F.col("predicted_price").isNotNull())
    scored = next_bar_close(latest, clean_bars, ["current_price"]).where(
        F.col("actual").isNotNull())
    a = F.col("actual")
    err, naive = a - F.col("predicted_price"), a - F.col("current_price")
    per = scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(naive)).alias("naive_mae"),
    )
    rmse, base = F.col("rmse"), F.col("naive_rmse")
    return per.select(
        "symbol", "samples", "rmse", "naive_rmse", "mae", "naive_mae",
        F.when(base != 0, F.lit(1.0) - rmse / base).alias("skill"),
        (rmse < base).alias("beats_naive"),
    )


def _alphabetical_extreme(value: Column, sign: float) -> Column:
    return F.min_by("symbol", F.struct((F.lit(sign) * value).alias("k"), F.col("symbol")))


def metrics_summary(metrics: DataFrame, forecast_symbols: DataFrame) -> DataFrame:
    """One row: metric means, best and worst symbol by RMSE, evaluated and skipped."""
    m = metrics.agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.avg("rmse").alias("mean_rmse"),
        F.avg("mae").alias("mean_mae"),
        F.avg("mape").alias("mean_mape"),
        F.avg("r2").alias("mean_r2"),
        _alphabetical_extreme(F.col("rmse"), 1.0).alias("best_symbol"),
        _alphabetical_extreme(F.col("rmse"), -1.0).alias("worst_symbol"),
    )
    skipped = (forecast_symbols.select("symbol").distinct()
               .join(metrics.select("symbol"), "symbol", "left_anti")
               .agg(F.count(F.lit(1)).alias("skipped")))
    return m.crossJoin(skipped).select(
        "evaluated", "skipped", "mean_rmse", "mean_mae", "mean_mape", "mean_r2",
        "best_symbol", "worst_symbol")


# A next-close model: least squares on summary features of the 60-bar window.
# The sufficient statistics (sums of feature products) are ordinary grouped
# aggregates; only the small per-symbol solve runs in Python.
MODEL_KIND = "window-linear-v1"
WINDOW_FEATURES = ["bias", "close_last", "close_mean5", "close_mean20", "close_mean60",
                   "high_last", "low_last", "volume_last"]
CLOSE_MEANS = (5, 20, 60)


def forecast_samples(scaled_bars: DataFrame) -> DataFrame:
    """One sample per bar with 60 earlier ones; ``x`` holds their WINDOW_FEATURES.

    The features are window aggregates over the scaled bars, so the 60 bars
    themselves are never copied into a sample.
    """
    w = by_symbol()
    value = lambda name: F.coalesce(F.col(f"_s_{name}"), F.lit(0.0))
    last = lambda name: F.lag(value(name), 1).over(w)
    means = [F.avg(value("close")).over(w.rowsBetween(-k, -1)) for k in CLOSE_MEANS]
    x = F.array(F.lit(1.0), last("close"), *means, last("high"), last("low"), last("volume"))
    return windows(scaled_bars, CLOSE_FEATURES, x=x)


def latest_windows(filled: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each symbol's last 60 bars as model input: symbol, ts, close, its bounds and ``x``.

    ``bounds`` are the saved ones, per symbol and feature.  Symbols without
    bounds or with fewer bars are left out.
    """
    position = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("ts")))
    last = filled.withColumn("_r", position).where(F.col("_r") <= SEQUENCE_LENGTH)
    limits = bounds.groupBy("symbol").agg(*[
        F.max_by(F.struct("min_value", "max_value"), F.col("feature") == f).alias(f"_b_{f}") for f in CLOSE_FEATURES])
    value = {f: F.coalesce(scaled(F.col(f).cast("double"), F.col(f"_b_{f}.min_value"), F.col(f"_b_{f}.max_value")),
                           F.lit(0.0)) for f in CLOSE_FEATURES}
    newest = lambda c: F.max_by(c, "ts")
    means = [F.avg(F.when(F.col("_r") <= k, value["close"])) for k in CLOSE_MEANS]
    return last.join(limits, "symbol").groupBy("symbol").agg(
        F.max("ts").alias("ts"), newest(F.col("close").cast("double")).alias("close"),
        F.first("_b_close").alias("bounds"), F.count(F.lit(1)).alias("n"),
        F.array(F.lit(1.0), newest(value["close"]), *means, newest(value["high"]), newest(value["low"]),
                newest(value["volume"])).alias("x")).where(F.col("n") == SEQUENCE_LENGTH).drop("n")


def fit_forecasters(train: DataFrame) -> DataFrame:
    """One least-squares next-close model per symbol from its training samples.

    Columns: symbol, train_samples, train_mse (scaled units), model (binary
    JSON holding the coefficients).  A fit that would not beat the mean of
    the targets falls back to that mean, so the training error never
    exceeds the targets' variance.
    """
    k = len(WINDOW_FEATURES)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    f, y = F.col("x"), F.col("y_scaled")
    stats = train.where(y.isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"),
        F.array(*[F.sum(f[i] * f[j]) for i, j in pairs]).alias("a"),
        F.array(*[F.sum(f[i] * y) for i in range(k)]).alias("b"))
    schema = "symbol string, train_samples bigint, train_mse double, model binary"
    names = list(WINDOW_FEATURES)

    # Self-contained so that workers need not import this package.
    def solve(batches):
        import json

        import numpy as np
        import pandas as pd

        rows, cols = np.array(pairs).T
        for pdf in batches:
            if pdf.empty:
                continue
            a = np.zeros((len(pdf), k, k))
            a[:, rows, cols] = a[:, cols, rows] = np.stack(pdf["a"])
            b, n = np.stack(pdf["b"]), pdf["n"].to_numpy(float)
            mean, square = pdf["sy"].to_numpy() / n, pdf["syy"].to_numpy() / n
            w = np.einsum("sij,sj->si", np.linalg.pinv(a, hermitian=True), b)
            mse = square + (np.einsum("si,sij,sj->s", w, a, w) - 2 * (w * b).sum(1)) / n
            var = np.maximum(square - mean ** 2, 0.0)
            flat = ~np.isfinite(mse) | (mse > var)
            w[flat] = 0
            w[flat, 0] = mean[flat]
            blobs = [json.dumps({"kind": MODEL_KIND, "features": names, "coef": c}).encode() for c in w.tolist()]
            yield pd.DataFrame({"symbol": pdf["symbol"], "train_samples": pdf["n"],
                                "train_mse": np.maximum(np.where(flat, var, mse), 0.0), "model": blobs})

    return stats.mapInPandas(solve, schema)


def model_coefficients(models: DataFrame) -> DataFrame:
    """Decode the stored model blobs back to coefficient arrays (JVM side)."""
    spec = "struct<kind:string,features:array<string>,coef:array<double>>"
    return models.select("symbol", F.from_json(F.col("model").cast("string"), spec)
                         .getField("coef").alias("coef"))


def predict_scaled(samples: DataFrame, models: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``prediction`` (scaled) to samples of symbols that have a model.

    With ``how="left"`` the samples of other symbols stay, without prediction.
    """
    joined = samples.join(model_coefficients(models), "symbol", how)
    dot = sum((F.col("x")[i] * F.col("coef")[i] for i in range(1, len(WINDOW_FEATURES))),
              F.col("x")[0] * F.col("coef")[0])
    return joined.withColumn("prediction", dot).drop("coef")
