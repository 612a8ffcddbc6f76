"""Forecasting products: scaling state, window samples, models, forecasts, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_date
from marketlens.operators import forecast as fc
from marketlens.operators import market_model as mm
from marketlens.operators import sequences as sq
from marketlens.plans.loaders import checkpointed, filled_bar_table, saved_table, state_dir, written
from marketlens.plans.sentiment import market_feature_rows
from marketlens.session import output_dir
from marketlens.sources.forecast_files import read_forecast_file, write_forecast_file


def scaler_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol bounds of high, low, close and volume, written keyed by symbol."""
    bounds = sq.scaler_bounds(filled_bar_table(spark, root))
    return written(bounds, state_dir(spark, root, "scaler_bounds"))


def close_sequence_rows(spark: SparkSession, root: str) -> DataFrame:
    return sq.close_sequences(filled_bar_table(spark, root))


def close_sequences(spark: SparkSession, root: str) -> DataFrame:
    """60-bar scaled windows with the next scaled close, split 80/20 in time."""
    return close_sequence_rows(spark, root).select(
        "symbol", "ts", "x", F.col("y_scaled").alias("y"), "split")


def feature_sequences(spark: SparkSession, root: str) -> DataFrame:
    """60-bar scaled market-feature windows with the unscaled next close."""
    return sq.feature_sequences(market_feature_rows(spark, root))


def forecast_sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of the windows of ``close_sequences``, with the same targets and split."""
    bars = sq.with_window_scaling(filled_bar_table(spark, root), sq.CLOSE_FEATURES)
    return fc.forecast_samples(bars)


def _models(samples: DataFrame) -> DataFrame:
    return fc.fit_forecasters(samples.where(F.col("split") == "train"))


def fit_forecasters(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol next-close models fitted on training windows, written by symbol."""
    return written(_models(forecast_sample_rows(spark, root)), state_dir(spark, root, "forecast_models"))


def predict_prices(spark: SparkSession, root: str) -> DataFrame:
    """Next-close forecasts for validation windows, in price units."""
    samples = checkpointed(forecast_sample_rows(spark, root))
    scored = fc.predict_scaled(samples.where(F.col("split") == "validation"), _models(samples))
    out = scored.select(
        "symbol", utc_date("input_ts").alias("date"),
        sq.unscaled(F.col("prediction"), F.col("_close_min"), F.col("_close_max"))
        .alias("predicted_price"),
        F.col("input_close").alias("current_price"))
    return written(out, output_dir(spark, "forecasts"))


def next_close_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's next, still unknown close, exported for the signal job and read back.

    Models and bounds are loaded as they were saved; only a first run makes them.
    """
    models = saved_table(spark, state_dir(spark, root, "forecast_models"), lambda: fit_forecasters(spark, root))
    bounds = saved_table(spark, state_dir(spark, root, "scaler_bounds"), lambda: scaler_bounds(spark, root))
    latest = fc.latest_windows(filled_bar_table(spark, root, sq.CLOSE_FEATURES), bounds)
    forecasts = fc.predict_scaled(latest, models).select(
        "symbol", utc_date("ts").alias("date"), F.col("close").alias("current_price"),
        sq.unscaled(F.col("prediction"), F.col("bounds.min_value"), F.col("bounds.max_value"))
        .alias("predicted_price"))
    path = state_dir(spark, root, "next_close_forecasts")
    write_forecast_file(forecasts, path)
    return read_forecast_file(spark, path)


def forecast_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Validation error of per-symbol models trained on the first 80% of windows.

    Scaling bounds come from the bars of training windows only.  A symbol too
    short for a training window is judged by its last known close.
    """
    samples = checkpointed(fc.forecast_samples(sq.scaled_on_train(filled_bar_table(spark, root))))
    scored = fc.predict_scaled(samples.where(F.col("split") == "validation"), _models(samples), "left")
    predicted = sq.unscaled(F.col("prediction"), F.col("_close_min"), F.col("_close_max"))
    prices = scored.select("symbol", F.col("y_raw").alias("actual"),
                           F.coalesce(predicted, "input_close").alias("predicted"))
    metrics = fc.error_metrics(prices.where(F.col("actual").isNotNull()))
    path = output_dir(spark, "forecast_evaluation")
    metrics.orderBy("rmse", "symbol").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(metrics.schema).parquet(path)


def market_model_evaluation(spark: SparkSession, root: str, target: str = "close",
                            horizons: tuple[int, ...] = mm.HORIZONS) -> DataFrame:
    """Validation error of the market model per symbol and horizon, beside no change.

    The models are saved and scored as loaded; the metrics are written as a table.
    """
    windows = checkpointed(mm.market_windows(market_feature_rows(spark, root), target, horizons))
    models = written(mm.fit_market_model(windows, horizons), output_dir(spark, "market_models"))
    return written(mm.market_model_errors(windows, models), output_dir(spark, "market_model_metrics"))
