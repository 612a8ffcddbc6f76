"""Forecast files, by which the forecasting job hands its prices to the signal job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a forecast file and their types.
FORECAST_FILE = {"ticker": "string", "date": "date", "predicted_price": "double", "current_price": "double"}


def write_forecast_file(forecasts: DataFrame, path: str) -> None:
    """Replace the CSV files at ``path`` with ``forecasts`` (symbol, date and both prices)."""
    (forecasts.withColumnRenamed("symbol", "ticker").select(*FORECAST_FILE)
     .write.mode("overwrite").option("header", True).csv(path))


def read_forecast_file(spark: SparkSession, path: str) -> DataFrame:
    """Forecasts with ``price_direction``, the predicted change of the price.

    Columns are found by their names, in any order; further ones are ignored.  A
    file that lacks one of the four is an error.
    """
    raw = spark.read.option("header", True).csv(path)
    missing = [c for c in FORECAST_FILE if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    typed = raw.select(*[F.col(c).cast(t).alias(c) for c, t in FORECAST_FILE.items()])
    return typed.select(F.col("ticker").alias("symbol"), "date", "current_price", "predicted_price",
                        (F.col("predicted_price") - F.col("current_price")).alias("price_direction"))
