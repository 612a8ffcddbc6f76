"""Sliding-window samples for the forecasting models.

Windows are built last, from projected feature columns, with
``collect_list`` over a 60-row frame of the per-symbol window: the rows are
already partitioned by symbol, so the 60-fold larger samples are produced
in place and never shuffled.  Per-symbol scaling bounds are whole-partition
window aggregates of the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.series import by_symbol, whole

SEQUENCE_LENGTH = 60
TRAIN_SHARE = 0.8
CLOSE_FEATURES = ["high", "low", "close", "volume"]
MARKET_SEQUENCE_FEATURES = [
    "open", "high", "low", "close", "volume", "ma_5", "ma_10", "ma_20", "ma_50", "rsi",
    "macd", "macd_signal", "bb_upper", "bb_middle", "bb_lower", "price_change",
    "price_change_5d", "price_change_20d", "volume_ratio",
    "sentiment_mean", "sentiment_std", "sentiment_count",
    "positive_mean", "positive_std", "positive_count",
    "negative_mean", "negative_std", "negative_count",
]


def scaler_bounds(filled: DataFrame, features: Sequence[str] = CLOSE_FEATURES) -> DataFrame:
    """Per symbol and feature: least and greatest value over the whole history."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                      for f in features])
    stacked = filled.select("symbol", F.explode(pairs).alias("p"))
    return stacked.groupBy("symbol", F.col("p.feature").alias("feature")).agg(
        F.min("p.v").alias("min_value"), F.max("p.v").alias("max_value"))


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); 0 when the range is 0."""
    return F.when(hi == lo, F.when(x.isNotNull(), F.lit(0.0))).otherwise((x - lo) / (hi - lo))


def unscaled(y: Column, lo: Column, hi: Column) -> Column:
    """y * (hi - lo) + lo, a zero range counting as 1."""
    rng = hi - lo
    return y * F.when(rng == 0, F.lit(1.0)).otherwise(rng) + lo


def with_window_scaling(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature by its per-symbol min and max (whole history)."""
    w = whole()
    cols = {f: scaled(F.col(f).cast("double"), F.min(f).over(w).cast("double"),
                      F.max(f).over(w).cast("double")) for f in features}
    extra = {
        "_close_min": F.min("close").over(w).cast("double"),
        "_close_max": F.max("close").over(w).cast("double"),
    }
    return df.select(
        "symbol", "ts", F.col("close").cast("double").alias("_close_raw"),
        *[c.alias(f"_s_{f}") for f, c in cols.items()],
        *[c.alias(n) for n, c in extra.items()])


def windows(scaled_df: DataFrame, features: Sequence[str], length: int = SEQUENCE_LENGTH,
            train_share: float | None = TRAIN_SHARE, x: Column | None = None) -> DataFrame:
    """One sample per target row with ``length`` earlier rows as input.

    Columns: symbol, ts (target), x, y_scaled, y_raw, input_ts, input_close,
    close bounds, sample index k and (optionally) the chronological split.
    ``x`` replaces the rows themselves, for models that need only a summary.
    """
    w = by_symbol()
    frame = w.rowsBetween(-length, -1)
    row = F.array(*[F.col(f"_s_{f}") for f in features])
    pos = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(whole())
    samples = scaled_df.select(
        "symbol", "ts",
        (F.collect_list(row).over(frame) if x is None else x).alias("x"),
        F.col("_s_close").alias("y_scaled"),
        F.col("_close_raw").alias("y_raw"),
        F.lag("ts", 1).over(w).alias("input_ts"),
        F.lag("_close_raw", 1).over(w).alias("input_close"),
        "_close_min", "_close_max",
        (pos - length).alias("k"),
        (n - length).alias("m"),
    ).where(F.col("k") >= 0)
    if train_share is not None:
        cut = F.floor(F.lit(train_share) * F.col("m"))
        samples = samples.withColumn(
            "split", F.when(F.col("k") < cut, "train").otherwise("validation"))
    return samples


def close_sequences(filled: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Scaled (high, low, close, volume) windows with the next scaled close."""
    s = with_window_scaling(filled, CLOSE_FEATURES)
    return windows(s, CLOSE_FEATURES, length)


def feature_sequences(features: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Scaled market-feature windows with the unscaled next close."""
    s = with_window_scaling(features, MARKET_SEQUENCE_FEATURES)
    return windows(s, MARKET_SEQUENCE_FEATURES, length, train_share=None).select(
        "symbol", "ts", "x", F.col("y_raw").alias("y"))


def rows_of_training_windows(filled: DataFrame, length: int = SEQUENCE_LENGTH,
                             train_share: float = TRAIN_SHARE) -> DataFrame:
    """Flag the bars that belong to a training window (inputs or target)."""
    w = by_symbol()
    pos = F.row_number().over(w) - 1
    m = F.count(F.lit(1)).over(whole()) - length
    cut = F.floor(F.lit(train_share) * m)
    return filled.withColumn("_in_train", pos < cut + length)


def scaled_on_train(filled: DataFrame, length: int = SEQUENCE_LENGTH,
                    train_share: float = TRAIN_SHARE) -> DataFrame:
    """Closes, highs, lows and volumes scaled by the bounds of training-window bars only."""
    flagged = rows_of_training_windows(filled, length, train_share)
    w = whole()
    cols = {}
    for f in CLOSE_FEATURES:
        x = F.col(f).cast("double")
        train_x = F.when(F.col("_in_train"), x)
        cols[f] = scaled(x, F.min(train_x).over(w), F.max(train_x).over(w))
    train_close = F.when(F.col("_in_train"), F.col("close").cast("double"))
    return flagged.select(
        "symbol", "ts", F.col("close").cast("double").alias("_close_raw"),
        *[c.alias(f"_s_{f}") for f, c in cols.items()],
        F.min(train_close).over(w).alias("_close_min"),
        F.max(train_close).over(w).alias("_close_max"))
