"""The market model: samples, what it learns from, and its errors on held-back rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marketlens.operators import market_model as mm
from marketlens.plans import forecasting
from marketlens.plans.sentiment import market_feature_rows
from tests.compare import frames_equal, spark_frame


def _features(spark, series: dict[str, np.ndarray]):
    """A made-up feature table with the close and one more column."""
    parts = [pd.DataFrame({"symbol": s, "ts": pd.date_range("2024-01-01", periods=len(v)),
                           "close": v, "other": np.arange(len(v)) % 3}) for s, v in series.items()]
    return spark.createDataFrame(pd.concat(parts))


def _fit(spark, series, **kwargs):
    windows = mm.market_windows(_features(spark, series), columns=["close", "other"], **kwargs).cache()
    return windows, mm.fit_market_model(windows)


def test_errors_over_the_stated_samples(spark, sf001):
    got = spark_frame(forecasting.market_model_evaluation(spark, sf001))
    want = []
    rows = market_feature_rows(spark, sf001).select("symbol", "ts", "close").toPandas()
    for symbol, own in rows.sort_values("ts").groupby("symbol"):
        close = own.close.to_numpy()
        for h in (1, 5, 20):
            m = len(close) - 59 - h
            if m >= 2:
                k = np.arange(4 * m // 5, m) + 59
                naive = np.sqrt(np.mean((close[k + h] - close[k]) ** 2))
                want.append((symbol, h, len(k), naive))
    want = pd.DataFrame(want, columns=["symbol", "horizon", "samples", "naive_rmse"])
    frames_equal(got[list(want.columns)], want, ["symbol", "horizon"])
    assert (got.rmse >= got.mae - 1e-12).all() and (got.mae >= 0).all()
    frames_equal(spark_frame(forecasting.market_model_evaluation(spark, sf001)), got, ["symbol", "horizon"])


def test_short_histories(spark):
    series = {f"n{n}": np.linspace(5, 6, n) for n in (0, 59, 60, 61, 62, 66, 81)}
    windows, models = _fit(spark, series)
    got = {(r.symbol, r.horizon): r.samples for r in mm.market_model_errors(windows, models).collect()}
    assert got == {("n62", 1): 1, ("n66", 1): 2, ("n66", 5): 1, ("n81", 1): 5, ("n81", 5): 4, ("n81", 20): 1}


def test_a_swing_is_learnt_from_training_samples_only(spark):
    wave = {f"s{i}": (i + 1) * (10 + np.sin(np.arange(400) / 6 + i)) for i in range(4)}
    windows, models = _fit(spark, wave)
    errors = mm.market_model_errors(windows, models).toPandas()
    by_horizon = errors.groupby("horizon")[["rmse", "naive_rmse"]].mean()
    assert (by_horizon.rmse < 0.8 * by_horizon.naive_rmse)[[5, 20]].all()
    # Training for 20 bars ahead reaches furthest: its last sample, 255, ends at bar 255 + 59 + 20.
    changed = {s: np.where(np.arange(400) > 255 + 59 + 20, 1e6, v) for s, v in wave.items()}
    assert _fit(spark, changed)[1].collect() == models.collect()


def test_flat_prices_and_another_target(spark):
    windows, models = _fit(spark, {"flat": np.full(100, 7.0)}, target="other")
    assert windows.first().now in (0, 1, 2)
    windows, models = _fit(spark, {"flat": np.full(100, 7.0)})
    assert all(r.rmse == pytest.approx(0) for r in mm.market_model_errors(windows, models).collect())
