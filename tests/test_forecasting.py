"""Forecasting products: reference SQL where fixed, laws where model-dependent."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import forecast as fc
from marketlens.plans import forecasting as m
from marketlens.plans import forecasting_sql as q
from marketlens.plans.loaders import filled_bar_table, state_dir, table
from marketlens.sources.forecast_files import read_forecast_file
from tests.compare import frames_equal, spark_frame, sql_frame


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_scaler_bounds_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    frames_equal(spark_frame(m.scaler_bounds(spark, root)), sql_frame(root, q.SCALER_BOUNDS_SQL),
                 ["symbol", "feature"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_close_sequences_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    frames_equal(spark_frame(m.close_sequences(spark, root)),
                 sql_frame(root, q.CLOSE_SEQUENCES_SQL), ["symbol", "ts"])


def test_sample_counts_follow_history_length(spark):
    rows = [("S", i) for i in range(62)] + [("T", i) for i in range(60)] + [("U", i) for i in range(61)]
    df = spark.createDataFrame(rows, "symbol string, i int").select(
        "symbol", F.timestamp_seconds(F.col("i") * 86400).alias("ts"),
        *[F.col("i").cast("double").alias(c) for c in ["high", "low", "close"]],
        F.lit(100).cast("bigint").alias("volume"))
    from marketlens.operators.sequences import close_sequences

    got = dict(close_sequences(df).groupBy("symbol").count().collect())
    assert got == {"S": 2, "U": 1}


def test_fit_laws_and_determinism(spark, sf01):
    seqs = m.forecast_sample_rows(spark, sf01).where("split = 'train'")
    a = {r.symbol: r for r in fc.fit_forecasters(seqs).collect()}
    b = {r.symbol: r for r in fc.fit_forecasters(seqs).collect()}
    ys = seqs.groupBy("symbol").agg(F.var_pop("y_scaled").alias("v"),
                                    F.count("*").alias("n")).collect()
    for r in ys:
        got = a[r.symbol]
        assert got.train_samples == r.n
        assert got.train_mse <= r.v + 1e-6
        assert bytes(got.model) == bytes(b[r.symbol].model)
        assert json.loads(bytes(got.model))["coef"]


def test_predictions_are_finite_and_stable(spark, sf01):
    p1 = spark_frame(m.predict_prices(spark, sf01))
    p2 = spark_frame(m.predict_prices(spark, sf01))
    assert len(p1) > 0 and np.isfinite(p1.predicted_price).all()
    frames_equal(p1, p2, ["symbol", "date"])


def test_window_summaries_equal_those_of_the_windows(spark, sf001):
    keys = ["symbol", "ts", "y_scaled", "split"]
    rows = m.close_sequence_rows(spark, sf001).select(*keys, "x").toPandas()
    close = [np.array([r[2] for r in x], float) for x in rows.x]
    last = [x[-1] for x in rows.x]
    rows["x"] = [[1.0, c[-1], c[-5:].mean(), c[-20:].mean(), c.mean(), r[0], r[1], r[3]] for c, r in zip(close, last)]
    names = [f"x{i}" for i in range(8)]
    got = m.forecast_sample_rows(spark, sf001).select(*keys, "x").toPandas()
    wide = [df[keys].join(pd.DataFrame(df.x.tolist(), columns=names)) for df in (got, rows)]
    frames_equal(*wide, ["symbol", "ts"])


def test_next_close_uses_the_last_60_bars_and_what_was_saved(spark, sf001, tmp_path, monkeypatch):
    """Bars before the last 60 change no forecast while models and bounds stay."""
    bars = table(spark, sf001, "bars").where("symbol <> 'KWX'")
    bars.write.parquet(f"{tmp_path}/bars.parquet")
    first = spark_frame(m.next_close_forecasts(spark, str(tmp_path)))
    filled = filled_bar_table(spark, str(tmp_path)).toPandas().sort_values("ts")
    last = filled.groupby("symbol").tail(1).set_index("symbol")
    size = filled.groupby("symbol").size()
    assert set(first.symbol) == set(size[size >= 62].index) and np.isfinite(first.predicted_price).all()
    assert all(r.current_price == last.close[r.symbol] and r.date == last.date[r.symbol] for r in first.itertuples())
    models = {r.symbol: json.loads(bytes(r.model))["coef"] for r in spark.read.parquet(
        state_dir(spark, str(tmp_path), "forecast_models")).collect()}
    for r in first.itertuples():
        own = filled[filled.symbol == r.symbol]
        lo, hi = own[["high", "low", "close", "volume"]].min(), own[["high", "low", "close", "volume"]].max()
        s = ((own[lo.index] - lo) / (hi - lo).where(hi > lo, 1)).tail(60)
        x = [1, s.close.iloc[-1], s.close.tail(5).mean(), s.close.tail(20).mean(), s.close.mean(),
             s.high.iloc[-1], s.low.iloc[-1], s.volume.iloc[-1]]
        want = np.dot(models[r.symbol], x) * (hi.close - lo.close or 1) + lo.close
        assert r.predicted_price == pytest.approx(want)
    ranked = Window.partitionBy("symbol").orderBy(F.desc("ts"))
    changed = filled_bar_table(spark, str(tmp_path)).withColumn("r", F.row_number().over(ranked)).withColumn(
        "close", F.when(F.col("r") > 60, F.col("close") * 2).otherwise(F.col("close"))).cache()
    monkeypatch.setattr(m, "filled_bar_table", lambda *_: changed.drop("r"))
    frames_equal(spark_frame(m.next_close_forecasts(spark, str(tmp_path))), first, ["symbol"])


def test_forecast_files_need_their_columns(spark, tmp_path):
    """Made-up files: one in another order with a further column, and one without a date."""
    (tmp_path / "a.csv").write_text("current_price,more,date,ticker,predicted_price\n2.5,x,2024-01-05,KWX,3.0\n")
    (tmp_path / "b.csv").write_text("ticker,predicted_price,current_price\nKWX,3.0,2.5\n")
    row = read_forecast_file(spark, str(tmp_path / "a.csv")).first()
    assert (row.symbol, str(row.date), row.price_direction) == ("KWX", "2024-01-05", 0.5)
    with pytest.raises(ValueError, match="date"):
        read_forecast_file(spark, str(tmp_path / "b.csv"))


def test_evaluation_laws(spark, sf01):
    got = spark_frame(m.forecast_evaluation(spark, sf01))
    seqs = spark_frame(m.close_sequences(spark, sf01).groupBy("symbol", "split").count())
    for r in got.itertuples():
        assert r.rmse >= r.mae - 1e-12 >= -1e-12
        assert r.r2 <= 1 + 1e-12
        assert r.mape is None or math.isnan(r.mape) or r.mape >= 0
        n_val = seqs[(seqs.symbol == r.symbol) & (seqs.split == "validation")]["count"].sum()
        assert r.samples == n_val
    assert list(got.rmse) == sorted(got.rmse)
