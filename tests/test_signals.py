"""Signal outcomes, the next close they are judged by, and the final advice."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators.forecast import next_bar_close
from marketlens.plans import news
from marketlens.plans.loaders import clean_bar_table, table
from tests.compare import frames_equal, spark_frame

DAY = ["date", "combined_signal"]


def test_first_bar_of_the_next_date_counts_in_any_row_order(spark):
    """Made-up bars: two on the forecast's date and two on the next."""
    at = lambda day, hour: (dt.datetime(2024, 1, day, hour), dt.date(2024, 1, day))
    bars = [("A", *at(2, 5), 1.0), ("A", *at(2, 9), 2.0), ("A", *at(4, 9), 20.0), ("A", *at(4, 5), 10.0)]
    forecast = spark.createDataFrame([("A", dt.date(2024, 1, 2), 9.0)],
                                     "symbol string, date date, predicted_price double")
    for rows in (bars, bars[::-1]):
        closes = spark.createDataFrame(rows, "symbol string, ts timestamp, date date, close double")
        assert [r.actual for r in next_bar_close(forecast, closes.coalesce(1)).collect()] == [10.0]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_outcomes_equal_a_plain_count(spark, request, which):
    root = request.getfixturevalue(which)
    got = spark_frame(news.signal_outcomes(spark, root))
    signals = news.signal_rows(spark, root).toPandas()
    made = table(spark, root, "forecasts").toPandas().sort_values("made_at").drop_duplicates(
        ["symbol", "date"], keep="last").set_index(["symbol", "date"]).current_price
    bars = {s: b.sort_values("ts") for s, b in clean_bar_table(spark, root, values=["close"]).toPandas()
            .groupby("symbol")}
    rows = []
    for s in signals.itertuples():
        own, now = bars.get(s.symbol), made[(s.symbol, s.date)]
        later = own[own.date > s.date].close if own is not None else []
        move = later.iloc[0] - now if len(later) else np.nan
        right = {"strong_buy": float(move > 0), "strong_sell": float(move < 0),
                 "hold": float(abs(move) < 0.001)}.get(s.combined_signal, np.nan)
        rows.append((s.date, s.combined_signal, not np.isnan(move), right, move / now if now else np.nan))
    want = pd.DataFrame(rows, columns=[*DAY, "judged", "right", "move"]).groupby(DAY).agg(
        signals=("judged", "size"), judged=("judged", "sum"), borne_out=("right", lambda x: x.sum(min_count=1)),
        mean_move=("move", "mean")).reset_index()
    want["hit_rate"] = want.borne_out / want.judged.where(want.judged > 0)
    want = want[got.columns].astype({"judged": "int64", "signals": "int64"})
    frames_equal(got, want, DAY)
    counts = news.signal_counts(spark, root).select(*DAY, F.col("symbols").alias("signals"))
    frames_equal(got[[*DAY, "signals"]], spark_frame(counts), DAY)
