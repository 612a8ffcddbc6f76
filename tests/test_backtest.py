"""The backtest against month-by-month runs of the snapshot, and portfolios against plain loops."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import backtest as bt
from marketlens.operators.series import fill_gaps
from marketlens.plans import market
from marketlens.plans.loaders import clean_bar_table, filled_bar_table, table
from tests.compare import frames_equal


def _close_before(closes: pd.DataFrame, symbol: str, day) -> float:
    """Last known close before ``day``."""
    own = closes[(closes.symbol == symbol) & (closes.date < day)]
    return own.close.iloc[-1] if len(own) else np.nan


def test_later_bars_change_no_weights(spark, sf001):
    bars = clean_bar_table(spark, sf001, values=["close"])
    month = F.lit("2023-05-01").cast("date")
    changed = bars.withColumn("close", F.when(F.col("date") >= month, F.col("close") * 3 + 1)
                              .otherwise(F.col("close")))
    rows = [bt.monthly_portfolios(bt.monthly_snapshots(b)).where(F.col("month") <= month)
            .drop("month_return").toPandas() for b in (bars, changed)]
    frames_equal(*rows, ["month", "tier", "symbol"])


def test_unknown_first_closes_and_pauses(spark):
    """Made-up bars: closes are unknown until March, and the symbol pauses in April."""
    days = [d for d in pd.date_range("2024-01-01", "2024-06-30") if d.month != 4]
    rows = [("A", d.to_pydatetime(), d.date(), None if d.month < 3 else float(d.month)) for d in days]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, date date, close double")
    got = {r.month.month: r for r in bt.monthly_snapshots(bars).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6]
    assert [got[m].month_return for m in sorted(got)] == pytest.approx([0, 0, 0, 2 / 3, 1 / 5])
    assert got[2].sharpe_ratio_30d == got[3].sharpe_ratio_30d == 0 > got[4].sharpe_ratio_30d


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_portfolio_risk_equals_a_plain_loop(spark, request, which):
    root = request.getfixturevalue(which)
    got = market.portfolio_risk(spark, root).toPandas().set_index("user_id")
    recs = market.recommendation_rows(spark, root).select(
        "user_id", "symbol", "user_risk_preference", "user_portfolio_value", "recommended_allocation").toPandas()
    assert set(got.index) == set(recs.user_id)
    bars = filled_bar_table(spark, root, ["close"]).toPandas().sort_values("ts")
    bars["ret"] = bars.groupby("symbol").close.pct_change(fill_method=None)
    dates = [bars.date.max() - dt.timedelta(days=i) for i in range(89, -1, -1)]
    moves = bars.pivot_table(index="date", columns="symbol", values="ret", aggfunc="sum").reindex(dates).fillna(0)
    few = recs.drop_duplicates("user_id").groupby("user_risk_preference").head(2).user_id
    for user, held in recs[recs.user_id.isin(few)].groupby("user_id"):
        weights = held.set_index("symbol").recommended_allocation / held.recommended_allocation.sum()
        series = moves.reindex(columns=weights.index, fill_value=0) @ weights
        value = np.concatenate([[1], (1 + series).cumprod()])
        fall = (value / np.maximum.accumulate(value) - 1).min()
        row, tier = got.loc[user], held.user_risk_preference.iloc[0].lower()
        assert row.symbols == len(held)
        assert (row.volatility, row.max_drawdown) == pytest.approx((series.std(), fall), abs=1e-12)
        worth = held.user_portfolio_value.iloc[0]
        assert np.isnan(row.possible_loss) if np.isnan(worth) else row.possible_loss == pytest.approx(-fall * worth)
        most, least = {"conservative": (0.02, -0.15), "moderate": (0.04, -0.25)}.get(tier, (np.inf, -np.inf))
        assert row.within_tier == (row.volatility < most and row.max_drawdown > least)
