"""Walk-forward test of the recommendations, and the risk of whole portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import safe_div
from marketlens.operators.recommend import allocation, screen_tier, sizing_tier, stated_tier
from marketlens.operators.risk import (
    FALLBACK_TOP_N, TIER_SCREENS, defined_or_zero, admitted_tiers, returns_col, risk_statistics, sharpe_ratio,
)
from marketlens.operators.series import by_symbol, fill_gaps

RISK_DAYS = 90


def _month(date: str):
    return F.trunc(date, "month")


def monthly_snapshots(bars: DataFrame, min_bars: int = 30) -> DataFrame:
    """What was known of each symbol at the start of each month, and its return in that month.

    ``bars`` are clean bars (symbol, ts, date, close), gaps included.  Columns:
    month, symbol, volatility_30d, sharpe_ratio_30d, max_drawdown_90d and
    month_return.  Statistics come from bars dated before the month alone.  One
    pass over the bars serves all months: a symbol's last bar of a month tells
    the next month's snapshot, and stands for every month until its next bar.
    """
    rows = bars.select("symbol", "ts", "date", "close", F.col("close").isNotNull().alias("_known"))
    # Before its first known close nothing is known, whatever is filled in there later.
    known = F.max("_known").over(by_symbol().rowsBetween(Window.unboundedPreceding, 0))
    stats = risk_statistics(fill_gaps(rows.withColumn("_known", known), ["close"]))
    next_date = F.lead("date", 1).over(by_symbol())
    ends = stats.select("*", _month("date").alias("_at"), _month(next_date).alias("_next")).where(
        F.col("_next").isNull() | (F.col("_next") > F.col("_at")))
    price = F.when(F.col("_known"), F.col("close"))
    vol = F.when(F.col("_known"), F.col("volatility_30d"))
    ends = ends.select(
        "symbol", "_at", "_next", "bars_so_far",
        defined_or_zero(vol).alias("volatility_30d"),
        sharpe_ratio(F.col("excess_30d"), vol).alias("sharpe_ratio_30d"),
        defined_or_zero(F.when(F.col("_known"), F.col("max_drawdown_90d"))).alias("max_drawdown_90d"),
        (safe_div(F.lead(price, 1).over(by_symbol()), price) - 1).alias("_move"))
    last = F.broadcast(bars.agg(_month(F.max("date")).alias("_last")))
    months = F.sequence(F.add_months("_at", 1), F.coalesce("_next", "_last"), F.expr("INTERVAL 1 MONTH"))
    spread = (ends.where(F.col("bars_so_far") >= min_bars).crossJoin(last)
              .where(F.col("_next").isNotNull() | (F.col("_at") < F.col("_last")))
              .withColumn("month", F.explode(months)))
    moved = F.when(F.col("month") == F.col("_next"), F.col("_move"))
    return spread.select("month", "symbol", "volatility_30d", "sharpe_ratio_30d", "max_drawdown_90d",
                         F.coalesce(moved, F.lit(0.0)).alias("month_return"))


def monthly_portfolios(snapshots: DataFrame, screens=TIER_SCREENS, top_n: int = FALLBACK_TOP_N) -> DataFrame:
    """Each month's holdings per tier: month, tier, symbol, allocation, month_return.

    A tier whose screen admits nothing in a month holds that month's ``top_n``
    symbols by Sharpe ratio; only so many per month and task are shuffled.
    """
    admitted = admitted_tiers(snapshots, screens)
    best = Window.partitionBy("month").orderBy(F.desc("sharpe_ratio_30d"), "symbol")
    top = snapshots.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= top_n).drop("_rank")
    all_tiers = F.explode(F.array(*[F.lit(tier) for tier, _, _ in screens])).alias("tier")
    missing = top.select("*", all_tiers).join(
        admitted.select("month", "tier").distinct(), ["month", "tier"], "left_anti")
    return admitted.unionByName(missing).select(
        "month", "tier", "symbol", allocation(F.col("tier"), F.col("sharpe_ratio_30d")).alias("allocation"),
        "month_return")


def backtest(snapshots: DataFrame) -> DataFrame:
    """Per month and tier: the portfolio's return, the plain mean of all symbols, and the value so far."""
    held = monthly_portfolios(snapshots).groupBy("month", "tier").agg(
        F.count(F.lit(1)).alias("symbols"),
        (F.sum(F.col("allocation") * F.col("month_return")) / F.sum("allocation")).alias("portfolio_return"))
    market = snapshots.groupBy("month").agg(F.avg("month_return").alias("benchmark_return"))
    so_far = Window.partitionBy("tier").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return held.join(market, "month").select(
        "month", "tier", "symbols", "portfolio_return", "benchmark_return",
        F.product(1 + F.col("portfolio_return")).over(so_far).alias("portfolio_value"))


def portfolio_risk(investors: DataFrame, allocations: DataFrame, filled: DataFrame,
                   days: int = RISK_DAYS, screens=TIER_SCREENS) -> DataFrame:
    """Volatility, drawdown and possible loss of each investor's recommended portfolio.

    Investors of one screen and sizing tier hold the same symbols in the same
    shares.  So the returns of the at most nine such portfolios over the last
    ``days`` dates are worked out once, and investors look up theirs.
    ``allocations`` are the sized symbols per (screen, sizing), ``filled`` the
    gap-filled bars.
    """
    kind = ["screen", "sizing"]
    last = filled.agg(F.max("date").alias("last"))
    moves = filled.select("symbol", "date", returns_col().alias("ret")).crossJoin(F.broadcast(last)).where(
        (F.col("date") > F.date_sub("last", days)) & F.col("ret").isNotNull())
    totals = allocations.groupBy(*kind).agg(F.count(F.lit(1)).alias("symbols"),
                                            F.sum("recommended_allocation").alias("total"))
    dates = F.sequence(F.date_sub("last", days - 1), F.col("last"))
    daily = allocations.join(moves, "symbol").groupBy(*kind, "date").agg(
        F.sum(F.col("recommended_allocation") * F.col("ret")).alias("gain"))
    calendar = totals.crossJoin(F.broadcast(last)).withColumn("date", F.explode(dates))
    series = calendar.join(daily, [*kind, "date"], "left").withColumn(
        "ret", F.coalesce(safe_div("gain", "total"), F.lit(0.0)))
    so_far = Window.partitionBy(*kind).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    valued = series.withColumn("value", F.product(1 + F.col("ret")).over(so_far))
    peak = F.greatest(F.lit(1.0), F.max("value").over(so_far))
    risk = valued.withColumn("drawdown", F.col("value") / peak - 1).groupBy(*kind, "symbols").agg(
        F.stddev_samp("ret").alias("volatility"), F.min("drawdown").alias("max_drawdown"))
    within = F.lit(True)
    for tier, max_vol, min_dd in screens:
        if max_vol is not None:
            within = F.when(F.col("screen") == tier, (F.col("volatility") < max_vol)
                            & (F.col("max_drawdown") > min_dd)).otherwise(within)
    tier = stated_tier(F.col("risk_preference"))
    return investors.select(
        "user_id", "existing_portfolio_value", screen_tier(tier).alias("screen"),
        sizing_tier(tier).alias("sizing")).join(F.broadcast(risk), kind).select(
        "user_id", "symbols", "volatility", "max_drawdown",
        (-F.col("max_drawdown") * F.col("existing_portfolio_value")).alias("possible_loss"),
        within.alias("within_tier"))
