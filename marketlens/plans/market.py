"""Price-bar products: clean bars, summaries, indicators, risk and allocations.

Each function takes the Spark session and the folder holding the landed
tables and returns the product as a DataFrame.  Products that are tables in
their own right are written under ``output_dir`` and returned as read back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import backtest as bt
from marketlens.operators import indicators as ind
from marketlens.operators.recommend import (
    allocation_totals_by_tier, match_users, screen_tier, sector_exposure, sector_exposure_by_tier, stated_tier,
    tier_allocations,
)
from marketlens.operators.risk import drawdown_series as drawdowns
from marketlens.operators.risk import risk_screen as screen_tiers
from marketlens.operators.risk import sector_momentum as momentum
from marketlens.operators.risk import stock_features as snapshot
from marketlens.operators.series import bar_positions as positions
from marketlens.plans.loaders import (
    REPETITIVE, checkpointed, clean_bar_table, filled_bar_table, table, write_table, written,
)
from marketlens.session import output_dir
from marketlens.sources.price_files import read_price_files, write_price_files
from marketlens.sources.bars import (
    CLEAN_BAR_COLUMNS, listed_without_bars, read_bar_folder, write_bars_by_symbol,
)


def ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars written as a table partitioned by symbol.

    Side output ``listed_without_bars``: listed symbols that have no bar.
    """
    bars = table(spark, root, "bars")
    clean = clean_bar_table(spark, root, cluster_by_symbol=True).select(*CLEAN_BAR_COLUMNS)
    path = output_dir(spark, "clean_bars")
    write_table(listed_without_bars(table(spark, root, "listings"), bars),
                output_dir(spark, "listed_without_bars"))
    return written(clean, path, partition_by=["symbol"])


def bar_files_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write clean bars one folder per symbol and read the folder back."""
    clean = clean_bar_table(spark, root).drop("fetched_at")
    path = output_dir(spark, "bar_files")
    write_bars_by_symbol(clean, path)
    back = read_bar_folder(spark, path, clean.schema)
    return back.select(*clean.columns)


def price_files_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write clean bars in the collector's CSV layout and read every file back.

    Funds are written with their capital gains column and the other symbols
    without it, so the read binds files of two different headers.  The bars
    are checkpointed first because the writer reads them once per header.
    """
    clean = checkpointed(clean_bar_table(spark, root).drop("fetched_at"))
    path = output_dir(spark, "price_files")
    write_price_files(clean, path)
    return read_price_files(spark, [path]).select(*clean.columns)


def _close_stats(prefix: str = "") -> list:
    c = F.col("close")
    return [
        F.min(c).alias(f"{prefix}min_close"),
        F.max(c).alias(f"{prefix}max_close"),
        F.sum(c).alias(f"{prefix}sum_close"),
        F.count(c).alias(f"{prefix}n_close"),
    ]


def symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol bar count, date range and close statistics, plus a total row.

    The total row (symbol NULL) is aggregated from the per-symbol partials,
    so the bars are shuffled once.
    """
    bars = clean_bar_table(spark, root, values=["close"])
    per = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *_close_stats(),
    )
    total = per.agg(
        F.lit(None).cast("string").alias("symbol"),
        F.count(F.lit(1)).alias("symbols"),
        F.sum("bars").alias("bars"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("min_close").alias("min_close"),
        F.max("max_close").alias("max_close"),
        F.try_divide(F.sum("sum_close"), F.sum("n_close")).alias("mean_close"),
    )
    rows = per.select(
        "symbol", F.lit(1).cast("bigint").alias("symbols"), "bars", "first_date",
        "last_date", "min_close", "max_close",
        F.try_divide(F.col("sum_close"), F.col("n_close")).alias("mean_close"),
    )
    return rows.unionByName(total)


def price_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: clean bar count, date range and close statistics."""
    c = F.col("close")
    return clean_bar_table(spark, root, values=["close"]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(c).alias("min_close"),
        F.max(c).alias("max_close"),
        F.avg(c).alias("mean_close"),
        F.stddev_samp(c).alias("std_close"),
    )


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with each OHLCV gap filled forward, then backward, per symbol."""
    return filled_bar_table(spark, root)


def bar_positions(spark: SparkSession, root: str) -> DataFrame:
    """0-based position of each clean bar within its symbol."""
    return positions(clean_bar_table(spark, root, True, values=[]).select("symbol", "ts"))


def drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    """Per bar cumulative return, drawdown and 90-bar minimum drawdown."""
    return drawdowns(filled_bar_table(spark, root, ["close"]).select("symbol", "ts", "close"))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """5-, 10-, 20- and 50-bar simple moving averages of the close."""
    bars = filled_bar_table(spark, root, ["close"]).select("symbol", "ts", "close")
    cols = ind.moving_average_cols()
    return bars.select("symbol", "ts", *[c.alias(n) for n, c in cols.items()])


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """14-bar relative strength index."""
    bars = filled_bar_table(spark, root, ["close"]).select("symbol", "ts", "close")
    return bars.select("symbol", "ts", ind.rsi_col().alias("rsi"))


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line and signal line."""
    bars = filled_bar_table(spark, root, ["close"]).select("symbol", "ts", "close")
    return ind.with_macd(bars).select("symbol", "ts", "macd", "macd_signal")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """20-bar Bollinger bands."""
    bars = filled_bar_table(spark, root, ["close"]).select("symbol", "ts", "close")
    cols = ind.bollinger_cols()
    return bars.select("symbol", "ts", *[c.alias(n) for n, c in cols.items()])


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """1-, 5- and 20-bar close returns."""
    bars = filled_bar_table(spark, root, ["close"]).select("symbol", "ts", "close")
    cols = ind.price_change_cols()
    return bars.select("symbol", "ts", *[c.alias(n) for n, c in cols.items()])


def volume_ratio(spark: SparkSession, root: str) -> DataFrame:
    """20-bar mean volume and volume relative to it."""
    bars = filled_bar_table(spark, root, ["volume"]).select("symbol", "ts", "volume")
    cols = ind.volume_cols()
    return bars.select("symbol", "ts", *[c.alias(n) for n, c in cols.items()])


def stock_feature_table(spark: SparkSession, root: str) -> DataFrame:
    bars = filled_bar_table(spark, root, ["close"]).select("symbol", "ts", "close")
    return snapshot(bars, table(spark, root, "listings"))


def stock_features(spark: SparkSession, root: str) -> DataFrame:
    """Latest per-symbol risk snapshot."""
    return stock_feature_table(spark, root)


def risk_screen(spark: SparkSession, root: str) -> DataFrame:
    """Symbols admitted per risk tier, with the top-Sharpe fallback."""
    return screen_tiers(checkpointed(stock_feature_table(spark, root)))


# Each investor becomes as many rows as their tier has symbols, often thousands.
# Much smaller tasks would write many files, each with its own copy of the symbols.
INVESTORS_PER_TASK = 5_000


def investors_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """The investors, dealt evenly over the tasks and sorted by tier within each.

    The table is small, so its files alone would leave most cores without an
    investor, though each becomes many rows.  Sorted neighbours get the same
    list of symbols, which a written table stores in little space.  The
    checkpoint keeps the order, as a join drops sorts.
    """
    investors = table(spark, root, "investors").drop("financial_goals", "updated_at")
    tasks = max(1, math.ceil(investors.count() / INVESTORS_PER_TASK))
    return checkpointed(investors.repartition(tasks)
                        .sortWithinPartitions(screen_tier(stated_tier(F.col("risk_preference")))))


def recommendation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Investor x admitted symbol rows with allocations (not written)."""
    features = checkpointed(stock_feature_table(spark, root))
    screen = screen_tiers(features)
    return match_users(investors_by_tier(spark, root), screen, features)


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendation table: every investor x each symbol fitting their tier."""
    return written(recommendation_rows(spark, root), output_dir(spark, "recommendations"),
                   options=REPETITIVE)


def user_allocation_totals_query(spark: SparkSession, root: str) -> DataFrame:
    """Per investor: number of recommended symbols and allocation totals.

    Aggregated per tier and broadcast to investors, so the investor x
    symbol recommendations are never formed for it.
    """
    features = checkpointed(stock_feature_table(spark, root))
    return allocation_totals_by_tier(table(spark, root, "investors"), screen_tiers(features),
                                     features)


def sector_exposure_query(spark: SparkSession, root: str) -> DataFrame:
    """Per investor and sector: recommended symbols, allocation and share.

    Aggregated per tier and sector and broadcast to investors while that
    table is small; beyond it, grouped from the recommendations.
    """
    features = checkpointed(stock_feature_table(spark, root))
    by_tier = sector_exposure_by_tier(table(spark, root, "investors"), screen_tiers(features),
                                      features)
    if by_tier is not None:
        return by_tier
    return sector_exposure(recommendation_rows(spark, root))


def sector_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and day: mean 20-bar return and breadth of the sector's symbols."""
    return momentum(filled_bar_table(spark, root, ["close"]),
                    table(spark, root, "listings"))


def listed_symbols_without_bars(spark: SparkSession, root: str) -> DataFrame:
    """Listed symbols that have no bar at all (the bar ingest's side output)."""
    return listed_without_bars(table(spark, root, "listings"), table(spark, root, "bars"))


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returns of each tier's portfolio, picked from earlier bars only, as a table."""
    bars = clean_bar_table(spark, root, True, ["close"])
    snapshots = checkpointed(bt.monthly_snapshots(bars))
    return written(bt.backtest(snapshots), output_dir(spark, "recommendation_backtest"))


def portfolio_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per investor: volatility, drawdown and possible loss of the recommended portfolio."""
    filled = checkpointed(filled_bar_table(spark, root, ["close"]).select("symbol", "ts", "date", "close"))
    features = checkpointed(snapshot(filled, table(spark, root, "listings")))
    return bt.portfolio_risk(table(spark, root, "investors"),
                             tier_allocations(screen_tiers(features), features), filled)
