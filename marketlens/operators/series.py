"""Per-symbol time-series windows over clean bars.

Every window here is a ROWS frame over ``partitionBy(symbol).orderBy(ts)``,
so any number of them plan as one exchange, one sort and one window pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

OHLCV = ["open", "high", "low", "close", "volume"]


def by_symbol(key: str = "symbol", order: str = "ts") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "symbol", order: str = "ts") -> WindowSpec:
    """This row and the n-1 rows before it."""
    return by_symbol(key, order).rowsBetween(-(n - 1), 0)


def running(key: str = "symbol", order: str = "ts") -> WindowSpec:
    """All rows up to and including this one."""
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding, 0)


def whole(key: str = "symbol", order: str = "ts") -> WindowSpec:
    """The whole ordered partition; evaluated once per partition."""
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding,
                                             Window.unboundedFollowing)


def full_window(x: Column, n: int, agg: Column, key: str = "symbol",
                order: str = "ts") -> Column:
    """``agg`` over the trailing n rows, NULL unless all n rows hold a value."""
    return F.when(F.count(x).over(trailing(n, key, order)) == n, agg)


def fill_gaps(bars: DataFrame, columns: list[str] = OHLCV, key: str = "symbol",
              order: str = "ts") -> DataFrame:
    """Carry each column's last value forward, then its first value backward.

    A column that is NULL throughout a symbol stays NULL.  No rows are added
    or removed and symbols never borrow from each other.
    """
    fills = {
        c: F.coalesce(
            F.col(c),
            F.last(c, ignorenulls=True).over(running(key, order)),
            F.first(c, ignorenulls=True).over(whole(key, order)),
        ).alias(c)
        for c in columns
    }
    return bars.select(*[fills.get(c, F.col(c)) for c in bars.columns])


def bar_positions(bars: DataFrame, key: str = "symbol", order: str = "ts") -> DataFrame:
    """0-based position of each bar in its symbol and the symbol's bar count."""
    return bars.select(
        key, order,
        (F.row_number().over(by_symbol(key, order)) - 1).cast("bigint").alias("row_idx"),
        F.count(F.lit(1)).over(whole(key, order)).alias("bars_in_symbol"),
    )


def select_symbols(bars: DataFrame, symbols: list[str] | None = None,
                   columns: list[str] | None = None, key: str = "symbol",
                   order: str = "ts") -> DataFrame:
    """Bars of ``symbols`` (all when None) with the value ``columns`` asked for.

    The key, the time and the close are always kept, since every consumer
    of a price selection needs them.  The symbol filter is a plain ``isin``
    that reaches the scan, so Parquet skips row groups and, on a table
    partitioned by symbol, whole folders.
    """
    if symbols is not None:
        bars = bars.where(F.col(key).isin(list(symbols)))
    if columns is None:
        return bars
    keep = [key, order, *[c for c in columns if c not in (key, order)]]
    if "close" not in keep:
        keep.append("close")
    return bars.select(*keep)
