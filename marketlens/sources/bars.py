"""Price bars: de-duplication of downloads, symbol folders and listings checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import utc_date

BAR_VALUES = ["open", "high", "low", "close", "volume", "dividends",
              "stock_splits", "capital_gains"]

CLEAN_BAR_COLUMNS = ["symbol", "ts", "date", *BAR_VALUES, "fetched_at"]


def clean_bars(bars: DataFrame, cluster_by_symbol: bool = False,
               values: Sequence[str] = BAR_VALUES) -> DataFrame:
    """One bar per (symbol, ts): the download with the greatest ``fetched_at``.

    Written as a grouped ``max_by`` so Spark combines map-side before the
    shuffle; the key is (symbol, ts), so even a symbol holding a large share
    of all bars spreads over many reducers.  Values are copied unchanged,
    nulls included, and a later revision wins even when its value is null.

    With ``cluster_by_symbol`` the clean bars are then hash-partitioned by
    symbol, which the per-symbol windows that follow reuse.  Repeated
    downloads are gone by then, so a symbol's task gets one row per bar.

    ``values`` names the bar fields to keep.  They are packed into the
    ``max_by`` struct, which Catalyst cannot prune afterwards, so a caller
    needing only a few of them names them here and the scan reads only
    those columns.
    """
    values = list(values)
    latest = (
        bars.groupBy("symbol", "ts")
        .agg(F.max_by(F.struct(*values, "fetched_at"), "fetched_at").alias("b"))
    )
    if cluster_by_symbol:
        latest = latest.repartition("symbol")
    return latest.select(
        "symbol", "ts", utc_date("ts").alias("date"),
        *[F.col(f"b.{c}").alias(c) for c in values],
        F.col("b.fetched_at").alias("fetched_at"),
    )


def listed_without_bars(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed symbols that have no bar at all (symbol compared exactly)."""
    traded = bars.select("symbol").distinct()
    return listings.join(traded, "symbol", "left_anti").select("symbol")


def write_bars_by_symbol(bars: DataFrame, path: str) -> None:
    """Write bars as one folder per symbol, replacing any earlier output.

    The symbol lives only in the folder name (``symbol=...``); rows inside a
    folder are sorted by time so range scans on ``ts`` skip row groups.
    """
    (
        bars.repartition("symbol")
        .sortWithinPartitions("symbol", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("symbol")
        .parquet(path)
    )


def read_bar_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every symbol folder under ``path``; ``symbol`` comes from the folder.

    The schema is given explicitly so the symbol is read as a string exactly
    as written (no numeric type inference on folder names).
    """
    return spark.read.schema(schema).parquet(path)
