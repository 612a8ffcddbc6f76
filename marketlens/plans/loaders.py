"""Shared building blocks of the product jobs: landed tables to clean inputs."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.series import OHLCV, fill_gaps
from marketlens.session import output_dir, shared_dir
from marketlens.sources.bars import BAR_VALUES, clean_bars
from marketlens.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def clean_bar_table(spark: SparkSession, root: str, cluster_by_symbol: bool = False,
                    values: Sequence[str] = BAR_VALUES) -> DataFrame:
    """Clean bars: per (symbol, ts) the latest download, with its UTC date.

    Only the ``values`` columns (and the keys) are read from the scan.
    """
    return clean_bars(table(spark, root, "bars"), cluster_by_symbol, values)


def filled_bar_table(spark: SparkSession, root: str,
                     values: Sequence[str] = OHLCV) -> DataFrame:
    """Clean bars with the gaps of ``values`` filled within each symbol.

    Only those columns (and the keys) are read and shuffled.
    """
    bars = clean_bar_table(spark, root, True, values).select("symbol", "ts", "date", *values)
    return fill_gaps(bars, list(values))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one result feeds several later stages or a size check, so
    it is computed once and survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# For tables that repeat the same list of rows again and again: pages long enough
# to hold many repeats, and a codec that looks back far enough to find them.
REPETITIVE = {"compression": "zstd", "parquet.page.size": 8 << 20, "parquet.page.row.count.limit": 8_000_000}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**options or {})
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)


def written(df: DataFrame, path: str, partition_by: list[str] | None = None,
            fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return the table as read back."""
    write_table(df, path, partition_by, fmt, options)
    out = df.sparkSession.read.format(fmt).schema(df.schema).load(path)
    return out.select(*df.columns)


def state_dir(spark: SparkSession, root: str, name: str) -> str:
    """Folder of state that later runs load, such as models: one for each landed folder."""
    return f"{output_dir(spark, name)}/{zlib.crc32(root.rstrip('/').encode()):08x}"


def saved_table(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table saved at ``path``, or what ``make`` saves there if there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return make()
