"""Pieces that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.loaders import checkpointed

__all__ = ["checkpointed", "runs_of", "read_landed"]


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def runs_of(items: str, width: int) -> Column:
    """Array of structs (x0, x1, ...), one for each run of ``width`` neighbours."""
    n = F.greatest(F.size(items) - (width - 1), F.lit(0))
    return F.arrays_zip(*[F.slice(items, 1 + j, n).alias(f"x{j}") for j in range(width)])
