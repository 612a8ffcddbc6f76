"""A lasting store of headline labels, kept as the output of each daily run.

Every run writes its labels into a partition of its own and touches no other.
So running a day again replaces that day's labels with equal ones, many days can
be filled in by one job, and nothing is read back and rewritten.  Readers see one
row per headline: that of the latest fetch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_date

RUN_SCHEMA = ("date date, symbol string, headline string, sentiment string, confidence double, "
              "price_change double, source string, fetched_at timestamp, feed_pos long, run date")
LABEL_KEY = ["date", "symbol", "headline"]


def write_runs(labels: DataFrame, path: str) -> None:
    """Store labels under the day they were fetched, replacing what those days held."""
    (labels.withColumn("run", utc_date("fetched_at")).sortWithinPartitions("run", "date", "symbol")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path))


def stored_labels(spark: SparkSession, path: str, until: str | None = None) -> DataFrame:
    """One row per (date, symbol, headline): the latest fetch, then the last of it, wins.

    ``until`` (a date) leaves out later runs.  A store without runs is empty.
    """
    try:
        runs = spark.read.schema(RUN_SCHEMA).parquet(path)
    except AnalysisException:
        runs = spark.createDataFrame([], RUN_SCHEMA)
    if until is not None:
        runs = runs.where(F.col("run") <= F.lit(until).cast("date"))
    values = ["sentiment", "confidence", "price_change", "source", "fetched_at"]
    newest = runs.groupBy(*LABEL_KEY).agg(
        F.max_by(F.struct(*values), F.struct("fetched_at", "feed_pos")).alias("r"))
    return newest.select(*LABEL_KEY, *[f"r.{v}" for v in values])
