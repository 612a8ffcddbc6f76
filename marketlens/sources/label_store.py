"""A Parquet label table partitioned by month, updated by upserts.

Plain Parquet has no transactional merge, so an upsert rewrites only the
month partitions a batch touches (a daily batch mostly touches the current
month, late rows an earlier one): the merged rows of those dates are first
materialised in the shared checkpoint folder (so nothing reads the files
being replaced), then written with dynamic partition overwrite.  Readers
that list the table while a partition is replaced may see it missing for a
moment; the merge itself is idempotent, so replaying a batch is harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.labels import dated, merge_labels
from marketlens.session import shared_dir

LABEL_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("month", T.DateType()),
])
LABEL_COLUMNS = ["date", "symbol", "headline", "sentiment", "confidence", "source", "url", "seq"]


def read_label_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored labels, or None when the table does not exist yet."""
    try:
        return spark.read.schema(LABEL_SCHEMA).parquet(path).select(*LABEL_COLUMNS)
    except AnalysisException:
        return None


def write_label_partitions(rows: DataFrame, path: str) -> None:
    """Replace the month partitions present in ``rows``; leave the others.

    A month's labels grow with the data, so they are not gathered into one
    task: the rows keep the spread of the upsert key they were merged on,
    and each task writes its share of every touched month as one file.
    """
    (rows.withColumn("month", F.trunc("date", "month"))
     .sortWithinPartitions("month", "date", "symbol")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def upsert_label_store(spark: SparkSession, path: str, batch: DataFrame,
                       merge=merge_labels) -> None:
    """Merge a batch of scored headlines into the label table at ``path``."""
    shared_dir(spark)
    touched = dated(batch).select(F.trunc("date", "month").alias("month")).distinct()
    existing = read_label_store(spark, path)
    if existing is not None:
        existing = existing.withColumn("month", F.trunc("date", "month")).join(
            F.broadcast(touched), "month", "left_semi")
    merged = merge(existing, batch).checkpoint(eager=True)
    write_label_partitions(merged, path)
