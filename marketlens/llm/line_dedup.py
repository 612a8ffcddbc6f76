"""Removal of passages of lines that an earlier document already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import checkpointed, runs_of

_CONTENT = r"[^\x20\x09-\x0D]"


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """(id, version, k, h, g): two hashes of the run of filled lines from the k-th on."""
    filled = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"),
                         F.filter(F.split("text", "\n"), lambda x: x.rlike(_CONTENT)).alias("x"))
    hashed = F.transform(runs_of("x", width), lambda r, k: F.struct(
        k.alias("k"), F.xxhash64(r).alias("h"), F.hash(r).alias("g")))
    return filled.filter(F.size("x") >= width).select(
        "id", "version", F.explode(hashed).alias("w")).select("id", "version", "w.*")


def repeated_windows(docs: DataFrame, width: int = 3) -> DataFrame:
    """(id, version, ks): per document the windows that occurred earlier.

    The first occurrence, by doc_id and position, stays.  Counting combines
    before the shuffle, and the join has one row per repeated window on one
    side, so a passage that a third of all documents share can be split.
    """
    windows = checkpointed(_windows(docs, width))
    place = F.struct("id", "k")
    first = (windows.groupBy("h", "g").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    return (windows.join(first, ["h", "g"]).filter(~place.eqNullSafe(F.col("first")))
            .groupBy("id", "version").agg(F.collect_set("k").alias("ks")))


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``.

    A passage is ``width`` or more consecutive lines; lines of white space
    only are skipped when lines are compared.  Every line covered by a window
    that an earlier document, or an earlier place of the same one, also holds
    is removed, so overlapping windows remove their union.  A column
    ``lines_removed`` comes in front; all other columns keep their values.

    Null and empty texts and texts of fewer lines stay as they are.  Rows
    without doc_id keep their lines, and rows equal in doc_id and text count
    as one document.  An empty table gives an empty table.
    """
    repeats = repeated_windows(docs, width)
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    found = own.join(repeats, ["id", "version"], "left").withColumn(
        "lines", F.when(F.col("ks").isNotNull(), F.split("row.text", "\n")))
    filled = F.filter(F.transform("lines", lambda x, i: F.when(x.rlike(_CONTENT), i)),
                      lambda i: i.isNotNull())
    found = found.withColumn("filled", filled)
    found = found.withColumn("gone", F.array_distinct(F.flatten(F.transform(
        "ks", lambda k: F.slice("filled", k + 1, width)))))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    left = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("ks").isNull(), F.col("row.text")).otherwise(left)
    return found.select(
        F.greatest(F.size("gone"), F.lit(0)).cast("long").alias("lines_removed"),
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
