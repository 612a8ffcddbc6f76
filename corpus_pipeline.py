"""From crawled documents to packed training sequences.

``run`` applies the stages in order.  Each writes its result as Parquet into
the shared folder of ``spark.checkpoint.dir``, so a later stage never repeats an
earlier one.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.common import read_landed
from marketlens.llm.decontamination import find_benchmark_items
from marketlens.llm.line_dedup import remove_repeated_lines
from marketlens.llm.near_dedup import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality_classifier import fit_quality, score_quality
from marketlens.session import shared_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``; rows without doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, read_landed(spark, sf_dir, "labels"))
    return _without(docs, score_quality(docs, model).filter("score < 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut line passages that an earlier document holds, and what that empties."""
    cut = remove_repeated_lines(docs)
    return cut.filter("lines_removed = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'").selectExpr(*[
        "IF(lines_removed > 0, length(text), n_chars) AS n_chars" if c == "n_chars" else f"`{c}`"
        for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).filter("NOT kept")).dropDuplicates()


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    found = find_benchmark_items(docs, read_landed(spark, sf_dir, "benchmark"))
    return _without(docs, found.filter("size(items) > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = read_landed(spark, sf_dir, "documents")
    root = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{root}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
