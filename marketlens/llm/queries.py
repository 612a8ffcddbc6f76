"""The training-data jobs over the landed tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_landed
from marketlens.llm.conversations import format_conversations
from marketlens.llm.decontamination import find_benchmark_items
from marketlens.llm.line_dedup import remove_repeated_lines
from marketlens.llm.mixing import mix_sources
from marketlens.llm.near_dedup import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.passage_dedup import remove_repeated_passages
from marketlens.llm.quality_classifier import fit_quality, score_quality
from marketlens.llm.quality_rules import passes, rule_ledger
from marketlens.llm.toxicity import fit_toxicity, score_toxicity
from marketlens.llm.whitening import whitened_embeddings

# Hosts and paths whose standing is known.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def document_rule_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measures, failed rules and the current policy's verdict per document."""
    ledger = rule_ledger(read_landed(spark, root, "documents"))
    return ledger.withColumns({"base_failed": ~passes("base"), "kept": passes("v2")})


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents after removal of line passages that an earlier one holds."""
    docs = read_landed(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "lines_removed", "text")


def _held_out(doc_id: str = "doc_id"):
    """True for the fifth of the ids that no toxicity label is learnt from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with the sentences to blame."""
    docs, labels = read_landed(spark, root, "documents"), read_landed(spark, root, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~_held_out())))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from its text and its metadata."""
    docs, labels = read_landed(spark, root, "documents"), read_landed(spark, root, "labels")
    return score_quality(docs, fit_quality(docs, labels)).withColumn("kept", F.col("score") >= 0.5)


def packed_documents(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024 tokens."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(read_landed(spark, root, "documents"), ranks_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that each document holds."""
    found = find_benchmark_items(read_landed(spark, root, "documents"),
                                 read_landed(spark, root, "benchmark"))
    return found.withColumn("contaminated", F.size("items") > 0)


def conversation_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of the conversations that begin no longer one."""
    return format_conversations(read_landed(spark, root, "conversations"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal documents, by shingles of three words."""
    return near_duplicates(read_landed(spark, root, "documents"), width=3, percent=85)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left in each document after removal of passages of 50 words or more."""
    cut = remove_repeated_passages(read_landed(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def embedding_axes(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings along their four principal axes, with variance 1 along each."""
    return whitened_embeddings(read_landed(spark, root, "embeddings"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture by source weight takes."""
    _, documents = mix_sources(read_landed(spark, root, "documents"))
    return documents.select("doc_id", "size", "source_size", "target", "taken", "source")
