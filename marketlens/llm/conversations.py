"""Chat logs to training texts, keeping only the longest snapshot of each chat.

Chats are often logged again after every turn, so most logged conversations are
the beginning of a longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import checkpointed


def _turns(log: DataFrame) -> DataFrame:
    """Turns with two rolling hashes of all turns up to each, and ``last``."""
    order = Window.partitionBy("conv_id").orderBy("turn", "h")
    turns = log.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("h", F.xxhash64("role", "text"))
    again = F.lag("h").over(order).eqNullSafe(F.col("h")) & F.lag("turn").over(order).eqNullSafe(
        F.col("turn"))
    turns = turns.withColumn("again", again).filter("NOT again").withColumn(
        "n", F.row_number().over(order))
    # The position is part of each turn's hash, so the order of turns counts.
    rolling = lambda *x: F.bit_xor(F.xxhash64(*x, "n", "h")).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    return turns.withColumns({"a": rolling(), "b": rolling(F.lit("b"), F.hash("text")),
                              "last": F.lead("h").over(order).isNull()})


def maximal_conversations(log: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of conversations that begin no longer one.

    Of conversations with equal turns the smallest conv_id stands for all, and
    ``n_copies`` counts them.
    """
    ends = checkpointed(_turns(log).select("conv_id", "n", "a", "b", "last"))
    begun = ends.filter("NOT last").select("a", "b", "n").distinct()
    whole = ends.filter("last").groupBy("a", "b", "n").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    return whole.join(begun, ["a", "b", "n"], "left_anti").select(
        "conv_id", F.col("n").cast("long").alias("n_turns"), "n_copies")


def format_conversations(log: DataFrame, turn: str = "<|%s|>\n%s\n", end: str = "<|end|>") -> DataFrame:
    """One training text per maximal conversation of ``log``.

    ``log`` has conv_id, turn, role and text.  ``turn`` is the format of a turn
    (role, then text) and ``end`` closes a conversation.  Turns are ordered by
    number; a turn logged twice with the same role and text counts once, and
    different texts under one number all stay.  Null roles and texts are read
    as empty, rows without conv_id belong to no conversation and are left out,
    and other columns are ignored.

    Returns conv_id, n_turns, n_copies and text.
    """
    kept = maximal_conversations(log)
    turns = _turns(log).join(kept, "conv_id").select(
        "conv_id", "n_turns", "n_copies", "n", F.format_string(turn, "role", "text").alias("t"))
    texts = F.transform(F.sort_array(F.collect_list(F.struct("n", "t"))), lambda x: x["t"])
    return turns.groupBy("conv_id", "n_turns", "n_copies").agg(
        F.concat(F.array_join(texts, ""), F.lit(end)).alias("text"))
