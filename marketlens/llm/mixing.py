"""Mixing of sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equally many words.  A schedule of slots, one block each, is drawn from the van
der Corput sequence: its points fall so evenly that any stretch of the schedule
holds the sources nearly in their target shares.  A slot takes its source's
next block, and starts over when a source has been used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names, repeated as needed.
WEIGHTS = (5, 2, 1)
# How often a document may be used at most.
MOST_LAPS = 3
BLOCK_WORDS = 1024
# Running totals of one source are summed over 2**BUCKET_BITS stretches.
BUCKET_BITS = 12
# Slots that one row unfolds into at a time.
SLOTS_PER_ROW = 1 << 16


def bucket_totals(rows: DataFrame, amount: str, *keep: str) -> DataFrame:
    """Per source and bucket: ``base``, the ``amount`` of the source's earlier buckets.

    ``inside`` is the bucket's own amount; ``keep`` are further columns of the source.
    """
    earlier = Window.partitionBy("key").orderBy("bucket")
    return rows.groupBy("key", *keep, "bucket").agg(F.sum(amount).alias("inside")).withColumn(
        "base", F.sum("inside").over(earlier) - F.col("inside"))


def with_running_total(rows: DataFrame, totals: DataFrame, order: Sequence[str], amount: str) -> DataFrame:
    """Add ``before``: the ``amount`` of a source's earlier rows, by bucket, then ``order``.

    Only rows of one bucket are sorted together.  The rest comes from the small
    table ``totals``, so a source may hold most of the rows.
    """
    within = Window.partitionBy("key", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(totals, ["key", "bucket"]).withColumn(
        "before", F.col("base") + F.sum(amount).over(within) - F.col(amount)).drop("base")


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS,
                   most_laps: int = MOST_LAPS) -> DataFrame:
    """Add ``target`` to sources (key, source, source_size): the words to take of each.

    The targets share the size of all sources by weight.  None exceeds
    ``most_laps`` times its source's size, and what that leaves over is shared
    among the others.  One row per source is sorted in a single task.

    With sources in the order of cap / weight, every k gives a level: what is
    left after the first k caps, per weight of the others.  The greatest level
    is the one at which no further source reaches its cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap")
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    return (sources.withColumns({"weight": weight, "cap": F.col("source_size") * most_laps})
            .withColumn("level", level)
            .withColumn("target", F.least(F.col("cap").cast("double"),
                                          F.col("weight") * F.max("level").over(everything)))
            .drop("weight", "cap", "level"))


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """The schedule: (key, slot, block, lap), one row per slot, to be run in the order of slot.

    Points are the numbers below the total count of slots with their bits
    reversed.  A source owns as many neighbouring numbers as it needs slots.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    laps = F.expr("words div source_size")
    need = laps * blocks + F.ceil((F.col("words") % F.col("source_size")) / block_words)
    counted = sources.filter("words > 0").select(
        "key", "source_size", "words", blocks.alias("blocks"), need.alias("need"))
    by_name = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    bits = F.greatest(F.ceil(F.log2(F.sum("need").over(Window.partitionBy()))), F.lit(1)).cast("int")
    counted = counted.select("*", (F.sum("need").over(by_name) - F.col("need")).alias("first"), bits.alias("bits"))
    rows = counted.select("*", F.explode(F.sequence(F.lit(0), F.col("need") - 1, F.lit(SLOTS_PER_ROW))).alias("a"))
    last = F.least(F.col("a") + SLOTS_PER_ROW, F.col("need")) - 1
    points = rows.repartition("key", "a").select("*", F.explode(F.sequence("a", last)).alias("point"))
    binary = F.lpad(F.bin(F.col("first") + F.col("point")), F.col("bits"), F.lit("0"))
    slots = points.select("key", "source_size", "words", "blocks", "bits",
                          F.conv(F.reverse(binary), 2, 10).cast("long").alias("slot"), F.lit(1).alias("one"))
    slots = slots.withColumn("bucket", F.expr(f"shiftright(slot, greatest(bits - {BUCKET_BITS}, 0))"))
    ranked = with_running_total(slots, bucket_totals(slots, "one").drop("inside"), ["slot"], "one")
    return ranked.select("key", "source_size", "words", "slot", (F.col("before") % F.col("blocks")).alias("block"),
                         F.expr("before div blocks").alias("lap"))


def _sized(docs: DataFrame) -> DataFrame:
    """Documents with their size and a ``bucket`` and hash ``h`` to shuffle them by."""
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = docs.select(
        "doc_id", "source", key.alias("key"), F.xxhash64("doc_id", "text").alias("h"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return checkpointed(sized.withColumn("bucket", F.shiftrightunsigned("h", 64 - BUCKET_BITS)))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most_laps: int = MOST_LAPS,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix whole ``docs`` (doc_id, source, text) so that sources meet their target weights.

    Returns the mixture and the documents:

    - the mixture has one row per run of words to read: slot (read in its
      order), source, doc_id, start (first word within the document), length
      and lap (how often the source was used up before);
    - the documents have doc_id, source, size in words, source_size, target
      and taken, the words that the mixture holds, repeats counted.

    Every row counts, repeated ones and those without doc_id or source too
    (null is a source of its own, the last by name).  Null, empty and wordless
    texts have size 0 and are never taken.  The order depends on contents
    alone, so the same rows give the same mixture.  Other columns are ignored.
    """
    sized = _sized(docs)
    totals = checkpointed(bucket_totals(sized, "size", "source"))
    sources = checkpointed(source_targets(
        totals.groupBy("key", "source").agg(F.sum("inside").alias("source_size")), weights, most_laps)
        .withColumn("words", F.round("target").cast("long")))
    totals = totals.drop("inside", "source").join(sources.drop("source", "words"), "key")
    placed = with_running_total(sized, totals, ["h", "doc_id", "size"], "size")
    width = F.lit(block_words)
    first, last = F.expr(f"before div {block_words}"), F.expr(f"(before + size - 1) div {block_words}")
    parts = placed.filter("size > 0").select(
        "key", "source", "doc_id", "before", "size", F.explode(F.sequence(first, last)).alias("block"))
    a = F.greatest("before", F.col("block") * width)
    b = F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * width)
    parts = parts.withColumns({"a": a, "b": b})
    # The last lap ends where the target is met, which may be within a block.
    slots = _slots(sources, block_words)
    taken = F.least(F.col("b"), F.col("words") - F.col("lap") * F.col("source_size")) - F.col("a")
    mixture = parts.join(slots, ["key", "block"]).select(
        "slot", "key", "source", "doc_id", "before", (F.col("a") - F.col("before")).alias("start"),
        taken.alias("length"), "lap").filter("length > 0")
    used = mixture.groupBy("key", "before").agg(F.sum("length").alias("taken"))
    # A place in the source names one document; those without words have none.
    documents = (placed.withColumn("at", F.when(F.col("size") > 0, F.col("before")))
                 .join(used.withColumnRenamed("before", "at"), ["key", "at"], "left")
                 .select("doc_id", "source", "size", "source_size", "target",
                         F.coalesce("taken", F.lit(0)).alias("taken")))
    return mixture.drop("key", "before"), documents
