"""Quality rules kept as a ledger: every rule is evaluated once per document.

The ledger stores what was measured and one failure bit per rule.  A policy is
a named set of rules; applying one, comparing two or asking what a single rule
costs is then bit arithmetic on the ledger and never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import runs_of

BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

# Rule name -> when a document fails it.  The position is the rule's bit, so
# new rules go to the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "4 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars > 20 * n_words OR word_chars < 2 * n_words",
}

# Versioned policies: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": ("too_few_words", "repeated_phrases", "symbol_heavy"),
    "v2": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def mask(policy: str) -> int:
    """The failure bits that ``policy`` looks at."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Turn ``h``, one hash per three-word window, into ``n_repeat_words``.

    Counted are the words that lie in a window which the text holds twice or
    more.  Most texts repeat none, as the number of distinct hashes tells.  In
    the others, windows are sorted by hash, which brings copies together, and
    the words are counted along the positions of the repeated ones.
    """
    repeats = F.size(F.array_distinct("h")) < F.size("h")
    by_hash = F.sort_array(F.transform("h", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    df = df.withColumn("w", F.when(repeats, by_hash))
    twins = F.filter(runs_of("w", 2), lambda p: p["x0"]["h"] == p["x1"]["h"])
    places = F.flatten(F.transform(twins, lambda p: F.array(p["x0"]["i"], p["x1"]["i"])))
    df = df.withColumn("w", F.sort_array(F.array_distinct(places)))
    covered = F.aggregate(runs_of("w", 2), F.lit(3),
                          lambda n, p: n + F.least(F.lit(3), p["x1"] - p["x0"]))
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("h", "w")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the measures and ``failures``.

    Words are runs of anything but ASCII white space.  A null or empty text
    measures zero everywhere and fails ``too_few_words``.  Repeated rows give
    repeated ledger rows; other columns of ``docs`` are not read.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id",
        F.array_remove(F.split("text", BREAK), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).alias("n_symbols"),
    )
    counted = split.select(
        "doc_id", "n_symbols",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(runs_of("words", 3), lambda w: F.xxhash64(w["x0"], w["x1"], w["x2"])).alias("h"),
    )
    measured = _with_repeat_words(counted).select(
        "doc_id", *[F.col(m).cast("long") for m in MEASURES])
    failures = sum((F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                    for i, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return measured.withColumn("failures", failures)


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: how many documents fail it, and fail only it.

    ``failed_alone`` is what dropping the rule would win back.  Documents are
    first counted per failure pattern, of which there are few.
    """
    bits = F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long"))
    patterns = ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(RULES) if r in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.withColumn("r", F.explode(rules)).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))),
                            F.lit(0)).alias("failed_alone")))
