"""Headline labels: realised price moves, confirmation, upserts and splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import norm_label, utc_date

LABEL_CONFIDENCE = 0.75
TRAINING_CONFIDENCE = 0.8
CONFIRM_THRESHOLD = 0.02
VALIDATION_SHARE = 0.2
# Rows of one label are ranked within this many hash buckets, so the exact
# per-label quota is met without sending a whole label to one task.
SPLIT_BUCKETS = 64
UPSERT_KEY = ["date", "symbol", "headline"]


def dated(headlines: DataFrame) -> DataFrame:
    """Scored headlines with a publication time, their UTC date and clean label."""
    return (headlines.where(F.col("ts").isNotNull())
            .withColumn("date", utc_date("ts"))
            .withColumn("sentiment", norm_label(F.col("sentiment"))))


def price_change_window(pairs: DataFrame, clean_bars: DataFrame,
                        lookahead_days: int = 1) -> DataFrame:
    """Close-to-close change around each (symbol, date) pair.

    The window holds the symbol's bars dated D-1 up to D+lookahead-1.  The
    range join is written as an equi-join: each pair is exploded into the
    few calendar days of its window and joined on (symbol, date).
    """
    if lookahead_days < 1:
        raise ValueError("lookahead_days must be at least 1")
    days = F.sequence(F.date_sub("date", 1), F.date_add("date", lookahead_days - 1))
    spread = pairs.select("symbol", "date", F.explode(days).alias("bar_date"))
    bars = clean_bars.select("symbol", F.col("date").alias("bar_date"), "ts", "close")
    hits = spread.join(bars, ["symbol", "bar_date"])
    agg = hits.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min_by("close", "ts").alias("before_close"),
        F.max_by("close", "ts").alias("after_close"),
    )
    before, after = F.col("before_close"), F.col("after_close")
    pct = (F.when(before.isNull() | after.isNull(), F.lit(None).cast("double"))
           .when(before == 0, F.lit(0.0))
           .otherwise((after - before) / before))
    return pairs.join(agg, ["symbol", "date"], "left").select(
        "symbol", "date", F.coalesce(F.col("bars"), F.lit(0)).cast("bigint").alias("bars"),
        "before_close", "after_close", pct.alias("pct_change"))


def headline_pairs(headlines: DataFrame) -> DataFrame:
    """Distinct (symbol, UTC date) of dated headlines."""
    return (headlines.where(F.col("ts").isNotNull())
            .select("symbol", utc_date("ts").alias("date")).distinct())


def headline_price_change(headlines: DataFrame, clean_bars: DataFrame,
                          lookahead_days: int = 1) -> DataFrame:
    return price_change_window(headline_pairs(headlines), clean_bars, lookahead_days)


def price_confirms(sentiment: Column, pct: Column, t: float = CONFIRM_THRESHOLD) -> Column:
    """positive needs pct >= t, negative pct <= -t, any other label |pct| < t."""
    return (F.when(sentiment == "positive", pct >= t)
            .when(sentiment == "negative", pct <= -t)
            .otherwise(F.abs(pct) < t))


LABELED_COLUMNS = ["seq", "date", "symbol", "headline", "sentiment", "confidence",
                   "price_change", "source"]


def with_price_change(rows: DataFrame, clean_bars: DataFrame) -> DataFrame:
    """Attach pct_change of (symbol, date) to dated headline rows."""
    pairs = rows.select("symbol", "date").distinct()
    moves = price_change_window(pairs, clean_bars).select("symbol", "date", "pct_change")
    return rows.join(moves, ["symbol", "date"], "left")


def confirmed_rows(headlines: DataFrame, clean_bars: DataFrame,
                   min_confidence: float = LABEL_CONFIDENCE) -> DataFrame:
    """Scored headline rows (all their columns) that pass the confidence gate
    and whose label the realised move confirms, with ``pct_change``."""
    rows = dated(headlines).where(F.col("sentiment").isNotNull()
                                  & (F.col("confidence") >= min_confidence))
    moved = with_price_change(rows, clean_bars).where(F.col("pct_change").isNotNull())
    return moved.where(price_confirms(F.col("sentiment"), F.col("pct_change")))


def labeled_news(headlines: DataFrame, clean_bars: DataFrame,
                 min_confidence: float = LABEL_CONFIDENCE) -> DataFrame:
    """Confident labels confirmed by the realised move, move in percent."""
    kept = confirmed_rows(headlines, clean_bars, min_confidence)
    return kept.withColumn("price_change", F.round(F.col("pct_change") * 100, 4)).select(
        *LABELED_COLUMNS)


def label_agreement(headlines: DataFrame, clean_bars: DataFrame,
                    min_confidence: float = LABEL_CONFIDENCE) -> DataFrame:
    """Per label: how often the realised price move confirms the classifier.

    Over dated, labelled headlines with a realised move: ``rows`` and
    ``confirmed`` for every confidence, and the same for labels at or above
    ``min_confidence``, each with its agreement share.  A grouped aggregate
    over the handful of labels, combined map-side.
    """
    rows = dated(headlines).where(F.col("sentiment").isNotNull())
    moved = with_price_change(rows, clean_bars).where(F.col("pct_change").isNotNull())
    ok = price_confirms(F.col("sentiment"), F.col("pct_change")).cast("int")
    sure = F.coalesce(F.col("confidence") >= min_confidence, F.lit(False))
    per = moved.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(ok).cast("bigint").alias("confirmed"),
        F.sum(sure.cast("int")).cast("bigint").alias("confident_rows"),
        F.sum(F.when(sure, ok).otherwise(0)).cast("bigint").alias("confident_confirmed"),
    )
    return per.select(
        "sentiment", "rows", "confirmed",
        (F.col("confirmed") / F.col("rows")).alias("agreement"),
        "confident_rows", "confident_confirmed",
        F.try_divide(F.col("confident_confirmed"), F.col("confident_rows"))
        .alias("confident_agreement"),
    )


COVERAGE_STAGES = ["fetched", "normalised", "scored", "confirmed"]


def headline_coverage(news_items: DataFrame, news: DataFrame, headlines: DataFrame,
                      confirmed: DataFrame) -> DataFrame:
    """Per symbol and UTC day: rows at each stage of the news chain.

    ``fetched`` counts raw items and ``normalised`` dated headlines of the
    fetches made that day; ``scored`` counts headlines scored in that day's
    batches and ``confirmed`` those of them that pass the label gates.  The
    stages are tagged and unioned before one grouped sum, so each task
    shuffles at most one partial row per (symbol, day), however busy the
    symbol.
    """
    def tagged(df: DataFrame, stamp: str, stage: str) -> DataFrame:
        return df.select("symbol", utc_date(stamp).alias("date"),
                         *[F.lit(1 if s == stage else 0).alias(s) for s in COVERAGE_STAGES])

    rows = (tagged(news_items, "fetched_at", "fetched")
            .unionByName(tagged(news, "fetched_at", "normalised"))
            .unionByName(tagged(headlines, "scored_at", "scored"))
            .unionByName(tagged(confirmed, "scored_at", "confirmed")))
    return rows.groupBy("symbol", "date").agg(
        *[F.sum(s).cast("bigint").alias(s) for s in COVERAGE_STAGES])


def merge_labels(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert: per (date, symbol, headline) the row with the greatest seq wins.

    ``batch`` holds raw scored headline rows; ``existing`` holds rows already
    in label form.  Idempotent, and independent of how rows are batched.
    """
    cols = ["date", "symbol", "headline", "sentiment", "confidence", "source", "url", "seq"]
    rows = dated(batch).select(*cols)
    if existing is not None:
        rows = existing.select(*cols).unionByName(rows)
    value_cols = [c for c in cols if c not in UPSERT_KEY]
    best = rows.groupBy(*UPSERT_KEY).agg(F.max_by(F.struct(*value_cols), "seq").alias("r"))
    return best.select(*UPSERT_KEY, *[F.col(f"r.{c}").alias(c) for c in value_cols])


def latest_sentiment(headlines: DataFrame) -> DataFrame:
    """Newest label per (symbol, day) by seq."""
    rows = dated(headlines)
    best = rows.groupBy("symbol", "date").agg(
        F.max_by(F.struct("sentiment", "confidence", "headline", "seq"), "seq").alias("r"))
    return best.select("symbol", "date", "r.sentiment", "r.confidence", "r.headline", "r.seq")


def label_distribution(labeled: DataFrame, min_confidence: float = TRAINING_CONFIDENCE) -> DataFrame:
    return (labeled.where(F.col("confidence") >= min_confidence)
            .groupBy("sentiment").agg(F.count(F.lit(1)).alias("rows")))


def format_prompt(headline: Column, sentiment: Column | None = None) -> Column:
    """'Headline: {h}\\nSentiment: {s}'; without a label it ends at the colon."""
    if sentiment is None:
        return F.concat(F.lit("Headline: "), headline, F.lit("\nSentiment:"))
    return F.concat(F.lit("Headline: "), headline, F.lit("\nSentiment: "), sentiment)


def validation_quotas(labeled: DataFrame, share: float = VALIDATION_SHARE) -> DataFrame:
    """Per label: rows to validate, by largest remainder of ceil(share * n).

    Works on the per-label counts only (one row per label).
    """
    counts = labeled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("c"))
    everything = Window.partitionBy()
    n = F.sum("c").over(everything)
    total = F.ceil(F.lit(share) * n)
    # Whole-number division: remainders that are equal compare as equal.
    shares = counts.select("sentiment", (total * F.col("c")).alias("share"), n.alias("n"),
                           total.alias("total"))
    with_floor = shares.select("sentiment", "total", F.expr("share div n").alias("base"),
                               (F.col("share") % F.col("n")).alias("rest"))
    order = Window.orderBy(F.col("rest").desc(), F.col("sentiment").asc())
    left = F.col("total") - F.sum("base").over(everything)
    return with_floor.select(
        "sentiment",
        (F.col("base") + F.when(F.row_number().over(order) <= left, 1).otherwise(0))
        .alias("quota"))


def training_set(labeled: DataFrame, min_confidence: float = TRAINING_CONFIDENCE,
                 share: float = VALIDATION_SHARE, buckets: int = SPLIT_BUCKETS) -> DataFrame:
    """Prompt texts split train/validation, stratified by label with exact quotas.

    Rows are ordered within a label by a hash of their seq; the rank is the
    row's position within its (label, bucket) plus the sizes of the label's
    earlier buckets, so each window holds only one bucket of one label.
    """
    rows = labeled.where(F.col("confidence") >= min_confidence).select(
        "seq", "sentiment", "headline",
        F.xxhash64("seq").alias("h"))
    rows = rows.withColumn("bucket", F.pmod(F.col("h"), F.lit(buckets)))
    sizes = rows.groupBy("sentiment", "bucket").agg(F.count(F.lit(1)).alias("k"))
    offsets = sizes.select(
        "sentiment", "bucket",
        (F.sum("k").over(Window.partitionBy("sentiment").orderBy("bucket")) - F.col("k"))
        .alias("offset"))
    quotas = validation_quotas(rows, share)
    ranked = rows.withColumn(
        "r", F.row_number().over(Window.partitionBy("sentiment", "bucket").orderBy("h", "seq", "headline")))
    placed = (ranked.join(F.broadcast(offsets), ["sentiment", "bucket"])
              .join(F.broadcast(quotas), "sentiment"))
    split = F.when(F.col("offset") + F.col("r") <= F.col("quota"), "validation").otherwise("train")
    return placed.select(format_prompt(F.col("headline"), F.col("sentiment")).alias("text"),
                         split.alias("split"))
