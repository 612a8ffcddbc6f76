"""Social sentiment products and the market model's feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import sentiment as s
from marketlens.operators.features import market_features as market_features_of
from marketlens.plans.loaders import clean_bar_table, filled_bar_table, table, written
from marketlens.session import output_dir


def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Forum downloads flattened to one row per post at its latest download."""
    return s.ingest_posts(table(spark, root, "forum_posts"))


def ingest_articles(spark: SparkSession, root: str) -> DataFrame:
    """Feed entries flattened to the article table."""
    return s.ingest_articles(table(spark, root, "feed_articles"))


def scored_post_rows(spark: SparkSession, root: str) -> DataFrame:
    return s.scored_posts(table(spark, root, "forum_posts"),
                          table(spark, root, "feed_articles"),
                          table(spark, root, "lexicon"))


def scored_posts(spark: SparkSession, root: str) -> DataFrame:
    """Scored post table: posts and articles with lexicon sentiment."""
    return written(scored_post_rows(spark, root), output_dir(spark, "scored_posts"))


def symbol_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily sentiment per symbol, from the items that mention it, as a table."""
    scored = s.scored_posts(table(spark, root, "forum_posts"), table(spark, root, "feed_articles"),
                            table(spark, root, "lexicon"), keep=["title"])
    return written(s.symbol_sentiment(scored, table(spark, root, "bars")), output_dir(spark, "symbol_sentiment"))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Market-wide sentiment statistics per UTC day."""
    return s.daily_sentiment(scored_post_rows(spark, root))


def sentiment_by_bar(spark: SparkSession, root: str) -> DataFrame:
    """Each clean bar with its day's sentiment, carried forward per symbol."""
    bars = clean_bar_table(spark, root, True, values=[]).select("symbol", "ts", "date")
    daily = s.daily_sentiment(scored_post_rows(spark, root))
    return s.with_daily_sentiment(bars, daily).select("symbol", "ts", "date", *s.DAILY_COLUMNS)


def market_feature_rows(spark: SparkSession, root: str, min_bars: int = 20) -> DataFrame:
    """Indicators on gap-filled bars plus carried daily sentiment, complete rows only.

    Fill, sentiment carry and indicators share one partitioning by symbol:
    the daily table is broadcast, so the plan has a single exchange of bars.
    """
    return market_features_of(filled_bar_table(spark, root), scored_post_rows(spark, root),
                              min_bars)


def market_features(spark: SparkSession, root: str) -> DataFrame:
    """The market feature table, written and read back."""
    return written(market_feature_rows(spark, root), output_dir(spark, "market_features"))
