"""The daily label refresh, for one day of news fetches or many at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_date
from marketlens.operators import classifier as clf
from marketlens.operators import labels as lb
from marketlens.plans.loaders import state_dir, table, write_table
from marketlens.plans.news import saved_classifier
from marketlens.sources.bars import clean_bars
from marketlens.sources.label_runs import stored_labels, write_runs
from marketlens.sources.news import news_table

TRAINING_WEEKDAY = 6  # Sunday, as datetime counts
LOOKBACK_DAYS = 7


def _between(column: str, first: dt.date, last: dt.date):
    """True from the start of ``first`` to the end of ``last`` in UTC, as a range the scan can use."""
    start, end = (F.timestamp_seconds(F.lit((d - dt.date(1970, 1, 1)).days * 86_400))
                  for d in (first, last + dt.timedelta(days=1)))
    return (F.col(column) >= start) & (F.col(column) < end)


def label_fetches(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Labelled headlines of the fetches from ``first`` to ``last``.

    Headlines up to a week older than their fetch are classified by the saved
    model and get the realised price change of their day, in percent.
    """
    items = table(spark, root, "news_items").where(_between("fetched_at", first, last))
    news = news_table(items, LOOKBACK_DAYS, max_per_fetch=0).withColumn("date", utc_date("ts"))
    # A headline may be dated after its fetch, so only the early end is certain.
    bars = clean_bars(table(spark, root, "bars").where(
        F.col("ts") >= F.lit(first - dt.timedelta(days=LOOKBACK_DAYS + 2))), values=["close"])
    labelled = clf.classify(saved_classifier(spark, root), news)
    return lb.with_price_change(labelled, bars).select(
        "date", "symbol", "headline", "sentiment", "confidence",
        (F.col("pct_change") * 100).alias("price_change"), "source", "fetched_at", "feed_pos")


def rebuild_training_set(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Write the training set of the confident labels stored up to ``day``."""
    labels = stored_labels(spark, state_dir(spark, root, "label_runs"), str(day))
    rows = lb.training_set(labels.withColumn("seq", F.xxhash64("date", "symbol", "headline")))
    write_table(rows, state_dir(spark, root, "weekly_training_set"), ["split"])
    return spark.read.parquet(state_dir(spark, root, "weekly_training_set"))


def refresh_labels(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Run the refresh for the fetches of some days; the whole store afterwards.

    Runs are independent, so one job serves all days and leaves what daily runs
    in order would.  The training set is rebuilt as of the last Sunday among the
    days, as each rebuild replaces the one before.
    """
    store = state_dir(spark, root, "label_runs")
    write_runs(label_fetches(spark, root, first, last), store)
    sunday = last - dt.timedelta(days=(last.weekday() - TRAINING_WEEKDAY) % 7)
    if sunday >= first:
        rebuild_training_set(spark, root, sunday)
    return stored_labels(spark, store)


def backfill_label_store(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the labels for every day of news fetches; the store afterwards."""
    first, last = table(spark, root, "news_items").select(utc_date("fetched_at").alias("d")).agg(
        F.min("d"), F.max("d")).first()
    if first is None:
        return stored_labels(spark, state_dir(spark, root, "label_runs"))
    return refresh_labels(spark, root, first, last)


def daily_label_refresh(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The scheduled run of one day, by default the latest with fetches.

    Returns one row per table with its rows: the day's labels, the whole store
    and, on Sundays, the rebuilt training set.
    """
    day = day or table(spark, root, "news_items").select(utc_date(F.max("fetched_at"))).first()[0]
    if day is None:
        return spark.createDataFrame([], "table string, rows long")
    stored = refresh_labels(spark, root, day, day)
    counts = {"labels_of_the_day": stored.where(utc_date("fetched_at") == F.lit(day)), "labels": stored}
    if day.weekday() == TRAINING_WEEKDAY:
        counts["training_set"] = spark.read.parquet(state_dir(spark, root, "weekly_training_set"))
    rows = [df.select(F.lit(name).alias("table")).groupBy("table").agg(F.count(F.lit(1)).alias("rows"))
            for name, df in counts.items()]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out
