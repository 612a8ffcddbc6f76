"""The label store: daily runs, repeated runs and the backfill leave the same labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens.operators import classifier as clf
from marketlens.operators.labels import price_change_window
from marketlens.plans import label_runs as lr
from marketlens.plans import news
from marketlens.plans.loaders import clean_bar_table, state_dir, table
from marketlens.sources.news import news_table
from tests.compare import frames_equal, spark_frame

KEY = ["date", "symbol", "headline"]


@pytest.fixture
def few_days(spark, sf001, tmp_path):
    """The sample tables with ten days of fetches, in a folder of their own."""
    for name in ("scored_headlines", "bars"):
        table(spark, sf001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    items = table(spark, sf001, "news_items").where("fetched_at >= '2024-03-01' AND fetched_at < '2024-03-11'")
    items.write.parquet(f"{tmp_path}/news_items.parquet")
    return str(tmp_path)


def test_backfill_equals_the_rule(spark, sf001):
    got = spark_frame(lr.backfill_label_store(spark, sf001))
    rows = news_table(table(spark, sf001, "news_items"), 7, 0).withColumn("date", F.to_date("ts"))
    model = PipelineModel.load(state_dir(spark, sf001, "headline_classifier"))
    moves = price_change_window(rows.select("symbol", "date").distinct(), clean_bar_table(spark, sf001))
    want = clf.classify(model, rows).join(moves, ["symbol", "date"], "left").withColumn(
        "price_change", 100 * F.col("pct_change")).toPandas()
    want = want.sort_values(["fetched_at", "feed_pos"]).drop_duplicates(KEY, keep="last")
    frames_equal(got, want[got.columns], KEY)
    assert got.price_change.notna().any()


def test_runs_in_any_number_leave_the_same_store(spark, few_days, monkeypatch):
    days = [dt.date(2024, 3, d) for d in range(1, 11)]
    news.saved_classifier(spark, few_days)
    # Once saved, the model is loaded and never trained again.
    monkeypatch.setattr(news, "trained_classifier", None)
    sizes = []
    for day in days[2:4] + days[9:]:
        report = {r.table: r.rows for r in lr.daily_label_refresh(spark, few_days, day).collect()}
        sizes.append(report["labels"])
        assert ("training_set" in report) == (day.weekday() == 6)
    assert sizes == sorted(sizes) and sizes[-1] > sizes[0]
    first = spark_frame(lr.stored_labels(spark, state_dir(spark, few_days, "label_runs")))
    again = spark_frame(lr.refresh_labels(spark, few_days, days[3], days[3]))
    frames_equal(again, first, KEY)
    for day in days:
        each = lr.refresh_labels(spark, few_days, day, day)
    each = spark_frame(each)
    trained = spark.read.parquet(state_dir(spark, few_days, "weekly_training_set")).toPandas()
    frames_equal(spark_frame(lr.backfill_label_store(spark, few_days)), each, KEY)
    # 10 March 2024 is a Sunday, so all labels stored by then are in the training set.
    assert len(trained) == (each.confidence >= 0.8).sum()
    assert spark.read.parquet(state_dir(spark, few_days, "weekly_training_set")).count() == len(trained)
