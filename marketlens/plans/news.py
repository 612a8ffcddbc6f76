"""Headline label, signal and forecast-accuracy products."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import classifier as clf
from marketlens.operators import forecast as fc
from marketlens.operators import labels as lb
from marketlens.operators import signals as sg
from marketlens.plans.loaders import checkpointed, clean_bar_table, state_dir, table, written
from marketlens.session import output_dir, run_dir
from marketlens.sources.label_store import read_label_store, upsert_label_store
from marketlens.sources.news import news_table as news_table_of


def _headlines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "scored_headlines")


def _closes(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with only their close: the price moves need nothing else."""
    return clean_bar_table(spark, root, values=["close"])


def headline_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close change from the day before each headline day to that day."""
    return lb.headline_price_change(_headlines(spark, root), _closes(spark, root))


def labeled_news_rows(spark: SparkSession, root: str) -> DataFrame:
    return lb.labeled_news(_headlines(spark, root), _closes(spark, root))


def labeled_news(spark: SparkSession, root: str) -> DataFrame:
    """Price-confirmed training labels, written and read back."""
    return written(labeled_news_rows(spark, root), output_dir(spark, "labeled_news"))


def label_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Scored headlines upserted into a fresh label table; the table as stored."""
    path = run_dir(spark, "label_store")
    upsert_label_store(spark, path, _headlines(spark, root))
    return read_label_store(spark, path)


def latest_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Newest classifier label per symbol and day."""
    return lb.latest_sentiment(_headlines(spark, root))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """High-confidence confirmed labels per sentiment class."""
    return lb.label_distribution(labeled_news_rows(spark, root))


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return lb.training_set(labeled_news_rows(spark, root))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Prompt texts split 80/20, written partitioned by split."""
    return written(training_rows(spark, root), output_dir(spark, "training_set"),
                   partition_by=["split"])


def signal_rows(spark: SparkSession, root: str) -> DataFrame:
    return sg.trading_signals(table(spark, root, "forecasts"),
                              lb.latest_sentiment(_headlines(spark, root)))


def trading_signals(spark: SparkSession, root: str) -> DataFrame:
    """Trading signals, written as JSON lines and read back."""
    return written(signal_rows(spark, root), output_dir(spark, "signals"), fmt="json")


def signal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day: symbols per combined action and their mean confidence."""
    return sg.signal_counts(signal_rows(spark, root))


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per day and combined action: how many signals the next close bore out."""
    signals = sg.trading_signals(table(spark, root, "forecasts"), lb.latest_sentiment(_headlines(spark, root)),
                                 keep=["current_price"])
    realised = fc.next_bar_close(signals.withColumnRenamed("price_prediction", "predicted_price"),
                                 _closes(spark, root), ["current_price", "combined_signal"])
    return sg.signal_outcomes(realised)


def forecast_accuracy_rows(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_accuracy(table(spark, root, "forecasts"), _closes(spark, root))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol error of stored forecasts, written as the metrics table."""
    return written(forecast_accuracy_rows(spark, root), output_dir(spark, "forecast_metrics"))


def forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: stored-forecast error beside the no-change forecast's error."""
    return fc.forecast_skill(table(spark, root, "forecasts"), _closes(spark, root))


def metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of forecast errors across symbols."""
    return fc.metrics_summary(forecast_accuracy_rows(spark, root), table(spark, root, "forecasts"))


def news_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return news_table_of(table(spark, root, "news_items"))


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per label: share of headlines whose realised move confirms the label."""
    return lb.label_agreement(_headlines(spark, root), _closes(spark, root))


def headline_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: headlines fetched, normalised, scored and confirmed."""
    heads = _headlines(spark, root)
    return lb.headline_coverage(table(spark, root, "news_items"), news_table_rows(spark, root),
                                heads, lb.confirmed_rows(heads, _closes(spark, root)))


def news_table(spark: SparkSession, root: str) -> DataFrame:
    """Normalised headlines per fetch, written and read back."""
    return written(news_table_rows(spark, root), output_dir(spark, "news"))


def trained_classifier(spark: SparkSession, root: str):
    """Fit the headline classifier on the training split and save it."""
    parts = clf.prompt_parts(checkpointed(training_rows(spark, root)))
    model = clf.fit_classifier(parts.where("split = 'train'"))
    model.write().overwrite().save(state_dir(spark, root, "headline_classifier"))
    return model, parts


def saved_classifier(spark: SparkSession, root: str) -> PipelineModel:
    """The classifier that was saved last; the first call trains it."""
    path = state_dir(spark, root, "headline_classifier")
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException:
        trained_classifier(spark, root)
    return PipelineModel.load(path)


def train_text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train the headline classifier and report its accuracy per split."""
    model, parts = trained_classifier(spark, root)
    return clf.split_accuracy(model, parts)


def classify_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Label every normalised headline with the saved classifier."""
    rows = news_table_rows(spark, root).select("symbol", "fetched_at", "feed_pos", "headline")
    return clf.classify(saved_classifier(spark, root), rows).select(
        "symbol", "fetched_at", "feed_pos", "headline", "sentiment", "confidence")
