"""Headline classifier: prompt parsing and the training/scoring laws."""

from __future__ import annotations

from marketlens.operators.classifier import prompt_parts
from marketlens.plans import news as m


def test_prompt_parts_round_trip(spark):
    rows = [("Headline: Shares jump\nSentiment: positive", "train"),
            ("Headline: Sentiment: mixed views\nSentiment: neutral", "validation")]
    got = prompt_parts(spark.createDataFrame(rows, "text string, split string")).collect()
    assert [(r.headline, r.label) for r in got] == [
        ("Shares jump", "positive"), ("Sentiment: mixed views", "neutral")]


def test_training_and_classification_laws(spark, sf01):
    acc = {r.split: r for r in m.train_text_classifier(spark, sf01).collect()}
    parts = m.clf.prompt_parts(m.training_rows(spark, sf01))
    train = parts.where("split = 'train'")
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    majority = max(counts.values()) / sum(counts.values())
    assert 0 <= acc["train"].accuracy <= 1
    assert acc["train"].accuracy >= majority - 0.05
    assert acc["train"].rows == sum(counts.values())
    held_out = parts.where("split = 'validation'")
    val_counts = [r["count"] for r in held_out.groupBy("label").count().collect()]
    # Held-out accuracy must not fall below always answering the commonest label.
    assert acc["validation"].rows == sum(val_counts) > 0
    assert acc["validation"].accuracy >= max(val_counts) / sum(val_counts) - 0.05
    out = m.classify_headlines(spark, sf01)
    rows = out.collect()
    assert len(rows) == m.news_table_rows(spark, sf01).count()
    by_text = {}
    for r in rows:
        assert r.sentiment in counts
        assert 1 / 3 - 1e-9 <= r.confidence <= 1 + 1e-9
        by_text.setdefault(r.headline, set()).add((r.sentiment, round(r.confidence, 12)))
    assert all(len(v) == 1 for v in by_text.values())


def test_the_model_holds_only_features_that_vary(spark):
    rows = [("shares rise", "positive"), ("shares fall", "negative"), ("shares rest", "neutral")] * 4
    train = spark.createDataFrame(rows, "headline string, label string")
    model = m.clf.fit_classifier(train)
    assert model.stages[-2].numFeatures == 3
    assert {(r.headline, r.sentiment) for r in m.clf.classify(model, train.drop("label")).collect()} == set(rows)


def test_equal_headlines_still_give_a_model(spark):
    rows = [("same", "positive"), ("same", "positive"), ("same", "negative")]
    train = spark.createDataFrame(rows, "headline string, label string")
    row = m.clf.classify(m.clf.fit_classifier(train), train.limit(1)).first()
    assert row.sentiment == "positive" and abs(row.confidence - 2 / 3) < 1e-3
