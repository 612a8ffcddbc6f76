"""Label, signal and forecast-accuracy products against their reference SQL."""

from __future__ import annotations

import math

import pytest

from marketlens.plans import news as m
from marketlens.plans import news_sql as q
from tests.compare import frames_equal, spark_frame, sql_frame

CASES = [
    ("headline_price_change", m.headline_price_change, q.HEADLINE_PRICE_CHANGE_SQL,
     ["symbol", "date"]),
    ("labeled_news", m.labeled_news, q.LABELED_NEWS_SQL, ["seq"]),
    ("label_upsert", m.label_upsert, q.LABEL_UPSERT_SQL, ["date", "symbol", "headline"]),
    ("latest_sentiment", m.latest_sentiment, q.LATEST_SENTIMENT_SQL, ["symbol", "date"]),
    ("label_distribution", m.label_distribution, q.LABEL_DISTRIBUTION_SQL, ["sentiment"]),
    ("label_agreement", m.label_agreement, q.LABEL_AGREEMENT_SQL, ["sentiment"]),
    ("trading_signals", m.trading_signals, q.TRADING_SIGNALS_SQL, ["symbol", "date"]),
    ("signal_counts", m.signal_counts, q.SIGNAL_COUNTS_SQL, ["date", "combined_signal"]),
    ("forecast_accuracy", m.forecast_accuracy, q.FORECAST_ACCURACY_SQL, ["symbol"]),
    ("metrics_summary", m.metrics_summary, q.METRICS_SUMMARY_SQL, None),
    ("forecast_skill", m.forecast_skill, q.FORECAST_SKILL_SQL, ["symbol"]),
    ("headline_coverage", m.headline_coverage, q.HEADLINE_COVERAGE_SQL, ["symbol", "date"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    root = request.getfixturevalue(which)
    frames_equal(spark_frame(job(spark, root)), sql_frame(root, sql), key)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_training_set_quotas_and_stability(spark, request, which):
    root = request.getfixturevalue(which)
    got = spark_frame(m.training_set(spark, root))
    again = spark_frame(m.training_rows(spark, root))
    labeled = spark_frame(m.labeled_news_rows(spark, root))
    labeled = labeled[labeled.confidence >= 0.8]
    n = len(labeled)
    assert len(got) == n
    total = math.ceil(0.2 * n) if n else 0
    assert (got.split == "validation").sum() == total
    counts = labeled.sentiment.value_counts().to_dict()
    floors = {k: (total * c) // n for k, c in counts.items()}
    order = sorted(counts, key=lambda k: (-((total * counts[k]) / n - floors[k]), k))
    for k in order[: total - sum(floors.values())]:
        floors[k] += 1
    got_label = got.text.str.rsplit("Sentiment: ", n=1).str[1]
    for k, quota in floors.items():
        assert ((got_label == k) & (got.split == "validation")).sum() == quota
    assert sorted(zip(got.text, got.split)) == sorted(zip(again.text, again.split))
    dist = spark_frame(m.label_distribution(spark, root))
    assert dist.rows.sum() == n


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_news_table_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    frames_equal(spark_frame(m.news_table(spark, root)), sql_frame(root, q.NEWS_TABLE_SQL),
                 ["symbol", "fetched_at", "feed_pos"])
