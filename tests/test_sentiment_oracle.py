"""Sentiment products against their reference SQL."""

from __future__ import annotations

import pytest

from marketlens.plans import sentiment as m
from marketlens.plans import sentiment_sql as q
from tests.compare import frames_equal, spark_frame, sql_frame

CASES = [
    ("ingest_posts", m.ingest_posts, q.INGEST_POSTS_SQL, ["post_id"]),
    ("ingest_articles", m.ingest_articles, q.INGEST_ARTICLES_SQL, ["feed_url", "link"]),
    ("scored_posts", m.scored_posts, q.SCORED_POSTS_SQL, ["kind", "item_id", "feed_url"]),
    ("daily_sentiment", m.daily_sentiment, q.DAILY_SENTIMENT_SQL, ["date"]),
    ("sentiment_by_bar", m.sentiment_by_bar, q.SENTIMENT_BY_BAR_SQL, ["symbol", "ts"]),
    ("market_features", m.market_features, q.MARKET_FEATURES_SQL, ["symbol", "ts"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    root = request.getfixturevalue(which)
    frames_equal(spark_frame(job(spark, root)), sql_frame(root, sql), key)
