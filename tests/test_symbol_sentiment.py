"""Sentiment per symbol: which items mention a symbol, and that posts are read once."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest
from marketlens.plans import sentiment as m
from marketlens.plans.loaders import table
from tests.compare import frames_equal, spark_frame
from tests.test_plans import _plan


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_mentions_equal_a_plain_count(spark, request, which):
    root = request.getfixturevalue(which)
    got = spark_frame(m.symbol_sentiment(spark, root))
    posts = table(spark, root, "forum_posts").toPandas().sort_values("fetched_at").drop_duplicates(
        "post_id", keep="last").set_index("post_id").title
    feeds = table(spark, root, "feed_articles").toPandas().set_index(["feed_url", "link"]).title
    symbols = {r.symbol for r in table(spark, root, "bars").select("symbol").distinct().collect()}
    rows = []
    for r in m.scored_post_rows(spark, root).where("ts IS NOT NULL").toPandas().itertuples():
        title = posts[r.item_id] if r.kind == "forum" else feeds[(r.feed_url, r.item_id)]
        tags = re.findall(r"\$([A-Za-z0-9]+(?:-[A-Za-z0-9]+)?)", f"{title}\n{r.text}")
        rows += [(t, r.ts.date(), r.sentiment_compound, r.sentiment_label)
                 for t in {t.upper() for t in tags} & symbols]
    want = pd.DataFrame(rows, columns=["symbol", "date", "c", "l"]).groupby(["symbol", "date"]).agg(
        items=("c", "size"), sentiment_mean=("c", "mean"), positive_items=("l", lambda x: (x == "positive").sum()),
        negative_items=("l", lambda x: (x == "negative").sum())).reset_index()
    assert len(want) > 20
    frames_equal(got, want, ["symbol", "date"])


def test_posts_and_articles_are_read_once(spark, sf001):
    plan = _plan(m.scored_post_rows(spark, sf001))
    for name in ("forum_posts", "feed_articles"):
        assert sum("FileScan" in line and name in line for line in plan.splitlines()) == 1
