"""Inputs at the edge of what the readers and splits expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators.labels import validation_quotas
from marketlens.plans.forecasting import forecast_evaluation
from marketlens.sources.news import news_table, parse_api
from marketlens.sources.price_files import read_price_files


def test_wide_price_files_keep_their_last_columns(spark, tmp_path):
    names = ["Date", *[f"Extra{i}" for i in range(38)], "Close"]
    cells = ["2024-01-02", *["1"] * 38, "12.5"]
    (tmp_path / "historical_prices_KWX.csv").write_text(",".join(names) + "\n" + ",".join(cells) + "\n")
    rows = read_price_files(spark, [str(tmp_path)], "historical_prices").collect()
    assert [(r.symbol, r.close) for r in rows] == [("KWX", 12.5)]


def test_news_fields_of_other_types_do_not_cost_the_row(spark):
    """Made-up payloads: the time as a float or text, and empty or misshapen parts."""
    bodies = ['{"title": "a", "providerPublishTime": 1672531200.0}',
              '{"title": "b", "providerPublishTime": "1672531200"}',
              '{"title": "c", "content": ""}', '{"title": "d", "provider": []}',
              '{"title": "cut', '[1]', None]
    rows = spark.createDataFrame([("KWX", dt.datetime(2023, 1, 1), i, b) for i, b in enumerate(bodies)],
                                 "symbol string, fetched_at timestamp, feed_pos long, body string")
    got = {r.headline: r.s for r in parse_api(rows).select("headline", F.unix_timestamp("ts").alias("s")).collect()}
    assert got == {"a": 1672531200, "b": 1672531200, "c": 0, "d": 0}


def test_equal_remainders_go_by_label(spark):
    labels = ["negative"] * 3 + ["neutral"] * 8 + ["positive"] * 4
    quotas = validation_quotas(spark.createDataFrame([(x,) for x in labels], "sentiment string"))
    assert {r.sentiment: r.quota for r in quotas.collect()} == {"negative": 1, "neutral": 1, "positive": 1}


def test_forecast_errors_of_short_and_of_newly_moving_symbols(spark, tmp_path):
    """AAA has one window only; BBB stands still in training and moves afterwards."""
    day = lambda i: dt.datetime(2023, 1, 2) + dt.timedelta(days=i)
    closes = {"AAA": [float(i) for i in range(61)], "BBB": [10.0] * 68 + [28.0, 29.0]}
    rows = [(s, day(i), c, c, c, c, 1, 0.0, 0.0, None, day(i)) for s, cs in closes.items()
            for i, c in enumerate(cs)]
    spark.createDataFrame(rows, (
        "symbol string, ts timestamp, open double, high double, low double, close double, volume long, "
        "dividends double, stock_splits double, capital_gains double, fetched_at timestamp")
    ).write.parquet(str(tmp_path / "bars.parquet"))
    got = {r.symbol: r for r in forecast_evaluation(spark, str(tmp_path)).collect()}
    assert got["AAA"].rmse == 1
    assert got["BBB"].rmse > 10


def test_blank_rss_headlines_count_towards_the_cap(spark):
    """A made-up fetch of 501 items, one of the first 500 without a title."""
    item = ("<item><title>{}</title><link>u</link><pubDate>Sun, 01 Jan 2023 00:00:00 +0000</pubDate></item>")
    rows = [("KWX", "rss", dt.datetime(2023, 1, 2), i, item.format("" if i == 7 else f"t{i}")) for i in range(501)]
    items = spark.createDataFrame(rows, "symbol string, channel string, fetched_at timestamp, feed_pos long, body string")
    kept = sorted(r.feed_pos for r in news_table(items).collect())
    assert kept == [i for i in range(500) if i != 7]
    assert news_table(items, max_per_fetch=0).count() == 500


def test_repeated_and_misshapen_news_fields(spark):
    """Made-up payloads: of repeated titles the last counts, an object is no title."""
    bodies = ['{"title": "a", "title": "b"}', '{"title": {"x": 1}, "content": {"title": "inner"}}',
              '{"title": "{odd} text"}', '{"title": "x", "publisher": ["y"], "provider": {"displayName": "z"}}']
    rows = spark.createDataFrame([("KWX", dt.datetime(2023, 1, 1), i, b) for i, b in enumerate(bodies)],
                                 "symbol string, fetched_at timestamp, feed_pos long, body string")
    got = [(r.headline, r.source) for r in parse_api(rows).orderBy("feed_pos").collect()]
    assert [h for h, _ in got] == ["b", "inner", "{odd} text", "x"] and got[3][1] == "z"
