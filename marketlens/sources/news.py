"""Raw news payloads (two JSON shapes and RSS items) to dated headlines.

JSON bodies are read field by field; RSS items are parsed with ``from_xml``
against a fixed superset schema.  A body that does not parse is dropped.  The API-before-RSS rule and the per-fetch cap are
window functions over the fetch key (symbol, fetched_at), which Spark plans
as one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import first_nonempty, squash_spaces

DEFAULT_SOURCE = "Yahoo Finance"
LOOKBACK_DAYS = 90
MAX_PER_FETCH = 500

RSS_SCHEMA = ("struct<title:string,link:string,pubDate:string,"
              "source:struct<_VALUE:string,_url:string>,_corrupt:string>")
CORRUPT = {"columnNameOfCorruptRecord": "_corrupt"}

NEWS_COLUMNS = ["symbol", "fetched_at", "feed_pos", "ts", "headline", "source", "url"]


def rfc822_timestamp(text: Column) -> Column:
    """Parse a feed date such as 'Fri, 06 Jan 2023 04:24:37 +0000' (weekday optional)."""
    bare = F.regexp_replace(F.trim(text), r"^[A-Za-z]+,\s*", "")
    return F.coalesce(
        F.try_to_timestamp(bare, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(bare, F.lit("d MMM yyyy HH:mm:ss z")),
        F.try_to_timestamp(bare, F.lit("d MMM yyyy HH:mm Z")),
    )


def _once(rows: DataFrame, *columns: Column) -> DataFrame:
    """``rows.select(*columns)``, but later filters use the values and don't work them out again."""
    return rows.select(F.inline(F.array(F.struct(*columns))))


def _text(value: Column) -> Column:
    """A field's text; an object or a list in its place counts as missing."""
    nested = value.rlike(r"^[{\[]") & F.try_parse_json(value).isNotNull()
    return F.when(~nested, value)


def parse_api(rows: DataFrame) -> DataFrame:
    """API payloads (flat or nested) to headline rows; unparseable bodies drop.

    A body is read once, field by field, so that a field of an unexpected type is
    missing or converted and does not cost the row.  Of repeated fields the last
    counts.
    """
    keys = ["symbol", "fetched_at", "feed_pos"]
    flat = rows.select(*keys, F.json_tuple(
        "body", "title", "publisher", "link", "providerPublishTime", "provider", "content")
        .alias("title", "publisher", "link", "seconds", "provider", "content"))
    nested = flat.select("*", F.json_tuple(
        "content", "title", "pubDate", "provider", "canonicalUrl", "clickThroughUrl")
        .alias("inner_title", "pub_date", "inner_provider", "canonical", "clicked"))
    field = lambda c, name: _text(F.get_json_object(c, f"$.{name}"))
    headline = first_nonempty(_text(F.col("title")), _text(F.col("inner_title")))
    seconds = F.col("seconds").try_cast("double").try_cast("bigint")
    ts = F.coalesce(F.try_to_timestamp(F.nullif("pub_date", F.lit(""))), F.timestamp_seconds(seconds),
                    F.timestamp_seconds(F.lit(0)))
    source = first_nonempty(_text(F.col("publisher")), field("provider", "displayName"),
                            field("inner_provider", "displayName"), default=DEFAULT_SOURCE)
    url = first_nonempty(_text(F.col("link")), field("canonical", "url"), field("clicked", "url"), default="")
    return _once(nested, *map(F.col, keys), ts.alias("ts"), squash_spaces(headline).alias("headline"),
                 source.alias("source"), url.alias("url")).where(F.col("headline").rlike(r"\S"))


def parse_rss(rows: DataFrame) -> DataFrame:
    """RSS ``<item>`` payloads to headline rows; undated or broken items drop."""
    keys = ["symbol", "fetched_at", "feed_pos"]
    parsed = _once(rows, *map(F.col, keys), F.from_xml("body", RSS_SCHEMA, CORRUPT).alias("x")).where(
        F.col("x").isNotNull() & F.col("x._corrupt").isNull())
    return _once(
        parsed, *map(F.col, keys), rfc822_timestamp(F.col("x.pubDate")).alias("ts"),
        squash_spaces(F.col("x.title")).alias("headline"),
        first_nonempty(F.col("x.source._VALUE"), default=DEFAULT_SOURCE).alias("source"),
        F.coalesce(F.col("x.link"), F.lit("")).alias("url"),
    ).where(F.col("ts").isNotNull())


def news_table(news_items: DataFrame, lookback_days: int = LOOKBACK_DAYS,
               max_per_fetch: int = MAX_PER_FETCH) -> DataFrame:
    """Dated headlines per fetch; RSS only for fetches without API items.

    The API check is made on the raw rows, before any parsing or filter.
    Blank RSS headlines count towards the cap and are dropped after it.
    ``max_per_fetch`` <= 0 means no cap.
    """
    fetch = Window.partitionBy("symbol", "fetched_at")
    # Only RSS items need to know whether their fetch had API items: they
    # meet the fetch keys of API items (combined map-side, one small row per
    # fetch) in an anti-join, so API bodies are parsed where they are read
    # and never shuffled.
    is_api = F.col("channel") == "api"
    api_fetches = news_items.where(is_api).select("symbol", "fetched_at").distinct()
    rss_only = news_items.where(F.col("channel") == "rss").join(
        api_fetches, ["symbol", "fetched_at"], "left_anti")
    api = parse_api(news_items.where(is_api))
    rss = parse_rss(rss_only)
    rows = api.unionByName(rss).where(
        F.col("ts") >= F.col("fetched_at") - F.make_dt_interval(F.lit(lookback_days)))
    if max_per_fetch > 0:
        rank = F.row_number().over(fetch.orderBy("feed_pos"))
        rows = rows.withColumn("_r", rank).where(F.col("_r") <= max_per_fetch).drop("_r")
    return rows.where(F.col("headline").rlike(r"\S")).select(*NEWS_COLUMNS)
