"""Reference SQL (DuckDB dialect) for the sentiment products."""

from marketlens.plans.market_sql import CLEAN_BARS_CTE, FILLED_CTE

INGEST_POSTS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC)
                 AS rn FROM forum_posts) WHERE rn = 1
)
SELECT 'forum' AS source, forum AS subreddit, title, coalesce(body, '') AS text, score,
       upvote_ratio, num_comments, created_utc, url, coalesce(author, 'deleted') AS author,
       post_id
FROM latest"""

INGEST_ARTICLES_SQL = """
SELECT source, feed_url, title, coalesce(summary, '') AS text, link, published,
       coalesce(author, '') AS author
FROM feed_articles"""

SCORED_CTE = """
items AS (
  SELECT 'forum' AS kind, post_id AS item_id, NULL::VARCHAR AS feed_url, created_utc AS ts,
         coalesce(body, '') AS text
  FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) AS rn
        FROM forum_posts) WHERE rn = 1
  UNION ALL
  SELECT 'feed', link, feed_url, published, coalesce(summary, '') FROM feed_articles
), toks AS (
  SELECT kind, item_id, feed_url, unnest(t) AS token, generate_subscripts(t, 1) AS pos
  FROM (SELECT *, regexp_extract_all(lower(text), '[\\p{L}\\p{Nd}'']+') AS t FROM items)
), looked AS (
  SELECT t.*, l.kind AS lkind, l.valence FROM toks t LEFT JOIN lexicon l ON l.token = t.token
), ctx AS (
  SELECT *,
    lag(lkind, 1) OVER w = 'booster' AS boosted,
    coalesce(lag(lkind, 1) OVER w = 'negator', false)
      OR coalesce(lag(lkind, 2) OVER w = 'negator', false)
      OR coalesce(lag(lkind, 3) OVER w = 'negator', false) AS negated
  FROM looked
  WINDOW w AS (PARTITION BY kind, item_id, feed_url ORDER BY pos)
), vals AS (
  SELECT kind, item_id, feed_url,
    coalesce((CASE WHEN lkind = 'word' THEN valence END
              + CASE WHEN coalesce(boosted, false)
                     THEN sign(CASE WHEN lkind = 'word' THEN valence END) * 0.293 ELSE 0 END)
             * CASE WHEN negated THEN -0.74 ELSE 1 END, 0) AS v
  FROM ctx
), sums AS (
  SELECT kind, item_id, feed_url, sum(v) AS s,
         coalesce(sum(CASE WHEN v > 0 THEN v + 1 END), 0) AS ps,
         coalesce(sum(CASE WHEN v < 0 THEN abs(v) + 1 END), 0) AS ns,
         count(*) FILTER (WHERE v = 0) AS zs
  FROM vals GROUP BY ALL
), scored AS (
  SELECT i.kind, i.item_id, i.feed_url, i.ts, i.text,
    coalesce(s.s, 0) / sqrt(coalesce(s.s, 0) * coalesce(s.s, 0) + 15) AS sentiment_compound,
    CASE WHEN coalesce(ps + ns + zs, 0) > 0 THEN ps / (ps + ns + zs) ELSE 0 END
      AS sentiment_positive,
    CASE WHEN coalesce(ps + ns + zs, 0) > 0 THEN zs / (ps + ns + zs) ELSE 0 END
      AS sentiment_neutral,
    CASE WHEN coalesce(ps + ns + zs, 0) > 0 THEN ns / (ps + ns + zs) ELSE 0 END
      AS sentiment_negative
  FROM items i LEFT JOIN sums s
    ON s.kind = i.kind AND s.item_id = i.item_id
       AND s.feed_url IS NOT DISTINCT FROM i.feed_url
), labelled AS (
  SELECT *, CASE WHEN sentiment_compound > 0.05 THEN 'positive'
                 WHEN sentiment_compound < -0.05 THEN 'negative' ELSE 'neutral' END
              AS sentiment_label
  FROM scored
)"""

SCORED_POSTS_SQL = "WITH " + SCORED_CTE + " SELECT * FROM labelled"

DAILY_CTE = SCORED_CTE + """,
daily AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS date,
    avg(sentiment_compound) AS sentiment_mean, stddev_samp(sentiment_compound) AS sentiment_std,
    count(sentiment_compound) AS sentiment_count,
    avg(sentiment_positive) AS positive_mean, stddev_samp(sentiment_positive) AS positive_std,
    count(sentiment_positive) AS positive_count,
    avg(sentiment_neutral) AS neutral_mean, stddev_samp(sentiment_neutral) AS neutral_std,
    count(sentiment_neutral) AS neutral_count,
    avg(sentiment_negative) AS negative_mean, stddev_samp(sentiment_negative) AS negative_std,
    count(sentiment_negative) AS negative_count
  FROM labelled WHERE ts IS NOT NULL GROUP BY 1
)"""

DAILY_SENTIMENT_SQL = "WITH " + DAILY_CTE + " SELECT * FROM daily"

_DAILY = ["sentiment_mean", "sentiment_std", "sentiment_count", "positive_mean",
          "positive_std", "positive_count", "neutral_mean", "neutral_std", "neutral_count",
          "negative_mean", "negative_std", "negative_count"]


def _carry(c: str) -> str:
    return (f"coalesce(d.{c}, last_value(d.{c} IGNORE NULLS) OVER (PARTITION BY b.symbol "
            f"ORDER BY b.ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS {c}")


SENTIMENT_BY_BAR_SQL = "WITH " + CLEAN_BARS_CTE + ", " + DAILY_CTE + """
SELECT b.symbol, b.ts, b.date, """ + ", ".join(_carry(c) for c in _DAILY) + """
FROM clean b LEFT JOIN daily d ON d.date = b.date"""


def _sub(sql: str, alias: str) -> str:
    return f"JOIN ({sql}) {alias} USING (symbol, ts)"


def _market_features_sql() -> str:
    from marketlens.plans import market_sql as m

    ind = ["ma_5", "ma_10", "ma_20", "ma_50", "rsi", "macd", "macd_signal", "bb_upper",
           "bb_middle", "bb_lower", "price_change", "price_change_5d", "price_change_20d",
           "volume_ma", "volume_ratio"]
    ohlcv = ["open", "high", "low", "close", "volume"]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in ohlcv + ind)
    return ("WITH " + FILLED_CTE + """
SELECT * FROM (
  SELECT f.symbol, f.ts, f.date, f.open, f.high, f.low, f.close, f.volume, """
            + ", ".join(ind) + ", " + ", ".join(f"sb.{c}" for c in _DAILY) + """
  FROM filled f """ + _sub(m.MOVING_AVERAGES_SQL, "ma") + " " + _sub(m.RSI_SQL, "r") + " "
            + _sub(m.MACD_SQL, "mc") + " " + _sub(m.BOLLINGER_BANDS_SQL, "bb") + " "
            + _sub(m.PRICE_CHANGES_SQL, "pc") + " " + _sub(m.VOLUME_RATIO_SQL, "vr") + " "
            + _sub(SENTIMENT_BY_BAR_SQL, "sb") + """
  WHERE f.symbol IN (SELECT symbol FROM filled GROUP BY symbol HAVING count(*) >= 20)
) WHERE """ + complete)


MARKET_FEATURES_SQL = _market_features_sql()
