"""Reference SQL (DuckDB dialect) for the label, signal and forecast products."""

from marketlens.plans.market_sql import CLEAN_BARS_CTE

_DATE = "CAST(timezone('UTC', ts) AS DATE)"
_LABEL = "lower(regexp_replace(sentiment, '^\\s+|\\s+$', '', 'g'))"

MOVES_CTE = CLEAN_BARS_CTE + """,
pairs AS (SELECT DISTINCT symbol, """ + _DATE + """ AS date FROM scored_headlines
          WHERE ts IS NOT NULL),
hits AS (
  SELECT p.symbol, p.date, c.ts, c.close
  FROM pairs p JOIN clean c ON c.symbol = p.symbol
   AND c.date >= p.date - INTERVAL 1 DAY AND c.date < p.date + INTERVAL 1 DAY
),
agg AS (SELECT symbol, date, count(*) AS bars,
               min(struct_pack(t := ts, c := close)).c AS before_close,
               max(struct_pack(t := ts, c := close)).c AS after_close
        FROM hits GROUP BY symbol, date),
moves AS (
  SELECT p.symbol, p.date, coalesce(a.bars, 0) AS bars, a.before_close, a.after_close,
    CASE WHEN a.before_close IS NULL OR a.after_close IS NULL THEN NULL
         WHEN a.before_close = 0 THEN 0.0
         ELSE (a.after_close - a.before_close) / a.before_close END AS pct_change
  FROM pairs p LEFT JOIN agg a USING (symbol, date)
)"""

HEADLINE_PRICE_CHANGE_SQL = "WITH " + MOVES_CTE + " SELECT * FROM moves"

LABELED_CTE = MOVES_CTE + """,
labeled AS (
  SELECT h.seq, """ + _DATE.replace("ts", "h.ts") + """ AS date, h.symbol, h.headline,
         """ + _LABEL.replace("sentiment", "h.sentiment") + """ AS sentiment, h.confidence,
         round(m.pct_change * 100, 4) AS price_change, h.source, m.pct_change
  FROM scored_headlines h
  JOIN moves m ON m.symbol = h.symbol AND m.date = """ + _DATE.replace("ts", "h.ts") + """
  WHERE h.ts IS NOT NULL AND h.sentiment IS NOT NULL AND h.confidence >= 0.75
    AND m.pct_change IS NOT NULL
), confirmed AS (
  SELECT seq, date, symbol, headline, sentiment, confidence, price_change, source
  FROM labeled
  WHERE CASE WHEN sentiment = 'positive' THEN pct_change >= 0.02
             WHEN sentiment = 'negative' THEN pct_change <= -0.02
             ELSE abs(pct_change) < 0.02 END
)"""

LABELED_NEWS_SQL = "WITH " + LABELED_CTE + " SELECT * FROM confirmed"

LABEL_UPSERT_SQL = """
SELECT date, symbol, headline, sentiment, confidence, source, url, seq FROM (
  SELECT """ + _DATE + """ AS date, symbol, headline, """ + _LABEL + """ AS sentiment,
         confidence, source, url, seq,
         row_number() OVER (PARTITION BY """ + _DATE + """, symbol, headline
                            ORDER BY seq DESC) AS rn
  FROM scored_headlines WHERE ts IS NOT NULL
) WHERE rn = 1"""

LATEST_CTE = """
latest AS (
  SELECT symbol, date, sentiment, confidence, headline, seq FROM (
    SELECT symbol, """ + _DATE + """ AS date, """ + _LABEL + """ AS sentiment, confidence,
           headline, seq,
           row_number() OVER (PARTITION BY symbol, """ + _DATE + """ ORDER BY seq DESC) AS rn
    FROM scored_headlines WHERE ts IS NOT NULL
  ) WHERE rn = 1
)"""

LATEST_SENTIMENT_SQL = "WITH " + LATEST_CTE + " SELECT * FROM latest"

LABEL_DISTRIBUTION_SQL = "WITH " + LABELED_CTE + """
SELECT sentiment, count(*) AS rows FROM confirmed WHERE confidence >= 0.8 GROUP BY sentiment"""

SIGNALS_CTE = LATEST_CTE + """,
f AS (
  SELECT symbol, date, predicted_price, current_price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY made_at DESC) AS rn
    FROM forecasts) WHERE rn = 1
), j AS (
  SELECT f.symbol, f.date, f.predicted_price, l.sentiment, l.confidence AS c,
         f.predicted_price - f.current_price AS d,
         CASE WHEN l.sentiment = 'positive' THEN 1 WHEN l.sentiment = 'negative' THEN -1
              ELSE 0 END AS s
  FROM f JOIN latest l USING (symbol, date)
), signals AS (
  SELECT symbol, date, predicted_price AS price_prediction, sentiment,
    CASE WHEN d > 0 AND s > 0 THEN 'strong_buy'
         WHEN d < 0 AND s < 0 THEN 'strong_sell'
         WHEN s = 0 OR abs(d) < 0.001 THEN 'hold'
         ELSE 'watch' END AS combined_signal,
    round(greatest(CASE WHEN s <> 0 AND coalesce(sign(d) = s, false)
                        THEN least(1.0, coalesce(c, 0.5) + 0.3)
                        ELSE least(1.0, coalesce(c, 0.5) - 0.1) END, 0.0), 3) AS confidence
  FROM j
)"""

TRADING_SIGNALS_SQL = "WITH " + SIGNALS_CTE + " SELECT * FROM signals"

SIGNAL_COUNTS_SQL = "WITH " + SIGNALS_CTE + """
SELECT date, combined_signal, count(*) AS symbols, avg(confidence) AS mean_confidence
FROM signals GROUP BY date, combined_signal"""

ACCURACY_CTE = CLEAN_BARS_CTE + """,
f AS (
  SELECT symbol, date, predicted_price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY made_at DESC) AS rn
    FROM forecasts) WHERE rn = 1 AND predicted_price IS NOT NULL
), scored AS (
  SELECT f.symbol, f.predicted_price AS p,
    (SELECT c.close FROM clean c WHERE c.symbol = f.symbol AND c.date > f.date
     ORDER BY c.date, c.ts LIMIT 1) AS a
  FROM f
), metrics AS (
  SELECT symbol, sqrt(avg((a - p) * (a - p))) AS rmse, avg(abs(a - p)) AS mae,
    100 * avg(CASE WHEN a <> 0 THEN abs(a - p) / abs(a) END) AS mape,
    CASE WHEN var_pop(a) * count(*) = 0 THEN 0.0
         ELSE 1 - sum((a - p) * (a - p)) / (var_pop(a) * count(*)) END AS r2,
    count(*) AS samples
  FROM scored WHERE a IS NOT NULL GROUP BY symbol
)"""

FORECAST_ACCURACY_SQL = "WITH " + ACCURACY_CTE + " SELECT * FROM metrics"

METRICS_SUMMARY_SQL = "WITH " + ACCURACY_CTE + """
SELECT count(*) AS evaluated,
  (SELECT count(DISTINCT symbol) FROM forecasts
   WHERE symbol NOT IN (SELECT symbol FROM metrics)) AS skipped,
  avg(rmse) AS mean_rmse, avg(mae) AS mean_mae, avg(mape) AS mean_mape, avg(r2) AS mean_r2,
  (SELECT symbol FROM metrics ORDER BY rmse ASC, symbol ASC LIMIT 1) AS best_symbol,
  (SELECT symbol FROM metrics ORDER BY rmse DESC, symbol ASC LIMIT 1) AS worst_symbol
FROM metrics"""

_TRIM = "regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _xml(tag: str) -> str:
    raw = f"regexp_extract(body, '<{tag}(?:\\s[^>]*)?>([^<]*)</{tag}>', 1)"
    decoded = raw
    for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"),
                    ("&apos;", "''"), ("&amp;", "&")]:
        decoded = f"replace({decoded}, '{ent}', '{ch}')"
    return f"CASE WHEN body ~ '.*<{tag}(\\s[^>]*)?>.*' THEN {decoded} END"


def _nonempty(*xs: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({x}, '')" for x in xs) + ")"


NEWS_CTE = """
flag AS (
  SELECT *, bool_or(channel = 'api') OVER (PARTITION BY symbol, fetched_at) AS has_api
  FROM news_items
), api AS (
  SELECT symbol, fetched_at, feed_pos,
    coalesce(try_cast(nullif(json_extract_string(body, '$.content.pubDate'), '')
                      AS TIMESTAMPTZ),
             to_timestamp(try_cast(json_extract_string(body, '$.providerPublishTime')
                                   AS BIGINT)),
             to_timestamp(0)) AS ts,
    """ + _TRIM.format(x=_nonempty("json_extract_string(body, '$.title')",
                                   "json_extract_string(body, '$.content.title')")) + """
      AS headline,
    coalesce(""" + _nonempty("json_extract_string(body, '$.publisher')",
                             "json_extract_string(body, '$.provider.displayName')",
                             "json_extract_string(body, '$.content.provider.displayName')"
                             ) + """, 'Yahoo Finance') AS source,
    coalesce(""" + _nonempty("json_extract_string(body, '$.link')",
                             "json_extract_string(body, '$.content.canonicalUrl.url')",
                             "json_extract_string(body, '$.content.clickThroughUrl.url')"
                             ) + """, '') AS url
  FROM flag WHERE channel = 'api' AND json_valid(body)
), titled AS (
  SELECT * FROM api WHERE regexp_matches(headline, '\\S')
), rss AS (
  SELECT symbol, fetched_at, feed_pos,
    try_strptime(regexp_replace(trim(""" + _xml("pubDate") + """), '^[A-Za-z]+,\\s*', ''),
                 '%d %b %Y %H:%M:%S %z') AS ts,
    """ + _TRIM.format(x=_xml("title")) + """ AS headline,
    coalesce(nullif(""" + _xml("source") + """, ''), 'Yahoo Finance') AS source,
    coalesce(""" + _xml("link") + """, '') AS url
  FROM flag WHERE channel = 'rss' AND NOT has_api AND body LIKE '%</item>'
), all_rows AS (
  SELECT * FROM titled UNION ALL SELECT * FROM rss WHERE ts IS NOT NULL
), kept AS (
  SELECT a.* FROM all_rows a JOIN (SELECT DISTINCT symbol, fetched_at FROM news_items) f
    USING (symbol, fetched_at)
  WHERE a.ts >= a.fetched_at - INTERVAL 90 DAY
), news AS (
  SELECT symbol, fetched_at, feed_pos, ts, headline, source, url FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY feed_pos) AS r
    FROM kept) WHERE r <= 500 AND regexp_matches(headline, '\\S')
)"""

NEWS_TABLE_SQL = "WITH " + NEWS_CTE + " SELECT * FROM news"

STREAM_LABEL_NEWS_SQL = "WITH " + MOVES_CTE + """
SELECT h.seq, """ + _DATE.replace("ts", "h.ts") + """ AS date, h.symbol, h.headline,
       """ + _LABEL.replace("sentiment", "h.sentiment") + """ AS sentiment, h.confidence,
       m.pct_change * 100 AS price_change, h.source
FROM scored_headlines h
LEFT JOIN moves m ON m.symbol = h.symbol AND m.date = """ + _DATE.replace("ts", "h.ts") + """
WHERE h.ts IS NOT NULL"""

STREAM_UPSERT_LABELS_SQL = "WITH " + MOVES_CTE + """
SELECT date, symbol, headline, sentiment, confidence, price_change, source, seq FROM (
  SELECT """ + _DATE.replace("ts", "h.ts") + """ AS date, h.symbol, h.headline,
         """ + _LABEL.replace("sentiment", "h.sentiment") + """ AS sentiment, h.confidence,
         m.pct_change * 100 AS price_change, h.source, h.seq,
         row_number() OVER (PARTITION BY """ + _DATE.replace("ts", "h.ts") + """, h.symbol,
                            h.headline ORDER BY h.seq DESC) AS rn
  FROM scored_headlines h
  LEFT JOIN moves m ON m.symbol = h.symbol AND m.date = """ + _DATE.replace("ts", "h.ts") + """
  WHERE h.ts IS NOT NULL AND h.ts >= h.scored_at - INTERVAL 7 DAY
) WHERE rn = 1"""

# Per symbol and UTC day of the fetch or scoring batch: rows at each stage.
HEADLINE_COVERAGE_SQL = "WITH " + LABELED_CTE + ", " + NEWS_CTE.strip() + """,
stages AS (
  SELECT symbol, CAST(timezone('UTC', fetched_at) AS DATE) AS date,
         1 AS fetched, 0 AS normalised, 0 AS scored, 0 AS confirmed FROM news_items
  UNION ALL
  SELECT symbol, CAST(timezone('UTC', fetched_at) AS DATE), 0, 1, 0, 0 FROM news
  UNION ALL
  SELECT symbol, CAST(timezone('UTC', scored_at) AS DATE), 0, 0, 1, 0 FROM scored_headlines
  UNION ALL
  SELECT h.symbol, CAST(timezone('UTC', h.scored_at) AS DATE), 0, 0, 0, 1
  FROM confirmed c JOIN scored_headlines h USING (seq)
)
SELECT symbol, date, CAST(sum(fetched) AS BIGINT) AS fetched,
       CAST(sum(normalised) AS BIGINT) AS normalised, CAST(sum(scored) AS BIGINT) AS scored,
       CAST(sum(confirmed) AS BIGINT) AS confirmed
FROM stages GROUP BY symbol, date"""

# Stored forecasts against the no-change forecast (the close the model saw),
# on the same rows: the latest forecast per (symbol, date) with a next close.
FORECAST_SKILL_SQL = "WITH " + CLEAN_BARS_CTE + """,
f AS (
  SELECT symbol, date, predicted_price, current_price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY made_at DESC) AS rn
    FROM forecasts) WHERE rn = 1 AND predicted_price IS NOT NULL
), scored AS (
  SELECT f.symbol, f.predicted_price AS p, f.current_price AS c,
    (SELECT b.close FROM clean b WHERE b.symbol = f.symbol AND b.date > f.date
     ORDER BY b.date, b.ts LIMIT 1) AS a
  FROM f
), m AS (
  SELECT symbol, count(*) AS samples, sqrt(avg((a - p) * (a - p))) AS rmse,
    sqrt(avg((a - c) * (a - c))) AS naive_rmse, avg(abs(a - p)) AS mae,
    avg(abs(a - c)) AS naive_mae
  FROM scored WHERE a IS NOT NULL GROUP BY symbol
)
SELECT symbol, samples, rmse, naive_rmse, mae, naive_mae,
  CASE WHEN naive_rmse <> 0 THEN 1 - rmse / naive_rmse END AS skill,
  rmse < naive_rmse AS beats_naive
FROM m"""

# Per label, over dated labelled headlines with a realised move: how many the
# move confirms, for all confidences and for confidences of at least 0.75.
LABEL_AGREEMENT_SQL = "WITH " + MOVES_CTE + """,
l AS (
  SELECT """ + _LABEL.replace("sentiment", "h.sentiment") + """ AS sentiment,
         h.confidence, m.pct_change
  FROM scored_headlines h
  JOIN moves m ON m.symbol = h.symbol AND m.date = """ + _DATE.replace("ts", "h.ts") + """
  WHERE h.ts IS NOT NULL AND h.sentiment IS NOT NULL AND m.pct_change IS NOT NULL
), c AS (
  SELECT sentiment, coalesce(confidence >= 0.75, false) AS sure,
    CASE WHEN sentiment = 'positive' THEN pct_change >= 0.02
         WHEN sentiment = 'negative' THEN pct_change <= -0.02
         ELSE abs(pct_change) < 0.02 END AS ok
  FROM l
), g AS (
  SELECT sentiment, count(*) AS rows, CAST(sum(ok::INT) AS BIGINT) AS confirmed,
    CAST(sum(sure::INT) AS BIGINT) AS confident_rows,
    CAST(sum(CASE WHEN sure THEN ok::INT ELSE 0 END) AS BIGINT) AS confident_confirmed
  FROM c GROUP BY sentiment
)
SELECT sentiment, rows, confirmed, confirmed / rows AS agreement, confident_rows,
  confident_confirmed,
  CASE WHEN confident_rows > 0 THEN confident_confirmed / confident_rows END
    AS confident_agreement
FROM g"""
