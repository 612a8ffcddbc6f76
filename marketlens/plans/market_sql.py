"""Reference SQL (DuckDB dialect) for the price-bar products.

Each constant states, over the landed tables registered as views under their
own names, what the product of the same name in ``market.py`` returns.  The
tests run both and compare.
"""

CLEAN_BARS_CTE = """
clean AS (
  SELECT symbol, ts, CAST(timezone('UTC', ts) AS DATE) AS date,
         open, high, low, close, volume, dividends, stock_splits, capital_gains, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) AS rn
        FROM bars)
  WHERE rn = 1
)"""

_FILL = """coalesce({c},
    last_value({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value({c} IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"""

FILLED_CTE = CLEAN_BARS_CTE + """,
filled AS (
  SELECT symbol, ts, date, """ + ",\n  ".join(
    _FILL.format(c=c) for c in ["open", "high", "low", "close", "volume"]) + """
  FROM clean
)"""

INGEST_BARS_SQL = "WITH " + CLEAN_BARS_CTE + " SELECT * FROM clean"

BAR_FILES_ROUNDTRIP_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT symbol, ts, date, open, high, low, close, volume, dividends, stock_splits,
       capital_gains FROM clean"""

# Clean bars written as CSV price files and read back: the clean bars themselves.
PRICE_FILES_ROUNDTRIP_SQL = BAR_FILES_ROUNDTRIP_SQL

SYMBOL_SUMMARY_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT symbol, CAST(1 AS BIGINT) AS symbols, count(*) AS bars, min(date) AS first_date,
       max(date) AS last_date, min(close) AS min_close, max(close) AS max_close,
       avg(close) AS mean_close
FROM clean GROUP BY symbol
UNION ALL
SELECT NULL, count(DISTINCT symbol), count(*), min(date), max(date), min(close),
       max(close), avg(close)
FROM clean"""

PRICE_SUMMARY_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       min(close) AS min_close, max(close) AS max_close, avg(close) AS mean_close,
       stddev_samp(close) AS std_close
FROM clean"""

FILL_GAPS_SQL = "WITH " + FILLED_CTE + " SELECT * FROM filled"

BAR_POSITIONS_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS row_idx,
       count(*) OVER (PARTITION BY symbol) AS bars_in_symbol
FROM clean"""

_W = "OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"


def _full(expr: str, x: str, n: int) -> str:
    w = _W.format(n=n - 1)
    return f"CASE WHEN count({x}) {w} = {n} THEN {expr} {w} END"


MOVING_AVERAGES_SQL = "WITH " + FILLED_CTE + """
SELECT symbol, ts, """ + ", ".join(
    _full("avg(close)", "close", n) + f" AS ma_{n}" for n in (5, 10, 20, 50)) + """
FROM filled"""

RSI_SQL = "WITH " + FILLED_CTE + """,
d AS (
  SELECT symbol, ts,
         coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) AS delta
  FROM filled
), g AS (
  SELECT symbol, ts,
         avg(greatest(delta, 0)) """ + _W.format(n=13) + """ AS ag,
         avg(greatest(-delta, 0)) """ + _W.format(n=13) + """ AS al,
         count(*) """ + _W.format(n=13) + """ AS n
  FROM d
)
SELECT symbol, ts,
       CASE WHEN n < 14 THEN NULL
            WHEN al = 0 THEN CASE WHEN ag > 0 THEN 100.0 END
            ELSE 100 - 100 / (1 + ag / al) END AS rsi
FROM g"""

_EMA = ("list_reduce(list({x}) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN "
        "UNBOUNDED PRECEDING AND CURRENT ROW), lambda a, v: {a} * v + (1 - {a}) * a)")

MACD_SQL = "WITH " + FILLED_CTE + """,
line AS (
  SELECT symbol, ts, """ + _EMA.format(x="close", a="2.0 / 13") + " - " + _EMA.format(
    x="close", a="2.0 / 27") + """ AS macd
  FROM filled
)
SELECT symbol, ts, macd, """ + _EMA.format(x="macd", a="2.0 / 10") + """ AS macd_signal
FROM line"""

BOLLINGER_BANDS_SQL = "WITH " + FILLED_CTE + """,
b AS (
  SELECT symbol, ts, """ + _full("avg(close)", "close", 20) + """ AS mid,
         stddev_samp(close) """ + _W.format(n=19) + """ AS sd
  FROM filled
)
SELECT symbol, ts, mid + 2 * sd AS bb_upper, mid AS bb_middle, mid - 2 * sd AS bb_lower
FROM b"""

_LAG = "close / nullif(lag(close, {k}) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1"

PRICE_CHANGES_SQL = "WITH " + FILLED_CTE + """
SELECT symbol, ts, """ + _LAG.format(k=1) + " AS price_change, " + _LAG.format(
    k=5) + " AS price_change_5d, " + _LAG.format(k=20) + """ AS price_change_20d
FROM filled"""

VOLUME_RATIO_SQL = "WITH " + FILLED_CTE + """,
v AS (SELECT symbol, ts, volume, """ + _full("avg(volume)", "volume", 20) + """ AS volume_ma
      FROM filled)
SELECT symbol, ts, volume_ma, volume / nullif(volume_ma, 0) AS volume_ratio FROM v"""

_DRAWDOWN_CTE = FILLED_CTE + """,
r AS (
  SELECT symbol, ts, close,
         close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS ret
  FROM filled
), c AS (
  SELECT *, CASE WHEN ret IS NOT NULL THEN product(1 + ret) OVER (PARTITION BY symbol
              ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum
  FROM r
), dd AS (
  SELECT *, (cum - max(cum) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN
              UNBOUNDED PRECEDING AND CURRENT ROW))
            / nullif(max(cum) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN
              UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS drawdown
  FROM c
), m AS (
  SELECT *, """ + _full("min(drawdown)", "drawdown", 90) + """ AS max_drawdown_90d
  FROM dd
)"""

DRAWDOWN_SERIES_SQL = "WITH " + _DRAWDOWN_CTE + """
SELECT symbol, ts, cum AS cumulative_return, drawdown, max_drawdown_90d FROM m"""

_STOCK_FEATURES_CTE = _DRAWDOWN_CTE + """,
s AS (
  SELECT symbol, ts, close AS current_price,
    close / nullif(lag(close, 30) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r30,
    close / nullif(lag(close, 90) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS r90,
    """ + _full("stddev_samp(ret)", "ret", 30) + """ AS v30,
    """ + _full("stddev_samp(ret)", "ret", 90) + """ AS v90,
    """ + _full("avg(ret)", "ret", 30) + """ - 0.02 / 252 AS ex30,
    max_drawdown_90d AS mdd,
    count(*) OVER (PARTITION BY symbol) AS n,
    row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS last_rank
  FROM m
), features AS (
  SELECT s.symbol, current_price,
    coalesce(r30, 0) AS return_30d, coalesce(r90, 0) AS return_90d,
    coalesce(v30, 0) AS volatility_30d, coalesce(v90, 0) AS volatility_90d,
    CASE WHEN v30 = 0 THEN CASE WHEN ex30 > 0 THEN 'Infinity'::DOUBLE
                                WHEN ex30 < 0 THEN '-Infinity'::DOUBLE ELSE 0 END
         ELSE coalesce(ex30 / v30, 0) END AS sharpe_ratio_30d,
    coalesce(mdd, 0) AS max_drawdown_90d,
    CASE WHEN s.symbol LIKE '%ETF%' THEN 'ETF' WHEN s.symbol LIKE '%USD%' THEN 'Crypto'
         ELSE 'Mid Cap' END AS market_cap_category,
    coalesce(l.sector, 'Unknown') AS sector
  FROM s LEFT JOIN listings l ON l.symbol = s.symbol
  WHERE last_rank = 1 AND n >= 30
)"""

STOCK_FEATURES_SQL = "WITH " + _STOCK_FEATURES_CTE + " SELECT * FROM features"

_SCREEN_CTE = _STOCK_FEATURES_CTE + """,
admitted AS (
  SELECT 'conservative' AS tier, symbol FROM features
    WHERE volatility_30d < 0.02 AND max_drawdown_90d > -0.15
  UNION ALL
  SELECT 'moderate', symbol FROM features
    WHERE volatility_30d < 0.04 AND max_drawdown_90d > -0.25
  UNION ALL
  SELECT 'aggressive', symbol FROM features
), top AS (
  SELECT symbol FROM features ORDER BY sharpe_ratio_30d DESC, symbol ASC LIMIT 20
), screen AS (
  SELECT tier, symbol, false AS fallback FROM admitted
  UNION ALL
  SELECT t.tier, top.symbol, true
  FROM (VALUES ('conservative'), ('moderate'), ('aggressive')) t(tier), top
  WHERE t.tier NOT IN (SELECT tier FROM admitted)
)"""

RISK_SCREEN_SQL = "WITH " + _SCREEN_CTE + " SELECT * FROM screen"

_RECS_CTE = _SCREEN_CTE + """,
u AS (
  SELECT *, coalesce(lower(risk_preference), 'moderate') AS tier
  FROM investors
), recs AS (
  SELECT u.user_id, f.symbol, u.age AS user_age, u.income AS user_income,
    u.investment_horizon AS user_investment_horizon,
    coalesce(u.risk_preference, 'moderate') AS user_risk_preference,
    u.existing_portfolio_value AS user_portfolio_value, u.savings_rate AS user_savings_rate,
    f.return_30d AS stock_return_30d, f.return_90d AS stock_return_90d,
    f.volatility_30d AS stock_volatility_30d, f.volatility_90d AS stock_volatility_90d,
    f.sharpe_ratio_30d AS stock_sharpe_ratio, f.max_drawdown_90d AS stock_max_drawdown,
    f.market_cap_category AS stock_market_cap, f.sector AS stock_sector,
    least(greatest(0.10
      * CASE WHEN u.tier = 'conservative' THEN 0.5 WHEN u.tier = 'aggressive' THEN 1.5
             ELSE 1.0 END
      * CASE WHEN f.sharpe_ratio_30d > 1 THEN 1.2 WHEN f.sharpe_ratio_30d < 0 THEN 0.8
             ELSE 1.0 END, 0.01), 0.20) AS recommended_allocation
  FROM u
  JOIN screen s ON s.tier = CASE WHEN u.tier IN ('conservative', 'moderate') THEN u.tier
                                 ELSE 'aggressive' END
  JOIN features f ON f.symbol = s.symbol
)"""

RECOMMENDATIONS_SQL = "WITH " + _RECS_CTE + " SELECT * FROM recs"

USER_ALLOCATION_TOTALS_SQL = "WITH " + _RECS_CTE + """
SELECT user_id, count(*) AS symbols, sum(recommended_allocation) AS total_allocation,
       max(recommended_allocation) AS max_allocation,
       min(recommended_allocation) AS min_allocation
FROM recs GROUP BY user_id"""

SECTOR_EXPOSURE_SQL = "WITH " + _RECS_CTE + """,
ps AS (SELECT user_id, stock_sector AS sector, count(*) AS symbols,
              sum(recommended_allocation) AS allocation
       FROM recs GROUP BY user_id, stock_sector)
SELECT *, allocation / sum(allocation) OVER (PARTITION BY user_id) AS share FROM ps"""

LISTED_SYMBOLS_WITHOUT_BARS_SQL = """
SELECT symbol FROM listings WHERE symbol NOT IN (SELECT DISTINCT symbol FROM bars)"""

SECTOR_MOMENTUM_SQL = "WITH " + FILLED_CTE + """,
r AS (
  SELECT symbol, date, """ + _LAG.format(k=20) + """ AS r FROM filled
)
SELECT coalesce(l.sector, 'Unknown') AS sector, r.date, count(*) AS symbols,
       avg(r.r) AS mean_return_20d,
       avg(CASE WHEN r.r > 0 THEN 1.0 ELSE 0.0 END) AS breadth
FROM r LEFT JOIN listings l USING (symbol)
WHERE r.r IS NOT NULL
GROUP BY 1, 2"""
