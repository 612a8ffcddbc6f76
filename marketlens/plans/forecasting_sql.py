"""Reference SQL (DuckDB dialect) for the scaling state and window samples."""

from marketlens.plans.market_sql import FILLED_CTE

SCALER_BOUNDS_SQL = "WITH " + FILLED_CTE + """
SELECT symbol, feature, min(v) AS min_value, max(v) AS max_value FROM (
  SELECT symbol, 'high' AS feature, high::DOUBLE AS v FROM filled
  UNION ALL SELECT symbol, 'low', low::DOUBLE FROM filled
  UNION ALL SELECT symbol, 'close', close::DOUBLE FROM filled
  UNION ALL SELECT symbol, 'volume', volume::DOUBLE FROM filled
) GROUP BY symbol, feature"""


def _scaled(c: str) -> str:
    lo = f"min({c}::DOUBLE) OVER (PARTITION BY symbol)"
    hi = f"max({c}::DOUBLE) OVER (PARTITION BY symbol)"
    return (f"CASE WHEN {hi} = {lo} THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
            f"ELSE ({c}::DOUBLE - {lo}) / ({hi} - {lo}) END")


CLOSE_SEQUENCES_SQL = "WITH " + FILLED_CTE + """,
s AS (
  SELECT symbol, ts, """ + ", ".join(f"{_scaled(c)} AS s_{c}" for c in
                                    ["high", "low", "close", "volume"]) + """,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS pos,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM filled
), w AS (
  SELECT symbol, ts,
    list([s_high, s_low, s_close, s_volume]) OVER (PARTITION BY symbol ORDER BY ts
      ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS x,
    s_close AS y, pos - 60 AS k, n - 60 AS m
  FROM s
)
SELECT symbol, ts, x, y,
  CASE WHEN k < floor(0.8 * m) THEN 'train' ELSE 'validation' END AS split
FROM w WHERE k >= 0"""
