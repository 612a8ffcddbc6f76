"""Price-bar products against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from marketlens.plans import market as m
from marketlens.plans import market_sql as q
from tests.compare import frames_equal, spark_frame, sql_frame

CASES = [
    ("ingest_bars", m.ingest_bars, q.INGEST_BARS_SQL, ["symbol", "ts"]),
    ("listed_symbols_without_bars", m.listed_symbols_without_bars,
     q.LISTED_SYMBOLS_WITHOUT_BARS_SQL, ["symbol"]),
    ("bar_files_roundtrip", m.bar_files_roundtrip, q.BAR_FILES_ROUNDTRIP_SQL, ["symbol", "ts"]),
    ("price_files_roundtrip", m.price_files_roundtrip, q.PRICE_FILES_ROUNDTRIP_SQL,
     ["symbol", "ts"]),
    ("symbol_summary", m.symbol_summary, q.SYMBOL_SUMMARY_SQL, ["symbol"]),
    ("price_summary", m.price_summary, q.PRICE_SUMMARY_SQL, None),
    ("fill_gaps", m.fill_gaps, q.FILL_GAPS_SQL, ["symbol", "ts"]),
    ("bar_positions", m.bar_positions, q.BAR_POSITIONS_SQL, ["symbol", "ts"]),
    ("drawdown_series", m.drawdown_series, q.DRAWDOWN_SERIES_SQL, ["symbol", "ts"]),
    ("moving_averages", m.moving_averages, q.MOVING_AVERAGES_SQL, ["symbol", "ts"]),
    ("rsi", m.rsi, q.RSI_SQL, ["symbol", "ts"]),
    ("macd", m.macd, q.MACD_SQL, ["symbol", "ts"]),
    ("bollinger_bands", m.bollinger_bands, q.BOLLINGER_BANDS_SQL, ["symbol", "ts"]),
    ("price_changes", m.price_changes, q.PRICE_CHANGES_SQL, ["symbol", "ts"]),
    ("volume_ratio", m.volume_ratio, q.VOLUME_RATIO_SQL, ["symbol", "ts"]),
    ("stock_features", m.stock_features, q.STOCK_FEATURES_SQL, ["symbol"]),
    ("risk_screen", m.risk_screen, q.RISK_SCREEN_SQL, ["tier", "symbol"]),
    ("recommendations", m.recommendations, q.RECOMMENDATIONS_SQL, ["user_id", "symbol"]),
    ("user_allocation_totals", m.user_allocation_totals_query,
     q.USER_ALLOCATION_TOTALS_SQL, ["user_id"]),
    ("sector_exposure", m.sector_exposure_query, q.SECTOR_EXPOSURE_SQL, ["user_id", "sector"]),
    ("sector_momentum", m.sector_momentum, q.SECTOR_MOMENTUM_SQL, ["sector", "date"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql, key):
    root = request.getfixturevalue(which)
    frames_equal(spark_frame(job(spark, root)), sql_frame(root, sql), key)
