"""Physical plans of the feature table: one shuffle of bars, no Python, narrow scan."""

from __future__ import annotations

import contextlib
import io
import re

from marketlens.plans import sentiment


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_market_features_shuffle_bars_once_and_stay_in_the_jvm(spark, sf001):
    plan = _plan(sentiment.market_feature_rows(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    for python_node in ("FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython",
                        "MapInPandas"):
        assert python_node not in plan
    bar_scans = [line for line in plan.splitlines()
                 if "FileScan parquet" in line and "bars.parquet" in line]
    assert bar_scans and all("dividends" not in s and "capital_gains" not in s
                             for s in bar_scans)


def test_allocation_totals_broadcast_tier_rows_to_investors(spark, sf001):
    from marketlens.plans import market

    plan = _plan(market.user_allocation_totals_query(spark, sf001))
    # Investors meet the per-tier table in a broadcast join on (screen, sizing);
    # only per-symbol tables (screen and snapshot) may be joined by shuffle.
    assert re.search(r"BroadcastHashJoin \[screen#\d+, sizing#\d+\]", plan)
    assert not re.search(r"(SortMergeJoin|ShuffledHashJoin) \[screen", plan)


def test_price_windows_read_one_value_and_drop_repeats_before_the_symbol_shuffle(spark, sf001):
    from marketlens.plans import market

    for query in (market.rsi, market.macd, market.stock_features):
        plan = _plan(query(spark, sf001))
        scans = [line for line in plan.splitlines()
                 if "FileScan parquet" in line and "bars.parquet" in line]
        assert scans and all("close#" in s and "open#" not in s and "volume#" not in s
                             for s in scans)
    below = _plan(market.rsi(spark, sf001)).splitlines()
    first = max(i for i, line in enumerate(below) if "Exchange" in line)
    assert re.search(r"hashpartitioning\(symbol#\d+, ts#\d+, \d+\)", below[first])
    assert "partial_max_by" in "".join(below[first + 1:])
