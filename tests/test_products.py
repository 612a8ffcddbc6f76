"""Feature windows against a brute force; end-to-end runs against the products."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from marketlens.operators.sequences import MARKET_SEQUENCE_FEATURES, SEQUENCE_LENGTH
from marketlens.plans import forecasting, sentiment


def test_feature_sequences_match_brute_force(spark, sf001):
    rows = sentiment.market_feature_rows(spark, sf001).toPandas()
    want = {}
    for sym, g in rows.sort_values(["symbol", "ts"]).groupby("symbol"):
        feats = g[MARKET_SEQUENCE_FEATURES].astype("float64").to_numpy()
        lo, hi = feats.min(axis=0), feats.max(axis=0)
        span = np.where(hi == lo, 1.0, hi - lo)
        scaled = np.where(hi == lo, 0.0, (feats - lo) / span)
        closes, stamps = g["close"].to_numpy(float), g["ts"].tolist()
        for j in range(SEQUENCE_LENGTH - 1, len(g) - 1):
            want[(sym, stamps[j + 1])] = (scaled[j - SEQUENCE_LENGTH + 1:j + 1], closes[j + 1])
    got = forecasting.feature_sequences(spark, sf001).collect()
    assert len(got) == len(want) and len(got) > 0
    for r in got:
        x, y = want[(r.symbol, pd.Timestamp(r.ts))]
        assert math.isclose(r.y, y, rel_tol=1e-12)
        assert np.allclose(np.array(r.x, dtype=float), x, rtol=1e-9, atol=1e-12)


def _report(df) -> dict[str, int]:
    return {r.table: r.rows for r in df.collect()}
