"""Run reference SQL in DuckDB over the landed tables and compare results."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype(object)
    if isinstance(s.dtype, pd.api.extensions.ExtensionDtype):
        if pd.api.types.is_float_dtype(s) or pd.api.types.is_integer_dtype(s):
            return s.astype("float64")
        s = s.astype(object)
    if s.dtype == object:
        def fix(v):
            if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
                return None
            if hasattr(v, "isoformat") and not isinstance(v, str):
                ts = pd.Timestamp(v)
                if ts.tzinfo is not None:
                    ts = ts.tz_convert("UTC").tz_localize(None)
                return int(ts.value // 1000)
            if isinstance(v, (np.ndarray, list)):
                return repr([list(x) if isinstance(x, (np.ndarray, list)) else x for x in v])
            if isinstance(v, (bytes, bytearray)):
                return bytes(v)
            return v
        return s.map(fix)
    return s


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None,
                 rel: float = 1e-6, abs_tol: float = 1e-9) -> None:
    """Assert two frames hold the same rows (order ignored), floats to tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = pd.DataFrame({c: _norm(got[c]) for c in got.columns})
    w = pd.DataFrame({c: _norm(want[c]) for c in want.columns})
    order = key or [c for c in g.columns
                    if not pd.api.types.is_float_dtype(g[c])]
    if order:
        g = g.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
        w = w.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            same_nan = np.isnan(a) & np.isnan(b)
            same_inf = np.isinf(a) & np.isinf(b) & (np.sign(a) == np.sign(b))
            close = np.isclose(a, b, rtol=rel, atol=abs_tol)
            ok = same_nan | same_inf | close
            if not ok.all():
                i = int(np.argmax(~ok))
                raise AssertionError(f"column {c} row {i}: {a[i]!r} != {b[i]!r}\n"
                                     f"{g.iloc[i].to_dict()}\n{w.iloc[i].to_dict()}")
        else:
            for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
                if isinstance(x, float) and isinstance(y, float):
                    if (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=rel,
                                                                         abs_tol=abs_tol):
                        continue
                if x != y and not (x is None and y is None):
                    raise AssertionError(f"column {c} row {i}: {x!r} != {y!r}\n"
                                         f"{g.iloc[i].to_dict()}\n{w.iloc[i].to_dict()}")


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
