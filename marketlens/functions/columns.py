"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def nan_to_null(c: str | Column) -> Column:
    """Turn a floating NaN into NULL (NaN compares greater than any number)."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL (no ANSI error)."""
    return F.try_divide(col(a), col(b))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (least/greatest would skip it)."""
    x = col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def squash_spaces(c: str | Column) -> Column:
    """Trim any Unicode white space at both ends (plain trim keeps tabs)."""
    return F.regexp_replace(col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def norm_label(c: str | Column) -> Column:
    """Lower-case and trim a label such as a sentiment class."""
    return F.lower(squash_spaces(c))


def first_nonempty(*cols: Column, default: Column | str | None = None) -> Column:
    """First argument that is neither NULL nor the empty string."""
    parts = [F.nullif(c, F.lit("")) for c in cols]
    if default is not None:
        parts.append(default if isinstance(default, Column) else F.lit(default))
    return F.coalesce(*parts)


def right_closed_bins(
    c: str | Column, edges: Sequence[float], labels: Sequence[str]
) -> tuple[Column, Column]:
    """Bin into (edge[i], edge[i+1]] intervals.

    Returns (label, code); a value outside every bin gets NULL and -1.
    """
    x = col(c)
    label = None
    code = None
    for i, name in enumerate(labels):
        cond = (x > F.lit(edges[i])) & (x <= F.lit(edges[i + 1]))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        code = F.when(cond, F.lit(i)) if code is None else code.when(cond, F.lit(i))
    return label, code.otherwise(F.lit(-1)).cast("int")
