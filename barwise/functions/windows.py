"""Window specifications over a keyed, ordered series.

Windows count observations, not calendar days: every frame is ``rowsBetween``.
All specs of one series share the same partitioning and ordering, so Catalyst plans
a whole chain of them as one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str] | None) -> list[str]:
    if key is None:
        return []
    if isinstance(key, str):
        return [key]
    return list(key)


def series_window(key: str | Sequence[str] | None = "ticker", order: str = "date") -> WindowSpec:
    """Rows of one series (``key``) in time order (``order``)."""
    keys = _keys(key)
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return spec.orderBy(order)


def cumulative(key: str | Sequence[str] | None = "ticker", order: str = "date") -> WindowSpec:
    """From the first row of the series up to and including the current row."""
    return series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_series(key: str | Sequence[str] | None = "ticker", order: str = "date") -> WindowSpec:
    """Every row of the series; keeps the time ordering so it shares the sort of the others."""
    return series_window(key, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing(n: int, key: str | Sequence[str] | None = "ticker", order: str = "date",
             end: int = 0) -> WindowSpec:
    """The ``n`` rows ending ``end`` rows from the current one (``end=0``: current row included)."""
    if n < 1:
        raise ValueError(f"window must be >= 1, got {n}")
    return series_window(key, order).rowsBetween(end - (n - 1), end)


def full_window(value: Column, agg: Column, n: int, spec: WindowSpec) -> Column:
    """``agg`` over ``spec`` only where the frame holds ``n`` non-null values, else NULL."""
    return F.when(F.count(value).over(spec) == n, agg.over(spec))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group in ``order`` (give a total order for a
    deterministic choice).

    Spark plans a row number kept at 1 with a partial group limit before the exchange,
    so each map task forwards at most one row per key: copies repeated across a large
    share of the input are collapsed before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
