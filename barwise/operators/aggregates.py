"""Grouped statistics over the panel and its returns.

All but the running statistics are hash aggregates with a partial (map-side) step, so a ticker
or sector holding a large share of the rows is pre-reduced on every partition before the shuffle.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.windows import cumulative


def return_stats(returns: DataFrame, ret: str = "ret", key: str = "ticker") -> DataFrame:
    """``n, mean, variance, std, median`` per key; variance and std are NULL for one value.

    The median is exact (linear interpolation: the mean of the two middle values for an
    even count).  It holds one group's values in memory; use :func:`approx_median` for
    unbounded groups.
    """
    return returns.groupBy(key).agg(
        F.count(ret).alias("n"),
        F.avg(ret).alias("mean"),
        F.var_samp(ret).alias("variance"),
        F.stddev_samp(ret).alias("std"),
        F.median(ret).alias("median"),
    )


def running_median(values: np.ndarray) -> np.ndarray:
    """Median of ``values[: i + 1]`` at every place i, in O(n log n).

    Two heaps hold the smaller and the larger half of the values so far, so that the middle
    ones are always on top.
    """
    small, large = [], []  # ``small`` holds negated values: its top is the largest
    out = np.empty(len(values))
    for i, value in enumerate(values.tolist()):
        if len(small) == len(large):
            heapq.heappush(small, -heapq.heappushpop(large, value))
            out[i] = -small[0]
        else:
            heapq.heappush(large, -heapq.heappushpop(small, -value))
            out[i] = (large[0] - small[0]) / 2.0
    return out


def running_stats(returns: DataFrame, ret: str = "ret", key: str = "ticker", order: str = "date") -> DataFrame:
    """``key, order, n, mean, variance, std, median`` of all values up to and including each row.

    Variance and std are NULL for the first value; the median is exact.  The moments are
    windows over the series and the median walks it once, on the same partitioning.  A series
    must fit a task, as a daily one does.
    """
    w = cumulative(key, order)
    moments = returns.filter(F.col(ret).isNotNull()).select(
        key, order, ret, F.count(ret).over(w).alias("n"), F.avg(ret).over(w).alias("mean"),
        F.var_samp(ret).over(w).alias("variance"), F.stddev_samp(ret).over(w).alias("std"),
    )
    fields = {f.name: f.dataType.simpleString() for f in moments.schema.fields if f.name != ret}

    def with_median(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        return pdf.assign(median=running_median(pdf[ret].to_numpy(dtype=float)))[[*fields, "median"]]

    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items()) + ", median DOUBLE"
    return moments.groupBy(key).applyInPandas(with_median, schema)


def approx_median(df: DataFrame, value: str, key: str, accuracy: int = 10000,
                  out: str = "median_approx") -> DataFrame:
    """``n`` and a value whose rank is within ``n / accuracy`` of the middle, with bounded state."""
    return df.groupBy(key).agg(
        F.count(value).alias("n"), F.percentile_approx(value, 0.5, accuracy).alias(out)
    )


def panel_profile(panel: DataFrame) -> DataFrame:
    """One row: ``rows, tickers, dates, first_date, last_date``."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("date").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def sector_totals(rows: DataFrame, sector: str = "sector", volume: str = "volume") -> DataFrame:
    """Sum of ``volume`` per sector as a double; NULL volumes count as nothing."""
    return rows.groupBy(sector).agg(
        F.coalesce(F.sum(F.col(volume).cast("double")), F.lit(0.0)).alias("volume")
    )
