"""Per-series time-series operators: returns, growth, drawdown, rolling statistics.

Each function takes a long DataFrame with a series key (default ``ticker``) and a time
column (default ``date``) and adds or derives columns for every series at once.  All
windows share ``partitionBy(key).orderBy(order)``, so a chain of these operators plans
as a single exchange and sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import positive_log_ratio, safe_ratio
from barwise.functions.windows import cumulative, full_window, series_window, trailing
from barwise.operators.evaluation import rank_partitions, spread_ranks
from barwise.session import stored_copy

TRADING_DAYS = 252


def with_log_returns(df: DataFrame, price: str = "close", key: str = "ticker", order: str = "date",
                     out: str = "ret") -> DataFrame:
    """Adds ``ret = ln(price / previous price)``; NULL on each series' first row."""
    w = series_window(key, order)
    return df.withColumn(out, positive_log_ratio(F.col(price), F.lag(price).over(w)))


def log_returns(df: DataFrame, price: str = "close", key: str = "ticker", order: str = "date") -> DataFrame:
    """``order, key, ret``: one row per price row except each series' first."""
    return (
        with_log_returns(df, price, key, order)
        .filter(F.col("ret").isNotNull())
        .select(order, key, "ret")
    )


def cumulative_returns(returns: DataFrame, ret: str = "ret", key: str = "ticker", order: str = "date",
                       out: str = "growth") -> DataFrame:
    """Adds ``growth = exp(running sum of ret)``; it starts at ``exp(first ret)``, not at 1."""
    return returns.withColumn(out, F.exp(F.sum(ret).over(cumulative(key, order))))


def drawdown(value: str, key: str = "ticker", order: str = "date") -> Column:
    """``value / running max(value) - 1``: never positive."""
    return F.col(value) / F.max(value).over(cumulative(key, order)) - 1.0


def drawdown_series(growth: DataFrame, value: str = "growth", key: str = "ticker", order: str = "date",
                    out: str = "drawdown") -> DataFrame:
    """Adds the drawdown of ``value`` from its running peak."""
    return growth.withColumn(out, drawdown(value, key, order))


def rolling_volatility(returns: DataFrame, window: int = 20, annualised: bool = True, ret: str = "ret",
                       key: str = "ticker", order: str = "date", out: str | None = None) -> DataFrame:
    """Trailing sample std of ``ret`` over full windows of ``window`` rows (NULL until full)."""
    if window < 2:
        raise ValueError(f"window must be >= 2, got {window}")
    spec = trailing(window, key, order)
    vol = full_window(F.col(ret), F.stddev_samp(ret), window, spec)
    if annualised:
        vol = vol * math.sqrt(TRADING_DAYS)
    return returns.withColumn(out or f"vol_{window}", vol)


def rolling_sharpe(returns: DataFrame, window: int = 60, rf: float = 0.0, ret: str = "ret",
                   key: str = "ticker", order: str = "date", out: str | None = None) -> DataFrame:
    """Trailing annualised Sharpe of ``ret - rf/252``; NULL until full and when the std is 0."""
    if window < 2:
        raise ValueError(f"window must be >= 2, got {window}")
    spec = trailing(window, key, order)
    excess = F.col(ret) - rf / TRADING_DAYS
    mean = F.avg(excess).over(spec)
    std = F.stddev_samp(excess).over(spec)
    sharpe = F.when(F.count(ret).over(spec) == window, safe_ratio(mean, std) * math.sqrt(TRADING_DAYS))
    return returns.withColumn(out or f"sharpe_{window}", sharpe)


def horizon_returns(returns: DataFrame, horizon: int = 10, ret: str = "ret", key: str = "ticker",
                    order: str = "date", out: str | None = None) -> DataFrame:
    """Overlapping sums of ``horizon`` returns; only rows ending a full window are kept."""
    if horizon < 1:
        raise ValueError(f"horizon must be >= 1, got {horizon}")
    name = out or f"ret_{horizon}d"
    spec = trailing(horizon, key, order)
    return returns.withColumn(name, full_window(F.col(ret), F.sum(ret), horizon, spec)).filter(
        F.col(name).isNotNull()
    )


def rolling_avg_volume(panel: DataFrame, window: int = 20, volume: str = "volume", key: str = "ticker",
                       order: str = "date") -> DataFrame:
    """Trailing mean of non-null volumes over the last ``window`` rows; partial windows count."""
    if window < 1:
        raise ValueError(f"window must be >= 1, got {window}")
    return panel.withColumn(f"avg_volume_{window}d", F.avg(volume).over(trailing(window, key, order)))


def momentum_signal(panel: DataFrame, lookback: int = 252, price: str = "close", key: str = "ticker",
                    order: str = "date") -> DataFrame:
    """``lagged_close`` from ``lookback`` rows back and ``momentum_{n}d = close / lagged - 1``."""
    if lookback < 1:
        raise ValueError(f"lookback must be >= 1, got {lookback}")
    w = series_window(key, order)
    lagged = F.lag(price, lookback).over(w)
    return panel.withColumn("lagged_close", lagged).withColumn(
        f"momentum_{lookback}d", safe_ratio(F.col(price), F.col("lagged_close")) - 1.0
    )


def cross_sectional_rank(panel: DataFrame, value: str = "close", by: str = "date",
                         out: str | None = None, large_groups: bool = False) -> DataFrame:
    """Rank of ``value`` within each ``by`` (highest first); ties share a rank and leave gaps.

    A rank window gathers each ``by`` group (every ticker of a date) into one task.
    With ``large_groups`` only groups that fit a task are ranked that way, and larger ones by
    range-partitioned counts (:func:`barwise.operators.evaluation.spread_ranks`), so that each
    task ranks a bounded number of rows however many tickers a date holds; this runs jobs at once.
    """
    name = out or f"rank_{value}"
    if large_groups:
        rows = stored_copy(panel, "rank-rows")
        ranked = spread_ranks(rows, by, value, name, "min", True, rank_partitions(rows), many_groups=True)
        return ranked.withColumn(name, F.col(name).cast("bigint"))
    w = Window.partitionBy(by).orderBy(F.col(value).desc())
    return panel.withColumn(name, F.rank().over(w).cast("bigint"))


def top_per_group(df: DataFrame, group: str, value: str, k: int, tie: str | None = None,
                  out: str = "place") -> DataFrame:
    """The ``k`` rows with the largest ``value`` per ``group``, numbered from 1.

    Catalyst plans ``row_number() <= k`` as a group limit applied before the shuffle,
    so each partition sends at most ``k`` rows per group.
    """
    if k < 1:
        raise ValueError(f"k must be >= 1, got {k}")
    order = [F.col(value).desc()] + ([F.col(tie).asc()] if tie else [])
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k)


def ordered_head(df: DataFrame, order: list[Column], n: int = 20, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered ``pos`` from 1 (a top-k, not a full sort)."""
    if n < 1:
        raise ValueError(f"n must be >= 1, got {n}")
    head = df.orderBy(*order).limit(n)
    # The window runs over at most n rows, after the limit.
    return head.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("int"))
