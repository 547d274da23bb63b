"""Look-ahead-safe strategy backtests over every ticker at once.

A strategy is either a function from a window specification to a position column
(native, stays inside the JVM), a table of positions joined onto the price dates, or a
pandas function of one ticker's date-ordered history (run per ticker with Arrow, the
slow path for rules that Spark's expressions cannot state).
The engine, never the strategy, lags positions by one row: the position decided on
row t-1 earns the return of row t.

Outputs are three lazy DataFrames: per-row curves, per-ticker metrics and the
equal-weight portfolio curve.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import positive_log_ratio, safe_ratio
from barwise.functions.windows import cumulative, series_window, whole_series
from barwise.operators.timeseries import TRADING_DAYS

MIN_BACKTEST_ROWS = 5

Strategy = Callable[[WindowSpec, WindowSpec], Column]
"""A strategy maps (row window, whole-series window) to a position column."""


def momentum_strategy(lookback: int = 252, skip: int = 21, price: str = "close") -> Strategy:
    """12-1 momentum: long (1) when ``close[t-skip] / close[t-lookback] - 1 > 0``, else flat (0).

    Series with fewer than ``lookback + 1`` rows are flat throughout.
    """
    if lookback < 1 or skip < 0:
        raise ValueError("lookback must be >= 1 and skip >= 0")

    def position(w: WindowSpec, whole: WindowSpec) -> Column:
        signal = F.lag(price, skip).over(w) / F.lag(price, lookback).over(w) - 1.0
        enough = F.count(F.lit(1)).over(whole) >= lookback + 1
        return F.when(enough & (signal > 0), F.lit(1)).otherwise(F.lit(0)).cast("int")

    return position


def with_positions(panel: DataFrame, strategy: Strategy | None = None, key: str | Sequence[str] = "ticker",
                   order: str = "date", out: str = "position") -> DataFrame:
    """Adds the strategy's position on every row (not yet lagged)."""
    strategy = strategy or momentum_strategy()
    return panel.withColumn(out, strategy(series_window(key, order), whole_series(key, order)))


def strategy_curves(positioned: DataFrame, key: str | Sequence[str] = "ticker", order: str = "date",
                    price: str = "close", position: str = "position",
                    min_rows: int = MIN_BACKTEST_ROWS) -> DataFrame:
    """Per-row backtest curve from prices and same-day positions.

    One row per return row: ``position`` is the previous row's position, ``pnl =
    position * ret`` and ``equity = exp(running sum of pnl)``; ``drawdown`` is measured
    from the running peak of equity.  Series with fewer than ``min_rows`` price rows are
    left out (see :func:`short_series`).
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = series_window(keys, order)
    whole = whole_series(keys, order)
    stepped = positioned.select(
        *keys,
        order,
        positive_log_ratio(F.col(price), F.lag(price).over(w)).alias("ret"),
        F.coalesce(F.lag(position).over(w).cast("double"), F.lit(0.0)).alias("position"),
        F.count(F.lit(1)).over(whole).alias("_rows"),
    )
    curve = stepped.filter(F.col("ret").isNotNull() & (F.col("_rows") >= min_rows)).withColumn(
        "pnl", F.col("position") * F.col("ret")
    )
    cum = cumulative(keys, order)
    curve = curve.withColumn("equity", F.exp(F.sum("pnl").over(cum)))
    curve = curve.withColumn("drawdown", F.col("equity") / F.max("equity").over(cum) - 1.0)
    return curve.select(*keys, order, "position", "ret", "pnl", "equity", "drawdown")


def backtest_metrics(curves: DataFrame, key: str | Sequence[str] = "ticker", more: Sequence[Column] = ()) -> DataFrame:
    """Per series: ``sharpe, annual_return, annual_vol, max_drawdown``, then the aggregates in ``more``.

    ``annual_return = mean(pnl) * 252`` and ``annual_vol = sample std(pnl) * sqrt(252)``;
    warm-up zero positions count.  Sharpe is their ratio, 0 when the volatility is 0.
    """
    keys = [key] if isinstance(key, str) else list(key)
    agg = curves.groupBy(*keys).agg(
        (F.avg("pnl") * TRADING_DAYS).alias("annual_return"),
        (F.stddev_samp("pnl") * math.sqrt(TRADING_DAYS)).alias("annual_vol"),
        F.coalesce(F.min("drawdown"), F.lit(0.0)).alias("max_drawdown"),
        *more,
    )
    sharpe = F.when(F.col("annual_vol") == 0, F.lit(0.0)).otherwise(
        safe_ratio(F.col("annual_return"), F.col("annual_vol"))
    )
    return agg.select(*keys, sharpe.alias("sharpe"), *agg.columns[len(keys):])


def short_series(panel: DataFrame, key: str = "ticker", min_rows: int = MIN_BACKTEST_ROWS) -> DataFrame:
    """Series left out of a backtest for short history: ``key, rows``."""
    return panel.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") < min_rows)


def forward_fill(curves: DataFrame, value: str = "equity", key: str = "ticker", order: str = "date",
                 bucket_days: int = 7) -> DataFrame:
    """Puts every series on the union of all dates, carrying its last value forward.

    A series has rows from its first date on; after its last date its value stays
    frozen.  Each curve row covers the calendar dates from its own date up to the next
    row's date (or the last calendar date).  Rather than a nested-loop range join, the
    spans and the calendar are both bucketed into ``bucket_days`` blocks and equi-joined
    on the block, so the work is proportional to the output.
    """
    calendar = curves.select(order).distinct()
    last_day = calendar.agg(F.max(order)).scalar()
    w = series_window(key, order)

    def block(c: Column) -> Column:
        return F.floor(F.unix_date(c) / bucket_days).cast("bigint")

    spans = curves.select(
        key,
        F.col(order).alias("_from"),
        F.coalesce(F.lead(order).over(w), F.date_add(last_day, 1)).alias("_until"),
        F.col(value),
    ).withColumn("_block", F.explode(F.sequence(block(F.col("_from")), block(F.date_sub("_until", 1)))))
    days = calendar.withColumn("_block", block(F.col(order)))
    return (
        spans.join(days, "_block")
        .filter((F.col(order) >= F.col("_from")) & (F.col(order) < F.col("_until")))
        .select(order, key, value)
    )


def portfolio_curve(filled: DataFrame, value: str = "equity", order: str = "date") -> DataFrame:
    """Equal-weight, never-rebalanced portfolio: per date the mean of the filled curves.

    The result has one row per calendar date, so its running peak is a window over a
    table whose size is the number of dates, not the number of series.
    """
    per_day = filled.groupBy(order).agg(
        F.avg(value).alias(value), F.count(F.lit(1)).alias("tickers")
    )
    peak = F.max(value).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return per_day.select(order, value, (F.col(value) / peak - 1.0).alias("drawdown"), "tickers")


@dataclass
class BacktestResult:
    """Lazy outputs of one backtest run."""

    curves: DataFrame
    metrics: DataFrame
    portfolio: DataFrame
    left_out: DataFrame


def run_backtest(panel: DataFrame, strategy: Strategy | None = None, key: str = "ticker",
                 order: str = "date") -> BacktestResult:
    """Applies ``strategy`` (default 12-1 momentum) to every series of ``panel``."""
    curves = strategy_curves(with_positions(panel, strategy, key, order), key, order)
    metrics = backtest_metrics(curves, key)
    portfolio = portfolio_curve(forward_fill(curves, "equity", key, order), "equity", order)
    return BacktestResult(curves, metrics, portfolio, short_series(panel, key))


def align_positions(panel: DataFrame, positions: DataFrame, strategy: str = "strategy",
                    key: str = "ticker", order: str = "date", position: str = "position",
                    carry: Sequence[str] = ()) -> DataFrame:
    """Positions of every (strategy, ticker) placed on that ticker's panel dates, with the
    panel's columns ``carry``.

    A date without a position row, or with a NULL position, is flat (0).  Position rows
    on dates the panel lacks are ignored.  Both sides have a row per ticker and date, so they are
    always merged: stored positions take a few bits each, which makes any number look small
    enough to send whole to every task.
    """
    pos = positions.groupBy(strategy, key, order).agg(F.max(position).alias(position))
    pairs = pos.select(strategy, key).distinct()
    grid = pairs.join(panel.select(key, order, *carry), key)
    return grid.join(pos.hint("merge"), [strategy, key, order], "left").select(
        strategy, key, order, F.coalesce(F.col(position), F.lit(0.0)).cast("double").alias(position), *carry
    )


def positions_backtest(panel: DataFrame, positions: DataFrame, strategy: str = "strategy",
                       key: str = "ticker", order: str = "date") -> BacktestResult:
    """Backtest of user-supplied positions, one series per (strategy, ticker)."""
    positioned = align_positions(panel, positions, strategy, key, order, carry=["close"])
    curves = strategy_curves(positioned, [strategy, key], order)
    metrics = backtest_metrics(curves, [strategy, key])
    portfolio = portfolio_curve(
        forward_fill(curves.withColumn("_series", F.concat_ws("\u0001", strategy, key)), "equity", "_series", order),
        "equity",
        order,
    )
    return BacktestResult(curves, metrics, portfolio, short_series(panel, key))


PandasStrategy = Callable[[pd.DataFrame], pd.Series]
"""A rule from one ticker's date-ordered history (a pandas frame) to one position per row."""


def with_pandas_positions(panel: DataFrame, rule: PandasStrategy, key: str = "ticker", order: str = "date",
                          columns: Sequence[str] = ("close",), price: str = "close") -> DataFrame:
    """``key, order, price, position`` from a pandas rule applied to each ticker.

    The rule sees ``order``, ``price`` and ``columns`` of one ticker, sorted by ``order``, and
    returns positions in that row order (any floats; missing means flat).  Each group
    is one ticker's daily history, which its calendar bounds.  The backtest lags the
    positions, never the rule.
    """
    rows = panel.select(key, order, price, *[c for c in columns if c not in (key, order, price)])
    schema = T.StructType([*rows.schema.fields[:3], T.StructField("position", T.DoubleType())])

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        positions = pd.Series(rule(pdf.drop(columns=key))).reset_index(drop=True).astype(float)
        if len(positions) != len(pdf):
            raise ValueError(f"the strategy returned {len(positions)} positions for {len(pdf)} rows")
        return pdf[[key, order, price]].assign(position=positions.fillna(0.0))

    return rows.groupBy(key).applyInPandas(apply, schema)


def pandas_strategy_positions(panel: DataFrame, rule: PandasStrategy, name: str = "custom",
                              key: str = "ticker", order: str = "date",
                              columns: Sequence[str] = ("close",)) -> DataFrame:
    """``strategy, ticker, date, position`` of a pandas rule (see :func:`with_pandas_positions`),
    a positions table for :func:`positions_backtest`."""
    found = with_pandas_positions(panel, rule, key, order, columns)
    return found.select(F.lit(name).alias("strategy"), key, order, "position")


def trades(positioned: DataFrame, key: str = "ticker", order: str = "date", price: str = "close",
           position: str = "position") -> DataFrame:
    """Every unbroken stretch of rows that hold ``key``: ``key, entry_date, exit_date, entry_close,
    exit_close, days, log_return``.

    A trade is entered at the stretch's first row and left at the row after it.  If there is none,
    it is still open: ``exit_date`` is NULL and the last row's price stands for the exit.
    """
    w = series_window(key, order)
    held = F.col(position) > 0
    begins = held & ~F.coalesce(F.lag(position).over(w) > 0, F.lit(False))
    rows = positioned.select(
        key, F.col(order).alias("_at"), F.col(price).alias("_price"), held.alias("_held"), begins.cast("int").alias("_begins"),
        F.lead(order).over(w).alias("_next_at"), F.lead(price).over(w).alias("_next_price"),
    )
    numbered = rows.withColumn("_trade", F.sum("_begins").over(cumulative(key, "_at"))).filter("_held")
    found = numbered.groupBy(key, "_trade").agg(
        F.min("_at").alias("entry_date"),
        F.max_by("_next_at", "_at").alias("exit_date"),
        F.min_by("_price", "_at").alias("entry_close"),
        F.max_by(F.coalesce("_next_price", "_price"), "_at").alias("exit_close"),
        F.count("_next_at").alias("days"),
    )
    return found.drop("_trade").withColumn("log_return", positive_log_ratio(F.col("exit_close"), F.col("entry_close")))
