"""Backtest jobs: momentum positions, PnL curves, metrics, portfolio and user strategies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.windows import series_window, whole_series
from barwise.operators.backtest import (
    BacktestResult,
    PandasStrategy,
    align_positions,
    backtest_metrics,
    forward_fill,
    momentum_strategy,
    portfolio_curve,
    positions_backtest,
    run_backtest,
    short_series,
    strategy_curves,
    trades,
    with_pandas_positions,
    with_positions,
)
from barwise.operators.timeseries import ordered_head
from barwise.plans.common import CURVES_SQL, PANEL_SQL, closes_of, panel_of
from barwise.session import scratch_path, stored_copy
from barwise.sources.tables import read_table

CURVE_COLUMNS = ["date", "ticker", "position", "ret", "pnl", "equity"]
METRIC_COLUMNS = ["ticker", "sharpe", "annual_return", "annual_vol", "max_drawdown"]


def momentum_positions(spark: SparkSession, base_dir: str, lookback: int = 252, skip: int = 21) -> DataFrame:
    """Momentum position (0 or 1) on every panel row.

    Here and in the other momentum jobs, the position compares the closes ``skip`` and
    ``lookback`` rows back; the defaults are 12-1 momentum on daily rows.
    """
    return with_positions(closes_of(spark, base_dir), momentum_strategy(lookback, skip)).select("date", "ticker", "position")


def momentum_trades(spark: SparkSession, base_dir: str, lookback: int = 252, skip: int = 21) -> DataFrame:
    """Every trade of the momentum strategy: when each ticker was bought and sold, and what it earned."""
    return trades(with_positions(closes_of(spark, base_dir), momentum_strategy(lookback, skip)))


def momentum_curves(spark: SparkSession, base_dir: str, lookback: int = 252, skip: int = 21) -> DataFrame:
    """Per-row momentum backtest curve, including the drawdown column."""
    return strategy_curves(with_positions(closes_of(spark, base_dir), momentum_strategy(lookback, skip)))


def short_history_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers left out of every backtest for short history: ``ticker, rows``."""
    return short_series(closes_of(spark, base_dir))


def strategy_pnl(spark: SparkSession, base_dir: str, lookback: int = 252, skip: int = 21) -> DataFrame:
    """Lagged positions, returns, PnL and equity of the default momentum strategy."""
    return momentum_curves(spark, base_dir, lookback, skip).select(*CURVE_COLUMNS)


def momentum_metrics(spark: SparkSession, base_dir: str, lookback: int = 252, skip: int = 21) -> DataFrame:
    """Per-ticker Sharpe, annual return, annual volatility and maximum drawdown."""
    return backtest_metrics(momentum_curves(spark, base_dir, lookback, skip))


@dataclass
class BacktestFiles:
    """Where a written backtest lives."""

    curves: str
    metrics_csv: str
    portfolio: str
    left_out: str


def write_backtest(result: BacktestResult, out_dir: str) -> BacktestFiles:
    """Writes a backtest: curves (Parquet), metrics (CSV with header, best Sharpe first),
    portfolio equity per date (Parquet) and the tickers left out for short history."""
    files = BacktestFiles(
        curves=f"{out_dir}/curves",
        metrics_csv=f"{out_dir}/metrics_csv",
        portfolio=f"{out_dir}/portfolio",
        left_out=f"{out_dir}/left_out",
    )
    result.curves.write.mode("overwrite").parquet(files.curves)
    # Later outputs are computed from the written curves, not by re-running the strategy.
    spark = result.curves.sparkSession
    curves = spark.read.parquet(files.curves)
    metrics = backtest_metrics(curves)
    metrics.orderBy(F.col("sharpe").desc(), F.col("ticker")).write.mode("overwrite").option(
        "header", True
    ).csv(files.metrics_csv)
    portfolio_curve(forward_fill(curves)).orderBy("date").write.mode("overwrite").parquet(files.portfolio)
    result.left_out.write.mode("overwrite").parquet(files.left_out)
    # Every panel ticker is either backtested or left out, so both stored tables being
    # empty means the panel was: reading them back is cheap, unlike re-running the panel.
    if curves.isEmpty() and spark.read.parquet(files.left_out).isEmpty():
        raise ValueError("the price panel is empty: nothing to backtest")
    return files


def momentum_backtest(spark: SparkSession, base_dir: str, lookback: int = 252, skip: int = 21) -> DataFrame:
    """The backtest command: momentum on every ticker, written out; returns the metrics."""
    panel = closes_of(spark, base_dir)
    files = write_backtest(run_backtest(panel, momentum_strategy(lookback, skip)), scratch_path(spark, "backtest"))
    return backtest_metrics(spark.read.parquet(files.curves)).select(*METRIC_COLUMNS)


def stored_curves(spark: SparkSession, base_dir: str, lookback: int, skip: int) -> DataFrame:
    """Momentum equity curves, stored: the calendar, its last date and the spans all read them."""
    curves = momentum_curves(spark, base_dir, lookback, skip).select("date", "ticker", "equity")
    return stored_copy(curves, "equity-curves")


def forward_fill_equity(spark: SparkSession, base_dir: str, lookback: int = 252, skip: int = 21) -> DataFrame:
    """Every momentum equity curve on the union of all curve dates, carried forward."""
    return forward_fill(stored_curves(spark, base_dir, lookback, skip), "equity")


def portfolio_equity(spark: SparkSession, base_dir: str, lookback: int = 252, skip: int = 21) -> DataFrame:
    """Equal-weight buy-and-hold portfolio of the momentum curves, with its drawdown."""
    return portfolio_curve(forward_fill(stored_curves(spark, base_dir, lookback, skip), "equity"))


def summarise_metrics(metrics: DataFrame) -> DataFrame:
    """Plain means of per-ticker metrics (not a measure of the portfolio curve)."""
    return metrics.agg(
        F.count(F.lit(1)).alias("tickers"),
        F.avg("sharpe").alias("mean_sharpe"),
        F.avg("annual_return").alias("mean_annual_return"),
        F.avg("annual_vol").alias("mean_annual_vol"),
        F.avg("max_drawdown").alias("mean_max_drawdown"),
    )


def backtest_summary(spark: SparkSession, base_dir: str, lookback: int = 252, skip: int = 21) -> DataFrame:
    """One row: the report's portfolio block of mean momentum metrics."""
    return summarise_metrics(momentum_metrics(spark, base_dir, lookback, skip))


def best_sharpe_head(spark: SparkSession, base_dir: str, n: int = 20, lookback: int = 252, skip: int = 21) -> DataFrame:
    """The ``n`` tickers with the highest momentum Sharpe ratio, numbered from 1."""
    head = ordered_head(momentum_metrics(spark, base_dir, lookback, skip), [F.col("sharpe").desc(), F.col("ticker").asc()], n)
    return head.select("pos", *METRIC_COLUMNS)


def strategy_positions_aligned(spark: SparkSession, base_dir: str) -> DataFrame:
    """User strategy positions on each ticker's panel dates, missing ones flat."""
    return align_positions(closes_of(spark, base_dir), read_table(spark, base_dir, "strategy_positions"))


def custom_strategy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk and return metrics of user-supplied positions per (strategy, ticker)."""
    result = positions_backtest(closes_of(spark, base_dir), read_table(spark, base_dir, "strategy_positions"))
    return result.metrics.select("strategy", *METRIC_COLUMNS)


def momentum_settings_sweep(spark: SparkSession, base_dir: str, lookbacks: Sequence[int] = (60, 126, 252),
                            skips: Sequence[int] = (5, 21)) -> DataFrame:
    """Backtest metrics of every ticker for each pair of ``lookback`` and ``skip``.

    The positions of all settings are found in one pass over a ticker's rows.  A setting
    is then part of the series' key, and rows that are partitioned by ticker are also
    partitioned by (setting, ticker), so comparing settings shuffles nothing more.
    """
    w, whole = series_window("ticker", "date"), whole_series("ticker", "date")
    runs = [
        F.struct(F.lit(lookback).alias("lookback"), F.lit(skip).alias("skip"),
                 momentum_strategy(lookback, skip)(w, whole).alias("position"))
        for lookback in lookbacks for skip in skips
    ]
    positioned = closes_of(spark, base_dir).withColumn("runs", F.array(*runs))
    positioned = positioned.select("ticker", "date", "close", F.inline("runs"))
    series = ["lookback", "skip", "ticker"]
    return backtest_metrics(strategy_curves(positioned, series), series)


def follow_last_return(history: pd.DataFrame) -> pd.Series:
    """Long after a rise, short after anything else."""
    return (history["close"].diff() > 0) * 2.0 - 1.0


def custom_strategy_function_backtest(spark: SparkSession, base_dir: str, rule: PandasStrategy = follow_last_return,
                                      columns: Sequence[str] = ("close",)) -> DataFrame:
    """Risk and return metrics per ticker of a strategy written as a pandas function.

    ``rule`` gets ``date`` and ``columns`` of one ticker's panel rows in date order and
    returns a position per row; missing ones are flat.
    """
    panel = panel_of(spark, base_dir, list(columns))
    return backtest_metrics(strategy_curves(with_pandas_positions(panel, rule, columns=columns)))


MOMENTUM_POSITIONS_SQL = "WITH " + PANEL_SQL + """
SELECT date, ticker,
       CAST(CASE WHEN count(*) OVER (PARTITION BY ticker) >= 253
                  AND lag(close, 21) OVER w / lag(close, 252) OVER w - 1 > 0 THEN 1 ELSE 0 END AS INTEGER)
         AS position
FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

STRATEGY_PNL_SQL = "WITH " + CURVES_SQL + """
SELECT date, ticker, position, ret, pnl, equity FROM curves
"""

MOMENTUM_BACKTEST_SQL = "WITH " + CURVES_SQL + """
SELECT ticker, sharpe, annual_return, annual_vol, max_drawdown FROM metrics
"""

FORWARD_FILL_SQL = CURVES_SQL + """,
calendar AS (SELECT DISTINCT date FROM curves),
firsts AS (SELECT ticker, min(date) AS first_date FROM curves GROUP BY ticker),
grid AS (SELECT f.ticker, c.date FROM firsts f JOIN calendar c ON c.date >= f.first_date),
filled AS (
  SELECT g.date, g.ticker,
         last_value(cu.equity IGNORE NULLS) OVER (PARTITION BY g.ticker ORDER BY g.date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
  FROM grid g LEFT JOIN curves cu ON cu.ticker = g.ticker AND cu.date = g.date
)"""

FORWARD_FILL_EQUITY_SQL = "WITH " + FORWARD_FILL_SQL + """
SELECT date, ticker, equity FROM filled
"""

PORTFOLIO_EQUITY_SQL = "WITH " + FORWARD_FILL_SQL + """,
per_day AS (SELECT date, avg(equity) AS equity, count(*) AS tickers FROM filled GROUP BY date)
SELECT date, equity,
       equity / max(equity) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1
         AS drawdown,
       tickers
FROM per_day
"""

BACKTEST_SUMMARY_SQL = "WITH " + CURVES_SQL + """
SELECT count(*) AS tickers, avg(sharpe) AS mean_sharpe, avg(annual_return) AS mean_annual_return,
       avg(annual_vol) AS mean_annual_vol, avg(max_drawdown) AS mean_max_drawdown
FROM metrics
"""

BEST_SHARPE_HEAD_SQL = "WITH " + CURVES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sharpe DESC, ticker) AS INTEGER) AS pos,
       ticker, sharpe, annual_return, annual_vol, max_drawdown
FROM metrics
ORDER BY sharpe DESC, ticker
LIMIT 20
"""

ALIGNED_POSITIONS_SQL = PANEL_SQL + """,
pos AS (SELECT strategy, ticker, date, max(position) AS position
        FROM strategy_positions GROUP BY strategy, ticker, date),
pairs AS (SELECT DISTINCT strategy, ticker FROM pos),
aligned AS (
  SELECT p.strategy, p.ticker, pa.date, CAST(coalesce(q.position, 0) AS DOUBLE) AS position
  FROM pairs p JOIN panel pa ON pa.ticker = p.ticker
  LEFT JOIN pos q ON q.strategy = p.strategy AND q.ticker = p.ticker AND q.date = pa.date
)"""

ALIGN_POSITIONS_SQL = "WITH " + ALIGNED_POSITIONS_SQL + """
SELECT strategy, ticker, date, position FROM aligned
"""

CUSTOM_STRATEGY_BACKTEST_SQL = "WITH " + ALIGNED_POSITIONS_SQL + """,
stepped AS (
  SELECT a.strategy, a.ticker, a.date,
         ln(pa.close / lag(pa.close) OVER w) AS ret,
         coalesce(lag(a.position) OVER w, 0) AS position,
         count(*) OVER (PARTITION BY a.strategy, a.ticker) AS nrows
  FROM aligned a JOIN panel pa ON pa.ticker = a.ticker AND pa.date = a.date
  WINDOW w AS (PARTITION BY a.strategy, a.ticker ORDER BY a.date)
),
pnl AS (SELECT *, position * ret AS pnl FROM stepped WHERE ret IS NOT NULL AND nrows >= 5),
curves AS (
  SELECT *, exp(sum(pnl) OVER (PARTITION BY strategy, ticker ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS equity
  FROM pnl
),
dd AS (
  SELECT *, equity / max(equity) OVER (PARTITION BY strategy, ticker ORDER BY date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM curves
)
SELECT strategy, ticker,
       CASE WHEN stddev_samp(pnl) = 0 THEN 0.0
            ELSE (avg(pnl) * 252) / (stddev_samp(pnl) * sqrt(252)) END AS sharpe,
       avg(pnl) * 252 AS annual_return, stddev_samp(pnl) * sqrt(252) AS annual_vol, min(dd) AS max_drawdown
FROM dd GROUP BY strategy, ticker
"""

SHORT_HISTORY_TICKERS_SQL = "WITH " + PANEL_SQL + """
SELECT ticker, count(*) AS rows FROM panel GROUP BY ticker HAVING count(*) < 5
"""

# A trade is named by its rows' place among all rows less their place among the held ones.
MOMENTUM_TRADES_SQL = "WITH " + CURVES_SQL + """,
placed AS (
  SELECT ticker, date, close, pos, row_number() OVER w AS i, lead(date) OVER w AS next_date, lead(close) OVER w AS next_close
  FROM positioned WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
held AS (SELECT *, i - row_number() OVER (PARTITION BY ticker ORDER BY date) AS trade FROM placed WHERE pos = 1)
SELECT ticker, min(date) AS entry_date, CASE WHEN count(next_date) = count(*) THEN max(next_date) END AS exit_date,
       arg_min(close, date) AS entry_close, arg_max(coalesce(next_close, close), date) AS exit_close,
       count(next_date) AS days, ln(arg_max(coalesce(next_close, close), date) / arg_min(close, date)) AS log_return
FROM held GROUP BY ticker, trade
"""
