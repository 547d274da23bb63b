"""Per-ticker series jobs over the cleaned panel: returns, growth, risk windows, ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import timeseries as ts
from barwise.operators.aggregates import panel_profile as profile_of
from barwise.operators.aggregates import return_stats as stats_of
from barwise.operators.aggregates import running_stats
from barwise.functions.windows import cumulative
from barwise.plans.common import PANEL_SQL, RETURNS_SQL, closes_of, panel_of, returns_of


def log_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily log returns of every ticker."""
    return returns_of(spark, base_dir)


def cumulative_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of one unit from summed log returns, starting at ``exp(first ret)``."""
    return ts.cumulative_returns(returns_of(spark, base_dir)).select("date", "ticker", "ret", "growth")


def rolling_volatility(spark: SparkSession, base_dir: str, window: int = 20) -> DataFrame:
    """Annualised trailing ``window``-return volatility."""
    return ts.rolling_volatility(returns_of(spark, base_dir), window).select("date", "ticker", f"vol_{window}")


def rolling_sharpe(spark: SparkSession, base_dir: str, window: int = 60, rf: float = 0.0) -> DataFrame:
    """Annualised trailing ``window``-return Sharpe ratio."""
    return ts.rolling_sharpe(returns_of(spark, base_dir), window, rf).select("date", "ticker", f"sharpe_{window}")


def drawdown_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drawdown of each ticker's buy-and-hold growth curve from its running peak."""
    growth = ts.cumulative_returns(returns_of(spark, base_dir))
    return ts.drawdown_series(growth).select("date", "ticker", "drawdown")


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst drawdown of each panel ticker's growth curve; 0.0 without a return row."""
    panel = ts.with_log_returns(closes_of(spark, base_dir))
    # On each ticker's first row ret is NULL, so growth and drawdown are NULL there and
    # single-row tickers still get a row (with 0.0).
    growth = panel.withColumn("growth", F.exp(F.sum("ret").over(cumulative())))
    dd = ts.drawdown_series(growth)
    return dd.groupBy("ticker").agg(F.coalesce(F.min("drawdown"), F.lit(0.0)).alias("max_drawdown"))


def rolling_avg_volume(spark: SparkSession, base_dir: str, window: int = 20) -> DataFrame:
    """Trailing average volume, partial windows included."""
    return ts.rolling_avg_volume(panel_of(spark, base_dir, ["volume"]), window).select(
        "date", "ticker", "volume", f"avg_volume_{window}d"
    )


def cross_sectional_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of each ticker's close among all tickers on the same date (1 = highest).

    A date with more than an even share of the rows is ranked over range partitions
    rather than in one task.
    """
    ranked = ts.cross_sectional_rank(closes_of(spark, base_dir), large_groups=True)
    return ranked.select("date", "ticker", "close", "rank_close")


def top_ranked_head(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of the cross-sectional rank by date, rank and ticker.

    No row ranked below ``n`` can be among them, so each task passes on only its ``n``
    highest closes of a date.
    """
    ranked = ts.cross_sectional_rank(closes_of(spark, base_dir)).filter(F.col("rank_close") <= n)
    head = ts.ordered_head(ranked, [F.col("date"), F.col("rank_close"), F.col("ticker")], n)
    return head.select("pos", "date", "ticker", "close", "rank_close")


def momentum_signal(spark: SparkSession, base_dir: str, lookback: int = 252) -> DataFrame:
    """Close over the close ``lookback`` rows earlier, minus one (no skip period)."""
    return ts.momentum_signal(closes_of(spark, base_dir), lookback).select(
        "date", "ticker", "close", "lagged_close", f"momentum_{lookback}d"
    )


def horizon_returns(spark: SparkSession, base_dir: str, horizon: int = 10) -> DataFrame:
    """Overlapping ``horizon``-day log returns from full windows."""
    return ts.horizon_returns(returns_of(spark, base_dir), horizon).select("date", "ticker", f"ret_{horizon}d")


def daily_top_movers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest daily log returns across tickers on each date."""
    top = ts.top_per_group(returns_of(spark, base_dir), "date", "ret", k, tie="ticker")
    return top.select("date", F.col("place").cast("int").alias("place"), "ticker", "ret")


def return_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample variance, std and exact median of each ticker's returns."""
    return stats_of(returns_of(spark, base_dir))


def running_return_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, variance, std and exact median of each ticker's returns as they stood after every return."""
    return running_stats(returns_of(spark, base_dir))


def approx_return_median(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of each ticker's returns with rank error at most ``n / accuracy``."""
    return returns_of(spark, base_dir).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ret", 0.5, accuracy).alias("median_approx"),
    )


def panel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: panel rows, distinct tickers and dates, first and last date."""
    return profile_of(closes_of(spark, base_dir))



LOG_RETURNS_SQL = "WITH " + RETURNS_SQL + "\nSELECT date, ticker, ret FROM returns"

CUMULATIVE_RETURNS_SQL = "WITH " + RETURNS_SQL + f"""
SELECT date, ticker, ret,
       exp(sum(ret) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         AS growth
FROM returns
"""

ROLLING_VOLATILITY_SQL = "WITH " + RETURNS_SQL + """
SELECT date, ticker,
       CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w * sqrt(252) END AS vol_20
FROM returns WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

ROLLING_SHARPE_SQL = "WITH " + RETURNS_SQL + """
SELECT date, ticker,
       CASE WHEN count(ret) OVER w = 60 AND stddev_samp(ret) OVER w > 0
            THEN avg(ret) OVER w / stddev_samp(ret) OVER w * sqrt(252) END AS sharpe_60
FROM returns WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

DRAWDOWN_SERIES_SQL = "WITH " + RETURNS_SQL + """,
g AS (SELECT date, ticker, exp(sum(ret) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS growth FROM returns)
SELECT date, ticker,
       growth / max(growth) OVER (PARTITION BY ticker ORDER BY date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
FROM g
"""

MAX_DRAWDOWN_SQL = "WITH " + RETURNS_SQL + """,
g AS (SELECT date, ticker, exp(sum(ret) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS growth FROM returns),
dd AS (SELECT ticker, growth / max(growth) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd FROM g),
d AS (SELECT ticker, min(dd) AS dd FROM dd GROUP BY ticker)
SELECT t.ticker, coalesce(d.dd, 0.0) AS max_drawdown
FROM (SELECT DISTINCT ticker FROM panel) t LEFT JOIN d ON d.ticker = t.ticker
"""

ROLLING_AVG_VOLUME_SQL = "WITH " + PANEL_SQL + """
SELECT date, ticker, volume,
       avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
         AS avg_volume_20d
FROM panel
"""

CROSS_SECTIONAL_RANK_SQL = "WITH " + PANEL_SQL + """
SELECT date, ticker, close, CAST(rank() OVER (PARTITION BY date ORDER BY close DESC) AS BIGINT) AS rank_close
FROM panel
"""

TOP_RANKED_HEAD_SQL = "WITH " + PANEL_SQL + """,
r AS (SELECT date, ticker, close,
             CAST(rank() OVER (PARTITION BY date ORDER BY close DESC) AS BIGINT) AS rank_close FROM panel)
SELECT CAST(row_number() OVER (ORDER BY date, rank_close, ticker) AS INTEGER) AS pos,
       date, ticker, close, rank_close
FROM r ORDER BY date, rank_close, ticker LIMIT 20
"""

MOMENTUM_SIGNAL_SQL = "WITH " + PANEL_SQL + """
SELECT date, ticker, close, lag(close, 252) OVER w AS lagged_close,
       close / lag(close, 252) OVER w - 1 AS momentum_252d
FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

HORIZON_RETURNS_SQL = "WITH " + RETURNS_SQL + """
SELECT date, ticker, ret_10d FROM (
  SELECT date, ticker,
         CASE WHEN count(ret) OVER w = 10 THEN sum(ret) OVER w END AS ret_10d
  FROM returns WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
) x WHERE ret_10d IS NOT NULL
"""

DAILY_TOP_MOVERS_SQL = "WITH " + RETURNS_SQL + """
SELECT date, place, ticker, ret FROM (
  SELECT date, ticker, ret,
         CAST(row_number() OVER (PARTITION BY date ORDER BY ret DESC, ticker) AS INTEGER) AS place
  FROM returns
) x WHERE place <= 5
"""

RETURN_STATS_SQL = "WITH " + RETURNS_SQL + """
SELECT ticker, count(*) AS n, avg(ret) AS mean, var_samp(ret) AS variance, stddev_samp(ret) AS std,
       quantile_cont(ret, 0.5) AS median
FROM returns GROUP BY ticker
"""

RUNNING_RETURN_STATS_SQL = "WITH " + RETURNS_SQL + """
SELECT ticker, date, count(*) OVER w AS n, avg(ret) OVER w AS mean, var_samp(ret) OVER w AS variance,
       stddev_samp(ret) OVER w AS std, median(ret) OVER w AS median
FROM returns
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PANEL_PROFILE_SQL = "WITH " + PANEL_SQL + """
SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers, count(DISTINCT date) AS dates,
       min(date) AS first_date, max(date) AS last_date
FROM panel
"""
