"""Shared inputs of the jobs: the cleaned panel and its log returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators.timeseries import log_returns
from barwise.sources.panel import price_panel
from barwise.sources.tables import read_table


def panel_of(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The cleaned price panel of ``base_dir``'s landed bars (optionally only ``columns``)."""
    return price_panel(read_table(spark, base_dir, "price_bars"), columns)


def closes_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """``date, ticker, close`` of the cleaned panel; the scan reads only what that needs."""
    return panel_of(spark, base_dir, ["close"])


def returns_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """``date, ticker, ret``: daily log returns of the cleaned panel."""
    return log_returns(closes_of(spark, base_dir))


# SQL statements of the same jobs, for DuckDB over the stored tables registered as views
# under their own names.  They restate each job's definition independently of the
# DataFrame code and serve as its test oracle.

PANEL_SQL = """
panel AS (
  SELECT date, ticker, open, high, low, close, adj_close, volume FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, date
                                 ORDER BY loaded_at DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                                          high DESC NULLS LAST, low DESC NULLS LAST,
                                          adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM (SELECT date, ticker,
                 CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
                 CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
                 CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
                 CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
                 CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
                 volume, loaded_at
          FROM price_bars) b
  ) r
  WHERE rn = 1 AND close IS NOT NULL AND close > 0
)"""

RETURNS_SQL = PANEL_SQL + """,
returns AS (
  SELECT date, ticker, ret FROM (
    SELECT date, ticker, ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY date)) AS ret
    FROM panel) x
  WHERE ret IS NOT NULL
)"""

CURVES_SQL = PANEL_SQL + """,
positioned AS (
  SELECT date, ticker, close,
         CASE WHEN count(*) OVER (PARTITION BY ticker) >= 253
               AND lag(close, 21) OVER w / lag(close, 252) OVER w - 1 > 0 THEN 1 ELSE 0 END AS pos,
         count(*) OVER (PARTITION BY ticker) AS nrows
  FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
stepped AS (
  SELECT date, ticker, nrows,
         ln(close / lag(close) OVER w) AS ret,
         CAST(coalesce(lag(pos) OVER w, 0) AS DOUBLE) AS position
  FROM positioned WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
pnl AS (
  SELECT date, ticker, position, ret, position * ret AS pnl
  FROM stepped WHERE ret IS NOT NULL AND nrows >= 5
),
curves AS (
  SELECT date, ticker, position, ret, pnl,
         exp(sum(pnl) OVER (PARTITION BY ticker ORDER BY date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS equity
  FROM pnl
),
metrics AS (
  SELECT ticker,
         CASE WHEN stddev_samp(pnl) * sqrt(252) = 0 THEN 0.0
              ELSE (avg(pnl) * 252) / (stddev_samp(pnl) * sqrt(252)) END AS sharpe,
         avg(pnl) * 252 AS annual_return,
         stddev_samp(pnl) * sqrt(252) AS annual_vol,
         min(dd) AS max_drawdown
  FROM (SELECT *, equity / max(equity) OVER (PARTITION BY ticker ORDER BY date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd FROM curves) d
  GROUP BY ticker
)"""
