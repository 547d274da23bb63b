"""Portfolio jobs: aligned member returns, correlations, covariances and optimal weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import portfolio, rebalancing
from barwise.operators.timeseries import log_returns
from barwise.plans.common import RETURNS_SQL
from barwise.session import stored_copy
from barwise.sources.panel import price_panel
from barwise.sources.tables import read_table

SWEEP_GRID = (0.0, 0.5, 1.0, 2.0, 5.0, 10.0)


def _specs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "portfolio_specs")


def member_returns_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily log returns of the tickers some portfolio lists.

    Bars of other tickers are dropped (a left semi join) before the panel is cleaned,
    so they never enter the shuffle; a ticker's returns do not depend on other tickers.
    """
    listed = _specs(spark, base_dir).select("ticker").distinct()
    bars = read_table(spark, base_dir, "price_bars").join(listed, "ticker", "left_semi")
    return log_returns(price_panel(bars, ["close"]))


def align_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per portfolio, member returns on dates where every member has one."""
    return portfolio.align_returns(_specs(spark, base_dir), member_returns_of(spark, base_dir))


def return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise correlation of member returns over the dates both members have."""
    return portfolio.return_correlation(_specs(spark, base_dir), member_returns_of(spark, base_dir))


def aligned_return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation matrix of member returns over the fully aligned dates."""
    return portfolio.aligned_correlation(align_returns(spark, base_dir))


def return_covariance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annualised mean returns and sample covariances over the aligned dates."""
    return portfolio.return_covariance(align_returns(spark, base_dir))


def mean_variance_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean-variance optimal weights per portfolio, with the stored risk aversion and bounds."""
    return portfolio.mean_variance_weights(return_covariance(spark, base_dir), _specs(spark, base_dir))


def portfolio_solve_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per portfolio, whether its optimal weights were found and, if not, why."""
    return portfolio.solve_status(_specs(spark, base_dir), stored_copy(align_returns(spark, base_dir), "aligned-returns"))


def risk_aversion_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-only efficient frontier per portfolio over a fixed grid of risk aversions."""
    return portfolio.risk_aversion_sweep(return_covariance(spark, base_dir), SWEEP_GRID)


def portfolio_rebalance_weights(spark: SparkSession, base_dir: str, lookback: int = 252, hold: int = 21) -> DataFrame:
    """The weights each portfolio would have held: set every ``hold`` days from the ``lookback`` days before.

    ``set_after`` is the last day known when the weights were set; ``change`` is how far a
    weight moved from the one before it (all of it at the first setting).
    """
    specs = _specs(spark, base_dir)
    vectors = stored_copy(rebalancing.return_vectors(align_returns(spark, base_dir), lookback, hold), "return-vectors")
    return rebalancing.weight_changes(rebalancing.rebalanced_weights(vectors, specs, lookback, hold))


def portfolio_rebalance_backtest(spark: SparkSession, base_dir: str, lookback: int = 252, hold: int = 21) -> DataFrame:
    """Metrics of every portfolio run with weights set every ``hold`` days from the ``lookback`` days before."""
    vectors = stored_copy(rebalancing.return_vectors(align_returns(spark, base_dir), lookback, hold), "return-vectors")
    weights = rebalancing.rebalanced_weights(vectors, _specs(spark, base_dir), lookback, hold)
    return rebalancing.rebalance_metrics(rebalancing.rebalanced_curves(vectors, weights))


ALIGNED_SQL = RETURNS_SQL + """,
mem AS (SELECT DISTINCT portfolio_id, ticker FROM portfolio_specs),
size AS (SELECT portfolio_id, count(*) AS m FROM mem GROUP BY portfolio_id),
mr AS (SELECT mem.portfolio_id, r.date, r.ticker, r.ret FROM mem JOIN returns r ON r.ticker = mem.ticker),
aligned AS (
  SELECT mr.portfolio_id, mr.date, mr.ticker, mr.ret FROM mr
  JOIN (SELECT portfolio_id, date, count(*) AS k FROM mr GROUP BY portfolio_id, date) d
    ON d.portfolio_id = mr.portfolio_id AND d.date = mr.date
  JOIN size s ON s.portfolio_id = mr.portfolio_id
  WHERE d.k = s.m
)"""

ALIGN_RETURNS_SQL = "WITH " + ALIGNED_SQL + "\nSELECT portfolio_id, date, ticker, ret FROM aligned"

RETURN_CORRELATION_SQL = "WITH " + ALIGNED_SQL + """,
pairs AS (SELECT a.portfolio_id, a.ticker AS ticker_a, b.ticker AS ticker_b
          FROM mem a JOIN mem b ON a.portfolio_id = b.portfolio_id AND a.ticker < b.ticker),
j AS (SELECT p.portfolio_id, p.ticker_a, p.ticker_b, ra.ret AS x, rb.ret AS y
      FROM pairs p JOIN returns ra ON ra.ticker = p.ticker_a
      JOIN returns rb ON rb.ticker = p.ticker_b AND rb.date = ra.date),
s AS (SELECT portfolio_id, ticker_a, ticker_b, count(*) AS days,
             CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
                  THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr
      FROM j GROUP BY portfolio_id, ticker_a, ticker_b)
SELECT p.portfolio_id, p.ticker_a, p.ticker_b, s.corr, CAST(coalesce(s.days, 0) AS BIGINT) AS days
FROM pairs p LEFT JOIN s USING (portfolio_id, ticker_a, ticker_b)
"""

ALIGNED_PAIRS_SQL = ALIGNED_SQL + """,
j AS (SELECT a.portfolio_id, a.ticker AS ticker_a, b.ticker AS ticker_b, a.ret AS x, b.ret AS y
      FROM aligned a JOIN aligned b ON a.portfolio_id = b.portfolio_id AND a.date = b.date)"""

ALIGNED_RETURN_CORRELATION_SQL = "WITH " + ALIGNED_PAIRS_SQL + """
SELECT portfolio_id, ticker_a, ticker_b,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr,
       count(*) AS days
FROM j GROUP BY portfolio_id, ticker_a, ticker_b
"""

RETURN_COVARIANCE_SQL = "WITH " + ALIGNED_PAIRS_SQL + """
SELECT portfolio_id, ticker_a, ticker_b, avg(x) * 252 AS mu_a, covar_samp(x, y) * 252 AS cov, count(*) AS days
FROM j GROUP BY portfolio_id, ticker_a, ticker_b HAVING count(*) >= 2
"""
