"""Risk jobs: historical and Monte Carlo VaR, and perfect-foresight profit bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import profit, risk
from barwise.plans.common import PANEL_SQL, RETURNS_SQL, closes_of, returns_of
from barwise.plans.portfolios import align_returns
from barwise.session import stored_copy

VAR_CONFIDENCE = 0.99
VAR_HORIZON = 10
MC_PATHS = 20000
MC_SEED = 0
PROFIT_FEE = 0.001


def historical_var(spark: SparkSession, base_dir: str, confidence: float = VAR_CONFIDENCE,
                   horizon: int = VAR_HORIZON) -> DataFrame:
    """Ten-day 99% historical VaR and CVaR per ticker."""
    return risk.historical_var(returns_of(spark, base_dir), confidence, horizon)


def monte_carlo_var(spark: SparkSession, base_dir: str, confidence: float = VAR_CONFIDENCE,
                    horizon: int = VAR_HORIZON, n_paths: int = MC_PATHS, seed: int = MC_SEED) -> DataFrame:
    """Ten-day 99% Monte Carlo VaR and CVaR per ticker from 20,000 normal paths."""
    return risk.monte_carlo_var(returns_of(spark, base_dir), confidence, horizon, n_paths, seed)


def var_report(spark: SparkSession, base_dir: str, confidence: float = VAR_CONFIDENCE,
               horizon: int = VAR_HORIZON) -> DataFrame:
    """The VaR command for every ticker: Monte Carlo and historical figures side by side."""
    returns = returns_of(spark, base_dir)
    hist = risk.historical_var(returns, confidence, horizon)
    mc = risk.monte_carlo_var(returns, confidence, horizon, MC_PATHS, MC_SEED)
    return hist.join(mc, "ticker").select(
        "ticker", "mc_var", "mc_cvar", "hist_var", "hist_cvar", "n_windows"
    )


def var_breaches(spark: SparkSession, base_dir: str, confidence: float = VAR_CONFIDENCE,
                 horizon: int = VAR_HORIZON) -> DataFrame:
    """How often each ticker's next ten days lost more than the 99% VaR known that day."""
    return risk.var_breaches(returns_of(spark, base_dir), confidence, horizon)


def portfolio_var(spark: SparkSession, base_dir: str, confidence: float = VAR_CONFIDENCE,
                  horizon: int = VAR_HORIZON) -> DataFrame:
    """Ten-day 99% VaR and CVaR of every portfolio with equal weights, from history and from simulation."""
    members = stored_copy(align_returns(spark, base_dir), "member-returns")
    return risk.portfolio_var(members, confidence, horizon, MC_PATHS, MC_SEED)


def max_profit_with_fee(spark: SparkSession, base_dir: str, fee: float = PROFIT_FEE) -> DataFrame:
    """Best perfect-foresight profit per ticker with a fee per round trip."""
    return profit.max_profit_with_fee(closes_of(spark, base_dir), fee)


def max_profit_k_trades(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Best perfect-foresight profit per ticker with at most ``k`` round trips."""
    return profit.max_profit_k_trades(closes_of(spark, base_dir), k)


def max_profit_unlimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of all positive close-to-close changes per ticker."""
    return profit.max_profit_unlimited(closes_of(spark, base_dir))


HISTORICAL_TAIL_SQL = RETURNS_SQL + """,
losses AS (
  SELECT ticker, -ret_10d AS loss FROM (
    SELECT ticker, CASE WHEN count(ret) OVER w = 10 THEN sum(ret) OVER w END AS ret_10d
    FROM returns WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
  ) x WHERE ret_10d IS NOT NULL
),
q AS (SELECT ticker, quantile_cont(loss, 0.99) AS var, count(*) AS n FROM losses GROUP BY ticker),
hist AS (
  SELECT q.ticker, q.var AS hist_var, avg(CASE WHEN l.loss >= q.var THEN l.loss END) AS hist_cvar,
         q.n AS n_windows
  FROM q JOIN losses l ON l.ticker = q.ticker
  WHERE q.n >= 2
  GROUP BY q.ticker, q.var, q.n
)"""

HISTORICAL_VAR_SQL = "WITH " + HISTORICAL_TAIL_SQL + """
SELECT ticker, hist_var, hist_cvar, n_windows FROM hist
"""

SEQUENCED_SQL = PANEL_SQL + """,
seq AS (SELECT ticker, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS i FROM panel),
last_i AS (SELECT ticker, max(i) AS i FROM seq GROUP BY ticker)"""

MAX_PROFIT_WITH_FEE_SQL = "WITH RECURSIVE " + SEQUENCED_SQL + """,
dp(ticker, i, cash, hold) AS (
  SELECT ticker, i, CAST(0.0 AS DOUBLE), -close FROM seq WHERE i = 1
  UNION ALL
  SELECT s.ticker, s.i,
         greatest(d.cash, d.hold + s.close - 0.001),
         greatest(d.hold, greatest(d.cash, d.hold + s.close - 0.001) - s.close)
  FROM dp d JOIN seq s ON s.ticker = d.ticker AND s.i = d.i + 1
)
SELECT dp.ticker, dp.cash AS profit FROM dp JOIN last_i USING (ticker, i)
"""

MAX_PROFIT_K_TRADES_SQL = "WITH RECURSIVE " + SEQUENCED_SQL + """,
dp(ticker, i, b1, s1, b2, s2) AS (
  SELECT ticker, i, -close, CAST(0.0 AS DOUBLE), -close, CAST(0.0 AS DOUBLE) FROM seq WHERE i = 1
  UNION ALL
  SELECT s.ticker, s.i,
         greatest(d.b1, -s.close), greatest(d.s1, d.b1 + s.close),
         greatest(d.b2, d.s1 - s.close), greatest(d.s2, d.b2 + s.close)
  FROM dp d JOIN seq s ON s.ticker = d.ticker AND s.i = d.i + 1
)
SELECT dp.ticker, greatest(dp.s1, dp.s2, 0.0) AS profit FROM dp JOIN last_i USING (ticker, i)
"""

MAX_PROFIT_UNLIMITED_SQL = "WITH " + PANEL_SQL + """
SELECT ticker, coalesce(sum(greatest(close - prev, 0.0)), 0.0) AS profit FROM (
  SELECT ticker, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM panel
) x GROUP BY ticker
"""
