"""Report jobs that combine several analyses over every ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import profit, risk
from barwise.operators.aggregates import panel_profile
from barwise.operators.backtest import backtest_metrics, strategy_curves, with_positions
from barwise.operators.features import build_features
from barwise.operators.timeseries import log_returns
from barwise.plans.backtests import momentum_metrics, summarise_metrics
from barwise.plans.common import closes_of
from barwise.plans.forecasting import classification_report, materialise
from barwise.plans.ingest import sector_map
from barwise.plans.risk import MC_PATHS, MC_SEED, PROFIT_FEE, VAR_CONFIDENCE, VAR_HORIZON
from barwise.session import scratch_path, stored_copy, temporary_copies
from barwise.sources.constituents import with_sector

REPORT_COLUMNS = [
    "ticker", "hist_var", "hist_cvar", "mc_var", "mc_cvar", "profit", "cv_auc", "auc", "accuracy",
    "rows", "tickers", "first_date", "last_date", "mean_sharpe",
]


def build_risk_report(spark: SparkSession, panel: DataFrame, out_dir: str) -> DataFrame:
    """The report for every ticker, written under ``out_dir``; returns the stored table.

    The panel, its returns and the forecast features are written once and every part
    of the report reads them back, so no cleaning or window is repeated for each part.  Writes the backtest
    metrics as CSV and the report as nested JSON (one object per ticker).
    """
    panel = stored_copy(panel, "report-panel")
    returns = stored_copy(log_returns(panel), "report-returns")
    curves = stored_copy(strategy_curves(with_positions(panel)), "report-curves")
    metrics = backtest_metrics(curves)
    metrics.orderBy(F.col("sharpe").desc(), "ticker").write.mode("overwrite").option("header", True).csv(
        f"{out_dir}/backtest_metrics_csv"
    )
    hist = risk.historical_var(returns, VAR_CONFIDENCE, VAR_HORIZON)
    mc = risk.monte_carlo_var(returns, VAR_CONFIDENCE, VAR_HORIZON, MC_PATHS, MC_SEED)
    bound = profit.max_profit_with_fee(panel, PROFIT_FEE)
    features = stored_copy(build_features(returns), "report-features")
    forecast = stored_copy(classification_report(features), "report-forecast").select(
        "ticker", F.col("cv_mean").alias("cv_auc"), "auc", "accuracy"
    )
    profile = panel_profile(panel)
    summary = summarise_metrics(metrics)
    per_ticker = (
        hist.join(metrics.select("ticker"), "ticker")
        .join(mc, "ticker")
        .join(bound, "ticker")
        .join(forecast, "ticker", "left")
    )
    # The panel profile and backtest summary are single rows; scalar subqueries attach
    # them to every ticker without a join.
    report = per_ticker.select(
        "ticker", "hist_var", "hist_cvar", "mc_var", "mc_cvar", "profit", "cv_auc", "auc", "accuracy",
        profile.select("rows").scalar().alias("rows"),
        profile.select("tickers").scalar().alias("tickers"),
        profile.select("first_date").scalar().alias("first_date"),
        profile.select("last_date").scalar().alias("last_date"),
        summary.select("mean_sharpe").scalar().alias("mean_sharpe"),
    )
    stored = materialise(report, f"{out_dir}/report")
    stored.select(
        "ticker",
        F.struct(
            F.struct("hist_var", "hist_cvar").alias("historical"),
            F.struct("mc_var", "mc_cvar").alias("monte_carlo"),
        ).alias("var"),
        F.struct(F.col("profit").alias("with_fee")).alias("profit_bound"),
        F.struct("cv_auc", "auc", "accuracy").alias("forecast"),
        F.struct("rows", "tickers", "first_date", "last_date").alias("panel"),
        F.struct("mean_sharpe").alias("backtest"),
    ).write.mode("overwrite").option("ignoreNullFields", False).json(f"{out_dir}/report_json")
    return stored.select(*REPORT_COLUMNS)


def risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """VaR, shortfall, profit bound and forecast scores per ticker, with the panel
    profile and backtest summary attached."""
    with temporary_copies(spark):
        return build_risk_report(spark, closes_of(spark, base_dir), scratch_path(spark, "risk-report"))


def sector_backtest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean momentum backtest metrics per sector, sectors from the constituent pages."""
    rows = with_sector(momentum_metrics(spark, base_dir), sector_map(spark, base_dir))
    return rows.groupBy("sector").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.avg("sharpe").alias("mean_sharpe"),
        F.avg("annual_return").alias("mean_annual_return"),
        F.avg("annual_vol").alias("mean_annual_vol"),
        F.avg("max_drawdown").alias("mean_max_drawdown"),
    )
