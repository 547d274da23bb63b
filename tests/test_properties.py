"""Laws of the jobs on the stored test tables: invariances, causality, bounds."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from barwise.operators import backtest, profit, timeseries
from barwise.operators.features import build_features
from barwise.plans import backtests, portfolios, risk, series
from barwise.sources.panel import price_panel


def _bars(spark, folder):
    return spark.read.parquet(os.path.join(folder, "price_bars.parquet"))


def test_row_order_and_partitioning_do_not_matter(spark, small):
    bars = _bars(spark, small)
    shuffled = bars.orderBy(F.rand(11)).repartition(5)
    a = backtest.run_backtest(price_panel(bars)).metrics.orderBy("ticker").collect()
    b = backtest.run_backtest(price_panel(shuffled)).metrics.orderBy("ticker").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.ticker == y.ticker
        assert np.allclose([x.sharpe, x.annual_return, x.annual_vol, x.max_drawdown],
                           [y.sharpe, y.annual_return, y.annual_vol, y.max_drawdown], rtol=1e-9, atol=1e-12)


def test_editing_the_future_changes_no_past_position_or_feature(spark, small):
    panel = price_panel(_bars(spark, small)).cache()
    cut = panel.select(F.percentile_approx("date", 0.7)).first()[0]
    edited = panel.withColumn("close", F.when(F.col("date") > cut, F.col("close") * 3.0).otherwise(F.col("close")))

    def curves(p):
        return backtest.strategy_curves(backtest.with_positions(p)).filter(F.col("date") <= cut)

    a = curves(panel).orderBy("ticker", "date").select("position", "pnl").collect()
    b = curves(edited).orderBy("ticker", "date").select("position", "pnl").collect()
    assert a == b
    # Features of row t may use the return of t+1 only as the target.
    limit = F.date_sub(F.lit(cut), 7)
    fa = build_features(timeseries.log_returns(panel)).filter(F.col("date") < limit).drop("y_next_ret", "y_next_dir")
    fb = build_features(timeseries.log_returns(edited)).filter(F.col("date") < limit).drop("y_next_ret", "y_next_dir")
    assert fa.orderBy("ticker", "date").collect() == fb.orderBy("ticker", "date").collect()
    panel.unpersist()


def test_risk_and_drawdown_bounds(spark, small):
    assert risk.historical_var(spark, small).filter(F.col("hist_cvar") < F.col("hist_var")).count() == 0
    assert risk.monte_carlo_var(spark, small).filter(F.col("mc_cvar") < F.col("mc_var")).count() == 0
    assert series.drawdown_series(spark, small).filter(F.col("drawdown") > 0).count() == 0
    assert series.max_drawdown(spark, small).filter(F.col("max_drawdown") > 0).count() == 0


def test_fee_free_bound_equals_unlimited_trading(spark, small):
    panel = price_panel(_bars(spark, small))
    fee0 = {r.ticker: r.profit for r in profit.max_profit_with_fee(panel, 0.0).collect()}
    unlimited = {r.ticker: r.profit for r in profit.max_profit_unlimited(panel).collect()}
    assert fee0.keys() == unlimited.keys()
    assert all(np.isclose(fee0[t], unlimited[t], rtol=1e-9) for t in fee0)
    many = {r.ticker: r.profit for r in profit.max_profit_k_trades(panel, 5000).collect()}
    assert all(np.isclose(many[t], unlimited[t], rtol=1e-9) for t in fee0)


def test_panel_keys_are_unique(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root, folder)
        if not os.path.isdir(base):
            continue
        panel = price_panel(_bars(spark, base))
        assert panel.groupBy("ticker", "date").count().filter(F.col("count") > 1).count() == 0
        assert panel.filter(~(F.col("close") > 0)).count() == 0


def test_correlation_laws(spark, medium):
    corr = portfolios.aligned_return_correlation(spark, medium).toPandas()
    diag = corr[corr.ticker_a == corr.ticker_b].dropna(subset=["corr"])
    assert np.allclose(diag["corr"], 1.0)
    keyed = corr.set_index(["portfolio_id", "ticker_a", "ticker_b"])["corr"]
    for (p, a, b), v in keyed.items():
        w = keyed[(p, b, a)]
        assert (v is None and w is None) or np.isclose(v, w, equal_nan=True)


def test_frontier_return_does_not_decrease(spark, medium):
    sweep = portfolios.risk_aversion_sweep(spark, medium).toPandas().sort_values(["portfolio_id", "lambda"])
    for _, g in sweep.groupby("portfolio_id"):
        assert np.all(np.diff(g.expected_return.to_numpy()) >= -1e-7)


def test_weights_meet_constraints(spark, medium):
    weights = portfolios.mean_variance_weights(spark, medium).toPandas()
    specs = spark.read.parquet(os.path.join(medium, "portfolio_specs.parquet")).toPandas()
    long_only = specs.groupby("portfolio_id").long_only.first()
    for pid, g in weights.groupby("portfolio_id"):
        assert np.isclose(g.weight.sum(), 1.0, atol=1e-6)
        lo, hi = (0.0, 1.0) if long_only[pid] else (-2.0, 2.0)
        assert g.weight.min() >= lo - 1e-9 and g.weight.max() <= hi + 1e-9


def test_backtest_summary_is_the_mean_of_metrics(spark, small):
    metrics = backtests.momentum_metrics(spark, small).toPandas()
    summary = backtests.backtest_summary(spark, small).first()
    assert summary.tickers == len(metrics)
    assert np.isclose(summary.mean_sharpe, metrics.sharpe.mean())
