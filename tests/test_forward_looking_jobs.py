"""VaR checked against what followed, portfolio VaR, next-day forecasts and trades."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from barwise.operators import models
from barwise.operators.features import feature_rows
from barwise.plans import backtests, forecasting, portfolios, risk
from barwise.plans.common import returns_of
from helpers import close_panel


def test_trades_of_a_made_up_panel(spark):
    from barwise.operators.backtest import trades

    held = {"A": [0, 1, 1, 0, 1], "B": [1, 1, 0, 0, 0], "C": [0, 0, 0, 0, 0], "D": [1, 0, 1, 0, 1]}
    panel = close_panel(spark, {t: [1.0, 2.0, 4.0, 8.0, 16.0] for t in held}).toPandas()
    panel["position"] = [held[t][d.day - 1] for t, d in zip(panel["ticker"], panel["date"])]
    found = sorted((r.ticker, r.entry_date.day, r.exit_date and r.exit_date.day, r.days, round(r.log_return / math.log(2))) for r in trades(spark.createDataFrame(panel)).collect())
    assert found == [("A", 2, 4, 2, 2), ("A", 5, None, 0, 0), ("B", 1, 3, 2, 2), ("D", 1, 2, 1, 1), ("D", 3, 4, 1, 1), ("D", 5, None, 0, 0)]


def test_trades_add_up_to_the_strategy(spark, medium):
    earned = backtests.momentum_trades(spark, medium).toPandas().groupby("ticker")["log_return"].sum()
    pnl = backtests.strategy_pnl(spark, medium).toPandas().groupby("ticker")["pnl"].sum()
    assert len(earned) and all(math.isclose(earned.get(t, 0.0), v, abs_tol=1e-9) for t, v in pnl.items())


def test_var_breaches_equal_a_day_by_day_replay(spark, medium):
    found = {r.ticker: r for r in risk.var_breaches(spark, medium).collect()}
    returns, seen = returns_of(spark, medium).toPandas().sort_values("date"), 0
    for ticker, rows in returns.groupby("ticker"):
        ret = rows["ret"].to_numpy()
        if len(ret) < 262:
            assert ticker not in found
            continue
        losses = -np.convolve(ret, np.ones(10), "valid")
        excess = np.array([losses[i + 1] - np.quantile(losses[: i - 8], 0.99) for i in range(251, len(ret) - 10)])
        row = found[ticker]
        assert (row.days, row.breaches) == (len(excess), (excess > 1e-12).sum()) and row.breach_rate == row.breaches / row.days
        assert math.isclose(row.worst_excess, excess.max(), rel_tol=1e-9, abs_tol=1e-12)
        seen += 1
    assert seen == len(found) > 0


def test_portfolio_var_from_history_and_simulation(spark, medium):
    found = {r.portfolio_id: r for r in risk.portfolio_var(spark, medium).collect()}
    seen = 0
    for pid, rows in portfolios.align_returns(spark, medium).toPandas().groupby("portfolio_id"):
        wide = rows.pivot(index="date", columns="ticker", values="ret").sort_index()
        if len(wide) < 11:
            assert pid not in found
            continue
        losses, row = -np.convolve(wide.mean(axis=1), np.ones(10), "valid"), found[pid]
        var = np.quantile(losses, 0.99)
        assert row.n_windows == len(losses) and math.isclose(row.hist_var, var, rel_tol=1e-9)
        m, s = (10 * (wide.mean() - wide.var() / 2)).mean(), math.sqrt(10 * np.atleast_2d(np.cov(wide.T)).mean())
        assert abs(row.mc_var - (2.326348 * s - m)) <= 0.12 * s and abs(row.mc_cvar - (2.665214 * s - m)) <= 0.15 * s
        assert row.mc_cvar >= row.mc_var and row.hist_cvar >= row.hist_var - 1e-15
        seen += 1
    assert seen == len(found) > 0


def test_newest_features_are_those_of_the_day_after(spark, small):
    """Once a later return is known, the same row has the same features and gets its targets."""
    returns = returns_of(spark, small)
    newest = feature_rows(returns).filter("y_next_ret IS NULL").toPandas().set_index("ticker")
    last = returns.groupBy("ticker").agg({"date": "max"}).toPandas().set_index("ticker")["max(date)"]
    later = returns.union(spark.createDataFrame(pd.DataFrame({"date": last + pd.Timedelta(days=1), "ticker": last.index, "ret": 0.01}), returns.schema))
    after = feature_rows(later).filter("y_next_ret IS NOT NULL").toPandas()
    for ticker, row in newest.iterrows():
        same = after[(after["ticker"] == ticker) & (after["date"] == row["date"])]
        assert row["date"] == last[ticker] and np.allclose(same[forecasting.FEATURES].iloc[0].astype(float), row[forecasting.FEATURES].astype(float))


def test_next_day_forecasts_apply_both_models(spark, small):
    found = forecasting.next_day_forecasts(spark, small).toPandas().set_index("ticker")
    newest = feature_rows(returns_of(spark, small)).filter("y_next_ret IS NULL").toPandas().set_index("ticker")
    seen = 0
    for ticker, rows in forecasting.build_features(spark, small).toPandas().groupby("ticker"):
        x, row = rows[forecasting.FEATURES].to_numpy(), newest.loc[ticker]
        mean, scale = x.mean(axis=0), np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1.0)
        z, y = (x - mean) / scale, rows["y_next_ret"].to_numpy()
        now = (row[forecasting.FEATURES].to_numpy(dtype=float) - mean) / scale
        want = y.mean() + now @ np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ (y - y.mean()))
        assert math.isclose(found.loc[ticker, "y_pred"], want, rel_tol=1e-7, abs_tol=1e-12) and found.loc[ticker, "as_of"] == row["date"]
        if rows["y_next_dir"].nunique() == 2:
            coef, b0, *_ = models.logistic_newton(x, rows["y_next_dir"].to_numpy(dtype=float))
            assert math.isclose(found.loc[ticker, "p_up"], 1 / (1 + math.exp(-(now @ coef + b0))), rel_tol=1e-7)
        seen += 1
    assert seen == len(found)
