"""Portfolios whose weights are set anew from the past and then held."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barwise.operators import rebalancing
from barwise.operators.portfolio import optimality_gap
from barwise.plans import portfolios
from barwise.sources.tables import read_table
from helpers import day, return_rows


def replay(wide: np.ndarray, aversion: float, long_only: bool, lookback: int, hold: int) -> tuple[int, np.ndarray]:
    """Number of settings and daily pnl, day by day."""
    weights, pnl, settings = None, [], 0
    for at in range(lookback, len(wide)):
        if (at - lookback) % hold == 0:
            weights, settings = rebalancing.least_weights(wide[at - lookback:at], aversion, long_only), settings + 1
        pnl.append(float(weights @ wide[at]))
    return settings, np.array(pnl)


@pytest.mark.parametrize("folder, lookback, hold", [("sf0.01", 252, 21), ("odd", 100, 30)])
def test_backtest_equals_a_day_by_day_replay(spark, data_root, folder, lookback, hold):
    base = f"{data_root}/{folder}"
    specs = {r.portfolio_id: r for r in read_table(spark, base, "portfolio_specs").collect()}
    found = {r.portfolio_id: r for r in portfolios.portfolio_rebalance_backtest(spark, base, lookback, hold).collect()}
    seen = 0
    for pid, rows in portfolios.align_returns(spark, base).toPandas().groupby("portfolio_id"):
        wide = rows.pivot(index="date", columns="ticker", values="ret").sort_index().to_numpy()
        if len(wide) < lookback + 2:
            assert pid not in found
            continue
        settings, pnl = replay(wide, specs[pid].risk_aversion, specs[pid].long_only, lookback, hold)
        row, equity = found[pid], np.exp(np.cumsum(pnl))
        assert (row.rebalances, row.days) == (settings, len(pnl))
        assert math.isclose(row.annual_return, pnl.mean() * 252, rel_tol=1e-7, abs_tol=1e-10)
        assert math.isclose(row.annual_vol, pnl.std(ddof=1) * math.sqrt(252), rel_tol=1e-7)
        assert math.isclose(row.sharpe, row.annual_return / row.annual_vol, rel_tol=1e-9)
        assert math.isclose(row.max_drawdown, (equity / np.maximum.accumulate(equity) - 1).min(), rel_tol=1e-7)
        seen += 1
    assert seen == len(found) > 0


def weights_of(spark, series, specs, lookback, hold):
    vectors = rebalancing.return_vectors(return_rows(spark, series).selectExpr("1L AS portfolio_id", "date", "ticker", "ret"), lookback, hold)
    specs = spark.createDataFrame(specs, "portfolio_id BIGINT, ticker STRING, risk_aversion DOUBLE, long_only BOOLEAN")
    found = rebalancing.weight_changes(rebalancing.rebalanced_weights(vectors, specs, lookback, hold)).toPandas()
    return found.pivot(index="set_after", columns="ticker", values="weight").sort_index(), found


def test_weights_are_optimal_and_know_only_the_past(spark):
    rng = np.random.default_rng(5)
    rets = rng.normal(0, 0.02, (95, 3))
    specs = [(1, t, 0.5, True) for t in "ABC"]
    full, rows = weights_of(spark, dict(zip("ABC", rets.T)), specs, 20, 7)
    assert list(full.index) == [day(i) for i in range(19, 94, 7)]
    for at, w in zip(range(20, 95, 7), full.to_numpy()):
        past = rets[at - 20:at]
        assert optimality_gap(w, past.mean(axis=0) * 252, np.cov(past.T) * 252, 0.5, 0.0, 1.0) < 1e-6 and abs(w.sum() - 1) < 1e-9
    moved = rows.groupby("ticker")["change"].sum()
    assert np.allclose(moved, full.iloc[-1])

    early, _ = weights_of(spark, dict(zip("ABC", rets[:60].T)), specs, 20, 7)
    assert len(early) == 6 and np.array_equal(early, full.iloc[:6])


def test_members_that_move_in_step_share_their_weight():
    rng = np.random.default_rng(7)
    for calm in (1e-4, 0.02, 0.5):
        one, other = rng.normal(0, calm, (2, 60))
        for long_only in (True, False):
            pair = rebalancing.least_weights(np.column_stack([one, 2 * other]), 0.0, long_only)
            w = rebalancing.least_weights(np.column_stack([one, 2 * other, one, one]), 0.0, long_only)
            assert np.allclose(w, [pair[0] / 3, pair[1], pair[0] / 3, pair[0] / 3], atol=1e-5)
    assert np.allclose(rebalancing.least_weights(np.zeros((30, 4)), 0.0, True), 0.25)


def test_portfolios_without_sensible_settings_are_left_out(spark):
    series = {"A": [0.01, -0.02] * 10, "B": [0.02, 0.01] * 10}
    for specs in ([(1, "A", -1.0, True), (1, "B", -1.0, True)], [(1, "A", 1.0, True), (1, "B", 2.0, True)]):
        found, _ = weights_of(spark, series, specs, 5, 5)
        assert found.empty
