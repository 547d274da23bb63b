"""Strategy, panel and portfolio jobs against plain pandas and hand-made cases."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pandas as pd
import pytest

from barwise.operators import evaluation, portfolio
from barwise.operators.timeseries import log_returns
from barwise.plans import backtests, ingest, portfolios
from barwise.sources.panel import price_panel
from helpers import close_panel, day, return_rows

METRICS = ["sharpe", "annual_return", "annual_vol", "max_drawdown"]


def _metrics(closes: np.ndarray, positions: np.ndarray) -> list[float]:
    pnl = positions[:-1] * np.diff(np.log(closes))
    equity = np.exp(np.cumsum(pnl))
    mean, vol = pnl.mean() * 252, pnl.std(ddof=1) * np.sqrt(252)
    return [mean / vol if vol else 0.0, mean, vol, (equity / np.maximum.accumulate(equity) - 1).min()]


def _closes(spark, base) -> dict[str, np.ndarray]:
    panel = ingest.load_price_panel(spark, base).toPandas().sort_values(["ticker", "date"])
    return {t: g["close"].to_numpy() for t, g in panel.groupby("ticker") if len(g) >= 5}


def test_settings_sweep_matches_pandas(spark, small):
    got = backtests.momentum_settings_sweep(spark, small).toPandas().set_index(["lookback", "skip", "ticker"])
    closes = _closes(spark, small)
    assert len(got) == 6 * len(closes)
    for (lookback, skip, ticker), row in got.iterrows():
        c = pd.Series(closes[ticker])
        held = (c.shift(skip) / c.shift(lookback) - 1 > 0).astype(float).to_numpy()
        np.testing.assert_allclose(row[METRICS].astype(float), _metrics(closes[ticker], held), rtol=1e-6, atol=1e-9)


def test_momentum_jobs_take_settings(spark, small):
    sweep = backtests.momentum_settings_sweep(spark, small, [60], [5]).toPandas().set_index("ticker")[METRICS].sort_index()
    job = backtests.momentum_backtest(spark, small, lookback=60, skip=5).toPandas().set_index("ticker")[METRICS].sort_index()
    pd.testing.assert_frame_equal(sweep, job, rtol=1e-9)


def test_settings_share_one_shuffle_by_ticker(spark, small):
    plan = backtests.momentum_settings_sweep(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # repeated bars, then tickers


def test_function_strategy_matches_pandas(spark, small):
    got = backtests.custom_strategy_function_backtest(spark, small).toPandas().set_index("ticker")
    closes = _closes(spark, small)
    assert set(got.index) == set(closes)
    for ticker, c in closes.items():
        held = np.where(np.append(0.0, np.diff(c)) > 0, 1.0, -1.0)
        np.testing.assert_allclose(got.loc[ticker, METRICS].astype(float), _metrics(c, held), rtol=1e-6, atol=1e-9)


def test_function_strategy_may_read_other_columns(spark, small):
    seen = backtests.custom_strategy_function_backtest(spark, small, lambda h: h["volume"] * 0.0, ["volume"])
    assert {r.annual_vol for r in seen.collect()} == {0.0}


def _tied_bars(spark, tickers):
    at = datetime.datetime(2024, 1, 5)
    rows = [(day(0), t, o, 9.0, v, at) for t in tickers for o, v in [(1.0, 7), (2.0, 1)]]
    return spark.createDataFrame(rows, "date DATE, ticker STRING, open DOUBLE, close DOUBLE, volume BIGINT, loaded_at TIMESTAMP")


def test_every_job_keeps_the_same_one_of_tied_rows(spark):
    bars = _tied_bars(spark, ["AAA"])
    assert [r.volume for r in price_panel(bars).collect()] == [r.volume for r in price_panel(bars, ["volume"]).collect()] == [1]


def test_an_empty_ticker_stays_empty(spark, scratch):
    _tied_bars(spark, ["", "AAA"]).write.parquet(os.path.join(scratch, "price_bars.parquet"))
    assert {r.ticker for r in ingest.load_price_panel(spark, scratch).collect()} == {"", "AAA"}


@pytest.mark.parametrize("method, descending", [("average", False), ("min", True)])
def test_ranks_of_mostly_tied_values_are_native(spark, method, descending):
    values = [0.0] * 900 + [float(v % 37 - 18) for v in range(100)]
    frame = pd.DataFrame({"g": ["a", "b"] * 500, "v": values})
    ranked = evaluation.spread_ranks(spark.createDataFrame(frame), "g", "v", "r", method, descending, partitions=5)
    assert "InPandas" not in ranked._jdf.queryExecution().executedPlan().toString()
    want = frame.assign(r=frame.groupby("g")["v"].rank(method=method, ascending=not descending))
    assert sorted(map(tuple, ranked.toPandas()[["g", "v", "r"]].values)) == sorted(map(tuple, want.values))


@pytest.mark.parametrize("method, descending", [("average", True), ("min", True), ("min", False)])
def test_ranks_of_large_and_small_groups_together(spark, method, descending):
    groups = ["large"] * 300 + [f"small {i % 60}" for i in range(300)] + [None, "small 1", "empty"]
    values = [float(i % 7) for i in range(600)] + [1.0, None, None]
    frame = spark.createDataFrame(list(zip(groups, values)), "g STRING, v DOUBLE")
    ranked = evaluation.spread_ranks(frame.union(frame.limit(400)), "g", "v", "r", method, descending, 5, many_groups=True)
    rows = frame.union(frame.limit(400)).toPandas().dropna()
    want = rows.assign(r=rows.groupby("g")["v"].rank(method=method, ascending=not descending))
    assert sorted(map(tuple, ranked.toPandas()[["g", "v", "r"]].values)) == sorted(map(tuple, want.values))


def test_ranks_of_small_groups_move_each_row_once(spark):
    frame = spark.range(400).selectExpr("id % 40 AS g", "CAST(id % 9 AS DOUBLE) AS v")
    plan = evaluation.spread_ranks(frame, "g", "v", "r", "min", partitions=5, many_groups=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_correlation_over_years_with_gaps_and_repeated_rows(spark):
    rng = np.random.default_rng(3)
    days = pd.date_range("2019-12-20", "2021-01-10").date
    frame = pd.DataFrame([(d, t, rng.normal()) for d in days for t in "ABCD" if rng.random() < 0.8], columns=["date", "ticker", "ret"])
    odd = pd.DataFrame([(days[0], "E", 0.5), (days[1], "E", None), (None, "A", 0.1)], columns=frame.columns)
    rows = pd.concat([frame, frame[:200], odd]).astype(object)
    returns = spark.createDataFrame(rows.where(rows.notna(), None).values.tolist(), "date DATE, ticker STRING, ret DOUBLE")
    specs = spark.createDataFrame([(p, t) for p, held in [(1, "ABBC"), (2, "BDEZ")] for t in held], "portfolio_id BIGINT, ticker STRING")
    wide = pd.concat([frame, odd[:1]]).pivot(index="date", columns="ticker", values="ret").assign(Z=np.nan)
    got = {(r.portfolio_id, r.ticker_a, r.ticker_b): (r.corr, r.days) for r in portfolio.return_correlation(specs, returns).collect()}
    assert set(got) == {(1, "A", "B"), (1, "A", "C"), (1, "B", "C")} | {(2, a, b) for a, b in ["BD", "BE", "BZ", "DE", "DZ", "EZ"]}
    for (_, a, b), (corr, shared) in got.items():
        both = wide[[a, b]].astype(float).dropna()
        assert shared == len(both)
        assert corr == pytest.approx(both[a].corr(both[b])) if shared > 1 else corr is None


def test_returns_are_shuffled_to_portfolios_by_the_year(spark):
    returns = log_returns(close_panel(spark, {"A": range(1, 500), "B": range(2, 300)}))
    yearly = portfolio.yearly_returns(returns)
    assert yearly._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r.ticker, r.year): len(r.rets) for r in yearly.collect()} == {("A", 2024): 365, ("A", 2025): 133, ("B", 2024): 297}


def test_solve_status_names_each_fault(spark):
    returns = return_rows(spark, {"A": [0.01, -0.02, 0.03, 0.0], "B": [0.0, 0.01, -0.01, 0.02], "C": [0.01]})
    specs = [(1, "A", 1.0, True), (1, "B", 1.0, True), (1, "B", 1.0, True), (2, "A", -1.0, True), (3, "A", 1.0, True),
             (3, "C", 1.0, True), (4, "A", 1.0, True), (4, "B", 2.0, True), (5, "A", float("nan"), False), (6, "Z", 1.0, False)]
    specs = spark.createDataFrame(specs, "portfolio_id BIGINT, ticker STRING, risk_aversion DOUBLE, long_only BOOLEAN")
    got = {r.portfolio_id: r for r in portfolio.solve_status(specs, portfolio.align_returns(specs, returns)).collect()}
    assert [(got[i].members, got[i].days, got[i].success) for i in range(1, 7)] == [
        (2, 4, True), (1, 4, False), (2, 1, False), (2, 4, False), (1, 4, False), (1, 0, False)]
    assert got[1].objective is not None and all(got[i].objective is None and got[i].message for i in range(2, 7))


def test_stored_portfolios_are_solved(spark, medium):
    status = portfolios.portfolio_solve_status(spark, medium).collect()
    assert status and all(r.success for r in status if r.days >= 2 and "risk_aversion" not in r.message)


def test_an_unsolved_problem_is_an_error():
    with pytest.raises(ArithmeticError, match="no optimal weights"):
        portfolio.solve_mean_variance(np.array([0.1, np.nan]), np.eye(2), 1.0, 0.0, 1.0)
