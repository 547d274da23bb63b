"""Jobs without a SQL statement, against brute-force pandas and NumPy versions."""

from __future__ import annotations

import csv
import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from barwise.operators import models
from barwise.plans import backtests, forecasting as fc, ingest, reports, risk, series

NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _rank_ok(values: np.ndarray, pick: float, slack: float) -> bool:
    ordered = np.sort(values)
    n = len(ordered)
    ranks = np.nonzero(ordered == pick)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - n / 2.0)) <= slack * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sector_volume_from_lines(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    want: dict[str, float] = {}
    for value in _table(base, "sector_lines")["value"]:
        if value.startswith("date,") or not value.strip():
            continue
        fields = next(csv.reader([value]))
        if len(fields) < 4 or not NUMBER.match(fields[3].strip()):
            continue
        want[fields[2]] = want.get(fields[2], 0.0) + float(fields[3].strip())
    got = {r.sector: r.volume for r in ingest.sector_volume_from_lines(spark, base).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-12), k


def _bar_stream_replay(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.assign(close=bars["close"].astype(float))
    bars = bars[bars["close"].notna() & (bars["close"] > 0)]
    bars = bars.sort_values(["loaded_at", "date", "close"], ascending=[True, True, False], kind="mergesort")
    out = []
    for ticker, g in bars.groupby("ticker", sort=False):
        last_date, last_close, rets, late = None, None, [], 0
        for d, c in zip(g["date"], g["close"]):
            if last_date is None or d > last_date:
                if last_close is not None:
                    rets.append(math.log(c / last_close))
                last_date, last_close = d, c
            else:
                late += 1
        r = np.array(rets)
        out.append((ticker, len(r), r.mean() if len(r) else None, r.std(ddof=1) if len(r) >= 2 else None,
                    float(np.median(r)) if len(r) else None, late))
    return pd.DataFrame(out, columns=["ticker", "n_returns", "mean", "std", "median", "late_rows"])


def test_approx_return_median_rank_bound(spark, medium):
    rets = series.log_returns(spark, medium).toPandas()
    got = series.approx_return_median(spark, medium).toPandas().set_index("ticker")
    assert set(got.index) == set(rets.ticker)
    for t, g in rets.groupby("ticker"):
        assert got.loc[t, "n"] == len(g)
        assert _rank_ok(g.ret.to_numpy(), got.loc[t, "median_approx"], 0.001), t


def _sectors(spark, base) -> dict[str, str]:
    members = ingest.extract_constituents(spark, base).toPandas()
    return members.groupby("symbol")["sector"].min().to_dict()


def _spearman(y: np.ndarray, p: np.ndarray) -> float | None:
    ry = pd.Series(y).rank(method="average").to_numpy()
    rp = pd.Series(p).rank(method="average").to_numpy()
    if ry.std() == 0 or rp.std() == 0:
        return None
    return float(np.corrcoef(ry, rp)[0, 1])


def test_per_group_metrics(spark, medium):
    feats = fc.build_features(spark, medium).toPandas()
    sectors = _sectors(spark, medium)
    feats["sector"] = feats.ticker.str.replace(".", "-", regex=False).map(sectors)
    feats = feats[feats.sector.notna()]
    got = fc.per_group_metrics(spark, medium).toPandas().set_index("sector")
    assert set(got.index) == set(feats.sector)
    for s, g in feats.groupby("sector"):
        e = g.y_next_ret.to_numpy() - g.mean_5.to_numpy()
        assert got.loc[s, "n"] == len(g)
        assert math.isclose(got.loc[s, "rmse"], math.sqrt(np.mean(e * e)), rel_tol=1e-9)
        assert math.isclose(got.loc[s, "mae"], np.mean(np.abs(e)), rel_tol=1e-9)
        ic = _spearman(g.y_next_ret.to_numpy(), g.mean_5.to_numpy())
        assert (pd.isna(got.loc[s, "ic"]) and ic is None) or math.isclose(got.loc[s, "ic"], ic, rel_tol=1e-9)


def test_sector_backtest_metrics(spark, medium):
    metrics = backtests.momentum_metrics(spark, medium).toPandas()
    sectors = _sectors(spark, medium)
    metrics["sector"] = metrics.ticker.str.replace(".", "-", regex=False).map(sectors)
    want = metrics[metrics.sector.notna()].groupby("sector").agg(
        tickers=("ticker", "size"), mean_sharpe=("sharpe", "mean"))
    got = reports.sector_backtest_metrics(spark, medium).toPandas().set_index("sector")
    assert set(got.index) == set(want.index)
    for s, w in want.iterrows():
        assert got.loc[s, "tickers"] == w.tickers
        assert math.isclose(got.loc[s, "mean_sharpe"], w.mean_sharpe, rel_tol=1e-9, abs_tol=1e-12)


def test_predict_returns_from_normal_equations(spark, medium):
    feats = fc.build_features(spark, medium).toPandas()
    got = fc.predict_returns(spark, medium).toPandas().set_index(["ticker", "date"])["y_pred"]
    assert len(got) == len(feats)
    for t, g in feats.groupby("ticker"):
        x, y = g[fc.FEATURES].to_numpy(), g.y_next_ret.to_numpy()
        mu, sd = x.mean(0), x.std(0)
        sd[sd == 0] = 1.0
        z = (x - mu) / sd
        zc = z - z.mean(0)
        b = np.linalg.solve(zc.T @ zc + np.eye(x.shape[1]), zc.T @ (y - y.mean()))
        pred = y.mean() + z @ b
        assert np.allclose(got.loc[t].loc[g.date].to_numpy(), pred, rtol=1e-7, atol=1e-12), t


def test_predict_up_probability_uses_fitted_model(spark, medium):
    feats = fc.build_features(spark, medium).toPandas()
    model = fc.fit_logistic(spark, medium).toPandas().set_index("ticker")
    got = fc.predict_up_probability(spark, medium).toPandas()
    assert set(got.ticker) == set(model.index)
    for t, g in got.groupby("ticker"):
        m = model.loc[t]
        rows = feats[feats.ticker == t].set_index("date").loc[g.date]
        s = m.intercept + ((rows[fc.FEATURES].to_numpy() - np.array(m.means)) / np.array(m.scales)) @ np.array(m.coef)
        p = 1 / (1 + np.exp(-s))
        assert np.allclose(g.p_up.to_numpy(), p, rtol=1e-9)
        assert (g.y_pred_dir.to_numpy() == (p > 0.5).astype(int)).all()


def _auc(y: np.ndarray, p: np.ndarray) -> float | None:
    n1 = int(y.sum())
    n0 = len(y) - n1
    if n1 == 0 or n0 == 0:
        return None
    r = pd.Series(p).rank(method="average").to_numpy()
    return (r[y > 0].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_cross_validated_logistic_refits_each_fold(spark, medium):
    feats = fc.build_features(spark, medium).toPandas()
    got = fc.cross_validate_logistic(spark, medium).toPandas().set_index(["ticker", "fold"])["score"]
    seen = 0
    for t, g in feats.sort_values("date").groupby("ticker"):
        n = len(g)
        if n <= 5:
            continue
        m = n // 6
        x, y = g[fc.FEATURES].to_numpy(), g.y_next_dir.to_numpy(dtype=float)
        for i in range(5):
            start = n - (5 - i) * m
            ytr, yte = y[:start], y[start:start + m]
            if ytr.min() == ytr.max() or yte.min() == yte.max():
                assert pd.isna(got[(t, i)])
                continue
            coef, b0, mu, sd = models.logistic_newton(x[:start], ytr)
            s = ((x[start:start + m] - mu) / sd) @ coef + b0
            assert math.isclose(got[(t, i)], _auc(yte, 1 / (1 + np.exp(-s))), rel_tol=1e-9), (t, i)
            seen += 1
    assert seen > 0


def test_report_is_its_parts_joined(spark, medium):
    report = reports.risk_report(spark, medium).toPandas().set_index("ticker")
    hist = risk.historical_var(spark, medium).toPandas().set_index("ticker")
    mc = risk.monte_carlo_var(spark, medium).toPandas().set_index("ticker")
    bound = risk.max_profit_with_fee(spark, medium).toPandas().set_index("ticker")
    momentum = backtests.momentum_metrics(spark, medium).toPandas().set_index("ticker")
    forecast = fc.forecast_classification_report(spark, medium).toPandas().set_index("ticker")
    profile = series.panel_profile(spark, medium).first()
    summary = backtests.backtest_summary(spark, medium).first()
    assert set(report.index) == set(hist.index) & set(momentum.index)
    for t, r in report.iterrows():
        assert math.isclose(r.hist_var, hist.loc[t, "hist_var"], rel_tol=1e-12)
        assert math.isclose(r.mc_cvar, mc.loc[t, "mc_cvar"], rel_tol=1e-12)
        assert math.isclose(r.profit, bound.loc[t, "profit"], rel_tol=1e-12, abs_tol=1e-12)
        if t in forecast.index:
            assert math.isclose(r.auc, forecast.loc[t, "auc"], rel_tol=1e-9)
        else:
            assert pd.isna(r.auc)
        assert r.rows == profile.rows and r.tickers == profile.tickers
        assert math.isclose(r.mean_sharpe, summary.mean_sharpe, rel_tol=1e-12)


def _kkt_ok(w, mu, cov, lam, lo, hi, tol=1e-6):
    """Optimality of w for min w'Cw - lam*mu'w, sum w = 1, lo <= w <= hi."""
    g = 2 * cov @ w - lam * mu
    free = (w > lo + 1e-9) & (w < hi - 1e-9)
    nu = -np.mean(g[free]) if free.any() else -np.median(g)
    scale = max(1.0, float(np.max(np.abs(g))))
    ok_free = np.all(np.abs(g[free] + nu) <= tol * scale)
    ok_lo = np.all(g[w <= lo + 1e-9] + nu >= -tol * scale)
    ok_hi = np.all(g[w >= hi - 1e-9] + nu <= tol * scale)
    return abs(w.sum() - 1) < 1e-8 and np.all(w >= lo - 1e-9) and np.all(w <= hi + 1e-9) and ok_free and ok_lo and ok_hi


def test_mean_variance_weights_meet_optimality_conditions(spark, medium):
    from barwise.plans import portfolios

    cov = portfolios.return_covariance(spark, medium).toPandas()
    weights = portfolios.mean_variance_weights(spark, medium).toPandas()
    specs = _table(medium, "portfolio_specs").drop_duplicates("portfolio_id").set_index("portfolio_id")
    assert set(weights.portfolio_id) == set(cov.portfolio_id)
    for pid, rows in weights.groupby("portfolio_id"):
        names = sorted(rows.ticker)
        c = cov[cov.portfolio_id == pid].pivot(index="ticker_a", columns="ticker_b", values="cov").loc[names, names]
        mu = cov[(cov.portfolio_id == pid) & (cov.ticker_a == cov.ticker_b)].set_index("ticker_a").mu_a.loc[names]
        w = rows.set_index("ticker").weight.loc[names].to_numpy()
        lo, hi = (0.0, 1.0) if specs.loc[pid, "long_only"] else (-2.0, 2.0)
        assert _kkt_ok(w, mu.to_numpy(), c.to_numpy(), specs.loc[pid, "risk_aversion"], lo, hi), pid
        assert math.isclose(rows.expected_return.iloc[0], float(mu.to_numpy() @ w), rel_tol=1e-9, abs_tol=1e-12)


def test_frontier_return_never_falls_with_risk_aversion(spark, medium):
    from barwise.plans import portfolios

    sweep = portfolios.risk_aversion_sweep(spark, medium).toPandas()
    for _, g in sweep.groupby("portfolio_id"):
        r = g.sort_values("lambda").expected_return.to_numpy()
        assert np.all(np.diff(r) >= -1e-9)


def test_sql_query_yearly_summary(spark, medium):
    from barwise.plans.common import panel_of

    panel = panel_of(spark, medium).toPandas()
    panel["year"] = pd.to_datetime(panel.date).dt.year
    want = panel.groupby(["ticker", "year"]).agg(
        bars=("close", "size"), low_close=("close", "min"), high_close=("close", "max"),
        volume=("volume", lambda v: v.sum(min_count=1)))
    got = ingest.sql_query(spark, medium).toPandas().set_index(["ticker", "year"])
    assert set(got.index) == set(want.index)
    for k, w in want.iterrows():
        g = got.loc[k]
        assert g.bars == w.bars and g.low_close == w.low_close and g.high_close == w.high_close
        assert (pd.isna(g.volume) and pd.isna(w.volume)) or g.volume == w.volume


def test_sql_query_rejects_an_empty_statement(spark, small):
    with pytest.raises(ValueError):
        ingest.sql_query(spark, small, "   ")
