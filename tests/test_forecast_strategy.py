"""Trading on forecasts, against a NumPy refit of every fold."""

from __future__ import annotations

import numpy as np

from barwise.plans import forecasting


def test_positions_equal_refits_of_every_fold(spark, small):
    features = forecasting.build_features(spark, small)
    found = {(r.ticker, r.date): r.position for r in forecasting.forecast_positions(features).collect()}
    expected = {}
    for ticker, rows in features.toPandas().groupby("ticker"):
        rows = rows.sort_values("date")
        x, y, dates = rows[forecasting.FEATURES].to_numpy(), rows["y_next_ret"].to_numpy(), list(rows["date"])
        held = len(rows) // 6
        for start in range(len(rows) - 5 * held, len(rows), held) if held else ():
            mean, scale = x[:start].mean(axis=0), x[:start].std(axis=0)
            scale = np.where(np.ptp(x[:start], axis=0) > 0, scale, 1.0)
            z = (x[:start] - mean) / scale
            coef = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ (y[:start] - y[:start].mean()))
            guess = y[:start].mean() + (x[start : start + held] - mean) / scale @ coef
            expected |= {(ticker, d): float(g > 1e-12) for d, g in zip(dates[start : start + held], guess)}
    assert found == expected and {0.0, 1.0} == set(found.values())


def test_metrics_of_every_ticker_with_folds(spark, small):
    metrics = forecasting.forecast_strategy_backtest(spark, small).collect()
    assert {r.ticker for r in metrics} == {r.ticker for r in forecasting.time_series_folds(spark, small).select("ticker").distinct().collect()}
    assert all(-1 <= r.max_drawdown <= 0 and r.annual_vol >= 0 for r in metrics)
