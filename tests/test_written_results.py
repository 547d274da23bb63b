"""Running statistics, simulated tails, sector figures, and the files that jobs write, read back."""

from __future__ import annotations

import json
import math
import os
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import evaluation, risk
from barwise.operators.aggregates import running_median, running_stats
from barwise.plans import backtests, forecasting, ingest, reports
from barwise.plans import risk as risk_jobs
from barwise.plans.common import closes_of, panel_of
from helpers import return_rows
from oracle import assert_same, duckdb_result


def test_running_median_replays_every_value():
    rng = np.random.default_rng(3)
    for values in ([2.0], [0.0] * 9, rng.integers(0, 5, 200) / 7, rng.normal(size=300), np.arange(50.0)[::-1]):
        values = np.asarray(values)
        assert running_median(values).tolist() == [statistics.median(values[: i + 1].tolist()) for i in range(len(values))]


def test_running_stats_ignore_other_tickers_and_the_future(spark):
    series = {"A": [0.1, -0.2, 0.1, 0.0], "B": [0.5]}
    rows = {(r.ticker, r.date): tuple(r)[2:] for r in running_stats(return_rows(spark, series)).collect()}
    shorter = running_stats(return_rows(spark, {"A": series["A"][:3]})).collect()
    assert all(rows[(r.ticker, r.date)] == tuple(r)[2:] for r in shorter) and len(shorter) == 3 and len(rows) == 5
    (only,) = [v for (t, _), v in rows.items() if t == "B"]
    assert only == (1, 0.5, None, None, 0.5)


def test_simulated_tail_equals_the_whole_sample(spark):
    """The kept tail gives the same figures as sorting every draw, for several sizes and levels."""
    tickers = spark.createDataFrame([("A",), ("B",)], "ticker STRING")
    for n, confidence in [(20_000, 0.99), (1_001, 0.95), (7, 0.5), (2, 0.9)]:
        draws = tickers.select("ticker", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
        draws = draws.select("ticker", (-risk.normal_draw(3, F.col("i"), F.col("ticker"))).alias("loss")).toPandas()
        for row in tickers.select("ticker", risk.simulated_tail(3, n, confidence, F.col("ticker")).alias("t")).collect():
            losses = draws[draws.ticker == row.ticker]["loss"].to_numpy()
            var = np.quantile(losses, confidence)
            assert math.isclose(row.t["var"], var, rel_tol=1e-12, abs_tol=1e-15)
            assert math.isclose(row.t["cvar"], losses[losses >= var - 1e-15].mean(), rel_tol=1e-12)


def test_var_report_puts_both_methods_side_by_side(spark, medium):
    report = risk_jobs.var_report(spark, medium).toPandas().set_index("ticker")
    returns = risk_jobs.returns_of(spark, medium).toPandas().sort_values("date")
    found = 0
    for ticker, rows in returns.groupby("ticker"):
        ret = rows["ret"].to_numpy()
        if len(ret) < 11:
            assert ticker not in report.index
            continue
        losses = -np.convolve(ret, np.ones(10), "valid")
        row, var = report.loc[ticker], np.quantile(losses, 0.99)
        assert row.n_windows == len(losses) and math.isclose(row.hist_var, var, rel_tol=1e-9, abs_tol=1e-12)
        s, m = ret.std(ddof=1) * math.sqrt(10), 10 * (ret.mean() - ret.var(ddof=1) / 2)
        assert abs(row.mc_var - (2.326348 * s - m)) <= 0.12 * s and abs(row.mc_cvar - (2.665214 * s - m)) <= 0.15 * s
        found += 1
    assert found == len(report) and report["mc_var"].nunique() > 1


def test_sector_volume_sums_the_members_panel_volume(spark, medium):
    sectors = {r.symbol: r.sector for r in ingest.sector_map(spark, medium).collect()}
    panel = panel_of(spark, medium).toPandas()
    panel["sector"] = panel["ticker"].str.replace(".", "-").map(sectors)
    want = panel.dropna(subset=["sector"]).groupby("sector")["volume"].sum()
    got = {r.sector: r.volume for r in ingest.sector_volume(spark, medium).collect()}
    assert got == {sector: float(v) for sector, v in want.items()} and len(got) > 1


def test_direction_metrics_of_sectors(spark, medium):
    rows = forecasting.naive_forecasts(spark, medium).withColumn("grp", (F.length("ticker") % 2).cast("string"))
    spread = evaluation.large_group_classification_metrics(rows, "y_next_dir", "p_up", "grp", 5).toPandas().sort_values("grp")
    window = evaluation.classification_metrics(rows, "y_next_dir", "p_up", "grp").toPandas().sort_values("grp")
    assert np.allclose(spread[["n", "auc", "accuracy"]], window[["n", "auc", "accuracy"]], rtol=1e-9)
    one_class = spark.createDataFrame([("a", 1, 0.4), ("a", 1, 0.6)], "g STRING, y INT, p DOUBLE")
    assert tuple(evaluation.large_group_classification_metrics(one_class, "y", "p", "g").first()) == ("a", 2, None, 0.5)
    by_sector = forecasting.per_group_direction_metrics(spark, medium).toPandas()
    assert by_sector["sector"].is_unique and by_sector["auc"].between(0, 1).all() and by_sector["n"].sum() > 0


def test_regression_metrics_equal_their_definition(spark, medium):
    """Trailing means that differ by rounding only may rank as ties, which moves the correlation a little."""
    want = duckdb_result(forecasting.REGRESSION_METRICS_SQL, medium)
    assert_same(forecasting.regression_metrics(spark, medium).toPandas(), want, ["ticker"], abs_=1e-6)


def _written(folder: str, kind: str) -> list[str]:
    files = [f for f in sorted(os.listdir(folder)) if f.endswith(kind)]
    return [line for f in files for line in open(os.path.join(folder, f), encoding="utf-8").read().splitlines()]


def test_json_summaries_keep_missing_scores(spark, scratch):
    report = spark.createDataFrame([("A", 0.5, None), ("B", None, [0.1, None])], "ticker STRING, auc DOUBLE, cv_scores ARRAY<DOUBLE>")
    stored = forecasting.write_report(report, "forecast")
    folder = os.path.dirname(stored.inputFiles()[0].removeprefix("file://")).replace("/table", "/json")
    found = {r["ticker"]: r for r in map(json.loads, _written(folder, ".json"))}
    assert found == {"A": {"ticker": "A", "auc": 0.5, "cv_scores": None}, "B": {"ticker": "B", "auc": None, "cv_scores": [0.1, None]}}


def test_risk_report_files_hold_the_report(spark, small, scratch):
    report = reports.build_risk_report(spark, closes_of(spark, small), f"{scratch}/report").toPandas().set_index("ticker")
    found = {r["ticker"]: r for r in map(json.loads, _written(f"{scratch}/report/report_json", ".json"))}
    assert set(found) == set(report.index)
    for ticker, row in report.iterrows():
        assert found[ticker]["var"]["monte_carlo"]["mc_var"] == row.mc_var
        auc = found[ticker]["forecast"]["auc"]
        assert auc == row.auc or (auc is None and pd.isna(row.auc))


def test_backtest_metrics_csv_lists_the_best_first(spark, small, scratch):
    result = backtests.run_backtest(closes_of(spark, small), backtests.momentum_strategy(252, 21))
    files = backtests.write_backtest(result, f"{scratch}/backtest")
    lines = _written(files.metrics_csv, ".csv")
    header, rows = lines[0].split(","), [line.split(",") for line in lines if not line.startswith("ticker,")]
    want = {r.ticker: r.sharpe for r in backtests.momentum_metrics(spark, small).collect()}
    sharpe = [float(r[header.index("sharpe")]) for r in rows]
    assert sharpe == sorted(sharpe, reverse=True)
    assert {r[header.index("ticker")]: s for r, s in zip(rows, sharpe)} == pytest.approx(want)


def test_sql_over_an_empty_panel_is_an_error(spark, small, scratch):
    bars = spark.read.parquet(f"{small}/price_bars.parquet")
    bars.limit(0).write.parquet(f"{scratch}/none/price_bars.parquet")
    # The only priced bar is replaced by a later one without a price.
    one = bars.filter("close > 0").limit(1)
    later = one.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY")).withColumn("close", F.lit(None).cast("double"))
    one.union(later).write.parquet(f"{scratch}/replaced/price_bars.parquet")
    for folder in ("none", "replaced"):
        with pytest.raises(ValueError, match="empty"):
            ingest.sql_query(spark, f"{scratch}/{folder}", "SELECT count(*) FROM prices")


def test_reports_leave_only_their_results(spark, small):
    from barwise.session import checkpoint_root, stored_copy, temporary_copies

    folder = checkpoint_root(spark).removeprefix("file:") + "/barwise"
    kept = stored_copy(spark.range(3), "kept")
    before = set(os.listdir(folder))
    for job, label in [(forecasting.forecast_regression_report, "forecast-regression"), (reports.risk_report, "risk-report")]:
        report = job(spark, small)
        (left,) = set(os.listdir(folder)) - before
        assert left.startswith(label) and report.count() > 0
        before.add(left)
    with pytest.raises(RuntimeError), temporary_copies(spark):
        stored_copy(spark.range(3), "lost")
        raise RuntimeError
    assert set(os.listdir(folder)) == before and kept.count() == 3
