"""The physical plans have the shape the library promises."""

from __future__ import annotations

from barwise.plans import backtests, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backtest_chain_shuffles_by_ticker_once(spark, small):
    # Repeated rows are collapsed by a map-side partial aggregate before the first
    # exchange; the whole series chain then runs on a single exchange by ticker.
    plan = _plan(backtests.momentum_metrics(spark, small))
    lines = plan.split("\n")
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert "hashpartitioning(ticker#" in lines[exchanges[0]]
    assert "HashAggregate" in lines[exchanges[1] + 1]
    assert "SortAggregate" not in plan
    assert plan.count("Sort [") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_native_series_jobs_stay_in_the_jvm(spark, small):
    for job in (series.log_returns, series.rolling_volatility, series.rolling_sharpe, series.momentum_signal,
                series.return_stats, series.daily_top_movers):
        plan = _plan(job(spark, small))
        assert "Python" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(series.log_returns(spark, small))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    columns = {c.split("#")[0] for c in scan.split("[")[1].split("]")[0].split(",")}
    assert columns == {"date", "ticker", "close", "loaded_at"}


def test_top_movers_limit_before_shuffle(spark, small):
    plan = _plan(series.daily_top_movers(spark, small))
    assert "WindowGroupLimit" in plan


def test_backtest_of_an_empty_panel_fails(spark, small, scratch):
    import os

    import pytest

    from barwise.plans import backtests as bt

    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    bars = spark.read.parquet(os.path.join(small, "price_bars.parquet"))
    bars.limit(0).write.parquet(os.path.join(folder, "price_bars.parquet"))
    with pytest.raises(ValueError, match="empty"):
        bt.momentum_backtest(spark, folder)


def test_positions_are_merged_onto_the_panel_not_broadcast(spark, small):
    aligned = backtests.strategy_positions_aligned(spark, small)
    assert aligned.collect()  # joins are settled as they run
    joins = [line for line in _plan(aligned).split("\n") if "Join [" in line and "date#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
