"""Portfolios run as they would have been: weights set anew from the past only, then held.

A portfolio's aligned returns become one vector per day.  Each setting of weights needs the
``lookback`` days before it, so the days are cut into spans of about that length, and every
span goes to one task together with the span before it.  A day is thus copied twice,
however many settings use it, and a long history is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.windows import cumulative
from barwise.operators.backtest import backtest_metrics
from barwise.operators.portfolio import bounds, solve_mean_variance, valid_settings
from barwise.operators.timeseries import TRADING_DAYS

#: Volatility below this is rounding noise, and the Sharpe ratio counts as 0.
LEAST_VOLATILITY = 1e-6


def return_vectors(aligned: DataFrame, lookback: int = 252, hold: int = 21) -> DataFrame:
    """``portfolio_id, date, day, setting, tickers, rets``: one row per aligned day of a portfolio.

    ``day`` counts from 0.  ``setting`` numbers the weights that earn the day's returns, from 0;
    it is negative on the first ``lookback`` days, which come before any weights.
    """
    if lookback < 2 or hold < 1:
        raise ValueError("lookback must be >= 2 and hold >= 1")
    pairs = aligned.groupBy("portfolio_id", "date").agg(F.array_sort(F.collect_list(F.struct("ticker", "ret"))).alias("members"))
    day = F.row_number().over(Window.partitionBy("portfolio_id").orderBy("date")) - 1
    return pairs.withColumn("day", day).select(
        "portfolio_id", "date", "day", F.floor((F.col("day") - lookback) / hold).alias("setting"),
        F.col("members.ticker").alias("tickers"), F.col("members.ret").alias("rets"),
    )


def least_weights(past: np.ndarray, risk_aversion: float, long_only: bool) -> np.ndarray:
    """Mean-variance weights from past daily returns (days by members).

    Of several optimal weight vectors, the one with the least sum of squares.  The solver adds
    a tiny multiple of that sum to the objective; variances are brought to about 1 first, so
    that it counts for calm and for volatile members alike.
    """
    mu = past.mean(axis=0) * TRADING_DAYS
    cov = np.atleast_2d(np.cov(past, rowvar=False)) * TRADING_DAYS
    variance = float(np.trace(cov)) / len(mu)
    unit = variance if variance > 1e-12 else 1.0
    return solve_mean_variance(mu / unit, cov / unit, risk_aversion, *bounds(long_only))


def rebalanced_weights(vectors: DataFrame, specs: DataFrame, lookback: int = 252, hold: int = 21) -> DataFrame:
    """``portfolio_id, setting, set_after, tickers, weights`` of every setting that earns a return.

    ``vectors`` is :func:`return_vectors` with the same ``lookback`` and ``hold``.  Weights are
    set after day ``set_after`` from the latest ``lookback`` days and stay until the next
    setting.  Portfolios whose settings make no sense (see :func:`valid_settings`) have none.
    """
    per_span = -(-lookback // hold)
    span = F.floor(F.col("setting") / per_span)
    spans = vectors.withColumn("span", F.explode(F.array(span, span + 1))).filter("span >= 0")

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day", ignore_index=True)
        first = int(pdf["span"].iloc[0]) * per_span
        starts = pdf.index[(pdf["setting"] >= first) & ((pdf["day"] - lookback) % hold == 0)]
        if len(starts) == 0:
            return pd.DataFrame(columns=["portfolio_id", "setting", "set_after", "tickers", "weights"])
        rets, head = np.stack(pdf["rets"]), pdf.iloc[0]
        return pd.DataFrame({
            "portfolio_id": head["portfolio_id"],
            "setting": pdf["setting"][starts].to_numpy(),
            "set_after": pdf["date"][starts - 1].to_numpy(),
            "tickers": [head["tickers"]] * len(starts),
            "weights": [least_weights(rets[at - lookback:at], head["risk_aversion"], bool(head["long_only"])) for at in starts],
        })

    schema = "portfolio_id BIGINT, setting BIGINT, set_after DATE, tickers ARRAY<STRING>, weights ARRAY<DOUBLE>"
    return spans.join(valid_settings(specs), "portfolio_id").groupBy("portfolio_id", "span").applyInPandas(solve, schema)


def weight_changes(weights: DataFrame) -> DataFrame:
    """``portfolio_id, set_after, ticker, weight, change``: one row per member of every setting."""
    rows = weights.select("portfolio_id", "set_after", F.explode(F.arrays_zip("tickers", "weights")).alias("held"))
    rows = rows.select("portfolio_id", "set_after", F.col("held.tickers").alias("ticker"), F.col("held.weights").alias("weight"))
    before = F.lag("weight", 1, 0.0).over(Window.partitionBy("portfolio_id", "ticker").orderBy("set_after"))
    return rows.withColumn("change", F.col("weight") - before)


def rebalanced_curves(vectors: DataFrame, weights: DataFrame) -> DataFrame:
    """``portfolio_id, date, setting, pnl, equity, drawdown`` of portfolios that hold ``weights``."""
    held = vectors.join(weights.select("portfolio_id", "setting", "weights"), ["portfolio_id", "setting"])
    earned = F.aggregate(F.zip_with("weights", "rets", lambda w, r: w * r), F.lit(0.0), lambda total, x: total + x)
    so_far = cumulative("portfolio_id", "date")
    curve = held.select("portfolio_id", "date", "setting", earned.alias("pnl"))
    curve = curve.withColumn("equity", F.exp(F.sum("pnl").over(so_far)))
    return curve.withColumn("drawdown", F.col("equity") / F.max("equity").over(so_far) - 1.0)


def rebalance_metrics(curves: DataFrame) -> DataFrame:
    """Per portfolio with at least two days of ``pnl``: how often weights were set, days, and
    the metrics of :func:`backtest_metrics`."""
    counts = F.count_distinct("setting").alias("rebalances"), F.count("pnl").alias("days")
    found = backtest_metrics(curves, "portfolio_id", counts).filter("days >= 2")
    sharpe = F.when(F.col("annual_vol") < LEAST_VOLATILITY, 0.0).otherwise(F.col("sharpe"))
    return found.select("portfolio_id", "rebalances", "days", sharpe.alias("sharpe"), "annual_return", "annual_vol", "max_drawdown")
