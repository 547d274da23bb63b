"""Value-at-Risk and expected shortfall per ticker.

Losses are positive log losses over a horizon of H daily returns.  VaR is the
linearly interpolated quantile of the losses at the confidence level (the same rule as
NumPy's default and DuckDB's ``quantile_cont``); CVaR is the mean of the losses at or
beyond it.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators.timeseries import horizon_returns

TWO_TO_53 = float(2**53)


def _check_confidence(confidence: float) -> None:
    if not 0.0 < confidence < 1.0:
        raise ValueError(f"confidence must be strictly between 0 and 1, got {confidence}")


def tail_statistics(losses: DataFrame, key: str, confidence: float, loss: str = "loss") -> DataFrame:
    """Per key: ``var`` (interpolated quantile), ``cvar`` (mean of losses >= var) and ``n``.

    The quantile is a window aggregate over the key's partition and the tail mean an
    aggregate on the same partitioning, so the pair costs a single exchange.
    """
    _check_confidence(confidence)
    whole = Window.partitionBy(key)
    with_var = losses.withColumn("_var", F.percentile(loss, confidence).over(whole))
    return with_var.groupBy(key).agg(
        F.first("_var").alias("var"),
        F.avg(F.when(F.col(loss) >= F.col("_var"), F.col(loss))).alias("cvar"),
        F.count(loss).alias("n"),
    )


def historical_var(returns: DataFrame, confidence: float = 0.99, horizon: int = 10, ret: str = "ret",
                   key: str = "ticker", order: str = "date") -> DataFrame:
    """Historical simulation over overlapping ``horizon``-day windows of returns.

    ``key, hist_var, hist_cvar, n_windows``; a ticker needs ``horizon + 1`` returns.
    """
    _check_confidence(confidence)
    windows = horizon_returns(returns, horizon, ret, key, order, out="_h")
    losses = windows.select(key, (-F.col("_h")).alias("loss"))
    tails = tail_statistics(losses, key, confidence)
    return tails.filter(F.col("n") >= 2).select(
        key, F.col("var").alias("hist_var"), F.col("cvar").alias("hist_cvar"), F.col("n").alias("n_windows")
    )


def _uniform(seed: int, draw: Column, stream: int, salt: Column | None = None) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash: reproducible whatever the partitioning."""
    parts = [F.lit(seed), draw, F.lit(stream)] + ([salt] if salt is not None else [])
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return (bits.cast("double") + 0.5) / TWO_TO_53


def normal_draw(seed: int, draw: Column, salt: Column | None = None) -> Column:
    """A standard normal number by Box-Muller from two hashed uniforms."""
    u1 = _uniform(seed, draw, 1, salt)
    u2 = _uniform(seed, draw, 2, salt)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def calibrate(returns: DataFrame, horizon: int, ret: str = "ret", key: str = "ticker") -> DataFrame:
    """``key, mu, sigma, n, m, s``: the horizon drift ``m = H*(mu - sigma^2/2)`` and scale
    ``s = sigma*sqrt(H)`` of a normal horizon log return.

    ``mu`` is already a mean log return, yet ``sigma^2/2`` is subtracted once more: the
    model treats ``mu`` as an arithmetic drift.  This is kept on purpose so results stay
    comparable with the established figures of the method.
    """
    stats = returns.groupBy(key).agg(
        F.avg(ret).alias("mu"), F.stddev_samp(ret).alias("sigma"), F.count(ret).alias("n")
    ).filter(F.col("n") >= 2)
    return stats.withColumn("m", horizon * (F.col("mu") - F.col("sigma") * F.col("sigma") / 2.0)).withColumn(
        "s", F.col("sigma") * math.sqrt(horizon)
    )


def simulated_tail(seed: int, n_paths: int, confidence: float, salt: Column, block: int = 500) -> Column:
    """``struct<var, cvar>`` of ``n_paths`` standard normal losses drawn for ``salt``.

    The draws are made block by block, and only the largest losses are kept, as many as the
    quantile and the mean beyond it need (201 of 20,000 at 99%).
    """
    place = confidence * (n_paths - 1)
    kept, share = n_paths - math.floor(place), place - math.floor(place)

    def with_block(top: Column, b: Column) -> Column:
        paths = F.sequence(b * block, F.least((b + 1) * block, F.lit(n_paths)) - 1)
        losses = F.transform(paths, lambda i: -normal_draw(seed, i, salt))
        return F.slice(F.sort_array(F.concat(top, losses), asc=False), 1, kept)

    blocks = F.sequence(F.lit(0), F.lit((n_paths - 1) // block))

    def summed_up(top: Column) -> Column:
        low = F.element_at(top, -1)
        var = low if kept == 1 else low + share * (F.element_at(top, -2) - low)
        beyond = F.filter(top, lambda x: x >= var)
        return F.struct(var.alias("var"), (F.aggregate(beyond, F.lit(0.0), lambda s, x: s + x) / F.size(beyond)).alias("cvar"))

    return F.aggregate(blocks, F.array().cast("array<double>"), with_block, summed_up)


def monte_carlo_var(returns: DataFrame, confidence: float = 0.99, horizon: int = 10, n_paths: int = 20000,
                    seed: int = 0, ret: str = "ret", key: str = "ticker",
                    independent_tickers: bool = True) -> DataFrame:
    """Monte Carlo VaR and CVaR of a normal ``horizon``-day log return per ticker.

    Each ticker's loss on path ``i`` is ``-(m + s * z_i)``, an increasing affine map of ``-z``.
    So the quantile and the tail mean of the losses are that same map applied to those of
    ``-z``.  Every ticker has its own draws, hashed from (seed, ticker, path), and holds only the
    tail of them (:func:`simulated_tail`); nothing is shuffled after the calibration.

    With ``independent_tickers=False`` all tickers share one set of draws, which are made and
    reduced once: O(paths + tickers) instead of O(paths * tickers).

    ``key, mc_var, mc_cvar, n_paths``.
    """
    _check_confidence(confidence)
    if n_paths < 2 or horizon < 1:
        raise ValueError("n_paths must be >= 2 and horizon >= 1")
    params = calibrate(returns, horizon, ret, key)
    if independent_tickers:
        tails = params.select(key, "m", "s", simulated_tail(seed, n_paths, confidence, F.col(key)).alias("tail"))
        var, cvar = F.col("tail")["var"], F.col("tail")["cvar"]
    else:
        spark: SparkSession = returns.sparkSession
        draws = spark.range(n_paths).select((-normal_draw(seed, F.col("id"))).alias("loss"))
        # Both statistics are scalar subqueries: they stay inside the lazy plan.
        var = draws.agg(F.percentile("loss", confidence)).scalar()
        cvar = draws.filter(F.col("loss") >= var).agg(F.avg("loss")).scalar()
        tails = params
    return tails.select(
        key,
        (-F.col("m") + F.col("s") * var).alias("mc_var"),
        (-F.col("m") + F.col("s") * cvar).alias("mc_cvar"),
        F.lit(n_paths).cast("bigint").alias("n_paths"),
    )


def portfolio_var(member_returns: DataFrame, confidence: float = 0.99, horizon: int = 10, n_paths: int = 20000,
                  seed: int = 0, key: str = "portfolio_id") -> DataFrame:
    """VaR and CVaR of equally weighted portfolios: ``key, hist_var, hist_cvar, n_windows, mc_var, mc_cvar``.

    ``member_returns`` (``key, date, ticker, ret``) holds dates on which every member has a return.
    History takes the mean of the members' returns as the portfolio's.  The simulation draws the
    members' horizon returns jointly; the mean of jointly normal returns is itself normal, with
    the mean of their drifts and the mean of all their covariances, so that mean is drawn
    directly, once per path.
    """
    daily = member_returns.groupBy(key, "date").agg(F.avg("ret").alias("ret"))
    history = historical_var(daily, confidence, horizon, key=key)
    drifts = calibrate(member_returns.withColumn("member", F.struct(key, "ticker")), horizon, key="member")
    drift = drifts.groupBy(F.col("member")[key].alias(key)).agg(F.avg("m").alias("m"))
    spread = daily.groupBy(key).agg((F.stddev_samp("ret") * math.sqrt(horizon)).alias("s"))
    tail = simulated_tail(seed, n_paths, confidence, F.col(key))
    simulated = drift.join(spread, key).select(key, "m", "s", tail.alias("tail"))
    return history.join(simulated, key).select(
        key, "hist_var", "hist_cvar", "n_windows",
        (F.col("s") * F.col("tail")["var"] - F.col("m")).alias("mc_var"),
        (F.col("s") * F.col("tail")["cvar"] - F.col("m")).alias("mc_cvar"),
    )


#: A loss beyond VaR by less than this is rounding noise.
ROUNDING = 1e-12


def _excess_losses(losses: np.ndarray, confidence: float, horizon: int, first: int) -> np.ndarray:
    """By how much each loss beats the quantile of those that ended before its window, from place ``first`` on.

    The losses so far are kept sorted, so that each quantile is read from two places.
    """
    so_far, found = sorted(losses[:first].tolist()), []
    for i in range(first, len(losses) - horizon):
        bisect.insort(so_far, losses[i])
        place = confidence * (len(so_far) - 1)
        low = so_far[int(place)]
        high = so_far[min(int(place) + 1, len(so_far) - 1)]
        found.append(losses[i + horizon] - (low + (place - int(place)) * (high - low)))
    return np.array(found)


def var_breaches(returns: DataFrame, confidence: float = 0.99, horizon: int = 10, min_returns: int = 252,
                 ret: str = "ret", key: str = "ticker", order: str = "date") -> DataFrame:
    """How often the following ``horizon`` days lost more than the historical VaR known that day.

    ``key, days, breaches, breach_rate, worst_excess``; a day counts once ``min_returns`` returns
    are known.  ``worst_excess`` is negative if no loss reached its VaR.  A series must fit a
    task, as a daily one does.
    """
    _check_confidence(confidence)
    windows = horizon_returns(returns, horizon, ret, key, order, out="_h").select(key, order, (-F.col("_h")).alias("loss"))

    def tested(pdf: pd.DataFrame) -> pd.DataFrame:
        losses = pdf.sort_values(order)["loss"].to_numpy(dtype=float)
        excess = _excess_losses(losses, confidence, horizon, max(min_returns - horizon, 0))
        breaches = int((excess > ROUNDING).sum())
        rows = [(pdf[key].iloc[0], len(excess), breaches, breaches / len(excess), excess.max())] if len(excess) else []
        return pd.DataFrame(rows, columns=[key, "days", "breaches", "breach_rate", "worst_excess"])

    schema = f"{key} {returns.schema[key].dataType.simpleString()}, days BIGINT, breaches BIGINT, breach_rate DOUBLE, worst_excess DOUBLE"
    return windows.groupBy(key).applyInPandas(tested, schema)
