"""Cross-asset statistics and mean-variance portfolios, for many portfolios at once.

Pairwise co-moments of member returns are computed without emitting one row per pair
and date: each (portfolio, year) block of returns is turned into per-pair partial sums
with a few matrix products in NumPy, and the blocks are merged by Spark with the
parallel (Chan) update of means and co-moments.  The work per block is bounded by the
members and the trading days of one year, whatever the size of a portfolio's history.

Optimal weights minimise ``w'Cw - lambda * mu'w`` subject to ``sum(w) = 1`` and box
bounds.  Each portfolio is one small dense problem, solved in a grouped pandas function
by an active-set method.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.timeseries import TRADING_DAYS

#: Weights count as optimal if their objective is at most this much above the least possible.
SOLVED = 1e-6

PARTIAL_SCHEMA = (
    "portfolio_id BIGINT, ticker_a STRING, ticker_b STRING, n BIGINT, mean_a DOUBLE, mean_b DOUBLE, "
    "m2_a DOUBLE, m2_b DOUBLE, c_ab DOUBLE, min_a DOUBLE, max_a DOUBLE, min_b DOUBLE, max_b DOUBLE"
)


def members(specs: DataFrame) -> DataFrame:
    """Distinct ``portfolio_id, ticker`` (a ticker listed twice counts once)."""
    return specs.select("portfolio_id", "ticker").distinct()


def member_returns(specs: DataFrame, returns: DataFrame) -> DataFrame:
    """The rows of ``returns`` with a ``portfolio_id``, once for every portfolio that lists their ticker."""
    return members(specs).join(returns, "ticker").select("portfolio_id", *returns.columns)


def yearly_returns(returns: DataFrame) -> DataFrame:
    """``ticker, year, days, rets``: one row for each year of a ticker, with its days of the year and returns.

    Returns that lie together by ticker, as :func:`barwise.operators.timeseries.log_returns`
    leaves them, are put in lists where they are.
    """
    return returns.dropna(subset=["date", "ret"]).groupBy("ticker", F.year("date").alias("year")).agg(
        F.collect_list(F.dayofyear("date").cast("smallint")).alias("days"), F.collect_list("ret").alias("rets")
    )


def align_returns(specs: DataFrame, returns: DataFrame) -> DataFrame:
    """Member returns on the dates on which every member of the portfolio has one."""
    mem = members(specs)
    size = mem.groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("_m"))
    rows = member_returns(specs, returns)
    present = F.count(F.lit(1)).over(Window.partitionBy("portfolio_id", "date"))
    return (
        rows.join(size, "portfolio_id")
        .withColumn("_k", present)
        .filter(F.col("_k") == F.col("_m"))
        .select("portfolio_id", "date", "ticker", "ret")
    )


def _block_partials(pdf: pd.DataFrame) -> pd.DataFrame:
    """:func:`_pair_partials` of one portfolio's rows of one year."""
    wide = pdf.pivot_table(index="date", columns="ticker", values="ret", aggfunc="first")
    return _pair_partials(int(pdf["portfolio_id"].iloc[0]), list(wide.columns), wide.to_numpy(dtype=float))


def _yearly_partials(pdf: pd.DataFrame) -> pd.DataFrame:
    """:func:`_pair_partials` of one portfolio's :func:`yearly_returns` of one year."""
    pdf = pdf.sort_values("ticker")
    x = np.full((367, len(pdf)), np.nan)
    for column, (days, rets) in enumerate(zip(pdf["days"], pdf["rets"])):
        x[days[::-1], column] = rets[::-1]  # the first return of a repeated day counts
    traded = ~np.isnan(x).all(axis=1)
    return _pair_partials(int(pdf["portfolio_id"].iloc[0]), list(pdf["ticker"]), x[traded])


def _pair_partials(pid: int, names: list[str], x: np.ndarray) -> pd.DataFrame:
    """Per ordered pair of tickers: partial sums over the dates both have, in one block.

    ``x`` holds a row per date and a column per ticker, NaN where a ticker has no return.
    """
    mask = ~np.isnan(x)
    x0 = np.where(mask, x, 0.0)
    m = mask.astype(float)
    n = m.T @ m
    sa = x0.T @ m
    qa = (x0 * x0).T @ m
    p = x0.T @ x0
    with np.errstate(invalid="ignore", divide="ignore"):
        mean_a = np.where(n > 0, sa / np.where(n > 0, n, 1.0), 0.0)
    mean_b = mean_a.T
    m2_a = qa - n * mean_a * mean_a
    m2_b = m2_a.T
    c_ab = p - n * mean_a * mean_b
    k = len(names)
    min_a = np.empty((k, k))
    max_a = np.empty((k, k))
    for a in range(k):
        col = x[:, a][:, None]
        both = mask[:, a][:, None] & mask
        min_a[a] = np.where(both, col, np.inf).min(axis=0)
        max_a[a] = np.where(both, col, -np.inf).max(axis=0)
    ia, ib = np.nonzero(n > 0)
    return pd.DataFrame({
        "portfolio_id": pid,
        "ticker_a": [names[i] for i in ia],
        "ticker_b": [names[j] for j in ib],
        "n": n[ia, ib].astype(np.int64),
        "mean_a": mean_a[ia, ib],
        "mean_b": mean_b[ia, ib],
        "m2_a": m2_a[ia, ib],
        "m2_b": m2_b[ia, ib],
        "c_ab": c_ab[ia, ib],
        "min_a": min_a[ia, ib],
        "max_a": max_a[ia, ib],
        "min_b": min_a.T[ia, ib],
        "max_b": max_a.T[ia, ib],
    })


def pair_moments(rows: DataFrame) -> DataFrame:
    """Per (portfolio, ordered ticker pair): common dates ``days``, means, co-moments and
    whether each side is constant over those dates.

    ``rows`` holds ``portfolio_id, date, ticker, ret``, or ``portfolio_id`` and the columns of
    :func:`yearly_returns`, which take less room on their way to their portfolio's year.
    """
    if "rets" in rows.columns:
        partials = rows.groupBy("portfolio_id", "year").applyInPandas(_yearly_partials, PARTIAL_SCHEMA)
    else:
        blocks = rows.withColumn("_block", F.year("date"))
        partials = blocks.groupBy("portfolio_id", "_block").applyInPandas(
            lambda pdf: _block_partials(pdf.drop(columns=["_block"])), PARTIAL_SCHEMA
        )
    pair = Window.partitionBy("portfolio_id", "ticker_a", "ticker_b")
    total = F.sum("n").over(pair)
    merged = partials.withColumn("_n", total).withColumn(
        "_ma", F.sum(F.col("n") * F.col("mean_a")).over(pair) / F.col("_n")
    ).withColumn("_mb", F.sum(F.col("n") * F.col("mean_b")).over(pair) / F.col("_n"))
    da = F.col("mean_a") - F.col("_ma")
    db = F.col("mean_b") - F.col("_mb")
    return merged.groupBy("portfolio_id", "ticker_a", "ticker_b").agg(
        F.first("_n").alias("days"),
        F.first("_ma").alias("mean_a"),
        F.first("_mb").alias("mean_b"),
        F.sum(F.col("m2_a") + F.col("n") * da * da).alias("m2_a"),
        F.sum(F.col("m2_b") + F.col("n") * db * db).alias("m2_b"),
        F.sum(F.col("c_ab") + F.col("n") * da * db).alias("c_ab"),
        (F.min("min_a") == F.max("max_a")).alias("const_a"),
        (F.min("min_b") == F.max("max_b")).alias("const_b"),
    )


def pearson_from_moments() -> F.Column:
    """Correlation from merged co-moments; NULL with fewer than 2 dates or a constant side."""
    ok = (F.col("days") >= 2) & ~F.col("const_a") & ~F.col("const_b") & (F.col("m2_a") > 0) & (F.col("m2_b") > 0)
    corr = F.col("c_ab") / F.sqrt(F.col("m2_a") * F.col("m2_b"))
    return F.when(ok, F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)))


def return_correlation(specs: DataFrame, returns: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of distinct members ``ticker_a < ticker_b`` over
    the dates both have a return; ``days`` counts those dates (0 when none)."""
    mem = members(specs)
    pairs = mem.alias("a").join(mem.alias("b"), "portfolio_id").filter(F.col("a.ticker") < F.col("b.ticker"))
    pairs = pairs.select("portfolio_id", F.col("a.ticker").alias("ticker_a"), F.col("b.ticker").alias("ticker_b"))
    mom = pair_moments(member_returns(specs, yearly_returns(returns))).filter(F.col("ticker_a") < F.col("ticker_b"))
    joined = pairs.join(mom, ["portfolio_id", "ticker_a", "ticker_b"], "left")
    return joined.select(
        "portfolio_id", "ticker_a", "ticker_b", pearson_from_moments().alias("corr"),
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
    )


def aligned_correlation(aligned: DataFrame) -> DataFrame:
    """Correlation matrix (ordered pairs, diagonal included) over the aligned dates."""
    mom = pair_moments(aligned)
    return mom.select("portfolio_id", "ticker_a", "ticker_b", pearson_from_moments().alias("corr"),
                      F.col("days").cast("bigint").alias("days"))


def return_covariance(aligned: DataFrame) -> DataFrame:
    """Annualised mean (``mu_a``) and sample covariance per ordered pair of members over
    the aligned dates; portfolios with fewer than 2 aligned dates are left out."""
    mom = pair_moments(aligned).filter(F.col("days") >= 2)
    return mom.select(
        "portfolio_id", "ticker_a", "ticker_b",
        (F.col("mean_a") * TRADING_DAYS).alias("mu_a"),
        (F.col("c_ab") / (F.col("days") - 1) * TRADING_DAYS).alias("cov"),
        F.col("days").cast("bigint").alias("days"),
    )


def optimality_gap(w: np.ndarray, mu: np.ndarray, cov: np.ndarray, risk_aversion: float, lo: float, hi: float) -> float:
    """How far the objective at ``w`` can at most be above the least possible.

    The objective is convex, so it lies above its tangent at ``w``; the tangent's least
    value under the constraints puts all free weight on the steepest descents.
    """
    slope = (cov + cov.T) @ w - risk_aversion * mu
    free = 1.0 - lo * len(w)
    lowest = np.full(len(w), lo)
    lowest[np.argsort(slope)] += np.clip(free - (hi - lo) * np.arange(len(w)), 0.0, hi - lo)
    return float(slope @ (w - lowest))


def solve_mean_variance(mu: np.ndarray, cov: np.ndarray, risk_aversion: float, lo: float, hi: float) -> np.ndarray:
    """Weights minimising ``w'Cw - lambda*mu'w`` with ``sum(w) = 1`` and ``lo <= w <= hi``.

    An active-set method: the weights that are free are solved for exactly, one that meets
    a bound is held there, and one that is better off its bound is let go.  Raises
    ``ArithmeticError`` if the objective may be over :data:`SOLVED` above the least.
    """
    k = len(mu)
    # The tiny diagonal makes the answer unique where members move in step.
    curve = cov + cov.T + np.eye(k) * 1e-10 * max(float(np.trace(cov)) / k, 1e-6)
    w, free = np.full(k, 1.0 / k), np.full(k, True)
    for _ in range(100 + 50 * k):
        at = np.flatnonzero(free)
        slope = curve @ w - risk_aversion * mu
        system = np.ones((len(at) + 1, len(at) + 1))
        system[:-1, :-1], system[-1, -1] = curve[np.ix_(at, at)], 0.0
        *step, level = np.linalg.solve(system, np.append(-slope[at], 1.0 - w.sum()))
        step = np.array(step)
        with np.errstate(divide="ignore", invalid="ignore"):
            room = np.where(step > 0, (hi - w[at]) / step, np.where(step < 0, (lo - w[at]) / step, np.inf))
        tight = int(np.argmin(room))
        w[at] = np.clip(w[at] + min(1.0, room[tight]) * step, lo, hi)
        if room[tight] < 1.0 and len(at) > 1:
            w[at[tight]] = hi if step[tight] > 0 else lo
            free[at[tight]] = False
            continue
        gain = (curve @ w - risk_aversion * mu + level) * np.where(w >= hi, 1.0, -1.0)
        gain[free] = 0.0
        if not gain.max() > 1e-12:
            break
        free[int(np.argmax(gain))] = True
    gap = optimality_gap(w, mu, cov, risk_aversion, lo, hi)
    if not (gap <= SOLVED and abs(w.sum() - 1.0) <= SOLVED):
        raise ArithmeticError(f"no optimal weights found: the objective may be {gap:.2g} too high")
    return w


def _portfolio_inputs(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    names = sorted(set(pdf["ticker_a"]))
    index = {t: i for i, t in enumerate(names)}
    k = len(names)
    cov = np.zeros((k, k))
    mu = np.zeros(k)
    for a, b, m, c in zip(pdf["ticker_a"], pdf["ticker_b"], pdf["mu_a"], pdf["cov"]):
        cov[index[a], index[b]] = c
        mu[index[a]] = m
    return names, mu, cov


def _stats(w: np.ndarray, mu: np.ndarray, cov: np.ndarray) -> tuple[float, float, float]:
    ret = float(mu @ w)
    vol = float(np.sqrt(max(float(w @ cov @ w), 0.0)))
    return ret, vol, (ret / vol if vol > 0 else 0.0)


def bounds(long_only: bool) -> tuple[float, float]:
    """Weight bounds: [0, 1] long-only, else [-2, 2]."""
    return (0.0, 1.0) if long_only else (-2.0, 2.0)


def mean_variance_weights(covariance: DataFrame, settings: DataFrame) -> DataFrame:
    """Optimal weights per portfolio: ``portfolio_id, ticker, weight, expected_return,
    expected_vol, sharpe``.

    ``covariance`` is :func:`return_covariance`; ``settings`` holds ``portfolio_id,
    risk_aversion, long_only``.  Risk aversion scales the return term, so 0 gives the
    minimum-variance portfolio.
    """
    conf = settings.groupBy("portfolio_id").agg(
        F.max("risk_aversion").alias("risk_aversion"), F.max(F.col("long_only").cast("int")).alias("long_only")
    )
    rows = covariance.join(conf, "portfolio_id")
    schema = ("portfolio_id BIGINT, ticker STRING, weight DOUBLE, expected_return DOUBLE, "
              "expected_vol DOUBLE, sharpe DOUBLE")

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        lam = float(pdf["risk_aversion"].iloc[0])
        if lam < 0:
            raise ValueError("risk_aversion must be >= 0")
        names, mu, cov = _portfolio_inputs(pdf)
        lo, hi = bounds(bool(pdf["long_only"].iloc[0]))
        w = solve_mean_variance(mu, cov, lam, lo, hi)
        ret, vol, sharpe = _stats(w, mu, cov)
        return pd.DataFrame({
            "portfolio_id": int(pdf["portfolio_id"].iloc[0]), "ticker": names, "weight": w,
            "expected_return": ret, "expected_vol": vol, "sharpe": sharpe,
        })

    return rows.groupBy("portfolio_id").applyInPandas(solve, schema)


def checked_settings(specs: DataFrame) -> DataFrame:
    """``portfolio_id, members, risk_aversion, long_only, fault``; ``fault`` says what makes no
    sense about a portfolio's settings and is null where all is well."""
    conf = specs.groupBy("portfolio_id").agg(
        F.count_distinct("ticker").alias("members"),
        F.count_distinct(F.struct("risk_aversion", "long_only")).alias("settings"),
        F.max("risk_aversion").alias("risk_aversion"), F.max(F.col("long_only").cast("int")).alias("long_only"),
    )
    aversion = F.col("risk_aversion")
    fault = (
        F.when(F.col("settings") != 1, "its rows disagree on risk_aversion or long_only")
        .when(aversion.isNull() | F.isnan(aversion) | (aversion < 0) | (aversion == float("inf")), "risk_aversion is not a finite number >= 0")
    )
    return conf.withColumn("fault", fault).drop("settings")


def valid_settings(specs: DataFrame) -> DataFrame:
    """``portfolio_id, risk_aversion, long_only`` of the portfolios whose settings make sense."""
    return checked_settings(specs).filter("fault IS NULL").select("portfolio_id", "risk_aversion", "long_only")


def solve_status(specs: DataFrame, aligned: DataFrame) -> DataFrame:
    """Whether each portfolio's optimal weights were found: ``portfolio_id, members, days,
    success, objective, message``.

    ``aligned`` is :func:`align_returns` of ``specs`` (stored, as it is read twice).  A
    portfolio with fewer than two days, or with a risk aversion or bounds that make no
    sense, is reported and doesn't stop the others.
    """
    days = aligned.groupBy("portfolio_id").agg(F.count_distinct("date").alias("days"))
    fault = F.coalesce("fault", F.when(F.col("days") < 2, "its members share fewer than two days of returns"))
    conf = checked_settings(specs).join(days, "portfolio_id", "left").fillna(0, ["days"]).withColumn("fault", fault)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        lam, (lo, hi) = float(pdf["risk_aversion"].iloc[0]), bounds(bool(pdf["long_only"].iloc[0]))
        _, mu, cov = _portfolio_inputs(pdf)
        objective, failure = None, None
        try:
            w = solve_mean_variance(mu, cov, lam, lo, hi)
            objective = float(w @ cov @ w - lam * mu @ w)
        except ArithmeticError as error:
            failure = str(error)
        return pd.DataFrame({"portfolio_id": [int(pdf["portfolio_id"].iloc[0])], "objective": [objective], "failure": [failure]})

    problems = return_covariance(aligned).join(conf.filter("fault IS NULL").select("portfolio_id", "risk_aversion", "long_only"), "portfolio_id")
    solved = problems.groupBy("portfolio_id").applyInPandas(solve, "portfolio_id BIGINT, objective DOUBLE, failure STRING")
    return conf.join(solved, "portfolio_id", "left").select(
        "portfolio_id", "members", "days", F.col("objective").isNotNull().alias("success"), "objective",
        F.coalesce("fault", "failure", F.lit("optimal weights found")).alias("message"),
    )


def risk_aversion_sweep(covariance: DataFrame, grid: Iterable[float] = (0.0, 0.5, 1.0, 2.0, 5.0, 10.0),
                        long_only: bool = True) -> DataFrame:
    """Efficient frontier: optimal portfolio statistics per ``(portfolio_id, lambda)``."""
    lambdas: Sequence[float] = [float(x) for x in grid]
    lo, hi = bounds(long_only)
    schema = "portfolio_id BIGINT, lambda DOUBLE, expected_return DOUBLE, expected_vol DOUBLE, sharpe DOUBLE"

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        names, mu, cov = _portfolio_inputs(pdf)
        out = []
        for lam in lambdas:
            w = solve_mean_variance(mu, cov, lam, lo, hi)
            out.append((int(pdf["portfolio_id"].iloc[0]), lam, *_stats(w, mu, cov)))
        return pd.DataFrame(out, columns=["portfolio_id", "lambda", "expected_return", "expected_vol", "sharpe"])

    return covariance.groupBy("portfolio_id").applyInPandas(sweep, schema)
