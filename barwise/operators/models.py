"""Standardised ridge and class-balanced logistic models, many at once.

Each model is fitted per group (a ticker, a ticker and fold, or the whole table).
Features are standardised by the training rows' mean and population standard
deviation (a constant feature keeps scale 1).  Model tables hold one row per group
with ``coef``, ``intercept``, ``means`` and ``scales`` arrays in feature order, so
predictions are a join and a native dot product.

Ridge needs only second moments, so it is fitted with Spark aggregates: sums of the
products of centred values for every feature pair and for each feature with the
target, computed with partial aggregation whatever the group sizes.  Only the p-by-p solve runs in NumPy, one
small system per group, vectorised with a pandas UDF.

Logistic regression has no closed form.  For many small groups, each group's rows go to a
grouped pandas function that runs Newton's method; a group is one ticker's history, which
the trading calendar bounds.  For one model over a whole table, Spark sums the gradient and
the curvature over all rows in every step of Newton's method, and only these sums are gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.session import stored_copy

MODEL_FIELDS = "coef ARRAY<DOUBLE>, intercept DOUBLE, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, n_obs BIGINT"


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def ridge_moments(df: DataFrame, features: Sequence[str], target: str, keys: Sequence[str]) -> DataFrame:
    """Per group: ``_n``, ``_ybar``, means ``_m{i}``, population stds ``_s{i}`` and the
    population covariances ``_c{i}_{j}`` (features) and ``_cy{i}`` (feature, target).

    Two passes, the numerically stable way: each value is centred on its group mean,
    then the centred products are summed.  Plain sums are mergeable, so the grouping
    still pre-aggregates on the map side, and their one-field buffers keep the whole
    aggregate inside generated code.  With keys the means are a window over the group,
    which reuses the grouping's exchange; without keys they are a one-row aggregate
    joined to every row by broadcast.
    """
    feats = list(features)
    keys = list(keys)
    p = len(feats)
    values = feats + [target]
    if keys:
        group = Window.partitionBy(*keys)
        centred = df.select(
            *keys, *[F.col(c) for c in values],
            *[(F.col(c) - F.avg(c).over(group)).alias(f"_d{i}") for i, c in enumerate(values)],
        )
    else:
        means = df.agg(*[F.avg(c).alias(f"_a{i}") for i, c in enumerate(values)])
        centred = df.crossJoin(F.broadcast(means)).select(
            *[F.col(c) for c in values],
            *[(F.col(c) - F.col(f"_a{i}")).alias(f"_d{i}") for i, c in enumerate(values)],
        )
    n = F.count(F.lit(1))

    def mean_product(i: int, j: int) -> Column:
        return F.sum(F.col(f"_d{i}") * F.col(f"_d{j}")) / n

    aggs: list[Column] = [n.alias("_n"), F.avg(target).alias("_ybar")]
    aggs += [F.avg(f).alias(f"_m{i}") for i, f in enumerate(feats)]
    # A constant feature's mean may be off by rounding, which must not count as spread.
    constant = [F.min(f) == F.max(f) for f in feats]
    aggs += [F.when(constant[i], 0.0).otherwise(F.sqrt(mean_product(i, i))).alias(f"_s{i}") for i in range(p)]
    aggs += [mean_product(i, j).alias(f"_c{i}_{j}") for i, j in _pairs(p)]
    aggs += [mean_product(i, p).alias(f"_cy{i}") for i in range(p)]
    grouped = centred.groupBy(*keys) if keys else centred.groupBy()
    return grouped.agg(*aggs)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _solve_ridge(gram: pd.Series, rhs: pd.Series, alpha: pd.Series) -> pd.Series:
    out = []
    for g, r, a in zip(gram, rhs, alpha):
        p = len(r)
        a_mat = np.asarray(g, dtype=float).reshape(p, p) + float(a) * np.eye(p)
        out.append(np.linalg.solve(a_mat, np.asarray(r, dtype=float)).tolist())
    return pd.Series(out)


def _ridge_solution(mom: Callable[[str], Column], p: int, alpha: float) -> tuple[Column, list[Column]]:
    """Coefficients (standardised scale) and feature scales from one group's moments.

    ``mom(name)`` is the column holding the moment ``name`` of :func:`ridge_moments`.
    """
    scale = [F.when(mom(f"_s{i}") > 0, mom(f"_s{i}")).otherwise(F.lit(1.0)) for i in range(p)]
    n = mom("_n").cast("double")

    def cov(i: int, j: int) -> Column:
        return mom(f"_c{min(i, j)}_{max(i, j)}")

    gram = F.array(*[n * cov(i, j) / (scale[i] * scale[j]) for i in range(p) for j in range(p)])
    rhs = F.array(*[n * mom(f"_cy{i}") / scale[i] for i in range(p)])
    return _solve_ridge(gram, rhs, F.lit(float(alpha))), scale


def fit_ridge(df: DataFrame, features: Sequence[str], target: str = "y_next_ret",
              keys: Sequence[str] = ("ticker",), alpha: float = 1.0) -> DataFrame:
    """Ridge of ``target`` on standardised ``features`` per group.

    Minimises ``sum (y - b0 - z'b)^2 + alpha * |b|^2`` with an unpenalised intercept.
    On standardised columns the intercept is the target mean and
    ``(Z'Z + alpha I) b = Z'(y - ybar)`` with ``Z'Z = n * cov / (s s')``.
    """
    if alpha < 0:
        raise ValueError(f"alpha must be >= 0, got {alpha}")
    feats = list(features)
    p = len(feats)
    mom = ridge_moments(df, feats, target, list(keys))
    coef, scale = _ridge_solution(F.col, p, alpha)
    return mom.select(
        *keys,
        coef.alias("coef"),
        F.col("_ybar").alias("intercept"),
        F.array(*[F.col(f"_m{i}") for i in range(p)]).alias("means"),
        F.array(*scale).alias("scales"),
        F.col("_n").alias("n_obs"),
    )


def linear_score(features: Sequence[str]) -> Column:
    """``intercept + sum(coef_j * (x_j - mean_j) / scale_j)`` for rows joined to a model."""
    total: Column = F.col("intercept")
    for j, f in enumerate(features):
        total = total + F.col("coef")[j] * (F.col(f) - F.col("means")[j]) / F.col("scales")[j]
    return total


def predict(df: DataFrame, model: DataFrame, features: Sequence[str], keys: Sequence[str] = ("ticker",),
            out: str = "y_pred") -> DataFrame:
    """Adds the model's linear score to every row of a group that has a model."""
    joined = df.join(model.select(*keys, "coef", "intercept", "means", "scales"), list(keys))
    return joined.withColumn(out, linear_score(features)).drop("coef", "intercept", "means", "scales")


def logistic_newton(x: np.ndarray, y: np.ndarray, c: float = 1.0, max_iter: int = 100,
                    tol: float = 1e-12) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Standardised, class-balanced L2 logistic regression by Newton's method.

    Minimises ``0.5*|b|^2 + c * sum w_i * logloss_i`` (intercept unpenalised) with
    ``w = n / (2 * n_class)``.  Returns (coef, intercept, means, scales).
    """
    n, p = x.shape
    means = x.mean(axis=0)
    scales = x.std(axis=0)
    scales = np.where((x.min(axis=0) < x.max(axis=0)) & (scales > 0), scales, 1.0)
    z = np.hstack([(x - means) / scales, np.ones((n, 1))])
    n1 = float(y.sum())
    n0 = n - n1
    w = np.where(y > 0, n / (2.0 * n1), n / (2.0 * n0))
    penalty = np.ones(p + 1)
    penalty[-1] = 0.0
    beta = np.zeros(p + 1)

    def objective(b: np.ndarray) -> float:
        s = z @ b
        loss = np.logaddexp(0.0, s) - y * s
        return 0.5 * float(np.sum(penalty * b * b)) + c * float(np.sum(w * loss))

    current = objective(beta)
    for _ in range(max_iter):
        s = z @ beta
        prob = 1.0 / (1.0 + np.exp(-s))
        grad = penalty * beta + c * (z.T @ (w * (prob - y)))
        if np.max(np.abs(grad)) <= tol * max(1.0, c * n):
            break
        hess = np.diag(penalty) + c * (z.T * (w * prob * (1.0 - prob))) @ z
        step = np.linalg.solve(hess + 1e-12 * np.eye(p + 1), grad)
        t = 1.0
        while True:
            candidate = beta - t * step
            value = objective(candidate)
            if value <= current - 1e-4 * t * float(grad @ step) or t < 1e-12:
                break
            t *= 0.5
        if value > current:
            break
        beta, current = candidate, value
    return beta[:-1], float(beta[-1]), means, scales


def roc_auc(y: np.ndarray, p: np.ndarray) -> float | None:
    """Probability that a random positive scores above a random negative (ties half)."""
    n1 = int(y.sum())
    n0 = len(y) - n1
    if n1 == 0 or n0 == 0:
        return None
    ranks = pd.Series(p).rank(method="average").to_numpy()
    return float((ranks[y > 0].sum() - n1 * (n1 + 1) / 2.0) / (n1 * n0))


def fit_logistic(df: DataFrame, features: Sequence[str], target: str = "y_next_dir",
                 keys: Sequence[str] = ("ticker",), c: float = 1.0) -> DataFrame:
    """Per group with both classes: ``keys..., coef, intercept, means, scales, n_obs``."""
    feats = list(features)
    keys = list(keys)
    schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys) + ", " + MODEL_FIELDS

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf[target].to_numpy(dtype=float)
        if y.min() == y.max():
            return pd.DataFrame(columns=keys + ["coef", "intercept", "means", "scales", "n_obs"])
        coef, b0, means, scales = logistic_newton(pdf[feats].to_numpy(dtype=float), y, c)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(coef=coef.tolist(), intercept=b0, means=means.tolist(), scales=scales.tolist(), n_obs=len(y))
        return pd.DataFrame([row])

    return df.select(*keys, *feats, target).groupBy(*keys).applyInPandas(fit, schema)


def fit_pooled_logistic(df: DataFrame, features: Sequence[str], target: str = "y_next_dir", c: float = 1.0,
                        max_steps: int = 50) -> DataFrame:
    """One logistic model over all rows of ``df``, of any number: ``coef, intercept, means, scales, n_obs``.

    The objective is that of :func:`logistic_newton`.  Each step sums loss, gradient and
    curvature inside the tasks and then over them, and halves itself until the loss falls
    enough.  No row if ``df`` lacks one of the classes.
    """
    spark, feats, p = df.sparkSession, list(features), len(features)
    rows = stored_copy(df.select(*[F.col(f).cast("double") for f in feats], F.col(target).cast("double").alias("_y")), "logistic-rows")
    facts = rows.agg(
        F.count("_y").alias("n"), F.sum("_y").alias("ups"), F.array(*[F.avg(f) for f in feats]).alias("means"),
        F.array(*[F.when(F.min(f) < F.max(f), F.stddev_pop(f)).otherwise(1.0) for f in feats]).alias("scales"),
    ).first()
    n, ups = facts["n"], facts["ups"]
    if not n or ups in (0, n):
        return spark.createDataFrame([], MODEL_FIELDS)
    means, scales = np.array(facts["means"]), np.where(np.array(facts["scales"]) > 0, facts["scales"], 1.0)
    penalty = np.append(np.ones(p), 0.0)

    def objective(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient and curvature at ``beta`` (the intercept comes last)."""

        def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + (p + 1) + (p + 1) ** 2)
            for batch in batches:
                *x, y = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                z = np.column_stack([(np.column_stack(x) - means) / scales, np.ones(len(y))])
                s, w = z @ beta, np.where(y > 0, n / (2.0 * ups), n / (2.0 * (n - ups)))
                prob = 1.0 / (1.0 + np.exp(-s))
                total[0] += w @ (np.logaddexp(0.0, s) - y * s)
                total[1 : p + 2] += z.T @ (w * (prob - y))
                total[p + 2 :] += ((z.T * (w * prob * (1.0 - prob))) @ z).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

        sums = rows.mapInArrow(task_sums, "place BIGINT, part DOUBLE").groupBy("place").agg(F.sum("part").alias("total"))
        total = c * np.array([r["total"] for r in sorted(sums.collect(), key=lambda r: r["place"])])
        loss = total[0] + 0.5 * float(penalty @ beta**2)
        return loss, total[1 : p + 2] + penalty * beta, total[p + 2 :].reshape(p + 1, p + 1) + np.diag(penalty)

    beta = np.zeros(p + 1)
    loss, gradient, curvature = objective(beta)
    for _ in range(max_steps):
        step = np.linalg.solve(curvature, gradient)
        gain = float(gradient @ step)
        if gain <= 1e-12 * loss:  # one last full step is exact to rounding
            beta = beta - step
            break
        share = 1.0
        while True:
            candidate = objective(beta - share * step)
            if candidate[0] <= loss - 1e-4 * share * gain or share < 1e-6:
                break
            share /= 2
        beta = beta - share * step
        loss, gradient, curvature = candidate
    else:
        raise RuntimeError(f"the logistic model did not settle in {max_steps} steps")
    return spark.createDataFrame([(beta[:-1].tolist(), float(beta[-1]), means.tolist(), scales.tolist(), n)], MODEL_FIELDS)
