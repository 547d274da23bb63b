"""Models against independent NumPy solutions of the same objectives."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barwise.operators import cross_validation, models
from barwise.plans import forecasting as fc


def _standardise(x):
    mu = x.mean(0)
    sd = x.std(0)
    sd[sd == 0] = 1.0
    return (x - mu) / sd


def test_ridge_equals_normal_equations(spark, medium):
    feats = fc.build_features(spark, medium).toPandas()
    fitted = fc.fit_ridge(spark, medium).toPandas().set_index("ticker")
    for t, g in feats.groupby("ticker"):
        z = _standardise(g[fc.FEATURES].to_numpy())
        y = g.y_next_ret.to_numpy()
        zc = z - z.mean(0)
        b = np.linalg.solve(zc.T @ zc + np.eye(z.shape[1]), zc.T @ (y - y.mean()))
        assert np.allclose(fitted.loc[t, "coef"], b, rtol=1e-8, atol=1e-12)
        assert np.isclose(fitted.loc[t, "intercept"], y.mean())
        assert fitted.loc[t, "n_obs"] == len(g)


def test_pooled_ridge_uses_all_rows(spark, small):
    feats = fc.build_features(spark, small).toPandas()
    pooled = fc.fit_pooled_ridge(spark, small).first()
    z = _standardise(feats[fc.FEATURES].to_numpy())
    y = feats.y_next_ret.to_numpy()
    zc = z - z.mean(0)
    b = np.linalg.solve(zc.T @ zc + np.eye(z.shape[1]), zc.T @ (y - y.mean()))
    assert pooled.n_obs == len(feats)
    assert np.allclose(pooled.coef, b, rtol=1e-8, atol=1e-12)


def test_logistic_meets_optimality_conditions(spark, small):
    feats = fc.build_features(spark, small).toPandas()
    fitted = fc.fit_logistic(spark, small).toPandas().set_index("ticker")
    for t, g in feats.groupby("ticker"):
        y = g.y_next_dir.to_numpy(dtype=float)
        z = _standardise(g[fc.FEATURES].to_numpy())
        n, n1 = len(y), y.sum()
        w = np.where(y > 0, n / (2 * n1), n / (2 * (n - n1)))
        coef, b0 = np.array(fitted.loc[t, "coef"]), fitted.loc[t, "intercept"]
        p = 1 / (1 + np.exp(-(z @ coef + b0)))
        grad = np.append(coef, 0.0) + np.hstack([z, np.ones((n, 1))]).T @ (w * (p - y))
        assert np.max(np.abs(grad)) < 1e-6


def test_pooled_logistic_meets_optimality_conditions(spark, medium):
    feats = fc.build_features(spark, medium).toPandas()
    found = fc.fit_pooled_logistic(spark, medium).collect()
    assert len(found) == 1 and found[0].n_obs == len(feats)
    x, y = feats[fc.FEATURES].to_numpy(), feats.y_next_dir.to_numpy(dtype=float)
    assert np.allclose(found[0].means, x.mean(0)) and np.allclose(found[0].scales, x.std(0))
    z = _standardise(x)
    w = np.where(y > 0, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    coef = np.array(found[0].coef)
    p = 1 / (1 + np.exp(-(z @ coef + found[0].intercept)))
    grad = np.append(coef, 0.0) + np.hstack([z, np.ones((len(y), 1))]).T @ (w * (p - y))
    assert np.max(np.abs(grad)) < 1e-6


def test_pooled_logistic_on_odd_tables(spark):
    """Separable classes, a constant feature, a single class and no rows; the one-group fit is the yardstick."""
    rows = [(0.1, float(i), int(i > 20)) for i in range(60)]
    df = spark.createDataFrame(rows, "c DOUBLE, x DOUBLE, y INT").repartition(7)
    found = models.fit_pooled_logistic(df, ["c", "x"], "y", c=100.0).first()
    coef, intercept, means, scales = models.logistic_newton(np.array([r[:2] for r in rows]), np.array([float(r[2]) for r in rows]), 100.0)
    assert np.allclose([*found.coef, found.intercept], [*coef, intercept], rtol=1e-6, atol=1e-8) and found.scales[0] == 1.0
    assert models.fit_pooled_logistic(df.filter("y = 1"), ["c", "x"], "y").count() == 0
    assert models.fit_pooled_logistic(df.limit(0), ["c", "x"], "y").count() == 0


def test_folds_never_train_on_the_future(spark, small):
    folds = fc.time_series_folds(spark, small).toPandas()
    for (t, f), g in folds.groupby(["ticker", "fold"]):
        assert g[g.role == "train"].date.max() < g[g.role == "test"].date.min()
    counts = folds.groupby(["ticker", "fold", "role"]).size().unstack()
    sizes = counts["test"].groupby("ticker").nunique()
    assert (sizes == 1).all()


def test_cross_validated_auc_is_null_for_one_class(spark):
    rows = []
    for i in range(30):
        rows.append(("A", int(i >= 20), float(i), 1 if i % 2 else 0))
        rows.append(("B", int(i >= 20), float(i), 1))
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["ticker", "block", "x", "y"]))
    got = {r.ticker: r.score for r in cross_validation.logistic_fold_scores(df, ["x"], "y").collect()}
    assert got["B"] is None and 0.0 <= got["A"] <= 1.0


def test_reports_have_one_row_per_ticker(spark, small):
    reg = fc.forecast_regression_report(spark, small).toPandas()
    assert reg.ticker.is_unique and (reg.n_features == 10).all()
    assert all(len(s) == 5 for s in reg.cv_scores)
    cls = fc.forecast_classification_report(spark, small).toPandas()
    assert cls.ticker.is_unique and all(len(s) == 5 for s in cls.cv_scores)


def _ridge_fit(x, y, alpha=1.0):
    mu = x.mean(0)
    sd = x.std(0)
    sd[sd == 0] = 1.0
    z = (x - mu) / sd
    zc = z - z.mean(0)
    b = np.linalg.solve(zc.T @ zc + alpha * np.eye(x.shape[1]), zc.T @ (y - y.mean()))
    return b, y.mean(), mu, sd


def test_cross_validated_ridge_equals_refitting_each_fold(spark, medium):
    feats = fc.build_features(spark, medium).toPandas()
    got = fc.cross_validate_ridge(spark, medium).toPandas().set_index(["ticker", "fold"])["score"]
    want = {}
    for t, g in feats.sort_values("date").groupby("ticker"):
        n = len(g)
        if n <= 5:
            continue
        m = n // 6
        x, y = g[fc.FEATURES].to_numpy(), g.y_next_ret.to_numpy()
        for i in range(5):
            start = n - (5 - i) * m
            b, b0, mu, sd = _ridge_fit(x[:start], y[:start])
            pred = b0 + ((x[start:start + m] - mu) / sd) @ b
            want[(t, i)] = -np.mean((y[start:start + m] - pred) ** 2)
    assert set(got.index) == set(want)
    for k, v in want.items():
        assert np.isclose(got[k], v, rtol=1e-7, atol=1e-14), (k, got[k], v)


def test_fold_scores_on_a_constant_feature(spark):
    # A feature constant in the train rows keeps scale 1; its test values still enter the error.
    rows = [("A", 0, 1.0, float(i), 0.01 * i) for i in range(8)]
    rows += [("A", 1, 2.0, float(i), 0.02 * i) for i in range(8, 12)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["ticker", "block", "c", "x", "y"]))
    score = cross_validation.ridge_folds(df, ["c", "x"], "y").first().score
    tr = np.array([[1.0, float(i)] for i in range(8)])
    b, b0, mu, sd = _ridge_fit(tr, np.array([0.01 * i for i in range(8)]))
    te = np.array([[2.0, float(i)] for i in range(8, 12)])
    pred = b0 + ((te - mu) / sd) @ b
    assert np.isclose(score, -np.mean((np.array([0.02 * i for i in range(8, 12)]) - pred) ** 2), rtol=1e-9)


def test_spread_mid_ranks_equal_pandas_ranks(spark):
    from barwise.operators.evaluation import spread_mid_ranks

    rng = np.random.default_rng(7)
    # A made-up table: one group holds most rows, values repeat, one group has one row.
    groups = np.where(rng.random(3000) < 0.7, "big", rng.choice(["a", "b", "c"], 3000))
    values = rng.integers(0, 50, 3000).astype(float)
    pdf = pd.DataFrame({"g": groups, "v": values, "i": np.arange(3000)})
    pdf.loc[len(pdf)] = ["solo", 1.0, 3000]
    got = spread_mid_ranks(spark.createDataFrame(pdf), "g", "v", "r", partitions=7).toPandas()
    want = pdf.assign(r=pdf.groupby("g")["v"].rank(method="average"))
    merged = got.merge(want, on="i", suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert np.allclose(merged.r, merged.r_want)


def test_large_group_metrics_equal_window_metrics(spark, medium):
    from barwise.operators import evaluation

    rows = fc.naive_forecasts(spark, medium).withColumn("grp", (F.length("ticker") % 2).cast("string"))
    spread = evaluation.large_group_regression_metrics(rows, "y_next_ret", "mean_5", "grp", 5).toPandas()
    window = evaluation.regression_metrics(rows, "y_next_ret", "mean_5", "grp").toPandas()
    a = spread.sort_values("grp").reset_index(drop=True)
    b = window.sort_values("grp").reset_index(drop=True)
    assert list(a.columns) == list(b.columns)
    assert (a.n == b.n).all()
    assert np.allclose(a[["rmse", "mae", "ic"]], b[["rmse", "mae", "ic"]], rtol=1e-9, equal_nan=True)


def test_a_constant_feature_has_scale_one(spark):
    """0.1 is no binary fraction, so its mean over three rows is off by rounding."""
    from barwise.operators.models import fit_ridge, logistic_newton

    rows = spark.createDataFrame([("A", 0.1, float(i), i / 7) for i in range(3)], "ticker STRING, c DOUBLE, x DOUBLE, y DOUBLE")
    assert fit_ridge(rows, ["c", "x"], "y").first().scales[0] == 1.0
    x = np.array([[0.1, 0.0], [0.1, 1.0], [0.1, 2.0]])
    assert logistic_newton(x, np.array([0.0, 1.0, 1.0]))[3][0] == 1.0
