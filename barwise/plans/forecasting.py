"""Forecast jobs: features, folds, per-ticker and pooled models, cross-validation, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import cross_validation, evaluation, models
from barwise.operators.backtest import positions_backtest
from barwise.operators.features import build_features as features_of
from barwise.operators.features import feature_names, feature_rows, fold_blocks, time_series_folds as folds_of
from barwise.plans.backtests import METRIC_COLUMNS
from barwise.plans.common import RETURNS_SQL, closes_of, returns_of
from barwise.plans.ingest import sector_map
from barwise.session import scratch_path, stored_copy, temporary_copies
from barwise.sources.constituents import with_sector

FEATURES = feature_names()
N_SPLITS = 5
RIDGE_ALPHA = 1.0
LOGISTIC_C = 1.0
#: Predicted returns up to this are rounding noise, not a rise.
ROUNDING = 1e-12


def build_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged-return and trailing-window features with next-day targets."""
    return features_of(returns_of(spark, base_dir)).select("ticker", "date", *FEATURES, "y_next_ret", "y_next_dir")


def time_series_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding-window train/test assignments per ticker."""
    return folds_of(build_features(spark, base_dir), N_SPLITS)


def fit_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ticker standardised ridge regression of next-day return."""
    return models.fit_ridge(build_features(spark, base_dir), FEATURES, "y_next_ret", ["ticker"], RIDGE_ALPHA)


def fit_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ticker standardised, class-balanced logistic regression of next-day direction."""
    return models.fit_logistic(build_features(spark, base_dir), FEATURES, "y_next_dir", ["ticker"], LOGISTIC_C)


def fit_pooled_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ridge regression over every ticker's feature rows together."""
    return models.fit_ridge(build_features(spark, base_dir), FEATURES, "y_next_ret", [], RIDGE_ALPHA)


def fit_pooled_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """One class-balanced logistic regression of next-day direction over every ticker's feature rows together."""
    return models.fit_pooled_logistic(build_features(spark, base_dir), FEATURES, "y_next_dir", LOGISTIC_C)


def ridge_folds(features: DataFrame) -> DataFrame:
    """Each ticker's ridge model of every fold's train rows, with its score on the test rows."""
    return cross_validation.ridge_folds(fold_blocks(features, N_SPLITS), FEATURES, "y_next_ret", "ticker", alpha=RIDGE_ALPHA)


def cross_validate_ridge_scores(features: DataFrame) -> DataFrame:
    """``ticker, fold, score``: negative test MSE of ridge fitted on each fold's train rows."""
    return ridge_folds(features).select("ticker", "fold", "score")


def cross_validate_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-ordered cross-validation of per-ticker ridge forecasts (negative MSE per fold)."""
    return cross_validate_ridge_scores(build_features(spark, base_dir))


def cross_validate_logistic_scores(features: DataFrame) -> DataFrame:
    """``ticker, fold, score``: test ROC AUC of logistic models fitted per fold."""
    return cross_validation.logistic_fold_scores(fold_blocks(features, N_SPLITS), FEATURES, "y_next_dir", "ticker", c=LOGISTIC_C)


def cross_validate_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-ordered cross-validation of per-ticker logistic forecasts (AUC per fold)."""
    return cross_validate_logistic_scores(build_features(spark, base_dir))


def forecast_positions(features: DataFrame) -> DataFrame:
    """``ticker, date, position``: long on dates for which a model of earlier rows predicts a rise.

    Every fold's scaler and ridge are fitted on its train rows and predict its test rows.
    """
    tested = fold_blocks(features, N_SPLITS).filter("block > 0").withColumn("fold", F.col("block") - 1)
    predicted = models.predict(tested, ridge_folds(features), FEATURES, ["ticker", "fold"])
    return predicted.select("ticker", "date", (F.col("y_pred") > ROUNDING).cast("double").alias("position"))


def forecast_strategy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of trading every ticker on its own out-of-sample return forecasts; flat on days without one."""
    features = stored_copy(build_features(spark, base_dir), "features")
    # Stored, as the backtest reads positions twice: for the tickers and for the days.
    positions = stored_copy(forecast_positions(features), "forecast-positions").withColumn("strategy", F.lit("forecast"))
    return positions_backtest(closes_of(spark, base_dir), positions).metrics.select(*METRIC_COLUMNS)


def ridge_predictions(features: DataFrame) -> DataFrame:
    """In-sample predictions of each ticker's ridge model."""
    model = models.fit_ridge(features, FEATURES, "y_next_ret", ["ticker"], RIDGE_ALPHA)
    return models.predict(features, model, FEATURES)


def predict_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample next-day return predictions of each ticker's ridge model."""
    return ridge_predictions(build_features(spark, base_dir)).select("ticker", "date", "y_pred")


def up_probabilities(features: DataFrame) -> DataFrame:
    """In-sample ``p_up`` and ``y_pred_dir`` of each ticker's logistic model."""
    model = models.fit_logistic(features, FEATURES, "y_next_dir", ["ticker"], LOGISTIC_C)
    scored = models.predict(features, model, FEATURES, out="_score")
    p_up = 1.0 / (1.0 + F.exp(-F.col("_score")))
    return scored.withColumn("p_up", p_up).withColumn("y_pred_dir", (F.col("p_up") > 0.5).cast("int"))


def predict_up_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample up-day probability and predicted direction per ticker and date."""
    return up_probabilities(build_features(spark, base_dir)).select("ticker", "date", "p_up", "y_pred_dir")


def next_day_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ticker, as_of, y_pred, p_up``: return and chance of a rise expected for the day after each ticker's newest bar.

    Models learn from all rows with a known next return.  ``p_up`` is NULL if those were all rises or all falls.
    """
    rows = stored_copy(feature_rows(returns_of(spark, base_dir)), "features")
    known, newest = rows.filter("y_next_ret IS NOT NULL"), rows.filter("y_next_ret IS NULL").select("ticker", F.col("date").alias("as_of"), *FEATURES)
    returns = models.predict(newest, models.fit_ridge(known, FEATURES, "y_next_ret", ["ticker"], RIDGE_ALPHA), FEATURES)
    rises = models.predict(newest, models.fit_logistic(known, FEATURES, "y_next_dir", ["ticker"], LOGISTIC_C), FEATURES, out="score")
    p_up = (1.0 / (1.0 + F.exp(-F.col("score")))).alias("p_up")
    return returns.select("ticker", "as_of", "y_pred").join(rises.select("ticker", p_up), "ticker", "left")


def _fold_scores(scores: DataFrame) -> DataFrame:
    collected = scores.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("fold", "score"))).alias("_s"),
        F.avg("score").alias("cv_mean"),
    )
    return collected.select("ticker", F.transform("_s", lambda x: x["score"]).alias("cv_scores"), "cv_mean")


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``path`` and reads it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def regression_report(features: DataFrame) -> DataFrame:
    """The forecast command in regression mode for every ticker with folds."""
    folds = _fold_scores(cross_validate_ridge_scores(features))
    metrics = evaluation.regression_metrics(ridge_predictions(features), "y_next_ret", "y_pred", "ticker")
    return folds.join(metrics, "ticker").select(
        "ticker", F.lit("regression").alias("task"), "cv_mean", "cv_scores",
        F.col("n").alias("n_obs"), F.lit(len(FEATURES)).alias("n_features"), "rmse", "mae", "ic",
    )


def classification_report(features: DataFrame) -> DataFrame:
    """The forecast command in classification mode for every ticker with folds and both classes."""
    folds = _fold_scores(cross_validate_logistic_scores(features))
    metrics = evaluation.classification_metrics(up_probabilities(features), "y_next_dir", "p_up", "ticker")
    return folds.join(metrics, "ticker").select(
        "ticker", F.lit("classification").alias("task"), "cv_mean", "cv_scores",
        F.col("n").alias("n_obs"), F.lit(len(FEATURES)).alias("n_features"), "auc", "accuracy",
    )


def write_report(report: DataFrame, label: str) -> DataFrame:
    """Stores a report once as Parquet, writes it as JSON (one summary per ticker, missing
    scores as null) and returns the stored copy."""
    root = scratch_path(report.sparkSession, label)
    stored = materialise(report, f"{root}/table")
    stored.write.mode("overwrite").option("ignoreNullFields", False).json(f"{root}/json")
    return stored


def forecast_regression_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated and in-sample ridge scores per ticker, written as JSON.

    The feature table feeds three branches (folds, in-sample fit, metrics); it is
    stored once so its windows run once.
    """
    with temporary_copies(spark):
        features = stored_copy(build_features(spark, base_dir), "forecast-features")
        return write_report(regression_report(features), "forecast-regression")


def forecast_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated AUC plus in-sample AUC and accuracy per ticker, written as JSON."""
    with temporary_copies(spark):
        features = stored_copy(build_features(spark, base_dir), "forecast-features")
        return write_report(classification_report(features), "forecast-classification")


def naive_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows with the trailing 5-day mean as a return forecast and its logistic
    transform as an up-probability."""
    return build_features(spark, base_dir).withColumn("p_up", 1.0 / (1.0 + F.exp(-F.col("mean_5"))))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error and rank correlation of the naive return forecast per ticker."""
    return evaluation.regression_metrics(naive_forecasts(spark, base_dir), "y_next_ret", "mean_5", "ticker")


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC and accuracy of the naive direction forecast per ticker."""
    return evaluation.classification_metrics(naive_forecasts(spark, base_dir), "y_next_dir", "p_up", "ticker")


def per_group_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive return forecast error and rank correlation per sector."""
    rows = with_sector(naive_forecasts(spark, base_dir), sector_map(spark, base_dir))
    return evaluation.large_group_regression_metrics(rows, "y_next_ret", "mean_5", "sector")


def per_group_direction_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC and accuracy of the naive direction forecast per sector."""
    rows = with_sector(naive_forecasts(spark, base_dir), sector_map(spark, base_dir))
    return evaluation.large_group_classification_metrics(rows, "y_next_dir", "p_up", "sector")


FEATURES_SQL = RETURNS_SQL + """,
f AS (
  SELECT ticker, date,
         lag(ret, 1) OVER w AS ret_lag_1, lag(ret, 2) OVER w AS ret_lag_2, lag(ret, 3) OVER w AS ret_lag_3,
         lag(ret, 5) OVER w AS ret_lag_5, lag(ret, 10) OVER w AS ret_lag_10, lag(ret, 20) OVER w AS ret_lag_20,
         CASE WHEN count(ret) OVER w5 = 5 THEN stddev_samp(ret) OVER w5 END AS vol_5,
         CASE WHEN count(ret) OVER w5 = 5 THEN avg(ret) OVER w5 END AS mean_5,
         CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS vol_20,
         CASE WHEN count(ret) OVER w20 = 20 THEN avg(ret) OVER w20 END AS mean_20,
         lead(ret, 1) OVER w AS y_next_ret
  FROM returns
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
),
features AS (
  SELECT *, CAST(CASE WHEN y_next_ret > 0 THEN 1 ELSE 0 END AS INTEGER) AS y_next_dir FROM f
  WHERE ret_lag_20 IS NOT NULL AND vol_5 IS NOT NULL AND vol_20 IS NOT NULL AND y_next_ret IS NOT NULL
    AND ret_lag_1 IS NOT NULL AND ret_lag_2 IS NOT NULL AND ret_lag_3 IS NOT NULL AND ret_lag_5 IS NOT NULL
    AND ret_lag_10 IS NOT NULL AND mean_5 IS NOT NULL AND mean_20 IS NOT NULL
)"""

BUILD_FEATURES_SQL = "WITH " + FEATURES_SQL + "\nSELECT * FROM features"

TIME_SERIES_FOLDS_SQL = "WITH " + FEATURES_SQL + """,
p AS (SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS pos,
             count(*) OVER (PARTITION BY ticker) AS n FROM features),
x AS (SELECT p.*, CAST(fold AS INTEGER) AS fold, n - (5 - fold) * (n // 6) AS start, n // 6 AS m
      FROM p, range(5) t(fold) WHERE n > 5)
SELECT ticker, fold, date, CASE WHEN pos < start THEN 'train' ELSE 'test' END AS role
FROM x WHERE pos < start + m
"""

REGRESSION_METRICS_SQL = "WITH " + FEATURES_SQL + """,
r AS (SELECT ticker, y_next_ret AS y, mean_5 AS p,
             (rank() OVER (PARTITION BY ticker ORDER BY y_next_ret) + count(*) OVER (PARTITION BY ticker) + 1
               - rank() OVER (PARTITION BY ticker ORDER BY y_next_ret DESC)) / 2.0 AS ry,
             (rank() OVER (PARTITION BY ticker ORDER BY mean_5) + count(*) OVER (PARTITION BY ticker) + 1
               - rank() OVER (PARTITION BY ticker ORDER BY mean_5 DESC)) / 2.0 AS rp
      FROM features)
SELECT ticker, count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN stddev_samp(ry) > 0 AND stddev_samp(rp) > 0
            THEN covar_samp(ry, rp) / (stddev_samp(ry) * stddev_samp(rp)) END AS ic
FROM r GROUP BY ticker
"""

CLASSIFICATION_METRICS_SQL = "WITH " + FEATURES_SQL + """,
q AS (SELECT ticker, y_next_dir AS y, 1 / (1 + exp(-mean_5)) AS p FROM features),
r AS (SELECT *, rank() OVER (PARTITION BY ticker ORDER BY p)
                + (count(*) OVER (PARTITION BY ticker, p) - 1) / 2.0 AS rk FROM q)
SELECT ticker, count(*) AS n,
       CASE WHEN sum(y) > 0 AND sum(1 - y) > 0
            THEN (sum(CASE WHEN y = 1 THEN rk ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0)
                 / (sum(y) * sum(1 - y)) END AS auc,
       avg(CASE WHEN (p > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM r GROUP BY ticker
"""
