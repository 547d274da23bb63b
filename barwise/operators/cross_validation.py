"""Time-ordered cross-validation, with every row used once.

An expanding fold trains on everything before its test rows.  So a series cut into consecutive
blocks holds all its folds: fold ``i`` trains on blocks 0 to ``i`` and tests on block ``i + 1``
(see :func:`barwise.operators.features.fold_blocks`).  Ridge needs only the moments of each
block, which are merged from one fold to the next; no row is copied per fold.  A series is one
ticker's history, which the trading calendar bounds, so a task takes it whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barwise.operators.models import MODEL_FIELDS, logistic_newton, roc_auc


@dataclass
class Moments:
    """Count, means, summed products of centred values, and extremes of some rows; they add up."""

    n: int
    mean: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        mean = values.mean(axis=0)
        centred = values - mean
        return cls(len(values), mean, centred.T @ centred, values.min(axis=0), values.max(axis=0))

    def __add__(self, other: "Moments") -> "Moments":
        n, apart = self.n + other.n, other.mean - self.mean
        products = self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n)
        return Moments(n, self.mean + apart * other.n / n, products, np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def ridge(self, alpha: float) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients on standardised features, and the features' scales; the target is the last value."""
        spread = np.sqrt(np.diagonal(self.products)[:-1] / self.n)
        scale = np.where((self.low < self.high)[:-1] & (spread > 0), spread, 1.0)
        gram = self.products[:-1, :-1] / np.outer(scale, scale) + alpha * np.eye(len(scale))
        return np.linalg.solve(gram, self.products[:-1, -1] / scale), scale


def ridge_folds(rows: DataFrame, features: Sequence[str], target: str = "y_next_ret", key: str = "ticker",
                block: str = "block", alpha: float = 1.0) -> DataFrame:
    """The ridge of every expanding fold and its score on the rows that follow it.

    ``key, fold, score, coef, intercept, means, scales, n_obs``, one row per series and fold.
    Models are those of :func:`barwise.operators.models.fit_ridge` on the train rows; ``score``
    is the negative mean squared error on the test rows.  Blocks are numbered from 0 without gaps.
    """
    if alpha < 0:
        raise ValueError(f"alpha must be >= 0, got {alpha}")
    values = [*features, target]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        numbers, blocks = pdf[values].to_numpy(dtype=float), pdf[block].to_numpy()
        train, found = Moments.of(numbers[blocks == 0]), []
        for test in range(1, blocks.max() + 1):
            coef, scale = train.ridge(alpha)
            held_out = numbers[blocks == test]
            error = held_out[:, -1] - train.mean[-1] - (held_out[:, :-1] - train.mean[:-1]) / scale @ coef
            found.append((pdf[key].iloc[0], test - 1, -np.mean(error**2), coef, train.mean[-1], train.mean[:-1], scale, train.n))
            train = train + Moments.of(held_out)
        return pd.DataFrame(found, columns=[key, "fold", "score", "coef", "intercept", "means", "scales", "n_obs"])

    schema = f"{key} {rows.schema[key].dataType.simpleString()}, fold INT, score DOUBLE, {MODEL_FIELDS}"
    return rows.select(key, block, *values).groupBy(key).applyInPandas(fit, schema)


def logistic_fold_scores(rows: DataFrame, features: Sequence[str], target: str = "y_next_dir", key: str = "ticker",
                         block: str = "block", c: float = 1.0) -> DataFrame:
    """``key, fold, score``: a logistic model fitted on each fold's train rows, scored by ROC AUC on its test rows.

    NULL when the train or the test rows hold a single class.
    """
    feats = list(features)

    def scores(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks, x, y = pdf[block].to_numpy(), pdf[feats].to_numpy(dtype=float), pdf[target].to_numpy(dtype=float)
        found = []
        for test in range(1, blocks.max() + 1):
            train, held_out = blocks < test, blocks == test
            value = None
            if len(np.unique(y[train])) == len(np.unique(y[held_out])) == 2:
                coef, b0, means, scales = logistic_newton(x[train], y[train], c)
                value = roc_auc(y[held_out], 1.0 / (1.0 + np.exp(-((x[held_out] - means) / scales @ coef + b0))))
            found.append((pdf[key].iloc[0], test - 1, value))
        return pd.DataFrame(found, columns=[key, "fold", "score"])

    schema = f"{key} {rows.schema[key].dataType.simpleString()}, fold INT, score DOUBLE"
    return rows.select(key, block, *feats, target).groupBy(key).applyInPandas(scores, schema)
