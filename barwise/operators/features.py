"""Look-ahead-free forecasting features and time-ordered validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.windows import series_window, trailing, whole_series

DEFAULT_LAGS = (1, 2, 3, 5, 10, 20)
DEFAULT_VOL_WINDOWS = (5, 20)
TARGETS = ("y_next_ret", "y_next_dir")


def feature_names(lags: Sequence[int] = DEFAULT_LAGS, vol_windows: Sequence[int] = DEFAULT_VOL_WINDOWS) -> list[str]:
    """Feature columns in model order: the lags, then std and mean per window."""
    names = [f"ret_lag_{k}" for k in lags]
    for w in vol_windows:
        names += [f"vol_{w}", f"mean_{w}"]
    return names


def feature_rows(returns: DataFrame, lags: Sequence[int] = DEFAULT_LAGS,
                   vol_windows: Sequence[int] = DEFAULT_VOL_WINDOWS, ret: str = "ret",
                   key: str = "ticker", order: str = "date") -> DataFrame:
    """Features known at the close of day t and targets of day t+1, per return row t.

    ``ret_lag_k = r[t-k]``; ``vol_w`` and ``mean_w`` are the sample std and mean of
    ``r[t-w..t-1]`` (full windows only); ``y_next_ret = r[t+1]`` and ``y_next_dir`` is 1
    when it is positive.  ``r[t]`` itself is neither a feature nor a target.  Rows with a
    missing feature are dropped.  Only a series' newest row has no targets yet.
    """
    if not lags or min(lags) < 1 or (vol_windows and min(vol_windows) < 2):
        raise ValueError("lags must be >= 1 and volatility windows >= 2")
    w = series_window(key, order)
    cols = [F.col(key), F.col(order)]
    cols += [F.lag(ret, k).over(w).alias(f"ret_lag_{k}") for k in lags]
    for n in vol_windows:
        spec = trailing(n, key, order, end=-1)
        full = F.count(ret).over(spec) == n
        cols.append(F.when(full, F.stddev_samp(ret).over(spec)).alias(f"vol_{n}"))
        cols.append(F.when(full, F.avg(ret).over(spec)).alias(f"mean_{n}"))
    nxt = F.lead(ret, 1).over(w)
    cols.append(nxt.alias("y_next_ret"))
    cols.append(F.when(nxt.isNull(), None).otherwise((nxt > 0).cast("int")).alias("y_next_dir"))
    return returns.select(*cols).dropna(subset=feature_names(lags, vol_windows))


def build_features(returns: DataFrame, lags: Sequence[int] = DEFAULT_LAGS,
                   vol_windows: Sequence[int] = DEFAULT_VOL_WINDOWS, ret: str = "ret",
                   key: str = "ticker", order: str = "date") -> DataFrame:
    """The :func:`feature_rows` whose targets are known: n-22 for a ticker with n closes by default."""
    return feature_rows(returns, lags, vol_windows, ret, key, order).dropna()


def fold_blocks(features: DataFrame, n_splits: int = 5, key: str = "ticker", order: str = "date") -> DataFrame:
    """``features`` with ``block``: the place of each row's stretch of its series, from 0 to ``n_splits``.

    With n rows in a series, the last ``n_splits`` blocks have ``n // (n_splits + 1)`` rows each
    and block 0 has the rest.  Expanding fold i trains on blocks 0 to i and tests on block
    i + 1, so no fold trains on the future.  Series with ``n <= n_splits`` yield nothing.
    """
    if n_splits < 2:
        raise ValueError(f"n_splits must be >= 2, got {n_splits}")
    pos = F.row_number().over(series_window(key, order)) - 1
    n = F.count(F.lit(1)).over(whole_series(key, order))
    rows = features.withColumn("_pos", pos).withColumn("_n", n).filter(F.col("_n") > n_splits)
    m = F.floor(F.col("_n") / (n_splits + 1))
    after_first = F.floor((F.col("_pos") - (F.col("_n") - n_splits * m)) / m) + 1
    return rows.withColumn("block", F.greatest(after_first, F.lit(0)).cast("int")).drop("_pos", "_n")


def time_series_folds(features: DataFrame, n_splits: int = 5, key: str = "ticker",
                      order: str = "date") -> DataFrame:
    """Expanding-window folds: ``key, fold, order, role`` with role ``train`` or ``test``
    (see :func:`fold_blocks`)."""
    blocks = fold_blocks(features.select(key, order), n_splits, key, order)
    first = F.greatest(F.col("block") - 1, F.lit(0))
    folds = blocks.withColumn("fold", F.explode(F.sequence(first, F.lit(n_splits - 1))))
    role = F.when(F.col("block") <= F.col("fold"), F.lit("train")).otherwise(F.lit("test"))
    return folds.select(key, "fold", order, role.alias("role"))
