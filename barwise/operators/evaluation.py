"""Forecast evaluation per group, as native aggregates over mid-ranks.

Average ranks of tied values are ``(rank ascending + n + 1 - rank descending) / 2``:
two window ranks on the same partitioning, no self-join.  Spearman's correlation is
the Pearson correlation of those ranks and the ROC AUC is the rank-sum statistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwise.session import stored_copy


def mid_rank(value: str, group: str) -> Column:
    """Average rank of ``value`` within ``group`` (ties share the mean of their ranks)."""
    up = F.rank().over(Window.partitionBy(group).orderBy(F.col(value).asc()))
    down = F.rank().over(Window.partitionBy(group).orderBy(F.col(value).desc()))
    n = F.count(F.lit(1)).over(Window.partitionBy(group))
    return (up + n + 1 - down) / 2.0


ROWS_PER_RANK_TASK = 1_000_000


def rank_partitions(rows: DataFrame) -> int:
    """Range partitions for ranking ``rows`` (a stored table, so its count is read from
    file footers): at least the session's shuffle partitions, and enough that each task
    ranks at most about :data:`ROWS_PER_RANK_TASK` values."""
    default = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(default, -(-rows.count() // ROWS_PER_RANK_TASK))


def spread_ranks(df: DataFrame, group: str, value: str, out: str, method: str = "average",
                 descending: bool = False, partitions: int | None = None, many_groups: bool = False) -> DataFrame:
    """Adds ``out``, the rank of ``value`` within ``group``, for groups of any size.

    ``method`` is ``average`` (ties share the mean of their positions) or ``min`` (ties
    share the first position and leave gaps); ``descending`` ranks the largest first.
    A rank window keeps a whole group in one task, so ranks come from :func:`_ranged_ranks`.
    Set ``many_groups`` where most groups are small: those up to an even share of the rows
    per partition are then ranked by a window, which moves each row once, and only larger
    ones, fewer than there are partitions, by ranges.  ``df`` is read several times, so pass
    a stored table.  Rows with a NULL group or value are dropped.
    """
    if method not in ("average", "min"):
        raise ValueError(f"method must be 'average' or 'min', got {method!r}")
    rows = df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    if not many_groups:
        return _ranged_ranks(rows, group, value, out, method, order, n)
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    large = [row[0] for row in sizes.filter(F.col("_n") > df.count() / n).collect()]

    by_value = Window.partitionBy(group).orderBy(order)
    first, last = F.rank().over(by_value), F.count(F.lit(1)).over(by_value)
    rank = ((first + last) / 2 if method == "average" else first).cast("double")
    if not large:
        return rows.withColumn(out, rank)
    in_large = F.col(group).isin(large)
    ranged = _ranged_ranks(rows.filter(in_large), group, value, out, method, order, n)
    return rows.filter(~in_large).withColumn(out, rank).unionByName(ranged)


def _ranged_ranks(rows: DataFrame, group: str, value: str, out: str, method: str, order: Column, n: int) -> DataFrame:
    """The ranks of :func:`spread_ranks` for groups that may be too large for one task.

    Equal values are counted first, on the map side, so a value that fills much of a group
    becomes one row.  The counts are range-partitioned on ``(group, value)`` and stored once
    under the checkpoint folder (this runs a job); a value's rank is the count of all rows
    before it, in its own range and in the group's earlier ones.  The ranks are joined back
    to the rows, where adaptive execution splits the rows of a frequent value.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(n, F.col(group), order).withColumn("_range", F.spark_partition_id())
    ranged = stored_copy(ranged, "value-counts")

    def before(count: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = ranged.groupBy("_range", group).agg(F.sum("_n").alias("_all"))
    earlier = totals.select("_range", group, before("_all", Window.partitionBy(group).orderBy("_range")).alias("_earlier"))
    inside = ranged.withColumn("_inside", before("_n", Window.partitionBy("_range", group).orderBy(order)))
    own = (F.col("_n") + 1) / 2 if method == "average" else F.lit(1)
    rank = (F.col("_earlier") + F.col("_inside") + own).cast("double").alias(out)
    ranks = inside.join(earlier, ["_range", group]).select(group, value, rank)
    return rows.join(ranks, [group, value]).select(*rows.columns, out)


def spread_mid_ranks(df: DataFrame, group: str, value: str, out: str,
                     partitions: int | None = None) -> DataFrame:
    """Average ranks (ties averaged, smallest first) for groups of any size; see
    :func:`spread_ranks`."""
    return spread_ranks(df, group, value, out, "average", False, partitions)


def pearson(a: str, b: str) -> Column:
    """Sample Pearson correlation, NULL when either side is constant (or n < 2)."""
    den = F.stddev_samp(a) * F.stddev_samp(b)
    return F.when(den > 0, F.try_divide(F.covar_samp(a, b), den))


def regression_metrics(df: DataFrame, y: str, p: str, group: str) -> DataFrame:
    """``group, n, rmse, mae, ic`` with ``ic`` the Spearman rank correlation of y and p."""
    ranked = df.select(
        group, F.col(y).alias("_y"), F.col(p).alias("_p"),
        mid_rank(y, group).alias("_ry"), mid_rank(p, group).alias("_rp"),
    )
    err = F.col("_y") - F.col("_p")
    return ranked.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        pearson("_ry", "_rp").alias("ic"),
    )


def _stored_pairs(df: DataFrame, y: str, p: str, group: str) -> DataFrame:
    """``group, _y, _p`` of the rows that have all three, stored once: ranking reads them twice."""
    rows = df.select(group, F.col(y).alias("_y"), F.col(p).alias("_p"))
    return stored_copy(rows.dropna(), "metric-rows")


def large_group_regression_metrics(df: DataFrame, y: str, p: str, group: str,
                                   partitions: int | None = None) -> DataFrame:
    """:func:`regression_metrics` for groups that may each hold a large share of the rows
    (sectors, venues): the ranks come from :func:`spread_mid_ranks`, so no group is
    gathered into one task; the sums are mergeable aggregates.  The input rows are
    stored once; their count sizes the range partitionings (:func:`rank_partitions`)."""
    rows = _stored_pairs(df, y, p, group)
    n = partitions or rank_partitions(rows)
    ranked = spread_mid_ranks(spread_mid_ranks(rows, group, "_y", "_ry", n), group, "_p", "_rp", n)
    err = F.col("_y") - F.col("_p")
    return ranked.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        pearson("_ry", "_rp").alias("ic"),
    )


def _direction_metrics(ranked: DataFrame, group: str) -> DataFrame:
    """``group, n, auc, accuracy`` from ``_y``, ``_p`` and the mid-rank ``_r`` of ``_p``."""
    n1 = F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("double")
    n = F.count(F.lit(1))
    n0 = n - n1
    rank_sum = F.sum(F.when(F.col("_y") == 1, F.col("_r")).otherwise(0.0))
    auc = F.when((n1 > 0) & (n0 > 0), (rank_sum - n1 * (n1 + 1) / 2.0) / (n1 * n0))
    hit = ((F.col("_p") > 0.5).cast("int") == F.col("_y")).cast("double")
    return ranked.groupBy(group).agg(n.alias("n"), auc.alias("auc"), F.avg(hit).alias("accuracy"))


def classification_metrics(df: DataFrame, y: str, p: str, group: str) -> DataFrame:
    """``group, n, auc, accuracy``; AUC counts ties half and is NULL with one class;
    accuracy predicts up when ``p > 0.5`` strictly."""
    ranked = df.select(group, F.col(y).alias("_y"), F.col(p).alias("_p"), mid_rank(p, group).alias("_r"))
    return _direction_metrics(ranked, group)


def large_group_classification_metrics(df: DataFrame, y: str, p: str, group: str,
                                       partitions: int | None = None) -> DataFrame:
    """:func:`classification_metrics` for groups that may each hold a large share of the rows,
    ranked as in :func:`large_group_regression_metrics`."""
    rows = _stored_pairs(df, y, p, group)
    return _direction_metrics(spread_mid_ranks(rows, group, "_p", "_r", partitions or rank_partitions(rows)), group)
