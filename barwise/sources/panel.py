"""The cleaned long price panel: one row per (ticker, date) with a positive close.

Landed bars arrive more than once: exact re-deliveries and corrections that repeat a
(ticker, date) with a later ``loaded_at``.  The panel keeps, per (ticker, date), the row
loaded last (ties: the larger close), reads NaN as NULL, and then drops rows whose close
is NULL or not positive.

Two steps keep every task bounded.  Exact copies are dropped first by a ``distinct``
over the columns the job needs: a hash aggregate that pre-aggregates on the map side,
so even a row repeated across a large share of the table reaches the reducers as one
row per map task.  The remaining rows of a (ticker, date) are then ordered by
``(loaded_at desc, close desc, ...)`` in a window partitioned by ticker; keeping the
first row of each date leaves the data hash-partitioned by ticker and sorted by date,
which is what every per-ticker time-series window downstream needs, so a chain of
panel -> returns -> backtest adds no further exchange.  After the distinct, a ticker's
rows are bounded by its trading calendar and its corrections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import nan_to_null
from barwise.sources.tables import PANEL_COLUMNS, PRICE_COLUMNS

REQUIRED_BAR_COLUMNS = ["date", "ticker", "close", "loaded_at"]


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail at once, before any job runs, when ``df`` lacks a needed column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing columns {missing}; has {df.columns}")


def clean_bars(bars: DataFrame) -> DataFrame:
    """Landed bars with NaN prices read as NULL; absent price columns become NULL."""
    require_columns(bars, REQUIRED_BAR_COLUMNS, "price bars")
    cols: list[Column] = []
    for name in bars.columns:
        if name in PRICE_COLUMNS:
            cols.append(nan_to_null(F.col(name).cast("double")).alias(name))
        else:
            cols.append(F.col(name))
    for name in PRICE_COLUMNS + ["volume"]:
        if name not in bars.columns:
            kind = "bigint" if name == "volume" else "double"
            cols.append(F.lit(None).cast(kind).alias(name))
    return bars.select(*cols)


TIE_BREAK_COLUMNS = ["open", "high", "low", "adj_close", "volume"]


def _latest_first(columns: list[str] | None = None) -> list[Column]:
    # Latest load wins; ties go to the larger close.  Rows that tie on both are ordered
    # by their remaining values (non-null and larger first), so the choice never
    # depends on arrival order.
    rest = [c for c in TIE_BREAK_COLUMNS if columns is None or c in columns]
    return [F.col("date").asc(), F.col("loaded_at").desc(), F.col("close").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in rest
    ]


def price_panel(bars: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The cleaned panel ``date, ticker, open, high, low, close, adj_close, volume``.

    ``columns`` selects a subset (``date``, ``ticker`` and ``close`` are always kept).
    Law: no two rows share (ticker, date) and every close is positive.
    """
    keep = PANEL_COLUMNS if columns is None else [c for c in PANEL_COLUMNS if c in {"date", "ticker", "close", *columns}]
    # Tied rows agree on the close, so a job that needs no more reads no more.  Any other
    # value must come from the same row in every job, so then all columns break the tie.
    judged = keep if set(keep) == {"date", "ticker", "close"} else PANEL_COLUMNS
    distinct_rows = clean_bars(bars).select(*judged, "loaded_at").distinct()
    w = Window.partitionBy("ticker").orderBy(*_latest_first(judged))
    chosen = distinct_rows.withColumn("_first", F.coalesce(F.lag("date").over(w) != F.col("date"), F.lit(True)))
    return chosen.filter(F.col("_first") & F.col("close").isNotNull() & (F.col("close") > 0)).select(*keep)


def marked_rows(bars: DataFrame) -> DataFrame:
    """Each distinct landed row once, with ``_copies`` (how many times it landed) and
    ``_kept`` (true for the one row the panel keeps per (ticker, date)).

    Identical rows are counted by a grouping on every column, which pre-aggregates in
    each map task, so a row repeated across a large share of the table reaches one
    reducer as a count, never as its copies.  The window by ticker then orders the
    distinct rows of each date (whole rows included, see :func:`_latest_first`).  The
    panel, its quarantine and its quality report all derive from this one table.
    """
    cleaned = clean_bars(bars)
    counted = cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Any other columns (such as the source) close the order, so which of two rows that
    # agree on every value is kept never depends on arrival order.
    others = [F.col(c).asc() for c in cleaned.columns if c not in PANEL_COLUMNS and c != "loaded_at"]
    w = Window.partitionBy("ticker").orderBy(*_latest_first(PANEL_COLUMNS), *others)
    return counted.withColumn("_kept", F.coalesce(F.lag("date").over(w) != F.col("date"), F.lit(True)))


def panel_from_marked(marked: DataFrame) -> DataFrame:
    """The cleaned panel from :func:`marked_rows`: kept rows with a positive close."""
    usable = F.col("_kept") & F.col("close").isNotNull() & (F.col("close") > 0)
    return marked.filter(usable).select(*PANEL_COLUMNS)


def quarantine_from_marked(marked: DataFrame) -> DataFrame:
    """Dropped rows from :func:`marked_rows`: each distinct row once with ``copies`` and a
    ``reason``.  A kept row's surplus copies are superseded, and the kept row itself is
    dropped when its close is missing or not positive."""
    columns = [c for c in marked.columns if c not in ("_copies", "_kept")]
    surplus = F.when(F.col("_kept"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    bad_close = F.when(F.col("close").isNull(), F.lit("missing close")).when(
        F.col("close") <= 0, F.lit("non-positive close")
    )
    outcomes = F.array(
        F.struct(surplus.alias("copies"), F.lit("superseded or repeated").alias("reason")),
        F.struct(F.when(F.col("_kept") & bad_close.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
                 .alias("copies"), bad_close.alias("reason")),
    )
    exploded = marked.select(*columns, F.explode(outcomes).alias("_o"))
    return exploded.filter(F.col("_o.copies") > 0).select(
        *columns, F.col("_o.copies").cast("bigint").alias("copies"), F.col("_o.reason").alias("reason")
    )


def report_from_marked(marked: DataFrame) -> DataFrame:
    """Per ticker quality report from :func:`marked_rows` (see :func:`validation_report`)."""
    copies = F.col("_copies")
    per_date = marked.groupBy("ticker", "date").agg(
        F.sum(copies).alias("n"),
        F.sum(F.when(F.col("close").isNull(), copies).otherwise(0)).alias("null_close"),
        F.sum(F.when(F.col("close") <= 0, copies).otherwise(0)).alias("nonpositive_close"),
        F.sum(F.when(F.col("volume").isNull(), copies).otherwise(0)).alias("null_volume"),
        F.max(F.col("_kept") & F.col("close").isNotNull() & (F.col("close") > 0)).alias("usable"),
    )
    return per_date.groupBy("ticker").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("dates"),
        F.count_if(F.col("n") >= 2).alias("repeated_dates"),
        F.sum("null_close").cast("bigint").alias("null_close"),
        F.sum("nonpositive_close").cast("bigint").alias("nonpositive_close"),
        F.sum("null_volume").cast("bigint").alias("null_volume"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("usable")).alias("usable_rows"),
    )


def load_history(bars: DataFrame) -> DataFrame:
    """What each day's load did to the panel: ``load_date, landed_rows, added, removed,
    changed, panel_rows``.

    A later load always beats an earlier one, so the panel's row for a (ticker, date)
    after a load is the best row of that load alone, and one comparison with the load
    before tells whether it was added, removed or given another close.
    """
    best = F.max(F.struct("loaded_at", "close"))["close"]
    loads = clean_bars(bars).groupBy("ticker", "date", F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("landed"), F.when(best > 0, best).alias("now")
    )
    before = F.lag("now").over(Window.partitionBy("ticker", "date").orderBy("load_date"))
    now, old = F.col("now"), F.col("before")
    per_load = loads.withColumn("before", before).groupBy("load_date").agg(
        F.sum("landed").alias("landed_rows"),
        F.count_if(old.isNull() & now.isNotNull()).alias("added"),
        F.count_if(old.isNotNull() & now.isNull()).alias("removed"),
        F.count_if(old != now).alias("changed"),
    )
    # One row per load date, so this window's table grows with the calendar only.
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_load.withColumn("panel_rows", F.sum(F.col("added") - F.col("removed")).over(so_far))


def quarantined_bars(bars: DataFrame) -> DataFrame:
    """Landed rows the panel does not keep: each distinct row once, with ``copies`` (how
    many of its copies were dropped) and a ``reason`` (see :func:`marked_rows`)."""
    return quarantine_from_marked(marked_rows(bars))


def validation_report(bars: DataFrame) -> DataFrame:
    """Per distinct ticker: row counts, repeated dates, missing and non-positive closes,
    missing volumes, date range and the rows the panel keeps.

    Law: ``usable_rows <= dates <= rows``.  One pass: repeated rows are counted on the
    map side (:func:`marked_rows`) and the report aggregates those counts.
    """
    return report_from_marked(marked_rows(bars))
