"""Landed vendor downloads (wide or flat) reshaped into canonical long bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import nan_to_null
from barwise.functions.windows import first_per_key

VENDOR_BAR_COLUMNS = ["download_id", "date", "ticker", "open", "high", "low", "close", "adj_close", "volume"]


def _quotes(vendor_rows: DataFrame) -> DataFrame:
    """One row per quote element, with the number of distinct requested tickers."""
    return vendor_rows.select(
        "download_id",
        "shape",
        "requested",
        F.size(F.array_distinct("requested")).alias("_n_requested"),
        F.col("Date"),
        F.explode("quotes").alias("q"),
    )


def normalise_vendor_download(vendor_rows: DataFrame) -> DataFrame:
    """Canonical bars ``download_id, date, ticker, open, high, low, close, adj_close, volume``.

    Wide downloads keep the elements whose ticker was requested.  A flat download names
    no ticker in its element and is labelled with its single requested ticker; flat
    downloads that requested several (or none) yield nothing.  The date is the wall-clock
    date of the vendor timestamp.  NaN reads as NULL, a missing adjusted close takes the
    close, rows without a close are dropped, and a key repeated within a download keeps
    the element with the larger close.
    """
    q = _quotes(vendor_rows)
    wide = F.col("shape") == "wide"
    flat = (F.col("shape") == "flat") & (F.col("_n_requested") == 1)
    ticker = F.when(wide, F.col("q.ticker")).when(flat, F.col("requested")[0])
    keep = (wide & F.array_contains("requested", F.col("q.ticker"))) | flat
    close = nan_to_null(F.col("q.Close"))
    bars = q.filter(keep).select(
        "download_id",
        F.to_date("Date").alias("date"),
        ticker.alias("ticker"),
        nan_to_null(F.col("q.Open")).alias("open"),
        nan_to_null(F.col("q.High")).alias("high"),
        nan_to_null(F.col("q.Low")).alias("low"),
        close.alias("close"),
        F.coalesce(nan_to_null(F.col("q.`Adj Close`")), close).alias("adj_close"),
        F.round(nan_to_null(F.col("q.Volume"))).cast("bigint").alias("volume"),
    ).filter(F.col("close").isNotNull() & F.col("ticker").isNotNull())
    order = [F.col(c).desc_nulls_last() for c in ["close", "open", "high", "low", "adj_close", "volume"]]
    return first_per_key(bars, ["download_id", "ticker", "date"], order).select(*VENDOR_BAR_COLUMNS)


def rejected_downloads(vendor_rows: DataFrame) -> DataFrame:
    """``download_id, reason`` of flat downloads that cannot be labelled with one ticker."""
    flat = vendor_rows.filter(F.col("shape") == "flat").select(
        "download_id", F.size(F.array_distinct("requested")).alias("n")
    )
    return flat.filter(F.col("n") != 1).groupBy("download_id").agg(
        F.when(F.max("n") > 1, F.lit("flat download requested several tickers"))
        .otherwise(F.lit("flat download requested no ticker"))
        .alias("reason")
    )


def missing_tickers(vendor_rows: DataFrame) -> DataFrame:
    """``download_id, ticker``: requested tickers a wide download never returned.

    Quote elements count even when their close is NaN.
    """
    wide = vendor_rows.filter(F.col("shape") == "wide")
    requested = wide.select("download_id", F.explode("requested").alias("ticker")).distinct()
    returned = wide.select("download_id", F.explode("quotes.ticker").alias("ticker")).filter(
        F.col("ticker").isNotNull()
    ).distinct()
    return requested.join(returned, ["download_id", "ticker"], "left_anti")
