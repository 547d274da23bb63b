"""Keeping a stored panel fresh: which tickers to refetch, refetching them, serving ranges.

A stored ticker is *fresh* for a request when it was loaded within the request's time
to live and its stored dates envelop the requested range.  Only the first and last
stored dates are compared, so inner gaps pass.  "Now" is the request's own
``requested_at``, never the clock of the machine that runs the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.windows import first_per_key

from barwise.sources.tables import PANEL_COLUMNS

MICROS_PER_HOUR = 3_600_000_000


def valid_requests(requests: DataFrame, need_tickers: bool = False) -> DataFrame:
    """Requests whose range is not reversed (and, if asked, that list a ticker)."""
    ok = F.col("end_date") >= F.col("start_date")
    if need_tickers:
        ok = ok & (F.size("tickers") > 0)
    return requests.filter(ok)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """``request_id, reason`` of requests that cannot be served."""
    reason = F.when(F.col("end_date") < F.col("start_date"), F.lit("end date before start date")).when(
        F.size("tickers") == 0, F.lit("no tickers requested")
    )
    return requests.select("request_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def request_tickers(requests: DataFrame) -> DataFrame:
    """One row per request and distinct requested ticker."""
    return requests.select(
        "request_id", "requested_at", "start_date", "end_date", "ttl_hours",
        F.explode(F.array_distinct("tickers")).alias("ticker"),
    )


def requested_only(rows: DataFrame, requests: DataFrame, need_tickers: bool = False) -> DataFrame:
    """``rows`` of tickers that some valid request lists (a left semi join on ticker).

    Requests name few tickers, so placing this before any per-ticker work (the panel's
    deduplication, the coverage aggregate) keeps every other ticker's rows out of the
    shuffle; adaptive execution broadcasts the requested set when it is small.
    """
    wanted = request_tickers(valid_requests(requests, need_tickers)).select("ticker").distinct()
    return rows.join(wanted, "ticker", "left_semi")


def stored_coverage(stored: DataFrame) -> DataFrame:
    """``ticker, first_date, last_date, last_loaded_at`` of stored rows with a close."""
    usable = stored.filter(F.col("close").isNotNull() & ~F.isnan("close"))
    return usable.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def refresh_plan(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Per valid request and ticker: ``status`` is hit, missing, expired or uncovered."""
    wanted = request_tickers(valid_requests(requests))
    cov = stored_coverage(requested_only(stored, requests))
    joined = wanted.join(cov, "ticker", "left")
    age = F.timestamp_diff("MICROSECOND", F.col("last_loaded_at"), F.col("requested_at"))
    expired = F.col("ttl_hours").isNotNull() & (age > F.col("ttl_hours") * MICROS_PER_HOUR)
    uncovered = (F.col("first_date") > F.col("start_date")) | (F.col("last_date") < F.col("end_date"))
    status = (
        F.when(F.col("first_date").isNull(), F.lit("missing"))
        .when(expired, F.lit("expired"))
        .when(uncovered, F.lit("uncovered"))
        .otherwise(F.lit("hit"))
    )
    return joined.select("request_id", "ticker", status.alias("status"), "first_date", "last_date",
                         "last_loaded_at")


def select_prices(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Panel rows of each valid request's tickers within its inclusive date range."""
    wanted = request_tickers(valid_requests(requests, need_tickers=True)).select(
        "request_id", "ticker", "start_date", "end_date"
    )
    rows = panel.join(wanted, "ticker").filter(F.col("date").between(F.col("start_date"), F.col("end_date")))
    return rows.select("request_id", *PANEL_COLUMNS)


def stale_tickers(plan: DataFrame) -> DataFrame:
    """Tickers that some request found not fresh."""
    return plan.filter(F.col("status") != "hit").select("ticker").distinct()


def latest_upstream_bars(upstream: DataFrame) -> DataFrame:
    """One upstream bar per (ticker, date): the latest download, then the larger close."""
    order = [F.col("download_id").desc()] + [
        F.col(c).desc_nulls_last() for c in ["close", "open", "high", "low", "adj_close", "volume"]
    ]
    return first_per_key(upstream, ["ticker", "date"], order).select(*PANEL_COLUMNS)
