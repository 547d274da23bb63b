"""Ingest jobs: the stored panel, its quality report, vendor files, pages, CSV lines, refreshes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.aggregates import sector_totals
from barwise.plans.common import PANEL_SQL, panel_of
from barwise.session import scratch_path
from barwise.sources import constituents, refresh, vendor
from barwise.sources.panel import (
    load_history,
    marked_rows,
    panel_from_marked,
    price_panel,
    quarantine_from_marked,
    report_from_marked,
    validation_report,
)
from barwise.sources.panel import quarantined_bars as quarantined_bars_of
from barwise.sources.sector_lines import parse_sector_lines
from barwise.sources.tables import PANEL_COLUMNS, read_table

PANEL_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])


@dataclass
class PanelFiles:
    panel: str
    quarantine: str
    report: str


def read_stored_panel(spark: SparkSession, path: str) -> DataFrame:
    """A stored panel (Parquet partitioned by ticker), with tickers read as exact strings."""
    stored = spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)
    # An empty ticker's folder is read as NULL; a ticker is never NULL.
    return stored.withColumn("ticker", F.coalesce("ticker", F.lit("")))


def write_stored_panel(bars: DataFrame, path: str) -> None:
    """Writes the cleaned panel of ``bars`` to ``path``, partitioned by ticker.

    The panel is hash-partitioned by ticker before the write, so each ticker's folder
    is written by one task instead of one file per task and ticker.
    """
    price_panel(bars).repartition("ticker").write.mode("overwrite").partitionBy("ticker").parquet(path)


def write_panel(bars: DataFrame, out_dir: str) -> PanelFiles:
    """Cleans landed bars into ``out_dir``: the panel partitioned by ticker, the dropped
    rows with their reason, and the per-ticker validation report.

    Every output is overwritten as a whole, so a rerun after a stop leaves the same
    tables.
    """
    files = PanelFiles(f"{out_dir}/panel", f"{out_dir}/quarantine", f"{out_dir}/report")
    # The landed bars are read and shuffled once: every output derives from the stored
    # table of distinct rows with their copy counts and kept flags.
    marked_path = f"{out_dir}/marked"
    marked_rows(bars).write.mode("overwrite").parquet(marked_path)
    marked = bars.sparkSession.read.parquet(marked_path)
    (panel_from_marked(marked).repartition("ticker").write.mode("overwrite")
     .partitionBy("ticker").parquet(files.panel))
    quarantine_from_marked(marked).write.mode("overwrite").parquet(files.quarantine)
    report_from_marked(marked).write.mode("overwrite").parquet(files.report)
    return files


def load_price_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the cleaned panel, quarantine and report; returns the stored panel."""
    files = write_panel(read_table(spark, base_dir, "price_bars"), scratch_path(spark, "panel"))
    return read_stored_panel(spark, files.panel)


def quarantined_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bars the cleaned panel drops, each distinct row once with the number of
    its dropped ``copies`` and the ``reason``: superseded or repeated, missing close, or
    non-positive close."""
    return quarantined_bars_of(read_table(spark, base_dir, "price_bars"))


def panel_load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load date: landed rows, panel rows added, removed and changed, and the panel's size."""
    return load_history(read_table(spark, base_dir, "price_bars"))


def validate_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ticker data quality report of the landed bars."""
    return validation_report(read_table(spark, base_dir, "price_bars"))


def normalise_vendor_download(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical long bars from the landed vendor downloads."""
    return vendor.normalise_vendor_download(read_table(spark, base_dir, "vendor_rows"))


def rejected_vendor_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat downloads that requested several tickers (or none), by download id."""
    return vendor.rejected_downloads(read_table(spark, base_dir, "vendor_rows"))


def missing_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested tickers a wide vendor download never returned."""
    return vendor.missing_tickers(read_table(spark, base_dir, "vendor_rows"))


def refresh_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every (request, ticker) against the stored bars."""
    return refresh.refresh_plan(read_table(spark, base_dir, "refresh_requests"),
                                read_table(spark, base_dir, "price_bars"))


def rejected_refresh_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that cannot be served: reversed ranges or no tickers."""
    return refresh.rejected_requests(read_table(spark, base_dir, "refresh_requests"))


def select_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid request's tickers and date range served from the cleaned panel.

    Only requested tickers' bars are cleaned: deduplication is per (ticker, date), so
    dropping other tickers first changes nothing but the work.
    """
    requests = read_table(spark, base_dir, "refresh_requests")
    bars = refresh.requested_only(read_table(spark, base_dir, "price_bars"), requests, need_tickers=True)
    return refresh.select_prices(requests, price_panel(bars))


def refresh_store(spark: SparkSession, requests: DataFrame, stored_bars: DataFrame, upstream: DataFrame,
                  store: str) -> DataFrame:
    """Refreshes a stored panel (``store``, partitioned by ticker) and serves the requests.

    Tickers that a request finds missing, expired or uncovered are refetched from
    ``upstream`` (normalised vendor bars); their whole stored history is replaced by
    the upstream one, partition by partition.  The new rows are first written to a
    staging folder, so the store is never read and overwritten by the same job.
    Returns the requested ranges from the refreshed store.
    """
    plan = refresh.refresh_plan(requests, stored_bars)
    fresh = refresh.latest_upstream_bars(upstream.join(refresh.stale_tickers(plan), "ticker", "left_semi"))
    staging = f"{store}-staging"
    fresh.select(*PANEL_COLUMNS).write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).repartition("ticker").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ticker").parquet(store))
    return refresh.select_prices(requests, read_stored_panel(spark, store))


def refresh_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the cleaned panel, refreshes stale tickers from the vendor downloads and
    returns every request's range from the refreshed store."""
    bars = read_table(spark, base_dir, "price_bars")
    store = f"{scratch_path(spark, 'refresh')}/panel"
    write_stored_panel(bars, store)
    upstream = vendor.normalise_vendor_download(read_table(spark, base_dir, "vendor_rows"))
    requests = read_table(spark, base_dir, "refresh_requests")
    return refresh_store(spark, requests, bars, upstream, store)


def extract_constituents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index member rows parsed from the fetched constituent pages."""
    return constituents.extract_members(read_table(spark, base_dir, "constituent_pages"))


def constituent_page_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages without a member table or without member rows."""
    parsed = constituents.parse_member_pages(read_table(spark, base_dir, "constituent_pages"))
    return constituents.page_errors(parsed)


def sector_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """``symbol, sector`` from the constituent pages."""
    return constituents.sector_of_tickers(extract_constituents(spark, base_dir))


def sector_volume_from_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total volume per sector from the raw CSV lines, written as CSV with a header;
    returns the written totals."""
    totals = sector_totals(parse_sector_lines(read_table(spark, base_dir, "sector_lines")))
    root = scratch_path(spark, "sector-volume")
    totals.write.mode("overwrite").parquet(f"{root}/table")
    stored = spark.read.parquet(f"{root}/table")
    write_sector_volume_csv(stored, f"{root}/csv")
    return stored


def write_sector_volume_csv(totals: DataFrame, path: str) -> None:
    """Writes sector totals as CSV with a header, sorted by sector (part files in order).

    Sector names keep their leading and trailing spaces.
    """
    (totals.orderBy("sector").write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def sector_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total panel volume per sector, sectors from the constituent pages."""
    rows = constituents.with_sector(panel_of(spark, base_dir, ["volume"]), sector_map(spark, base_dir))
    return sector_totals(rows)


def union_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned panel stacked with the normalised vendor bars, duplicates kept."""
    bars = normalise_vendor_download(spark, base_dir).drop("download_id")
    return panel_of(spark, base_dir).unionByName(bars.select(*PANEL_COLUMNS))


def run_sql(spark: SparkSession, panel: DataFrame, sql: str) -> DataFrame:
    """Runs user SQL with ``panel`` registered as the table ``prices``.

    The statement is Spark SQL; it goes through Catalyst like any other plan.
    """
    if not sql or not sql.strip():
        raise ValueError("empty SQL statement")
    panel.createOrReplaceTempView("prices")
    return spark.sql(sql)


EXAMPLE_USER_SQL = """
SELECT ticker, year(date) AS year, count(*) AS bars, min(close) AS low_close, max(close) AS high_close,
       sum(volume) AS volume
FROM prices
GROUP BY ticker, year(date)
"""


def sql_query(spark: SparkSession, base_dir: str, sql: str = EXAMPLE_USER_SQL) -> DataFrame:
    """User SQL over the cleaned panel registered as ``prices`` (by default a yearly summary).

    An empty panel is an error.  One ticker with a priced bar nearly always settles that, so the
    whole panel isn't cleaned for it.
    """
    panel = panel_of(spark, base_dir)
    priced = read_table(spark, base_dir, "price_bars").filter("close > 0 AND NOT isnan(close)").select("ticker").first()
    if priced is None or (panel.filter(F.col("ticker") == priced["ticker"]).isEmpty() and panel.isEmpty()):
        raise ValueError("the price panel is empty: nothing to query")
    return run_sql(spark, panel, sql)


# The panel after each load is built from all rows landed so far and compared with the one before.
PANEL_LOAD_HISTORY_SQL = """
WITH bars AS (
  SELECT ticker, date, loaded_at, CAST(loaded_at AS DATE) AS landed,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM price_bars
),
loads AS (SELECT landed AS load_date, count(*) AS landed_rows, lag(landed) OVER (ORDER BY landed) AS earlier
          FROM bars GROUP BY landed),
panels AS (
  SELECT load_date, ticker, date, close FROM (
    SELECT l.load_date, b.ticker, b.date, b.close,
           row_number() OVER (PARTITION BY l.load_date, b.ticker, b.date
                              ORDER BY b.loaded_at DESC, b.close DESC NULLS LAST) AS place
    FROM loads l JOIN bars b ON b.landed <= l.load_date)
  WHERE place = 1 AND close > 0
),
steps AS (
  SELECT l.load_date, p.close AS now, NULL AS old FROM loads l JOIN panels p USING (load_date)
  WHERE NOT EXISTS (SELECT 1 FROM panels o WHERE o.load_date = l.earlier AND o.ticker = p.ticker AND o.date = p.date)
  UNION ALL
  SELECT l.load_date, p.close, o.close FROM loads l JOIN panels o ON o.load_date = l.earlier
  LEFT JOIN panels p ON p.load_date = l.load_date AND p.ticker = o.ticker AND p.date = o.date
)
SELECT l.load_date, l.landed_rows,
       count(*) FILTER (WHERE s.now IS NOT NULL AND s.old IS NULL) AS added,
       count(*) FILTER (WHERE s.now IS NULL AND s.old IS NOT NULL) AS removed,
       count(*) FILTER (WHERE s.now <> s.old) AS changed,
       count(s.now) AS panel_rows
FROM loads l LEFT JOIN steps s USING (load_date) GROUP BY ALL
"""

LOAD_PRICE_PANEL_SQL = "WITH " + PANEL_SQL + "\nSELECT * FROM panel"

VALIDATE_PRICES_SQL = "WITH " + PANEL_SQL + """,
b AS (SELECT ticker, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume FROM price_bars),
d AS (SELECT ticker, date, count(*) AS n, count(*) FILTER (WHERE close IS NULL) AS null_close,
             count(*) FILTER (WHERE close <= 0) AS nonpositive_close,
             count(*) FILTER (WHERE volume IS NULL) AS null_volume
      FROM b GROUP BY ticker, date),
u AS (SELECT ticker, count(*) AS usable_rows FROM panel GROUP BY ticker)
SELECT d.ticker, CAST(sum(n) AS BIGINT) AS rows, count(*) AS dates,
       count(*) FILTER (WHERE n >= 2) AS repeated_dates,
       CAST(sum(null_close) AS BIGINT) AS null_close, CAST(sum(nonpositive_close) AS BIGINT) AS nonpositive_close,
       CAST(sum(null_volume) AS BIGINT) AS null_volume, min(date) AS first_date, max(date) AS last_date,
       CAST(coalesce(max(u.usable_rows), 0) AS BIGINT) AS usable_rows
FROM d LEFT JOIN u ON u.ticker = d.ticker GROUP BY d.ticker
"""

VENDOR_BARS_SQL = """
q AS (
  SELECT download_id, shape, requested, len(list_distinct(requested)) AS n_req, "Date" AS ts, unnest(quotes) AS q
  FROM vendor_rows
),
e AS (
  SELECT download_id, CAST(ts AS DATE) AS date,
         CASE WHEN shape = 'wide' THEN q.ticker WHEN shape = 'flat' AND n_req = 1 THEN requested[1] END AS ticker,
         CASE WHEN isnan(q.Open) THEN NULL ELSE q.Open END AS open,
         CASE WHEN isnan(q.High) THEN NULL ELSE q.High END AS high,
         CASE WHEN isnan(q.Low) THEN NULL ELSE q.Low END AS low,
         CASE WHEN isnan(q."Close") THEN NULL ELSE q."Close" END AS close,
         CASE WHEN isnan(q."Adj Close") THEN NULL ELSE q."Adj Close" END AS adj,
         CAST(round(CASE WHEN isnan(q.Volume) THEN NULL ELSE q.Volume END) AS BIGINT) AS volume
  FROM q
  WHERE (shape = 'wide' AND list_contains(requested, q.ticker)) OR (shape = 'flat' AND n_req = 1)
),
vendor_bars AS (
  SELECT download_id, date, ticker, open, high, low, close, coalesce(adj, close) AS adj_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY download_id, ticker, date ORDER BY close DESC) AS rn
    FROM e WHERE close IS NOT NULL AND ticker IS NOT NULL) x
  WHERE rn = 1
)"""

NORMALISE_VENDOR_DOWNLOAD_SQL = "WITH " + VENDOR_BARS_SQL + "\nSELECT * FROM vendor_bars"

MISSING_TICKERS_SQL = """
WITH w AS (SELECT * FROM vendor_rows WHERE shape = 'wide'),
req AS (SELECT DISTINCT download_id, unnest(requested) AS ticker FROM w),
ret AS (SELECT DISTINCT download_id, unnest(quotes).ticker AS ticker FROM w)
SELECT download_id, ticker FROM req
WHERE NOT EXISTS (SELECT 1 FROM ret WHERE ret.download_id = req.download_id AND ret.ticker = req.ticker)
"""

REFRESH_PLAN_SQL = """
WITH cov AS (
  SELECT ticker, min(date) AS first_date, max(date) AS last_date, max(loaded_at) AS last_loaded_at
  FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY ticker
),
rt AS (
  SELECT DISTINCT request_id, requested_at, start_date, end_date, ttl_hours, unnest(tickers) AS ticker
  FROM refresh_requests WHERE end_date >= start_date
)
SELECT rt.request_id, rt.ticker,
       CASE WHEN cov.first_date IS NULL THEN 'missing'
            WHEN rt.ttl_hours IS NOT NULL
             AND date_diff('microsecond', cov.last_loaded_at, rt.requested_at) > rt.ttl_hours * 3600000000
              THEN 'expired'
            WHEN cov.first_date > rt.start_date OR cov.last_date < rt.end_date THEN 'uncovered'
            ELSE 'hit' END AS status,
       cov.first_date, cov.last_date, cov.last_loaded_at
FROM rt LEFT JOIN cov ON cov.ticker = rt.ticker
"""

SELECT_PRICES_SQL = "WITH " + PANEL_SQL + """,
rt AS (SELECT DISTINCT request_id, start_date, end_date, unnest(tickers) AS ticker
       FROM refresh_requests WHERE end_date >= start_date AND len(tickers) > 0)
SELECT rt.request_id, p.date, p.ticker, p.open, p.high, p.low, p.close, p.adj_close, p.volume
FROM rt JOIN panel p ON p.ticker = rt.ticker AND p.date BETWEEN rt.start_date AND rt.end_date
"""

UNION_PANELS_SQL = "WITH " + PANEL_SQL + ", " + VENDOR_BARS_SQL + """
SELECT * FROM panel
UNION ALL
SELECT date, ticker, open, high, low, close, adj_close, volume FROM vendor_bars
"""

QUARANTINED_BARS_SQL = """
WITH b AS (
  SELECT date, ticker,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume, loaded_at, source
  FROM price_bars),
c AS (
  SELECT date, ticker, open, high, low, close, adj_close, volume, loaded_at, source, count(*) AS copies
  FROM b GROUP BY date, ticker, open, high, low, close, adj_close, volume, loaded_at, source),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ticker, date
                               ORDER BY loaded_at DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                                        high DESC NULLS LAST, low DESC NULLS LAST,
                                        adj_close DESC NULLS LAST, volume DESC NULLS LAST, source) AS rn
  FROM c)
SELECT date, ticker, open, high, low, close, adj_close, volume, loaded_at, source,
       CASE WHEN rn = 1 THEN copies - 1 ELSE copies END AS copies, 'superseded or repeated' AS reason
FROM r WHERE (CASE WHEN rn = 1 THEN copies - 1 ELSE copies END) > 0
UNION ALL
SELECT date, ticker, open, high, low, close, adj_close, volume, loaded_at, source, CAST(1 AS BIGINT) AS copies,
       CASE WHEN close IS NULL THEN 'missing close' ELSE 'non-positive close' END AS reason
FROM r WHERE rn = 1 AND (close IS NULL OR close <= 0)
"""

REJECTED_REFRESH_REQUESTS_SQL = """
SELECT request_id,
       CASE WHEN end_date < start_date THEN 'end date before start date' ELSE 'no tickers requested' END AS reason
FROM refresh_requests WHERE end_date < start_date OR len(tickers) = 0
"""

REJECTED_VENDOR_DOWNLOADS_SQL = """
SELECT download_id,
       CASE WHEN max(len(list_distinct(requested))) > 1 THEN 'flat download requested several tickers'
            ELSE 'flat download requested no ticker' END AS reason
FROM vendor_rows WHERE shape = 'flat' AND len(list_distinct(requested)) <> 1
GROUP BY download_id
"""
