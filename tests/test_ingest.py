"""Cleaning, reshaping and parsing of landed inputs."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from barwise.plans import ingest
from barwise.sources import constituents, refresh, vendor
from barwise.sources.panel import price_panel, validation_report
from barwise.sources.sector_lines import parse_sector_lines

T0 = datetime.datetime(2024, 1, 2, 18, 0)
BAR_SCHEMA = ("date DATE, ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, "
              "volume BIGINT, loaded_at TIMESTAMP_NTZ, source STRING")


def _bar(d, t, close, loaded, volume=100):
    return (d, t, close, close, close, close, close, volume, loaded, "eod_feed")


def test_panel_keeps_latest_load_and_drops_bad_closes(spark):
    d1, d2, d3 = (datetime.date(2024, 1, i) for i in (2, 3, 4))
    later = T0 + datetime.timedelta(days=5)
    rows = [
        _bar(d1, "AAA", 10.0, T0), _bar(d1, "AAA", 10.0, T0),        # exact repeat
        _bar(d2, "AAA", 11.0, T0), _bar(d2, "AAA", 12.0, later),     # correction loaded later
        _bar(d3, "AAA", float("nan"), T0),                            # NaN close
        _bar(d3, "BBB", -1.0, T0), _bar(d3, "BBB ", 5.0, T0),         # negative close; ticker with a space
    ]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    got = sorted((r.ticker, str(r.date), r.close) for r in price_panel(bars).collect())
    assert got == [("AAA", "2024-01-02", 10.0), ("AAA", "2024-01-03", 12.0), ("BBB ", "2024-01-04", 5.0)]
    report = {r.ticker: r for r in validation_report(bars).collect()}
    assert report["AAA"].rows == 5 and report["AAA"].dates == 3 and report["AAA"].repeated_dates == 2
    assert report["AAA"].null_close == 1 and report["AAA"].usable_rows == 2
    assert report["BBB"].nonpositive_close == 1 and report["BBB"].usable_rows == 0


def test_stored_panel_rerun_gives_same_table(spark, small, scratch):
    bars = spark.read.parquet(os.path.join(small, "price_bars.parquet"))
    first = ingest.write_panel(bars, scratch)
    a = ingest.read_stored_panel(spark, first.panel).orderBy("ticker", "date").collect()
    ingest.write_panel(bars, scratch)
    b = ingest.read_stored_panel(spark, first.panel).orderBy("ticker", "date").collect()
    assert a == b and len(a) == price_panel(bars).count()
    dropped = spark.read.parquet(first.quarantine).agg({"copies": "sum"}).first()[0]
    assert dropped + len(a) == bars.count()


VENDOR_SCHEMA = ("download_id BIGINT, shape STRING, requested ARRAY<STRING>, Date TIMESTAMP_NTZ, "
                 "quotes ARRAY<STRUCT<ticker: STRING, Open: DOUBLE, High: DOUBLE, Low: DOUBLE, Close: DOUBLE, "
                 "`Adj Close`: DOUBLE, Volume: DOUBLE>>")


def _q(t, close, adj=None, volume=10.4):
    return (t, close, close, close, close, adj, volume)


def test_vendor_shapes(spark):
    ts = datetime.datetime(2024, 1, 2, 5, 0)
    rows = [
        (1, "wide", ["AAA", "BBB", "ZZZ"], ts, [_q("AAA", 10.0), _q("BBB", float("nan")), _q("CCC", 3.0)]),
        (1, "wide", ["AAA", "BBB", "ZZZ"], ts + datetime.timedelta(days=1), [_q("AAA", 11.0, 10.5)]),
        (2, "flat", ["DDD"], ts, [_q(None, 7.0)]),
        (3, "flat", ["EEE", "FFF", "GGG"], ts, [_q(None, 8.0)]),
    ]
    raw = spark.createDataFrame(rows, VENDOR_SCHEMA)
    bars = {(r.download_id, r.ticker, str(r.date)): r for r in vendor.normalise_vendor_download(raw).collect()}
    assert set(bars) == {(1, "AAA", "2024-01-02"), (1, "AAA", "2024-01-03"), (2, "DDD", "2024-01-02")}
    assert bars[(1, "AAA", "2024-01-02")].adj_close == 10.0 and bars[(1, "AAA", "2024-01-03")].adj_close == 10.5
    assert bars[(2, "DDD", "2024-01-02")].volume == 10
    assert [r.download_id for r in vendor.rejected_downloads(raw).collect()] == [3]
    missing = sorted((r.download_id, r.ticker) for r in vendor.missing_tickers(raw).collect())
    assert missing == [(1, "ZZZ")]


# A made-up member page: a navigation table first, then the member table.
PAGE = """<html><body><table class="navbox"><tr><th>See also</th></tr><tr><td>a</td><td>b</td>
<td>c</td><td>d</td></tr></table>
<table class="sortable wikitable" id="constituents"><tbody>
<tr><th>Symbol</th><th>Security</th><th>Sector</th><th>Sub-Industry</th><th>HQ</th></tr>
<tr><td><a href="x">QVLT</a></td><td>Quillvolt Ltd.</td><td>Utilities</td><td>Tidal Power</td><td>Orn</td></tr>
<tr><td>
  <a href="y">MZO.A</a>
 </td><td>Mezzo<br>Pianos</td><td>Leisure</td><td><table><tr><td>Strings &amp; Keys</td></tr></table></td><td>Ulm</td></tr>
<tr><td colspan="4">Note row</td></tr>
</tbody></table></body></html>"""


def test_member_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<html><p>No table here</p></html>")],
                                  "page_id BIGINT, html STRING")
    parsed = constituents.parse_member_pages(pages)
    rows = [tuple(r) for r in constituents.extract_members(pages).orderBy("symbol").collect()]
    assert rows == [
        (1, "MZO-A", "MezzoPianos", "Leisure", "Strings & Keys"),
        (1, "QVLT", "Quillvolt Ltd.", "Utilities", "Tidal Power"),
    ]
    assert [(r.page_id, r.error) for r in constituents.page_errors(parsed).collect()] == [(2, "no member table")]


def test_sector_lines(spark):
    lines = spark.createDataFrame(
        [(i, v) for i, v in enumerate([
            "date,ticker,sector,volume", "", "   ", "bad,row", "2023-05-04,AAA,Mining,320",
            '2023-05-04,BBB,"Mining",4e1', "2023-05-04,CCC,Retail, 61.5 ,extra", "2023-05-04,DDD,Retail,n/a",
            "2023-05-04,EEE,Retail,", "2023-05-04,FFF,mining,7", "2023-05-04,GGG,,3", '2023-05-04,HHH,"",2',
        ])],
        "line_id BIGINT, value STRING",
    )
    got = {r.sector: r.volume for r in ingest.sector_totals(parse_sector_lines(lines)).collect()}
    assert got == {"Mining": 360.0, "Retail": 61.5, "mining": 7.0, "": 5.0}


def test_refresh_plan_statuses(spark):
    stored = spark.createDataFrame(
        [_bar(datetime.date(2024, 1, 2) + datetime.timedelta(days=i), "AAA", 1.0, T0) for i in range(14)],
        BAR_SCHEMA,
    )
    req_schema = ("request_id BIGINT, requested_at TIMESTAMP_NTZ, tickers ARRAY<STRING>, start_date DATE, "
                  "end_date DATE, ttl_hours DOUBLE")
    jan = datetime.date(2024, 1, 2), datetime.date(2024, 1, 15)
    requests = spark.createDataFrame([
        (1, T0 + datetime.timedelta(hours=1), ["AAA", "AAA"], *jan, 24.0),
        (2, T0 + datetime.timedelta(hours=1), ["AAA"], datetime.date(2024, 1, 1), datetime.date(2024, 12, 31), None),
        (3, T0 + datetime.timedelta(hours=30), ["AAA", "NEW"], *jan, 24.0),
        (4, T0, ["AAA"], datetime.date(2024, 2, 1), datetime.date(2024, 1, 1), None),
        (5, T0 + datetime.timedelta(hours=24), ["AAA"], *jan, 24.0),
    ], req_schema)
    got = {(r.request_id, r.ticker): r.status for r in refresh.refresh_plan(requests, stored).collect()}
    assert got == {(1, "AAA"): "hit", (2, "AAA"): "uncovered", (3, "AAA"): "expired", (3, "NEW"): "missing",
                   (5, "AAA"): "hit"}
    rejected = {r.request_id for r in refresh.rejected_requests(requests).collect()}
    assert rejected == {4}


def test_refresh_replaces_stale_history(spark, small, scratch):
    out = ingest.refresh_prices(spark, small)
    assert set(out.columns) >= {"request_id", "ticker", "date", "close"}
    assert out.groupBy("request_id", "ticker", "date").count().filter(F.col("count") > 1).count() == 0


def test_sector_csv_keeps_spaces_and_header(spark, scratch):
    totals = spark.createDataFrame([(" Tech ", 1.5), ("health", 2.0)], "sector STRING, volume DOUBLE")
    ingest.write_sector_volume_csv(totals, f"{scratch}/csv")
    lines = []
    for name in sorted(os.listdir(f"{scratch}/csv")):
        if name.endswith(".csv"):
            with open(f"{scratch}/csv/{name}") as fh:
                lines += fh.read().splitlines()
    assert lines[0] == "sector,volume"
    assert " Tech ,1.5" in lines and "health,2.0" in lines


def test_quarantine_counts_copies_of_a_heavily_repeated_row(spark):
    # Made-up bars: one row landed 500 times, a correction, and a kept row with no close.
    rows = [(datetime.date(2024, 1, 2), "AAA", 10.0, T0)] * 500
    rows += [(datetime.date(2024, 1, 2), "AAA", 11.0, T0 + datetime.timedelta(days=1))]
    rows += [(datetime.date(2024, 1, 3), "AAA", float("nan"), T0)] * 2
    bars = spark.createDataFrame(rows, "date DATE, ticker STRING, close DOUBLE, loaded_at TIMESTAMP_NTZ")
    bars = bars.withColumn("source", F.lit("eod_feed")).repartition(7)
    got = sorted((str(r.date), r.close, r.copies, r.reason) for r in ingest.quarantined_bars_of(bars).collect())
    assert got == sorted([
        ("2024-01-02", 10.0, 500, "superseded or repeated"),
        ("2024-01-03", None, 1, "superseded or repeated"),
        ("2024-01-03", None, 1, "missing close"),
    ])


def test_panel_load_without_a_source_column(spark, scratch):
    # Made-up bars with only the required columns.
    rows = [(datetime.date(2024, 1, 2), "AAA", 10.0, T0)] * 3 + [(datetime.date(2024, 1, 3), "AAA", -1.0, T0)]
    bars = spark.createDataFrame(rows, "date DATE, ticker STRING, close DOUBLE, loaded_at TIMESTAMP_NTZ")
    files = ingest.write_panel(bars, f"{scratch}/load")
    panel = ingest.read_stored_panel(spark, files.panel).collect()
    assert [(r.ticker, r.close) for r in panel] == [("AAA", 10.0)]
    reasons = sorted((r.reason, r.copies) for r in spark.read.parquet(files.quarantine).collect())
    assert reasons == [("non-positive close", 1), ("superseded or repeated", 2)]
