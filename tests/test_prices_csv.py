"""Reading and canonicalising long price panels."""

from __future__ import annotations

import datetime
import os

import pytest

from barwise.plans.common import panel_of
from barwise.sources.prices import canonical_name, canonicalise_prices, read_price_csv, write_price_csv


def test_names():
    assert canonical_name("Adj Close") == "adj_close"
    assert canonical_name(" Index ") == "date"
    assert canonical_name("Volume") == "volume"


def test_csv_in_any_order_with_dirty_values(spark, scratch):
    # Made-up rows: reordered columns, NaN and blank closes, a stamp with an offset.
    text = "\n".join([
        "Close,Ticker,Date,Volume,Open",
        "10.5,AAA,2024-01-02,100,10.0",
        "NaN,AAA,2024-01-03,100,10.0",
        ",AAA,2024-01-04,100,10.0",
        "11.25,AAA,2024-01-05 00:00:00-05:00,1e3,11.0",
        "7,BBB,2024-01-02,n/a,",
    ])
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/prices.csv", "w") as fh:
        fh.write(text + "\n")
    got = sorted(read_price_csv(spark, f"{scratch}/in").collect(), key=lambda r: (r.ticker, r.date))
    assert [(r.ticker, r.date, r.close, r.adj_close, r.volume, r.open) for r in got] == [
        ("AAA", datetime.date(2024, 1, 2), 10.5, 10.5, 100, 10.0),
        ("AAA", datetime.date(2024, 1, 5), 11.25, 11.25, 1000, 11.0),
        ("BBB", datetime.date(2024, 1, 2), 7.0, 7.0, None, None),
    ]
    assert all(r.high is None and r.low is None for r in got)


def test_missing_ticker_fails_at_once(spark):
    frame = spark.createDataFrame([(datetime.date(2024, 1, 2), 1.0)], "Date DATE, Close DOUBLE")
    with pytest.raises(ValueError, match="ticker"):
        canonicalise_prices(frame)


def test_panel_round_trip(spark, small, scratch):
    panel = panel_of(spark, small)
    write_price_csv(panel, f"{scratch}/panel")
    back = read_price_csv(spark, f"{scratch}/panel")
    assert back.dtypes == panel.dtypes
    assert back.exceptAll(panel).count() == 0 and panel.exceptAll(back).count() == 0


def test_tickers_come_back_as_written(spark, scratch):
    # Made-up names that a CSV reader may change.
    names = ["007", "NA", "", " pad ", 'a "b", c', "two\nlines", "back\\slash", "ÄÖ", "x"]
    panel = spark.createDataFrame([(datetime.date(2024, 1, 2), n, 1.1, 1.2, 0.1 + 0.2, 1.4, None, 2**53 + 1) for n in names],
                                  "date date, ticker string, open double, high double, low double, close double, adj_close double, volume bigint")
    write_price_csv(panel, f"{scratch}/panel")
    assert sorted(map(tuple, read_price_csv(spark, f"{scratch}/panel").collect()), key=str) == sorted(map(tuple, panel.collect()), key=str)
