"""Building small panels for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

START = datetime.date(2024, 1, 1)


def day(i: int) -> datetime.date:
    return START + datetime.timedelta(days=i)


def close_panel(spark: SparkSession, series: dict[str, list[float]]) -> DataFrame:
    """``date, ticker, close`` with consecutive dates per ticker."""
    rows = [(day(i), t, float(c)) for t, closes in series.items() for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "date DATE, ticker STRING, close DOUBLE")


def return_rows(spark: SparkSession, series: dict[str, list[float]]) -> DataFrame:
    """``date, ticker, ret`` with consecutive dates per ticker."""
    rows = [(day(i), t, float(r)) for t, rets in series.items() for i, r in enumerate(rets)]
    return spark.createDataFrame(rows, "date DATE, ticker STRING, ret DOUBLE")
