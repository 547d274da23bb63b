"""Long price panels stored as CSV, and landed frames renamed to the panel's columns.

A landed frame may name its columns in any case, with spaces (``Adj Close``) or with
the date as ``index``; it may lack the adjusted close or the volume, carry NaN for
missing prices and hold dates as timestamps with a time or an offset.  Canonicalising
gives the panel's eight columns with fixed types: the adjusted close falls back to the
close, other absent columns are NULL, NaN is NULL, rows without a close are dropped
and the date is the wall-clock date of the stamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import nan_to_null
from barwise.sources.tables import PANEL_COLUMNS, PRICE_COLUMNS

REQUIRED_COLUMNS = ["date", "ticker", "close"]


def canonical_name(name: str) -> str:
    """``Adj Close`` -> ``adj_close``; ``index`` (a written date index) -> ``date``."""
    out = name.strip().lower().replace(" ", "_")
    return "date" if out == "index" else out


def _as_date(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.DateType):
        return c
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    # Text: the date part of ``YYYY-MM-DD[ HH:MM:SS[offset]]``, the wall-clock date.
    return F.to_date(F.substring(F.trim(c.cast("string")), 1, 10))


def _as_double(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.NumericType):
        return nan_to_null(c.cast("double"))
    return nan_to_null(F.trim(c.cast("string")).try_cast("double"))


def _as_whole(c: Column, kind: T.DataType) -> Column:
    """Whole numbers digit by digit, which a double can't hold beyond 2 ** 53; others rounded."""
    return F.coalesce(F.trim(c.cast("string")).try_cast("bigint"), F.round(_as_double(c, kind)).cast("bigint"))


def canonicalise_prices(frame: DataFrame) -> DataFrame:
    """``date, ticker, open, high, low, close, adj_close, volume`` from a landed frame.

    Fails at once when the date, ticker or close column is absent (after renaming).
    """
    renamed = frame.toDF(*[canonical_name(c) for c in frame.columns])
    kinds = {f.name: f.dataType for f in renamed.schema.fields}
    missing = [c for c in REQUIRED_COLUMNS if c not in kinds]
    if missing:
        raise ValueError(f"price frame lacks columns {missing}; has {frame.columns}")
    prices = {c: (_as_double(F.col(c), kinds[c]) if c in kinds else F.lit(None).cast("double"))
              for c in PRICE_COLUMNS}
    if "adj_close" not in kinds:
        prices["adj_close"] = prices["close"]
    volume = (_as_whole(F.col("volume"), kinds["volume"])
              if "volume" in kinds else F.lit(None).cast("bigint"))
    out = renamed.select(
        _as_date(F.col("date"), kinds["date"]).alias("date"),
        F.col("ticker").cast("string").alias("ticker"),
        *[prices[c].alias(c) for c in PRICE_COLUMNS],
        volume.alias("volume"),
    )
    return out.filter(F.col("close").isNotNull()).select(*PANEL_COLUMNS)


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """A long CSV panel with a header line, in any column order, canonicalised.

    Every column is read as text and cast by its name, so inference never guesses a
    type from a sample and a file's column order does not matter.  Quoted values may hold
    commas, line breaks and doubled quotes.  Every row has a ticker, so an empty one is
    an empty text, which Spark's reader doesn't tell from a missing value.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("multiLine", True).option("escape", '"')
    return canonicalise_prices(reader.csv(path)).withColumn("ticker", F.coalesce("ticker", F.lit("")))


def write_price_csv(panel: DataFrame, path: str) -> None:
    """Writes a panel as CSV with a header line and ISO dates, no index column, tickers as they are."""
    writer = panel.select(*PANEL_COLUMNS).write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
    writer = writer.option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.csv(path)
