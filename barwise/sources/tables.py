"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PANEL_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "adj_close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table of ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))
