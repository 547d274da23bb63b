"""Parsing raw ``date,ticker,sector,volume`` CSV lines into (sector, volume) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_SCHEMA = "date STRING, ticker STRING, sector STRING, volume STRING"
# A decimal number with optional sign, decimal point and exponent, spaces around it.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
BLANK_PATTERN = r"^\s*$"


def parse_sector_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``sector, volume`` from CSV lines; headers, blanks and malformed lines are skipped.

    A line is skipped when it starts with ``date,``, is blank, has fewer than 4 fields
    or its fourth field is not a decimal number.  Fields are split with CSV quoting
    (double quotes enclose a field, a doubled quote inside is one quote); the sector is
    kept as written.  Runs entirely as JVM expressions on a text scan.
    """
    v = F.col(value)
    parsed = lines.filter(~v.startswith("date,") & ~v.rlike(BLANK_PATTERN)).select(
        F.from_csv(v, LINE_SCHEMA, {"escape": '"'}).alias("f")
    )
    vol = F.col("f.volume")
    return parsed.filter(vol.isNotNull() & vol.rlike(DECIMAL_PATTERN)).select(
        # The line has a fourth field, so a missing sector is an empty one.
        F.coalesce("f.sector", F.lit("")).alias("sector"), F.trim(vol).cast("double").alias("volume")
    )
