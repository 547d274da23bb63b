"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that ``NaN > 0`` can never be taken as a positive price."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL (ANSI mode would raise)."""
    return F.try_divide(num, den)


def positive_log_ratio(price: Column, previous: Column, what: str = "price") -> Column:
    """``ln(price / previous)``; a non-positive price fails the job instead of giving NULL."""
    return F.when(
        (price <= 0) | (previous <= 0),
        F.raise_error(F.lit(f"non-positive {what} in a log return")),
    ).otherwise(F.log(price / previous))
