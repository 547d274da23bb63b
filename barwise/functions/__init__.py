"""Column expressions and window specifications shared by the operators."""

from barwise.functions.columns import nan_to_null, positive_log_ratio, safe_ratio
from barwise.functions.windows import (
    cumulative,
    first_per_key,
    full_window,
    series_window,
    trailing,
    whole_series,
)

__all__ = [
    "cumulative",
    "first_per_key",
    "full_window",
    "nan_to_null",
    "positive_log_ratio",
    "safe_ratio",
    "series_window",
    "trailing",
    "whole_series",
]
