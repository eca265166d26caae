"""Column expressions shared by the operators."""

from tickweave.functions.columns import (
    clean_doubles,
    is_weekend,
    month_start,
    null_if_nan,
    ratio_change,
)

__all__ = ["clean_doubles", "is_weekend", "month_start", "null_if_nan", "ratio_change"]
