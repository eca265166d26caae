"""Scalar column helpers.

Raw feeds store some missing doubles as NaN. Spark treats NaN as a value
(it sorts above every number and ``NaN > 0`` is true), so inputs are
normalised to NULL on read. Ratios use ``try_divide`` so a zero denominator
gives NULL instead of an error under ANSI mode or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def null_if_nan(c: Column | str) -> Column:
    """The column with NaN replaced by NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column of ``df``."""
    cols = {
        f.name: null_if_nan(F.col(f.name)).cast(f.dataType)
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(cols) if cols else df


def ratio_change(num: Column, den: Column) -> Column:
    """``num / den - 1``; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(num, den) - F.lit(1.0)


def is_weekend(date_col: Column | str) -> Column:
    """True on Saturdays and Sundays (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.dayofweek(c).isin(1, 7)


def month_start(date_col: Column | str) -> Column:
    """First day of the month of a date, used as a table partition value."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")
