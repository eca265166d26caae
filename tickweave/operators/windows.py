"""Ordered time-series operators over a window per series.

Offsets and frames count rows, not calendar days: the previous row of a
series is its previous trading day, however far back. Each operator returns a
Column built over ``series_window(keys)``; the DataFrame helpers add several
such columns in one ``withColumns`` so Spark shares one shuffle and one sort
per window specification.

Keyed windows shuffle by the series key. After landing there is at most one
row per series and day, so a partition holds at most one calendar of rows per
key. A window without keys (the trading calendar itself) runs in a single task;
it is only used for tables bounded by the calendar, such as one index or the
macro grid.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickweave.functions.columns import ratio_change


def series_window(keys: Sequence[str] = (), order: str = "date") -> WindowSpec:
    """Rows of each series (``keys``) in ascending ``order``."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(F.col(order).asc())


def reverse_window(keys: Sequence[str] = (), order: str = "date") -> WindowSpec:
    """Rows of each series in descending ``order``."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(F.col(order).desc())


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lag_of(c: Column | str, w: WindowSpec, n: int = 1) -> Column:
    """Value ``n`` rows earlier; NULL where there are not enough rows."""
    return F.lag(_c(c), n).over(w)


def lead_of(c: Column | str, w: WindowSpec, n: int = 1) -> Column:
    """Value ``n`` rows later; NULL where there are not enough rows."""
    return F.lead(_c(c), n).over(w)


def forward_return(c: Column | str, w: WindowSpec, horizon: int = 1) -> Column:
    """Return from this row to ``horizon`` rows later: ``x[t+h] / x[t] - 1``."""
    return ratio_change(lead_of(c, w, horizon), _c(c))


def pct_change(c: Column | str, w: WindowSpec, n: int = 1) -> Column:
    """Fractional change from ``n`` rows earlier; NULL when that value is 0 or NULL."""
    return ratio_change(_c(c), lag_of(c, w, n))


def _frame(w: WindowSpec, n: int, include_current: bool) -> WindowSpec:
    return w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)


def rolling_mean(
    c: Column | str, w: WindowSpec, n: int = 3, include_current: bool = True
) -> Column:
    """Mean of ``n`` rows: this row and the ``n - 1`` before it, or the ``n``
    rows before it when ``include_current`` is false. NULL unless all ``n``
    rows exist and hold values."""
    f = _frame(w, n, include_current)
    x = _c(c)
    return F.when(F.count(x).over(f) == n, F.avg(x).over(f))


def rolling_std(
    c: Column | str, w: WindowSpec, n: int = 3, include_current: bool = True
) -> Column:
    """Sample standard deviation (divisor ``n - 1``) over the same frame as
    ``rolling_mean``; NULL unless the frame holds ``n`` values."""
    f = _frame(w, n, include_current)
    x = _c(c)
    return F.when(F.count(x).over(f) == n, F.stddev_samp(x).over(f))


def change_flag(c: Column | str, w: WindowSpec) -> Column:
    """1 when the value differs from the previous row's, when either is NULL,
    and on the first row; else 0."""
    x = _c(c)
    return F.coalesce(x != lag_of(x, w), F.lit(True)).cast("int")


def forward_fill(c: Column | str, w: WindowSpec) -> Column:
    """Latest non-NULL value at or before this row, with no limit on distance."""
    return F.last(_c(c), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def backward_fill(c: Column | str, w_desc: WindowSpec) -> Column:
    """Earliest non-NULL value at or after this row.

    ``w_desc`` must order the series descending: a running frame over the
    reversed order costs one pass, where a frame ending at
    ``unboundedFollowing`` is re-scanned for every row.
    """
    return F.last(_c(c), ignorenulls=True).over(
        w_desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def row_ordinal(w: WindowSpec) -> Column:
    """Zero-based position of the row in its series."""
    return (F.row_number().over(w) - 1).cast("bigint")


def fill_both_ways(
    df: DataFrame, cols: Iterable[str], keys: Sequence[str] = (), order: str = "date"
) -> DataFrame:
    """Forward-fill each column, then fill the leading gaps backward.

    After a forward fill only leading NULLs remain, and the next non-NULL
    value of the original column is the first value, so the backward pass can
    read the original column.
    """
    w, wd = series_window(keys, order), reverse_window(keys, order)
    return df.withColumns(
        {c: F.coalesce(forward_fill(c, w), backward_fill(c, wd)) for c in cols}
    )


def fill_forward(
    df: DataFrame, cols: Iterable[str], keys: Sequence[str] = (), order: str = "date"
) -> DataFrame:
    """Forward-fill each column in place."""
    w = series_window(keys, order)
    return df.withColumns({c: forward_fill(c, w) for c in cols})
