"""Population z-scores fitted on a chosen set of rows.

The scaler is an aggregation (mean, population deviation, min and max per
column) followed by column arithmetic against its single result row. A column
that is constant on the fitting rows becomes 0, decided by ``min == max``
rather than a deviation of exactly zero, which floating point may miss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def zscore_columns(
    df: DataFrame,
    cols: Sequence[str],
    fit_on: Column | None = None,
    suffix: str = "",
) -> DataFrame:
    """Replace (or add, with ``suffix``) each column by its population z-score.

    Statistics come from the rows matching ``fit_on`` (all rows when None),
    over non-NULL values; NULL stays NULL.
    """
    fit = df if fit_on is None else df.where(fit_on)
    # Fitting yields one row of statistics (four numbers per column); it is
    # read once and applied as literals, so the input plan runs once for the
    # fit and once for the transform.
    stats = fit.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"std_{c}") for c in cols],
        *[F.min(c).alias(f"min_{c}") for c in cols],
        *[F.max(c).alias(f"max_{c}") for c in cols],
    ).first()
    exprs = {}
    for c in cols:
        lo, hi = stats[f"min_{c}"], stats[f"max_{c}"]
        mean, std = stats[f"mean_{c}"], stats[f"std_{c}"]
        if lo is None:
            z = F.lit(None).cast("double")
        elif lo == hi:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(mean)) / F.lit(std)
        exprs[f"{c}{suffix}"] = z
    return df.withColumns(exprs)
