"""Scans of landed tables: the landed replacement for the job's downloads.

Each scan filters a clean table by key and date range. Range filters on
``date`` prune the month partitions of the landed table and push down to the
Parquet reader; symbol lists given as a DataFrame become a semi join, so a
large request list never passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _restrict(df: DataFrame, key: str, wanted: Sequence[str] | DataFrame) -> DataFrame:
    if isinstance(wanted, DataFrame):
        return df.join(wanted.select(F.col(key)).distinct(), on=key, how="left_semi")
    return df.where(F.col(key).isin(list(wanted)))


def scan_bars(
    bars: DataFrame,
    symbols: Sequence[str] | DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Clean bars of ``symbols`` with ``start <= date < end``.

    Symbols compare exactly; requested symbols without bars are skipped.
    ``adj_close`` is left out: jobs use ``close``.
    """
    rows = bars.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    rows = _restrict(rows, "symbol", symbols)
    return rows.select("symbol", "date", "open", "high", "low", "close", "volume")


def scan_index(levels: DataFrame, index_id: str, start: dt.date, end: dt.date) -> DataFrame:
    """Clean closes of one index with ``start <= date < end``."""
    return levels.where(
        (F.col("index_id") == F.lit(index_id))
        & (F.col("date") >= F.lit(start))
        & (F.col("date") < F.lit(end))
    ).select("index_id", "date", "close")


def scan_macro(
    observations: DataFrame,
    series: Sequence[str] | DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Current-vintage values of ``series`` with ``start <= date <= end``,
    NULL values included."""
    rows = observations.where(F.col("date").between(F.lit(start), F.lit(end)))
    rows = _restrict(rows, "series_id", series)
    return rows.select("series_id", "date", "value")


def requested_symbols(members: DataFrame, index_id: str) -> DataFrame:
    """Distinct symbols requested through one index's membership rows.

    Membership dates are ignored: the job downloads every symbol the index
    lists.
    """
    return members.where(F.col("index_id") == F.lit(index_id)).select("symbol").distinct()


