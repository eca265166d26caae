"""Chronological train/test splits.

The oldest ``floor(fraction * n)`` dates train and the rest test, with no
shuffling and no gap. Splits rank distinct dates, never rows, so all rows of
one date fall on the same side of a long panel.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.operators import windows as W


def ordinal_split(dates: DataFrame, fraction: float = 0.8, order: str = "date") -> DataFrame:
    """Add ``ordinal`` (0-based date rank) and ``split`` to a table of distinct dates.

    The date table is bounded by the calendar, so its window runs in one task.
    """
    w = W.series_window(order=order)
    ranked = dates.withColumn("ordinal", W.row_ordinal(w))
    n = dates.agg(F.count(F.lit(1)).alias("n")).scalar()
    cut = F.floor(n * F.lit(float(fraction)))
    return ranked.withColumn(
        "split", F.when(F.col("ordinal") < cut, F.lit("train")).otherwise(F.lit("test"))
    )


def chronological_split(df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """One row per distinct date of ``df`` with its ordinal and side."""
    return ordinal_split(df.select("date").distinct(), fraction).select("date", "ordinal", "split")


def panel_split(df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Each (date, symbol) row with its date's side; no date falls on both sides.

    The calendar-bounded date sides are broadcast onto the panel.
    """
    sides = chronological_split(df, fraction).select("date", "split")
    return df.select("date", "symbol").join(F.broadcast(sides), on="date")


def train_rows(n: int, fraction: float = 0.8) -> int:
    """Training rows of a chronological split of ``n`` rows."""
    return int(math.floor(n * fraction))


def approx_split_date(rows: DataFrame, fraction: float = 0.8, accuracy: int = 100000) -> DataFrame:
    """A cut date with about ``fraction`` of the rows dated before it.

    The date comes from a mergeable quantile sketch (``percentile_approx``),
    so no global sort runs; the train and test counts are then exact.
    """
    days = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    q = rows.agg(
        F.percentile_approx(days, float(fraction), accuracy).alias("d")
    ).scalar()
    cut = F.date_add(F.lit("1970-01-01").cast("date"), q.cast("int"))
    counted = rows.agg(
        F.count_if(F.col("date") < cut).alias("train_rows"),
        F.count_if(~(F.col("date") < cut) | F.col("date").isNull()).alias("test_rows"),
    )
    return counted.select(
        cut.alias("cut_date"),
        F.col("train_rows").cast("bigint"),
        F.col("test_rows").cast("bigint"),
    )
