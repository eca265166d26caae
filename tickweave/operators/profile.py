"""Whole-table profiles: missing values, shapes and ranges.

Each profile is a single aggregation (partial aggregates are combined before
the shuffle), returned as a small DataFrame. Wide results are turned long
with ``inline`` so one row describes one column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows where each column is NULL (or NaN), one row per column in order."""
    cols = list(cols or df.columns)
    counts = df.agg(
        *[F.count_if(_missing(df, c)).cast("bigint").alias(f"n{i}") for i, c in enumerate(cols)]
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)]
    )
    return counts.select(F.inline(pairs))


def null_total(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing cells among ``cols`` and the number of cells."""
    missing = sum(_missing(df, c).cast("bigint") for c in cols)
    return df.agg(
        F.coalesce(F.sum(missing), F.lit(0)).cast("bigint").alias("missing"),
        (F.count(F.lit(1)) * len(cols)).cast("bigint").alias("cells"),
    )


def incomplete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count and rows with at least one missing value among ``cols``."""
    any_missing = F.lit(False)
    for c in cols:
        any_missing = any_missing | _missing(df, c)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(any_missing).cast("bigint").alias("incomplete"),
    )


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: the table's name, row count and column count."""
    return df.agg(
        F.lit(name).alias("table"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
    )


def value_range(df: DataFrame, col: str) -> DataFrame:
    """Smallest and largest value of a column."""
    return df.agg(F.min(col).alias("min"), F.max(col).alias("max"))


def value_drift(rows: DataFrame) -> DataFrame:
    """How far each ``feature`` moved from its training values: a row per feature.

    ``rows`` hold ``feature``, ``value`` and ``split`` ("train" or "test").
    ``outside_share`` is the share of test values outside ``train_min`` to
    ``train_max``. ``distance`` is the largest difference between the shares of train
    and of test values up to any number: 0 for equal distributions, 1 for separate
    ones. Equal values are counted together before the shuffle. Features without train
    or test values have no row.
    """
    train, test = F.col("split") == "train", F.col("split") == "test"
    counts = rows.groupBy("feature", "value").agg(F.count_if(train).alias("train"), F.count_if(test).alias("test"))
    whole = Window.partitionBy("feature").orderBy("value")
    all_rows = whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = {c: F.try_divide(F.sum(c).over(whole), F.sum(c).over(all_rows)) for c in ("train", "test")}
    seen = F.when(F.col("train") > 0, F.col("value"))
    ranges = counts.select(
        "feature", "value", "train", "test", F.min(seen).over(all_rows).alias("low"), F.max(seen).over(all_rows).alias("high"),
        F.abs(share["train"] - share["test"]).alias("apart"),
    )
    outside = F.when((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")), F.col("test")).otherwise(0)
    drift = ranges.groupBy("feature").agg(
        F.min("low").alias("train_min"), F.max("high").alias("train_max"),
        F.try_divide(F.sum(outside), F.sum("test")).alias("outside_share"), F.max("apart").alias("distance"),
    )
    return drift.where("distance IS NOT NULL")
