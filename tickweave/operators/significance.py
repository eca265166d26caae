"""Whether mean gains differ from zero by more than luck, for any number of groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def t_value(gain: Column | str) -> Column:
    """Aggregate: the mean over its standard error; NULL for one row or equal values."""
    mean, spread = F.avg(gain), F.stddev_samp(gain)
    return F.when(F.min(gain) < F.max(gain), mean / (spread / F.sqrt(F.count(gain))))


@F.pandas_udf(DoubleType())
def upper_tail(z: pd.Series) -> pd.Series:
    """The probability that a standard normal variable exceeds ``z``; NULL stays NULL.

    Spark has no error function. Apply this after aggregation, to one row per group.
    """
    return z.map(lambda x: math.erfc(x / math.sqrt(2)) / 2, na_action="ignore")


def adjusted_p_values(rows: DataFrame, families: Sequence[str], p: str = "p_value", parts: int = 100) -> DataFrame:
    """Add ``q_value``, ``p`` adjusted for the number of tests in its family (Benjamini-Hochberg).

    Rows without a ``p`` do not count and get NULL. Ranks come from counts per range
    of values, so a family with very many tests is sorted in ``parts`` tasks; equal
    values are counted before. ``rows`` is read more than once and must be a stored
    table, so that its values are the same every time.
    """
    keys = list(families)
    values = rows.where(F.col(p).isNotNull()).groupBy(*keys, p).agg(F.count(F.lit(1)).alias("_n"))
    shares = [i / parts for i in range(1, parts)]
    cuts = values.groupBy(*keys).agg(F.percentile_approx(p, shares).alias("_cuts"))
    placed = values.join(cuts, keys).withColumn("_part", F.size(F.filter("_cuts", lambda c: c < F.col(p)))).drop("_cuts")

    family = Window.partitionBy(*keys)
    earlier = family.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    later = family.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    part = Window.partitionBy(*keys, "_part").orderBy(p)
    sizes = placed.groupBy(*keys, "_part").agg(F.sum("_n").alias("_size")).select(
        *keys, "_part", F.sum("_size").over(family).alias("_tests"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")
    )
    rank = F.col("_before") + F.sum("_n").over(part.rowsBetween(Window.unboundedPreceding, 0))
    ranked = placed.join(sizes, [*keys, "_part"]).withColumn("_share", F.col("_tests") * F.col(p) / rank)
    lowest = ranked.groupBy(*keys, "_part").agg(F.min("_share").alias("_low")).select(
        *keys, "_part", F.min("_low").over(later).alias("_later")
    )
    adjusted = ranked.join(lowest, [*keys, "_part"]).select(
        *keys, p, F.least(F.min("_share").over(part.rowsBetween(0, Window.unboundedFollowing)), "_later").alias("q_value")
    )
    return rows.join(adjusted, [*keys, p], "left")
