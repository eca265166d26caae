"""How stocks move around macro publications.

Stock returns are summed per trading day before they meet the publications, so the
size of the join depends on the calendar and not on the number of stocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.operators import windows as W


def first_releases(observations: DataFrame, series: Sequence[str]) -> DataFrame:
    """Each period's first published value and its ``move`` from the period released before it.

    Publications without a value don't count. A series' first period has no move and is left out.
    """
    with_value = observations.where(F.col("series_id").isin(*series) & F.col("value").isNotNull() & ~F.isnan("value"))
    first = with_value.groupBy("series_id", "date").agg(F.min(F.struct("realtime_start", "value")).alias("first"))
    before = W.lag_of("first.value", W.series_window(["series_id"]))
    value = F.col("first.value")
    move = F.when(value > before, "up").when(value < before, "down").when(value == before, "flat")
    return first.select("series_id", "date", F.col("first.realtime_start").alias("released_on"), move.alias("move")).where("move IS NOT NULL")


def _day_zero(releases: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``place``, the number of the first trading day on or after ``released_on``.

    Releases before the first or after the last trading day are left out. Both tables
    have at most a few rows per calendar day, so the window runs in one task.
    """
    days = calendar.select(F.col("date").alias("t"), "place")
    both = releases.withColumn("t", F.col("released_on")).unionByName(days, allowMissingColumns=True)
    # Days come before the releases of the same date when looking back from the end.
    back = Window.partitionBy().orderBy(F.desc("t"), F.desc_nulls_last("place"))
    started = F.min(F.when(F.col("place").isNotNull(), F.col("t"))).over(Window.partitionBy())
    found = both.select(
        *releases.columns, F.last("place", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)).alias("place"),
        started.alias("started"),
    )
    return found.where("released_on >= started AND place IS NOT NULL").drop("started")


def event_study(releases: DataFrame, returns: DataFrame, levels: DataFrame, reach: int = 5) -> DataFrame:
    """Mean returns of all stocks by series, move and trading days from the release.

    ``levels`` holds one index: its dates are the trading days, and its own return is
    subtracted in ``mean_excess``. Days on which it has none are left out.
    """
    w = W.series_window()
    calendar = levels.select("date", W.row_ordinal(w).alias("place"), W.pct_change("close", w).alias("own"))
    by_day = returns.where("return IS NOT NULL").groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.sum("return").alias("total"))
    days = calendar.where("own IS NOT NULL").join(by_day, "date").select("place", "n", "total", "own")
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    events = _day_zero(releases, calendar).select("series_id", "move", "place", offsets.alias("offset"))
    near = events.withColumn("place", F.col("place") + F.col("offset")).join(days, "place")
    n = F.sum("n")
    return near.groupBy("series_id", "move", "offset").agg(
        F.count(F.lit(1)).alias("releases"), n.alias("returns"), (F.sum("total") / n).alias("mean_return"),
        (F.sum(F.col("total") - F.col("n") * F.col("own")) / n).alias("mean_excess"),
    )
