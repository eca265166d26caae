"""The macro side of the forecasting job: grids and joins onto trading days.

Macro tables are bounded by the calendar: a handful of series with at most one
value per day. Windows over them run without a partition key, and they join
onto the trading-day spine as broadcast sides.

Two ways to put monthly and quarterly values on trading days:

- ``carry_join`` is the classic job's alignment: exact-date match, then fill
  forward and backward. A value dated on a non-trading day is never seen, and
  backward filling copies future values into leading gaps.
- ``asof_join`` takes, for each day, the latest value dated on or before it,
  so nothing from the future leaks in.

``known_asof`` goes further and uses publication dates (vintages): a value
counts only from the day it was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.config import DEFAULT, JobConfig
from tickweave.operators import windows as W
from tickweave.sources.scans import scan_macro


def macro_rows(observations: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Current-vintage rows of the job's series within its closed date range."""
    return scan_macro(observations, list(cfg.series), cfg.start, cfg.end)


def macro_wide(rows: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The series side by side on the union of their dates, before filling.

    Columns are the lower-case series ids; a series without a value on a
    date is NULL there.
    """
    wide = rows.groupBy("date").pivot("series_id", list(cfg.series)).agg(F.max("value"))
    return wide.select("date", *[F.col(s).alias(s.lower()) for s in cfg.series])


def macro_grid(wide: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The wide macro table filled forward, then backward over leading gaps."""
    return W.fill_both_ways(wide, cfg.macro_columns)


def exact_join(dates: DataFrame, grid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Grid values on each of ``dates`` where the dates match exactly."""
    return dates.select("date").join(F.broadcast(grid), on="date", how="left").select(
        "date", *cfg.macro_columns
    )


def carry_join(dates: DataFrame, grid: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Exact-date match, then forward and backward filling over ``dates``."""
    return W.fill_both_ways(exact_join(dates, grid, cfg), cfg.macro_columns)


def asof_join(
    dates: DataFrame, wide: DataFrame, cfg: JobConfig = DEFAULT, delay_days: int | None = None
) -> DataFrame:
    """For each of ``dates``, each series' latest non-NULL value dated on or before it.

    Days and macro rows are unioned and ordered by date, macro rows first on
    a shared date; a running last-non-NULL then carries values forward, and
    only the day rows are kept. Nothing is filled backward.

    Macro dates mark the start of the observed period, not its release. A
    publication delay (``delay_days``, default from the settings) makes a
    value usable only that many days after its date.
    """
    cols = cfg.macro_columns
    delay = cfg.publication_delay_days if delay_days is None else delay_days
    days = dates.select(
        "date", F.lit(1).alias("_day"), *[F.lit(None).cast("double").alias(c) for c in cols]
    )
    obs = wide.select(F.date_add("date", delay).alias("date"), F.lit(0).alias("_day"), *cols)
    both = days.unionByName(obs)
    w = Window.partitionBy().orderBy("date", "_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = both.select(
        "date", "_day", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in cols]
    )
    return filled.where(F.col("_day") == 1).select("date", *cols)


def known_asof(
    dates: DataFrame, raw_observations: DataFrame, cfg: JobConfig = DEFAULT
) -> DataFrame:
    """For each day and series, the latest value published by that day.

    Known rows for day ``d`` have ``realtime_start <= d`` and a value. The
    answer is the known row with the greatest period date and, among its
    vintages, the latest publication. Because the known set only grows with
    ``d``, this is a running maximum over rows ordered by publication date,
    computed per series.
    """
    series = list(cfg.series)
    known = (
        raw_observations.where(F.col("series_id").isin(series))
        .select(
            "series_id",
            F.col("realtime_start").alias("t"),
            F.lit(0).alias("_day"),
            F.struct(
                F.col("date").alias("obs_date"),
                F.col("realtime_start"),
                F.nanvl(F.col("value"), F.lit(None).cast("double")).alias("value"),
            ).alias("best"),
        )
        .where(F.col("best.value").isNotNull())
    )
    days = dates.select(
        F.explode(F.array(*[F.lit(s) for s in series])).alias("series_id"),
        F.col("date").alias("t"),
        F.lit(1).alias("_day"),
        F.lit(None).cast(known.schema["best"].dataType).alias("best"),
    )
    w = Window.partitionBy("series_id").orderBy("t", "_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = days.unionByName(known).select(
        "series_id", "t", "_day", F.max("best").over(w).alias("best")
    )
    return running.where(F.col("_day") == 1).select(
        F.col("t").alias("date"),
        "series_id",
        F.col("best.value").alias("value"),
        F.col("best.obs_date").alias("obs_date"),
        F.col("best.realtime_start").alias("realtime_start"),
    )


def known_wide(
    dates: DataFrame, raw_observations: DataFrame, cfg: JobConfig = DEFAULT
) -> DataFrame:
    """``known_asof`` with one row per date and a column per series."""
    known = known_asof(dates, raw_observations, cfg)
    wide = known.groupBy("date").pivot("series_id", list(cfg.series)).agg(F.max("value"))
    return wide.select("date", *[F.col(s).alias(s.lower()) for s in cfg.series])


def missing_timeline(wide: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Whether each series is missing on each date of the raw grid (1) or not (0)."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(s).alias("series_id"),
                F.col(s.lower()).isNull().cast("int").alias("missing"),
            )
            for s in cfg.series
        ]
    )
    return wide.select("date", F.inline(pairs))


def change_flags(observations: DataFrame) -> DataFrame:
    """Per series, flag each observation whose value moved from the previous one."""
    w = W.series_window(["series_id"])
    return observations.select(
        "series_id", "date", "value", W.change_flag("value", w).alias("changed")
    )
