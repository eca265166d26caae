"""The classic datasets, kept up to date after merges into the landed tables.

A refresh compares the landed bars with those of the last refresh and computes only
the days that the difference can reach. Beside its own date, a changed bar reaches

- every day whose missing values are filled from it: the run of days without a
  complete bar of that symbol behind it, and one before it at the start of the calendar;
- the following trading days, through lags and rolling windows.

A trading day that comes or goes counts as a change of every symbol on that day.
Filled values just outside the computed days come from the stored modeling dataset,
so no history is read again. Tables with one row per trading day (target, macro
values, date-level features) are computed whole: they don't grow with the number of
stocks, and the scaled ones depend on every day anyway.

The datasets are versioned tables by month. One row in ``refreshes`` names the
versions that belong together and is written last, so a refresh that breaks off
changes nothing for readers and can be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.config import DEFAULT, JobConfig
from tickweave.operators import windows as W
from tickweave.plans import datasets as D
from tickweave.plans import macro as M
from tickweave.plans.market import PANEL_FIELDS, index_target, panel_bars, trading_dates
from tickweave.session import file_system
from tickweave.sources import landing, versions

STATE = "number int, bars int, days string, gaps int, modeling int, regression int, classification int"
KINDS = ("regression", "classification")
FIRST, LAST = dt.date.min, dt.date.max


def last_refresh(spark: SparkSession, folder: str, number: int | None = None) -> Row | None:
    """The table versions of the newest refresh, or of refresh ``number``; None where there is none."""
    fs, where = file_system(spark, f"{folder}/refreshes")
    if not fs.exists(where):
        return None
    done = spark.read.schema(STATE).parquet(f"{folder}/refreshes")
    if number is not None:
        done = done.where(F.col("number") == number)
    return done.orderBy(F.desc("number")).first()


def refreshed(spark: SparkSession, folder: str, name: str, number: int | None = None) -> DataFrame:
    """The ``modeling``, ``regression`` or ``classification`` dataset after the newest refresh, or after refresh ``number``."""
    state = last_refresh(spark, folder, number)
    if state is None:
        raise ValueError(f"{folder} has no such refresh")
    rows = versions.read(spark, f"{folder}/{name}", number=state[name])
    if name == "modeling":
        daily = spark.read.parquet(f"{state.days}/daily")
        empty = daily.select("date", F.lit("").alias("symbol"), *[F.lit(0.0).alias(c) for c in PANEL_FIELDS]).limit(0)
        stocks = empty if rows is None else rows.select("date", "symbol", *PANEL_FIELDS)
        return stocks.join(F.broadcast(daily), "date")
    days = spark.read.parquet(f"{state.days}/{name}")
    return days if rows is None else days.unionByName(rows.select(days.columns))


def _listed(dates: DataFrame) -> set[dt.date]:
    """Distinct dates, at most one per day of the calendar."""
    return {r[0] for r in dates.select("date").distinct().collect()}


def _table(spark: SparkSession, dates: Iterable[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(dates)], "date date")


def _on(rows: DataFrame, dates: DataFrame, how: str = "left_semi") -> DataFrame:
    return rows.join(F.broadcast(dates), "date", how)


def _months(dates: Iterable[dt.date]) -> set[dt.date]:
    return {d.replace(day=1) for d in dates}


def _replace_days(path: str, rows: DataFrame, dates: set[dt.date], number: int | None) -> int:
    """Publish version ``number`` of a table with ``rows`` in place of those of ``dates``."""
    spark = rows.sparkSession
    stored = versions.read(spark, path, months=_months(dates), number=number) if number else None
    if stored is not None:
        rows = rows.unionByName(_on(stored.select(rows.columns), _table(spark, dates), "left_anti"))
    return versions.write(rows, path, _months(dates) if number else None, number).number


def changed_bars(spark: SparkSession, path: str, before: int, after: int) -> DataFrame:
    """``symbol`` and ``date`` of clean bars that differ between two versions of the landed bars.

    Only months whose files differ are read.
    """
    old, new = versions.version(spark, path, before), versions.version(spark, path, after)
    months = [m for m in {*old.months, *new.months} if old.months.get(m) != new.months.get(m)]

    def rows(number: int, name: str) -> DataFrame:
        clean = landing.read_clean(spark, path, landing.PRICE_BARS, months, number)
        return clean.select("symbol", "date", F.struct(*PANEL_FIELDS).alias(name))

    both = rows(before, "old").join(rows(after, "new"), ["symbol", "date"], "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("symbol", "date")


def _aligned(bars: DataFrame, symbols: DataFrame, dates: set[dt.date]) -> DataFrame:
    """A row for every symbol on each of ``dates``, with NULL fields where it has no bar."""
    days = _table(bars.sparkSession, dates)
    grid = symbols.select("symbol", F.explode(trading_dates(days).scalar()).alias("date"))
    return grid.join(_on(bars, days), ["symbol", "date"], "left").select("date", "symbol", *PANEL_FIELDS)


def _filled_from(gaps: DataFrame, changed: DataFrame, moved: set[dt.date], spine: list[dt.date]) -> set[dt.date]:
    """Days with gaps that may be filled from a changed bar, or from a day that came or went.

    A run of neighbouring days with gaps of one symbol is filled from the day before it
    or from bars inside it, so a change reaches the later days of the run. A run at the
    start of the calendar is filled backward too, from the day after it at the latest,
    and a change reaches all of it.
    """
    spark = gaps.sparkSession
    places = spark.createDataFrame(
        [(d, i, p, n) for i, (d, p, n) in enumerate(zip(spine, [FIRST, *spine], [*spine[1:], LAST]))],
        "date date, place int, before date, after date",
    )
    order = Window.partitionBy("symbol").orderBy("place")
    runs = (
        gaps.join(F.broadcast(places), "date")
        .withColumn("run", F.col("place") - F.row_number().over(order))
        .groupBy("symbol", "run")
        .agg(F.min("place").alias("place"), F.min("before").alias("low"), F.max("after").alias("high"), F.min("date").alias("first"), F.max("date").alias("last"))
    )
    bars = changed.groupBy("symbol").agg(F.array_sort(F.collect_set("date")).alias("dates"))

    def reached(rows: DataFrame) -> DataFrame:
        """First and last day that the ``dates`` of each run reach."""
        start = F.array_min(F.filter("dates", lambda d: d.between(F.col("low"), F.col("high"))))
        first = F.when(F.col("place") == 0, F.col("first")).otherwise(F.greatest("first", "start"))
        found = rows.withColumn("start", start).where("start IS NOT NULL")
        return found.select(first.alias("first"), "last").where("first <= last")

    ends = reached(runs.join(changed.groupBy("symbol").agg(F.collect_set("date").alias("dates")), "symbol"))
    if moved:
        ends = ends.union(reached(runs.withColumn("dates", trading_dates(_table(spark, moved)).scalar())))
    # Distinct ends are bounded by the calendar.
    return {d for first, last in ends.distinct().collect() for d in spine[bisect_left(spine, first) : bisect_left(spine, last) + 1]}


def refresh(spark: SparkSession, tables: str, members: DataFrame, folder: str, cfg: JobConfig = DEFAULT) -> list[dt.date]:
    """Bring the three datasets in ``folder`` up to date with the landed tables below ``tables``.

    ``tables`` holds versioned ``price_bars``, ``index_levels`` and
    ``macro_observations``. Returns the days computed for all symbols: all days on the
    first call or when the set of symbols with bars changes, because filling then gives
    a new symbol values on every day; none where no dataset changes.
    """
    state, bars_path = last_refresh(spark, folder), f"{tables}/price_bars"
    newest = versions.version(spark, bars_path).number
    bars = panel_bars(landing.read_clean(spark, bars_path, landing.PRICE_BARS, number=newest), members, cfg)
    levels = landing.read_clean(spark, f"{tables}/index_levels", landing.INDEX_LEVELS)
    macro = landing.read_clean(spark, f"{tables}/macro_observations", landing.MACRO_OBSERVATIONS)

    days_folder = f"{folder}/days/{uuid.uuid4().hex}"

    def small(name: str, rows: DataFrame) -> DataFrame:
        rows.coalesce(1).write.parquet(f"{days_folder}/{name}")
        return spark.read.parquet(f"{days_folder}/{name}")

    symbols = small("symbols", bars.select("symbol").distinct())
    target = index_target(levels, cfg)
    on_spine = target.select("date").join(bars.select("date").distinct(), "date")
    grid = M.macro_grid(M.macro_wide(M.macro_rows(macro, cfg), cfg), cfg)
    daily = small("daily", target.join(M.carry_join(on_spine, grid, cfg), "date").select("date", "index_close", "target_return", *cfg.macro_columns))
    spine = sorted(_listed(daily))

    old_symbols = spark.read.parquet(f"{state.days}/symbols") if state else symbols.limit(0)
    anew = state is None or not symbols.exceptAll(old_symbols).unionAll(old_symbols.exceptAll(symbols)).isEmpty()
    if anew:
        before = _listed(spark.read.parquet(f"{state.days}/daily")) if state else set()
        gone, own, days = before - set(spine), set(spine), set(spine)
    else:
        old = spark.read.parquet(f"{state.days}/daily")
        was = _listed(old)
        gone, moved = was - set(spine), was ^ set(spine)
        bar_changes = _on(changed_bars(spark, bars_path, state.bars, newest).join(symbols, "symbol"), daily.select("date"))
        own = _listed(bar_changes) | (moved - gone)
        seeds = own | gone | _listed(daily.exceptAll(old).unionAll(old.exceptAll(daily)))
        days = set()
    gaps_at, gaps = f"{folder}/gaps", state.gaps if state else None
    missing = F.lit(False)
    for c in PANEL_FIELDS:
        missing = missing | F.col(c).isNull()
    if own | gone:
        gaps = _replace_days(gaps_at, _aligned(bars, symbols, own).where(missing).select("date", "symbol"), own | gone, gaps)
    if not anew:
        known = versions.read(spark, gaps_at, number=gaps)
        if known is not None and own | gone:
            seeds |= _filled_from(known, bar_changes, moved, spine)
        reach = max(2, cfg.window - 1)
        for d in seeds:
            at = bisect_left(spine, d)
            days.update(spine[at : at + reach + 1])

    def finish(days_at: str, made: dict[str, int | None]) -> list[dt.date]:
        row = ((state.number if state else 0) + 1, newest, days_at, gaps, *[made[n] for n in ("modeling", *KINDS)])
        spark.createDataFrame([row], STATE).coalesce(1).write.mode("append").parquet(f"{folder}/refreshes")
        return sorted(days)

    made = {name: state[name] if state else None for name in ("modeling", *KINDS)}
    replaced = days | gone
    if state and not replaced:
        return finish(state.days, made)
    stocks = _aligned(bars, symbols, days)
    if not anew:
        # Two days before each computed one for its lags, and the day after for filling backward.
        places = {bisect_left(spine, d) for d in days}
        around = {spine[p + k] for p in places for k in (-2, -1, 1) if 0 <= p + k < len(spine)} - days
        stored = versions.read(spark, f"{folder}/modeling", months=_months(around), number=made["modeling"])
        if stored is not None:
            stocks = stocks.unionByName(_on(stored.select(stocks.columns), _table(spark, around)))
    computed = _table(spark, days)
    returns = D.symbol_returns(W.fill_both_ways(stocks, PANEL_FIELDS, keys=["symbol"])).drop("return")
    returns = _on(returns, computed)
    made["modeling"] = _replace_days(f"{folder}/modeling", returns, replaced, made["modeling"])
    written = versions.read(spark, f"{folder}/modeling", months=_months(days), number=made["modeling"])
    if written is not None:
        returns = _on(written, computed)
    counts = D.incomplete_symbols(returns)
    if not anew:
        counts = counts.unionByName(_on(spark.read.parquet(f"{state.days}/counts"), _table(spark, replaced), "left_anti"))
    counts = small("counts", counts)
    for kind in KINDS:
        by_day, by_symbol = D.feature_parts(daily, counts, returns, kind, cfg)
        small(kind, by_day)
        made[kind] = _replace_days(f"{folder}/{kind}", by_symbol, replaced, made[kind])
    return finish(days_folder, made)


def dataset_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The classification dataset ``after`` a refresh with ``change``: how each row compares with the one ``before``.

    ``added`` rows are new; ``changed`` ones have another label, or a value or target
    more than ``tolerance`` away; all others are the ``same``. Removed rows are left out.
    """
    keys, values = ["date", "feature"], ["value", "target_return"]
    old = before.select(*keys, F.struct(*values, "label").alias("old"))
    moved = F.col("old.label") != F.col("label")
    for c in values:
        moved = moved | (F.abs(F.col(f"old.{c}") - F.col(c)) > tolerance)
    change = F.when(F.col("old").isNull(), "added").when(moved, "changed").otherwise("same")
    return after.join(old, keys, "left").withColumn("change", change).drop("old")
