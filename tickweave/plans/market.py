"""The price side of the forecasting job: target, price panel and spine.

The index target and the trading calendar are bounded by the calendar (one
row per trading day), so their windows run without a partition key and they
join onto larger tables as broadcast sides. The price panel is long: one row
per (date, symbol), shuffled by symbol for per-symbol windows.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.config import DEFAULT, JobConfig
from tickweave.operators import windows as W
from tickweave.sources.scans import requested_symbols, scan_bars, scan_index

PANEL_FIELDS = ("open", "high", "low", "close", "volume")


def index_closes(levels: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The target index's close and its next-day return, NULL on the last date.

    ``target_return`` is the next row's close over this close, minus 1, where
    the next row is the next later date of the scanned range however far away.
    """
    rows = scan_index(levels, cfg.index_id, cfg.start, cfg.end)
    w = W.series_window(["index_id"])
    return rows.select(
        "date",
        F.col("close").alias("index_close"),
        W.forward_return("close", w).alias("target_return"),
    )


def index_target(levels: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """``index_closes`` without the last date, which has no successor."""
    return index_closes(levels, cfg).where(F.col("target_return").isNotNull())


def direction_label(target: DataFrame) -> DataFrame:
    """Up (1) or down (0) class of each target return; a flat day is 0."""
    return target.select(
        "date", "target_return", (F.col("target_return") > 0).cast("int").alias("label")
    )


def target_rolling_stats(target: DataFrame, n: int = 3) -> DataFrame:
    """Rolling mean and sample deviation of the target, with and without today.

    With three rows, ``target_mean3``/``target_std3`` include the current row, so they contain
    the row's own label (a look-ahead the classic job has).
    ``causal_mean3``/``causal_std3`` use only the ``n`` previous rows.
    """
    w = W.series_window()
    t = "target_return"
    return target.select(
        "date",
        t,
        W.rolling_mean(t, w, n).alias(f"target_mean{n}"),
        W.rolling_std(t, w, n).alias(f"target_std{n}"),
        W.rolling_mean(t, w, n, include_current=False).alias(f"causal_mean{n}"),
        W.rolling_std(t, w, n, include_current=False).alias(f"causal_std{n}"),
    )


def value_range(target: DataFrame) -> DataFrame:
    """Smallest and largest target return: the identity line's end points."""
    return target.agg(
        F.min("target_return").alias("min_return"), F.max("target_return").alias("max_return")
    )


def panel_bars(bars: DataFrame, members: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Clean bars of the index's requested symbols within the job's range."""
    return scan_bars(bars, requested_symbols(members, cfg.index_id), cfg.start, cfg.end)


def trading_dates(rows: DataFrame) -> DataFrame:
    """One row holding the sorted array of the distinct dates of ``rows``.

    The array is bounded by the calendar (one entry per day of the range).
    """
    return rows.agg(F.array_sort(F.collect_set("date")).alias("dates"))


def stock_panel(bars: DataFrame, members: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Bars of the requested symbols aligned on the union of their dates.

    One row per (date, symbol) for every date on which some symbol has a bar
    and every symbol with at least one bar; fields are NULL where the symbol
    has no bar that day.

    The date list is a scalar subquery (one small array) exploded per symbol,
    so no cross join is planned. The grid rows and the bars are unioned and
    sorted per symbol with a bar before the grid row of its date; a grid row
    right after a bar of the same date is dropped. That needs one shuffle by
    symbol, which the per-symbol windows after it reuse, where a join on
    (symbol, date) would shuffle the bars once more.
    """
    rows = panel_bars(bars, members, cfg)
    calendar = trading_dates(rows)
    grid = rows.select("symbol").distinct().select(
        "symbol", F.explode(calendar.scalar()).alias("date")
    )
    marked = rows.withColumn("_bar", F.lit(1)).unionByName(
        grid.withColumn("_bar", F.lit(0)), allowMissingColumns=True
    )
    w = Window.partitionBy("symbol").orderBy(F.col("date").asc(), F.col("_bar").desc())
    covered = F.coalesce(F.lag("date").over(w) == F.col("date"), F.lit(False))
    panel = marked.withColumn("_covered", covered).where(
        (F.col("_bar") == 1) | ~F.col("_covered")
    )
    return panel.select("date", "symbol", *PANEL_FIELDS)


def widen_panel(panel: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """One row per date with ``SYMBOL_Open`` ... ``SYMBOL_Volume`` columns.

    Pivoting needs the symbol list up front; it is read from the panel (one
    value per requested symbol) when not given. Column names ignore case, so of
    symbols that differ only in case the second gets ``~2`` after it, and so on.
    """
    if symbols is None:
        symbols = sorted(r[0] for r in panel.select("symbol").distinct().collect())
    aggs = [F.first(f, ignorenulls=True).alias(f.capitalize()) for f in PANEL_FIELDS]
    wide = panel.groupBy("date").pivot("symbol", symbols).agg(*aggs)
    # Pivoted columns come in the order of the symbols, so they are named by position.
    seen = Counter()
    names = []
    for s in symbols:
        seen[s.lower()] += 1
        names.append(s if seen[s.lower()] == 1 else f"{s}~{seen[s.lower()]}")
    return wide.toDF("date", *[f"{s}_{f.capitalize()}" for s in names for f in PANEL_FIELDS])


def target_spine(panel: DataFrame, target: DataFrame) -> DataFrame:
    """Panel rows on days that have a target, with the index close and target.

    The target has one row per trading day, bounded by the calendar, so it is
    broadcast to the panel's partitions.
    """
    return panel.join(F.broadcast(target), on="date", how="inner").select(
        "date", "symbol", *PANEL_FIELDS, "index_close", "target_return"
    )


def null_cells(panel: DataFrame) -> DataFrame:
    """Missing cells among the five bar fields of the panel, and all cells."""
    missing = sum(F.col(f).isNull().cast("bigint") for f in PANEL_FIELDS)
    return panel.agg(
        F.coalesce(F.sum(missing), F.lit(0)).cast("bigint").alias("missing"),
        (F.count(F.lit(1)) * len(PANEL_FIELDS)).cast("bigint").alias("cells"),
    )


def incomplete_panel_rows(panel: DataFrame) -> DataFrame:
    """Panel rows, and rows with at least one missing bar field."""
    any_null = F.lit(False)
    for f in PANEL_FIELDS:
        any_null = any_null | F.col(f).isNull()
    return panel.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(any_null).cast("bigint").alias("incomplete"),
    )


def drop_incomplete(df: DataFrame, cols: tuple[str, ...] = PANEL_FIELDS) -> DataFrame:
    """Rows with no NULL in ``cols``: the complete-case filter."""
    return df.dropna(how="any", subset=list(cols))


def panel_fills(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forward- and backward-filled close and volume per symbol."""
    w, wd = W.series_window(["symbol"]), W.reverse_window(["symbol"])
    ffill = panel.select(
        "date",
        "symbol",
        W.forward_fill("close", w).alias("close_ffill"),
        W.forward_fill("volume", w).alias("volume_ffill"),
    )
    bfill = panel.select(
        "date",
        "symbol",
        W.backward_fill("close", wd).alias("close_bfill"),
        W.backward_fill("volume", wd).alias("volume_bfill"),
    )
    return ffill, bfill

