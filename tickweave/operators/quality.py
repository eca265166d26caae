"""Data-quality reports over raw and landed bars.

All reports are aggregations keyed by symbol. Per-key counts are combined on
the map side, so a symbol or key with very many repeated rows never arrives
whole in one task. Trading calendars (one row per day) are small and are
used either as broadcast join sides or as one sorted array.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.columns import clean_doubles


def bar_quality_report(
    raw_bars: DataFrame, winners: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Per symbol: repeats, restatements, quarantined and clean keys, null
    fields, clean date range and trading days missing within it.

    ``winners`` is the landed table (clean and quarantined winners with
    ``rule``); ``calendar`` holds the trading dates to count against (the target
    index's clean dates).
    """
    raw = clean_doubles(raw_bars)
    # Rows equal in (symbol, date, fetched_at) are copies of one row.
    versions = raw.groupBy("symbol", "date", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    keys = versions.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows")
    )
    raw_stats = keys.groupBy("symbol").agg(
        F.sum("rows").cast("bigint").alias("raw_rows"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count_if(F.col("versions") >= 2).cast("bigint").alias("restated_keys"),
    )
    clean = F.col("rule").isNull()
    null_field = F.lit(False)
    for c in ("open", "high", "low", "adj_close", "volume"):
        null_field = null_field | F.col(c).isNull()
    win_stats = winners.groupBy("symbol").agg(
        F.count_if(~clean).cast("bigint").alias("quarantined_keys"),
        F.count_if(clean).cast("bigint").alias("clean_keys"),
        F.count_if(clean & null_field).cast("bigint").alias("null_field_rows"),
        F.min(F.when(clean, F.col("date"))).alias("first_date"),
        F.max(F.when(clean, F.col("date"))).alias("last_date"),
    )
    days = calendar.select("date").distinct()
    on_calendar = (
        winners.where(clean)
        .select("symbol", "date")
        .join(F.broadcast(days), on="date", how="left_semi")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("on_calendar"))
    )
    pos = _calendar_positions(days, winners.where(clean).select("date").distinct())
    report = raw_stats.join(win_stats, "symbol", "left").join(on_calendar, "symbol", "left")
    hi = pos.select(F.col("day").alias("last_date"), F.col("pos").alias("_hi"))
    lo = pos.select(F.col("day").alias("_lo_day"), F.col("pos").alias("_lo"))
    report = report.join(F.broadcast(hi), "last_date", "left").join(
        F.broadcast(lo), F.date_sub(F.col("first_date"), 1) == F.col("_lo_day"), "left"
    )
    in_range = F.col("_hi") - F.col("_lo")
    missing = F.when(
        F.col("first_date").isNull(), F.lit(0)
    ).otherwise(in_range - F.coalesce(F.col("on_calendar"), F.lit(0)))
    return report.select(
        "symbol",
        "raw_rows",
        "repeated_rows",
        "keys",
        "restated_keys",
        F.coalesce("quarantined_keys", F.lit(0)).cast("bigint").alias("quarantined_keys"),
        F.coalesce("clean_keys", F.lit(0)).cast("bigint").alias("clean_keys"),
        F.coalesce("null_field_rows", F.lit(0)).cast("bigint").alias("null_field_rows"),
        "first_date",
        "last_date",
        missing.cast("bigint").alias("missing_days"),
    )


def _calendar_positions(calendar_days: DataFrame, other_days: DataFrame) -> DataFrame:
    """For every day of the covered span, how many calendar days fall on or before it.

    The span runs from the day before the earliest date to the latest one, so
    ``pos(b) - pos(a - 1)`` counts calendar days in ``[a, b]`` for any dates
    of either input. The table has one row per day (bounded by the span), and
    its running sum runs in one task.
    """
    bounds = calendar_days.unionByName(other_days).agg(
        F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    all_days = bounds.select(
        F.explode(F.sequence(F.date_sub(F.col("lo"), 1), F.col("hi"))).alias("day")
    )
    marks = calendar_days.select(F.col("date").alias("day"), F.lit(1).alias("t"))
    marked = all_days.join(marks, "day", "left")
    w = Window.partitionBy().orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return marked.select("day", F.sum(F.coalesce("t", F.lit(0))).over(w).alias("pos"))


def symbol_coverage(
    members: DataFrame, bars: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """For every (index, symbol) request, whether and how many bars it has."""
    requests = members.select("index_id", "symbol").distinct()
    stats = (
        bars.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("bar_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    out = requests.join(stats, "symbol", "left")
    return out.select(
        "index_id",
        "symbol",
        F.coalesce(F.col("bar_count") > 0, F.lit(False)).alias("has_bars"),
        F.coalesce("bar_count", F.lit(0)).cast("bigint").alias("bar_count"),
        "first_date",
        "last_date",
    )


def listing_check(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Bars that no listing period of their symbol covers.

    Listings are reduced to one row per symbol holding its periods (a few per
    symbol), so every bar meets exactly one row in an equi-join.
    """
    periods = listings.groupBy("symbol").agg(
        F.collect_list(F.struct("listed_on", "delisted_on")).alias("periods"),
        F.count(F.lit(1)).alias("listing_count"),
    )
    joined = bars.select("symbol", "date").join(periods, "symbol", "left")
    covered = F.coalesce(
        F.exists(
            F.col("periods"),
            lambda p: (p["listed_on"] <= F.col("date"))
            & (p["delisted_on"].isNull() | (F.col("date") <= p["delisted_on"])),
        ),
        F.lit(False),
    )
    return joined.where(~covered).select(
        "symbol",
        "date",
        F.when(F.col("listing_count").isNull(), F.lit("unlisted"))
        .otherwise(F.lit("outside_listing"))
        .alias("issue"),
        F.coalesce("listing_count", F.lit(0)).cast("bigint").alias("listing_count"),
    )


def quarantine_summary(winners: DataFrame) -> DataFrame:
    """Quarantined keys per broken rule, exchange and fetch day."""
    bad = winners.where(F.col("rule").isNotNull())
    return bad.groupBy(
        "rule", "exchange", F.to_date(F.col("fetched_at")).alias("fetch_date")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("keys"))


def macro_release_lags(observations: DataFrame) -> DataFrame:
    """Per series: periods, vintages and the first-release lag in days.

    The first release of a period is its earliest publication; its lag is
    the number of days from the period's date to that publication. Repeated
    rows count once. The statistics set the delay of as-of joins from data.
    """
    vintages = observations.select("series_id", "date", "realtime_start").distinct()
    periods = vintages.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.min("realtime_start").alias("first")
    )
    lag = F.datediff(F.col("first"), F.col("date"))
    return periods.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("periods"),
        F.sum("n").cast("bigint").alias("vintages"),
        F.min(lag).cast("int").alias("min_lag_days"),
        F.median(lag).cast("double").alias("median_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
