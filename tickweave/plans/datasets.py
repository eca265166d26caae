"""Modeling datasets of the forecasting job.

``modeling`` builds the daily modeling table: the price panel restricted to
target days (the spine), stock fields filled per symbol, and the macro series
put on each spine date. Because every symbol has a row on every spine date,
the macro values of a date are the same for all symbols; they are computed
once per date on the calendar-bounded ``daily`` table and broadcast onto the
long per-symbol rows, instead of being filled again for each symbol.

The feature datasets are long: one row per (date, feature). Date-level
features come from windows over ``daily``; the per-symbol feature (yesterday's
return of each symbol) comes from a window per symbol. A date is kept only if
every feature, every symbol's inputs and the target are present, decided by
one aggregation per date.

``causal=True`` removes every look-ahead: macro values are matched as of each
day, stock fields are only filled forward, rolling target statistics use past
days only, and the scaler is fitted on training days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.config import DEFAULT, JobConfig
from tickweave.functions.columns import ratio_change
from tickweave.operators import windows as W
from tickweave.operators.scaling import zscore_columns
from tickweave.operators.split import ordinal_split
from tickweave.plans import macro as M
from tickweave.plans.market import PANEL_FIELDS, index_target, stock_panel, target_spine
from tickweave.session import checkpointed


@dataclass(frozen=True)
class Inputs:
    """Clean inputs of one run: bars, index membership, index levels and macro vintages."""

    bars: DataFrame
    members: DataFrame
    levels: DataFrame
    macro: DataFrame


@dataclass(frozen=True)
class Modeling:
    """The modeling table (``rows``) and its per-date part (``daily``)."""

    rows: DataFrame
    daily: DataFrame
    # ``symbol_returns`` of the rows where they are already written.
    returns: DataFrame | None = None


def modeling(
    inputs: Inputs,
    cfg: JobConfig = DEFAULT,
    causal: bool = False,
    panel: DataFrame | None = None,
    target: DataFrame | None = None,
    published: DataFrame | None = None,
) -> Modeling:
    """Build the modeling table, classic or causal.

    ``panel`` is an already built price panel (for example the written one);
    without it the panel is built from the inputs. The same holds for ``target``.
    With ``published`` (raw macro observations), the causal table takes the values
    published by each day instead of the latest period's.
    """
    if panel is None:
        panel = stock_panel(inputs.bars, inputs.members, cfg)
    if target is None:
        target = index_target(inputs.levels, cfg)
    spine = target_spine(panel, target)
    spine_dates = spine.select("date").distinct()
    wide = M.macro_wide(M.macro_rows(inputs.macro, cfg), cfg)
    if causal:
        macro_daily = M.asof_join(spine_dates, wide, cfg)
        if published is not None:
            macro_daily = M.known_wide(spine_dates, published, cfg)
        stocks = W.fill_forward(spine, PANEL_FIELDS, keys=["symbol"])
    else:
        macro_daily = M.carry_join(spine_dates, M.macro_grid(wide, cfg), cfg)
        stocks = W.fill_both_ways(spine, PANEL_FIELDS, keys=["symbol"])
    daily = target.join(macro_daily, on="date", how="inner").select(
        "date", "index_close", "target_return", *cfg.macro_columns
    )
    rows = stocks.join(F.broadcast(macro_daily), on="date", how="left").select(
        "date",
        "symbol",
        *PANEL_FIELDS,
        "index_close",
        "target_return",
        *cfg.macro_columns,
    )
    return Modeling(rows=rows, daily=daily)


def macro_daily_features(daily: DataFrame, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Macro lags, changes, short moving statistics and the output-update flag.

    Offsets count spine dates. Unscaled; no row is dropped.
    """
    w = W.series_window()
    cols = cfg.macro_columns
    return daily.select(
        "date",
        *[W.lag_of(c, w).alias(f"{c}_lag1") for c in cols],
        *[W.pct_change(c, w).alias(f"{c}_pct_change") for c in cols],
        *[e.alias(c) for c, e in _macro_moving(cfg).items()],
        *[W.change_flag(c, w).alias(f"{c}_updated") for c in UPDATED if c in cols],
    )


def symbol_returns(rows: DataFrame) -> DataFrame:
    """Per symbol on the filled spine: daily return and yesterday's return.

    Rows count spine dates, so a filled gap gives a return of 0. Yesterday's
    return is the previous close over the close two rows back, minus 1.
    """
    w = W.series_window(["symbol"])
    return rows.withColumns(
        {
            "return": W.pct_change("close", w),
            "return_lag1": ratio_change(W.lag_of("close", w, 1), W.lag_of("close", w, 2)),
        }
    )


# Macro series with a moving mean, a moving deviation and an update flag of their own.
AVERAGED = ("polrate", "jobless")
SPREAD = ("cpxall",)
UPDATED = ("outputq",)


def _macro_moving(cfg: JobConfig) -> dict[str, Column]:
    """Moving means and deviations of the job's macro series over its window."""
    w, n, cols = W.series_window(), cfg.window, cfg.macro_columns
    means = {f"{c}_ma{n}": W.rolling_mean(c, w, n) for c in AVERAGED if c in cols}
    return means | {f"{c}_std{n}": W.rolling_std(c, w, n) for c in SPREAD if c in cols}


def _scaled(cfg: JobConfig) -> list[str]:
    """Features of the regression dataset that are z-scored."""
    return [f"{c}_lag1" for c in cfg.macro_columns] + list(_macro_moving(cfg))


def _daily_features(
    daily: DataFrame, kind: str, cfg: JobConfig, causal: bool
) -> tuple[DataFrame, list[str]]:
    """The date-level features beside the columns they come from, and their names."""
    w, n, cols, t = W.series_window(), cfg.window, cfg.macro_columns, "target_return"
    exprs = {f"{c}_lag1": W.lag_of(c, w) for c in cols}
    if kind == "regression":
        exprs |= _macro_moving(cfg)
    else:
        exprs["index_close_lag1"] = W.lag_of("index_close", w)
        exprs |= {f"{c}_pct_change": W.pct_change(c, w) for c in cols}
    exprs[f"target_mean{n}"] = W.rolling_mean(t, w, n, include_current=not causal)
    exprs[f"target_std{n}"] = W.rolling_std(t, w, n, include_current=not causal)
    exprs |= {f"{c}_updated": W.change_flag(c, w).cast("double") for c in UPDATED if c in cols}
    feats = daily.select("date", "index_close", t, *cols, *[e.alias(c) for c, e in exprs.items()])
    return feats, list(exprs)


def incomplete_symbols(returns: DataFrame) -> DataFrame:
    """Per date, how many symbols miss an input (``incomplete_symbols``).

    Partial counts are combined before the shuffle; the result is bounded by the
    calendar.
    """
    bad = F.lit(False)
    for c in (*PANEL_FIELDS, "return_lag1"):
        bad = bad | F.col(c).isNull()
    return returns.groupBy("date").agg(F.count_if(bad).alias("incomplete_symbols"))


def _completeness(
    feats: DataFrame, per_date: DataFrame, names: list[str], cfg: JobConfig
) -> DataFrame:
    """The date-level features with ``incomplete_symbols`` and ``complete`` (every
    feature, symbol input and the target present)."""
    ok = F.col("incomplete_symbols") == 0
    for c in ("index_close", "target_return", *cfg.macro_columns, *names):
        ok = ok & F.col(c).isNotNull()
    return feats.join(per_date, "date").withColumn("complete", ok)


@dataclass(frozen=True)
class FeatureSet:
    """A feature dataset (``long``) with the tables its reports are made from:
    the date-level features before the complete-case drop, and the
    per-symbol inputs."""

    long: DataFrame
    before_drop: DataFrame
    symbol_inputs: DataFrame


# The kept-dates table has one row per trading day (bounded by the calendar).
# It is checkpointed because the scaler fit, the long output and the symbol
# features all read it; the checkpoint also cuts the lineage of the
# per-symbol windows behind it.


def _day_rows(kept: DataFrame, names: list[str], extra: tuple[str, ...]) -> DataFrame:
    """The date-level features ``names`` in long form."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names]
    return kept.select("date", *extra, F.inline(F.array(*pairs))).select("date", "feature", "value", *extra)


def _symbol_rows(kept: DataFrame, returns: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    """Yesterday's return of every symbol on the kept dates, in long form."""
    return returns.select("date", "symbol", "return_lag1").join(F.broadcast(kept.select("date", *extra)), on="date").select(
        "date",
        F.concat(F.col("symbol"), F.lit("_return_lag1")).alias("feature"),
        F.col("return_lag1").alias("value"),
        *extra,
    )


def _long(kept: DataFrame, returns: DataFrame, names: list[str], extra: tuple[str, ...]) -> DataFrame:
    return _day_rows(kept, names, extra).unionByName(_symbol_rows(kept, returns, extra))


def feature_parts(
    daily: DataFrame, per_date: DataFrame, returns: DataFrame, kind: str, cfg: JobConfig = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """The classic dataset of ``kind`` in two parts: date-level features, and those of symbols.

    ``per_date`` holds ``incomplete_symbols`` of every date. ``returns`` may cover some
    dates only; the second part then has rows for those.
    """
    feats, names = _daily_features(daily, kind, cfg, causal=False)
    extra = ("target_return",)
    if kind == "classification":
        feats, extra = feats.withColumn("label", (F.col("target_return") > 0).cast("int")), ("target_return", "label")
    kept = checkpointed(_completeness(feats, per_date, names, cfg)).where("complete")
    scaled = zscore_columns(kept, _scaled(cfg)) if kind == "regression" else kept
    return _day_rows(scaled, names, extra), _symbol_rows(kept, returns, extra)


def regression_features(
    m: Modeling, cfg: JobConfig = DEFAULT, causal: bool = False
) -> FeatureSet:
    """Regression features and next-day return target, long form.

    The macro lag and moving-statistic features are z-scored with the
    population mean and deviation over kept dates (causal: training dates).
    """
    feats, names = _daily_features(m.daily, "regression", cfg, causal)
    returns = symbol_returns(m.rows) if m.returns is None else m.returns
    before = checkpointed(_completeness(feats, incomplete_symbols(returns), names, cfg))
    kept = before.where(F.col("complete")).drop("incomplete_symbols", "complete")
    fit_on = None
    if causal:
        kept = ordinal_split(kept, cfg.split_fraction)
        fit_on = F.col("split") == "train"
    kept = zscore_columns(kept, _scaled(cfg), fit_on=fit_on)
    long = _long(kept, returns, names, ("target_return",)).select(
        "date", "feature", "value", "target_return"
    )
    return FeatureSet(long, before, returns)


def classification_features(
    m: Modeling, cfg: JobConfig = DEFAULT, causal: bool = False
) -> FeatureSet:
    """Direction label and unscaled classification features, long form."""
    feats, names = _daily_features(m.daily, "classification", cfg, causal)
    feats = feats.withColumn("label", (F.col("target_return") > 0).cast("int"))
    returns = symbol_returns(m.rows) if m.returns is None else m.returns
    before = checkpointed(_completeness(feats, incomplete_symbols(returns), names, cfg))
    kept = before.where(F.col("complete")).drop("incomplete_symbols", "complete")
    long = _long(kept, returns, names, ("target_return", "label")).select(
        "date", "feature", "value", "target_return", "label"
    )
    return FeatureSet(long, before, returns)


def next_day_features(m: Modeling, kind: str, day: dt.date, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The leak-free features of ``kind`` for ``day``, whose target is unknown, and for all complete days before it.

    Scaled features use the days before ``day`` only. Features missing on ``day`` stay NULL.
    """
    feats, names = _daily_features(m.daily, kind, cfg, causal=True)
    feats = feats.withColumn("label", (F.col("target_return") > 0).cast("int"))
    returns = symbol_returns(m.rows)
    earlier = F.col("date") < F.lit(day)
    before = checkpointed(_completeness(feats, incomplete_symbols(returns), names, cfg))
    kept = before.where((earlier & F.col("complete")) | (F.col("date") == F.lit(day)))
    if kind == "regression":
        kept = zscore_columns(kept, _scaled(cfg), fit_on=earlier)
    return _long(kept, returns, names, ("target_return", "label"))


def from_macro(cfg: JobConfig = DEFAULT) -> Column:
    """Whether a row of a long feature dataset belongs to a feature made from a macro series."""
    name, made = F.col("feature"), F.lit(False)
    for c in cfg.macro_columns:
        made = made | name.startswith(f"{c}_")
    return made & ~name.endswith("_return_lag1")


def rescaled(long: DataFrame, fit_on: Column, cfg: JobConfig = DEFAULT) -> DataFrame:
    """A long regression dataset with its scaled features z-scored anew, over the dates matching ``fit_on``.

    Scaling twice equals scaling once by the later fit. The statistics have one row
    per scaled feature.
    """
    value, scaled = F.col("value"), F.col("feature").isin(_scaled(cfg))
    fits = long.where(scaled & fit_on).groupBy("feature").agg(
        F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"), (F.min(value) == F.max(value)).alias("constant")
    )
    z = F.when(F.col("constant"), 0.0).otherwise((value - F.col("mean")) / F.col("std"))
    joined = long.join(F.broadcast(fits), "feature", "left")
    return joined.withColumn("value", F.when(scaled, z).otherwise(value)).select(long.columns)


def regression_dataset(
    m: Modeling, cfg: JobConfig = DEFAULT, causal: bool = False
) -> DataFrame:
    """The long regression dataset (see ``regression_features``)."""
    return regression_features(m, cfg, causal).long


def classification_dataset(
    m: Modeling, cfg: JobConfig = DEFAULT, causal: bool = False
) -> DataFrame:
    """The long classification dataset (see ``classification_features``)."""
    return classification_features(m, cfg, causal).long


def wide_features(long: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per date and one column per feature (the classic wide file)."""
    if features is None:
        features = sorted(r[0] for r in long.select("feature").distinct().collect())
    keys = [c for c in long.columns if c not in ("feature", "value")]
    return long.groupBy(*keys).pivot("feature", features).agg(F.first("value"))
