"""Job entry points: each takes a session and the folder of raw tables.

Every function lands the raw tables it reads (once per process), builds its result as
a DataFrame plan over the landed tables and returns it. Functions whose job
writes a dataset write it below the output root (see ``tickweave.session``),
replacing the previous copy, and return the written table read back. The
price panel, the modeling tables and the experiments are written once per
process and input and read back by the jobs that build on them, as a
pipeline hands tables from step to step.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.config import DEFAULT, JobConfig, data_settings, settings_folder
from tickweave.functions.columns import ratio_change
from tickweave.operators import models as ML
from tickweave.operators import profile as P
from tickweave.operators import quality as Q
from tickweave.operators import split as S
from tickweave.operators import windows as W
from tickweave.operators.scaling import zscore_columns
from tickweave.plans import datasets as D
from tickweave.plans import experiments as EX
from tickweave.plans import forecasts as FC
from tickweave.plans import macro as M
from tickweave.plans import market as K
from tickweave.sources import landing
from tickweave.sources.csv import read_csv, write_csv
from tickweave.sources.landed import Landed, landed_tables
from tickweave.sources.scans import requested_symbols, scan_bars, scan_index, scan_macro
from tickweave.sources.tables import read_raw


# ---------------------------------------------------------------- helpers

_LOCKS_GUARD = threading.Lock()


def _landed(spark: SparkSession, base: str) -> Landed:
    return landed_tables(spark, base)


def written_once(build):
    """Run a dataset job once per process, input and data settings.

    Later calls return the first result, so tables that are still being read are
    never overwritten. Calls from several threads wait for the one that writes.
    """
    built: dict[tuple, object] = {}
    locks: dict[tuple, threading.Lock] = {}

    @wraps(build)
    def job(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT):
        key = (id(_landed(spark, base)), data_settings(cfg))
        with _LOCKS_GUARD:
            lock = locks.setdefault(key, threading.Lock())
        with lock:
            if key not in built:
                built[key] = build(spark, base, cfg)
            return built[key]

    return job


def dataset_dir(spark: SparkSession, base: str, cfg: JobConfig, *parts: str) -> str:
    """Folder of datasets built from ``base`` with the data settings of ``cfg``."""
    folder = settings_folder("datasets", data_settings(cfg), data_settings(DEFAULT))
    return _landed(spark, base).folder(spark, folder, *parts)


def publish(
    spark: SparkSession,
    df: DataFrame,
    base: str,
    name: str,
    cfg: JobConfig = DEFAULT,
    report_nulls: bool = False,
) -> DataFrame:
    """Write ``df`` as dataset ``name`` (replacing it) and return it read back.

    With ``report_nulls`` a table of missing values per column is written
    beside it, from the written copy.
    """
    path = dataset_dir(spark, base, cfg, name)
    df.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    if report_nulls:
        P.null_counts(out).write.mode("overwrite").parquet(path + "_nulls")
    return out


def inputs(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> D.Inputs:
    """Clean inputs of the job, pruned to its date range."""
    lt = _landed(spark, base)
    lt.ready(spark, "price_bars", "index_levels", "macro_observations")
    return D.Inputs(
        bars=lt.clean(spark, "price_bars", cfg.start, cfg.end),
        members=read_raw(spark, base, "index_members"),
        levels=lt.clean(spark, "index_levels", cfg.start, cfg.end),
        macro=lt.clean(spark, "macro_observations", cfg.start, cfg.end),
    )


def _write_modeling(spark: SparkSession, base: str, cfg: JobConfig, causal: bool) -> D.Modeling:
    """Write the modeling table, its per-date part and its per-symbol returns.

    Later datasets read these tables, which cuts their lineage to the panel and
    fill windows. The per-date part has one row per trading day.
    """
    name = "modeling_dataset_causal" if causal else "modeling_dataset"
    built = D.modeling(inputs(spark, base, cfg), cfg, causal, panel=written_panel(spark, base, cfg))
    # The returns need the same grouping by symbol as the fills, so both come from one shuffle.
    returns = publish(spark, D.symbol_returns(built.rows), base, f"{name}_returns", cfg)
    rows = publish(spark, returns.select(built.rows.columns), base, name, cfg, report_nulls=not causal)
    day_cols = ["index_close", "target_return", *cfg.macro_columns]
    daily = rows.groupBy("date").agg(*[F.max(c).alias(c) for c in day_cols])
    daily = publish(spark, daily, base, f"{name}_daily", cfg)
    return D.Modeling(rows, daily, returns)


@written_once
def _classic_modeling(spark: SparkSession, base: str, cfg: JobConfig) -> D.Modeling:
    return _write_modeling(spark, base, cfg, causal=False)


@written_once
def _causal_modeling(spark: SparkSession, base: str, cfg: JobConfig) -> D.Modeling:
    return _write_modeling(spark, base, cfg, causal=True)


def _modeling(spark: SparkSession, base: str, cfg: JobConfig, causal: bool) -> D.Modeling:
    return (_causal_modeling if causal else _classic_modeling)(spark, base, cfg)


# ---------------------------------------------------------------- landing


def ingest_price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily bars: newest fetch per (symbol, date), invalid winners quarantined."""
    return _landed(spark, base).clean(spark, "price_bars")


def ingest_index_levels(spark: SparkSession, base: str) -> DataFrame:
    """Clean index levels: newest fetch per (index_id, date), invalid winners quarantined."""
    return _landed(spark, base).clean(spark, "index_levels")


def ingest_macro_observations(spark: SparkSession, base: str) -> DataFrame:
    """Current vintage of every (series_id, date)."""
    return _landed(spark, base).clean(spark, "macro_observations")


def quarantined_price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Winning bars that broke a rule, with the rule's name."""
    lt = _landed(spark, base)
    return landing.quarantine_view(lt.all_winners(spark, "price_bars"), landing.PRICE_BARS)


# ---------------------------------------------------------------- scans


def scan_bars_job(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Clean bars of the target index's requested symbols over the job's range."""
    inp = inputs(spark, base, cfg)
    return scan_bars(inp.bars, requested_symbols(inp.members, cfg.index_id), cfg.start, cfg.end)


def scan_index_job(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Clean closes of the target index over the job's range."""
    return scan_index(inputs(spark, base, cfg).levels, cfg.index_id, cfg.start, cfg.end)


def scan_macro_job(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Current-vintage values of the model series over the job's range."""
    return scan_macro(inputs(spark, base, cfg).macro, list(cfg.series), cfg.start, cfg.end)


# ---------------------------------------------------------------- target and panel


@written_once
def index_target(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Target index close and next-day return; written, with a report of
    missing values in the scanned index levels."""
    levels = inputs(spark, base, cfg).levels
    scanned = levels.where(F.col("index_id") == F.lit(cfg.index_id)).where(
        (F.col("date") >= F.lit(cfg.start)) & (F.col("date") < F.lit(cfg.end))
    )
    P.null_counts(scanned).write.mode("overwrite").parquet(
        dataset_dir(spark, base, cfg, "index_levels_nulls")
    )
    return publish(spark, K.index_target(levels, cfg), base, "index_target", cfg)


def direction_label(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Up/down class of each next-day target return."""
    return K.direction_label(K.index_target(inputs(spark, base, cfg).levels, cfg))


def target_rolling_stats(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Three-day target mean and volatility, leaky and causal."""
    return K.target_rolling_stats(K.index_target(inputs(spark, base, cfg).levels, cfg), cfg.window)


def value_range(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Smallest and largest next-day target return."""
    return K.value_range(K.index_target(inputs(spark, base, cfg).levels, cfg))


@written_once
def written_panel(spark: SparkSession, base: str, cfg: JobConfig) -> DataFrame:
    """The price panel as a written hand-off, with its missing-value reports."""
    inp = inputs(spark, base, cfg)
    panel = K.stock_panel(inp.bars, inp.members, cfg)
    out = publish(spark, panel, base, "stock_panel", cfg, report_nulls=True)
    missing = dataset_dir(spark, base, cfg, "stock_panel_missing_cells")
    K.null_cells(out).write.mode("overwrite").parquet(missing)
    return out


def stock_panel(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Price panel of the requested symbols on the union of their dates;
    written with its missing-value reports and its wide form."""
    widen_panel(spark, base, cfg)
    return written_panel(spark, base, cfg)


@written_once
def widen_panel(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The price panel pivoted to one row per date and a column per symbol and field."""
    return publish(spark, K.widen_panel(written_panel(spark, base, cfg)), base, "stock_panel_wide", cfg)


@written_once
def target_spine(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Panel rows on target days with the index close and target attached."""
    inp = inputs(spark, base, cfg)
    spine = K.target_spine(written_panel(spark, base, cfg), K.index_target(inp.levels, cfg))
    out = publish(spark, spine, base, "target_spine", cfg)
    P.table_shape("target_spine", out).write.mode("overwrite").parquet(
        dataset_dir(spark, base, cfg, "target_spine_shape")
    )
    return out


def drop_incomplete(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Panel rows without a missing bar field."""
    return K.drop_incomplete(written_panel(spark, base, cfg))


def null_total(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Missing cells of the price panel."""
    return K.null_cells(written_panel(spark, base, cfg))


def incomplete_rows(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Panel rows and how many the complete-case filter would remove."""
    return K.incomplete_panel_rows(written_panel(spark, base, cfg))


def forward_fill(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per symbol, last known close and volume carried over panel gaps."""
    return K.panel_fills(written_panel(spark, base, cfg))[0]


def backward_fill(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per symbol, panel gaps filled with the next known close and volume."""
    return K.panel_fills(written_panel(spark, base, cfg))[1]


# ---------------------------------------------------------------- per-symbol windows


def _bars(spark: SparkSession, base: str) -> DataFrame:
    return _landed(spark, base).clean(spark, "price_bars")


def forward_return(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's return from one trading row to the next."""
    w = W.series_window(["symbol"])
    return _bars(spark, base).select(
        "symbol", "date", "close", W.forward_return("close", w).alias("forward_return")
    )


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Previous close and volume, and the close five rows back, per symbol."""
    w = W.series_window(["symbol"])
    return _bars(spark, base).select(
        "symbol",
        "date",
        W.lag_of("close", w).alias("close_lag1"),
        W.lag_of("volume", w).alias("volume_lag1"),
        W.lag_of("close", w, 5).alias("close_lag5"),
    )


def stock_returns(spark: SparkSession, base: str) -> DataFrame:
    """Daily simple return of every symbol from its clean closes."""
    w = W.series_window(["symbol"])
    return _bars(spark, base).select("symbol", "date", W.pct_change("close", w).alias("return"))


def lagged_returns(spark: SparkSession, base: str) -> DataFrame:
    """Yesterday's return of every symbol on today's row."""
    w = W.series_window(["symbol"])
    return _bars(spark, base).select(
        "symbol",
        "date",
        ratio_change(W.lag_of("close", w, 1), W.lag_of("close", w, 2)).alias("return_lag1"),
    )


def rolling_mean(spark: SparkSession, base: str) -> DataFrame:
    """Three-row moving averages of close and volume per symbol."""
    w = W.series_window(["symbol"])
    return _bars(spark, base).select(
        "symbol",
        "date",
        W.rolling_mean("close", w, 3).alias("close_mean3"),
        W.rolling_mean("volume", w, 3).alias("volume_mean3"),
    )


def rolling_std(spark: SparkSession, base: str) -> DataFrame:
    """Three-row sample deviations of close and of daily return per symbol."""
    w = W.series_window(["symbol"])
    rets = _bars(spark, base).withColumn("return", W.pct_change("close", w))
    return rets.select(
        "symbol",
        "date",
        W.rolling_std("close", w, 3).alias("close_std3"),
        W.rolling_std("return", w, 3).alias("return_std3"),
    )


def row_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Zero-based position of each bar in its symbol's time order."""
    w = W.series_window(["symbol"])
    return _bars(spark, base).select("symbol", "date", W.row_ordinal(w).alias("ordinal"))


def change_flag(spark: SparkSession, base: str) -> DataFrame:
    """Flag macro observations whose value moved from the series' previous one."""
    return M.change_flags(_landed(spark, base).clean(spark, "macro_observations"))


# ---------------------------------------------------------------- macro


def _macro_rows(spark: SparkSession, base: str, cfg: JobConfig) -> DataFrame:
    return M.macro_rows(inputs(spark, base, cfg).macro, cfg)


def macro_wide(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The model series side by side on the union of their dates, unfilled."""
    return M.macro_wide(_macro_rows(spark, base, cfg), cfg)


@written_once
def macro_grid(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The model series on one gap-free grid; written with null reports before
    and after filling."""
    wide = M.macro_wide(_macro_rows(spark, base, cfg), cfg)
    P.null_counts(wide).write.mode("overwrite").parquet(
        dataset_dir(spark, base, cfg, "macro_grid_nulls_before")
    )
    return publish(spark, M.macro_grid(wide, cfg), base, "macro_grid", cfg, report_nulls=True)


def missing_timeline(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Whether each model series is missing on each raw grid date."""
    return M.missing_timeline(M.macro_wide(_macro_rows(spark, base, cfg), cfg), cfg)


def _target_dates(spark: SparkSession, base: str, cfg: JobConfig) -> DataFrame:
    return K.index_target(inputs(spark, base, cfg).levels, cfg).select("date")


def macro_exact_join(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Grid values on target days where the dates match exactly."""
    grid = M.macro_grid(M.macro_wide(_macro_rows(spark, base, cfg), cfg), cfg)
    return M.exact_join(_target_dates(spark, base, cfg), grid, cfg)


def macro_carry_join(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Macro values carried onto target days: exact match, then fills."""
    grid = M.macro_grid(M.macro_wide(_macro_rows(spark, base, cfg), cfg), cfg)
    return M.carry_join(_target_dates(spark, base, cfg), grid, cfg)


def macro_asof_join(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Macro values as of each target day, never from a later period."""
    wide = M.macro_wide(_macro_rows(spark, base, cfg), cfg)
    return M.asof_join(_target_dates(spark, base, cfg), wide, cfg)


def macro_known_asof(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Latest value of each model series published by each trading day."""
    raw = read_raw(spark, base, "macro_observations")
    return M.known_asof(_target_dates(spark, base, cfg), raw, cfg)


def standardize(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Population z-scores of the carried macro values over all target days."""
    carried = macro_carry_join(spark, base, cfg)
    cols = cfg.macro_columns
    z = zscore_columns(carried, cols, suffix="_z")
    return z.select("date", *[f"{c}_z" for c in cols])


# ---------------------------------------------------------------- datasets


def modeling_dataset(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The gap-free daily modeling table, aligned the classic way; written with
    its missing-value report."""
    return _modeling(spark, base, cfg, causal=False).rows


def modeling_dataset_causal(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The modeling table without look-ahead; written."""
    return _modeling(spark, base, cfg, causal=True).rows


def panel_stock_features(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per-symbol daily and lagged returns on the filled spine."""
    m = _modeling(spark, base, cfg, causal=False)
    return m.returns.select("date", "symbol", "close", "return", "return_lag1")


def macro_daily_features(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Daily macro lags, changes, moving statistics and the output-update flag."""
    m = _modeling(spark, base, cfg, causal=False)
    return D.macro_daily_features(m.daily, cfg)


@written_once
def _regression_features(spark: SparkSession, base: str, cfg: JobConfig) -> D.FeatureSet:
    fs = D.regression_features(_modeling(spark, base, cfg, causal=False), cfg)
    return replace(fs, long=publish(spark, fs.long, base, "regression_dataset", cfg))


@written_once
def _classification_features(spark: SparkSession, base: str, cfg: JobConfig) -> D.FeatureSet:
    fs = D.classification_features(_modeling(spark, base, cfg, causal=False), cfg)
    return replace(fs, long=publish(spark, fs.long, base, "classification_dataset", cfg))


FEATURE_REPORTS = ("nulls_before_drop", "symbol_nulls", "incomplete", "wide", "shape")


def _report_features(
    spark: SparkSession, base: str, name: str, fs: D.FeatureSet, cfg: JobConfig
) -> DataFrame:
    """Write the reports of a feature dataset and return the dataset.

    They are: missing values per date-level column and per symbol input before
    the complete-case drop, the number of dates the drop removes, the wide form
    (one row per date, one column per feature) and the wide form's shape.
    """
    before = fs.before_drop.drop("complete", "incomplete_symbols")
    publish(spark, P.null_counts(before), base, f"{name}_nulls_before_drop", cfg)
    nulls = [
        F.count_if(F.col(c).isNull()).cast("bigint").alias(c)
        for c in (*K.PANEL_FIELDS, "return_lag1")
    ]
    publish(
        spark, fs.symbol_inputs.groupBy("symbol").agg(*nulls), base, f"{name}_symbol_nulls", cfg
    )
    dropped = fs.before_drop.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(~F.col("complete")).cast("bigint").alias("incomplete"),
    )
    publish(spark, dropped, base, f"{name}_incomplete", cfg)
    wide = D.wide_features(fs.long, ML.feature_names(fs.long))
    wide = publish(spark, wide, base, f"{name}_wide", cfg)
    publish(spark, P.table_shape(name, wide), base, f"{name}_shape", cfg)
    return fs.long


@written_once
def regression_dataset(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Regression features and target, long form, the classic way; written
    with its reports and wide form."""
    fs = _regression_features(spark, base, cfg)
    return _report_features(spark, base, "regression_dataset", fs, cfg)


@written_once
def regression_dataset_causal(
    spark: SparkSession, base: str, cfg: JobConfig = DEFAULT
) -> DataFrame:
    """Regression features and target without leakage or look-ahead."""
    long = D.regression_dataset(_modeling(spark, base, cfg, causal=True), cfg, causal=True)
    return publish(spark, long, base, "regression_dataset_causal", cfg)


@written_once
def classification_dataset(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Direction label and unscaled classification features, long form;
    written with its reports and wide form."""
    fs = _classification_features(spark, base, cfg)
    return _report_features(spark, base, "classification_dataset", fs, cfg)


@written_once
def classification_dataset_causal(
    spark: SparkSession, base: str, cfg: JobConfig = DEFAULT
) -> DataFrame:
    """Direction label and classification features without look-ahead."""
    long = D.classification_dataset(_modeling(spark, base, cfg, causal=True), cfg, causal=True)
    return publish(spark, long, base, "classification_dataset_causal", cfg)


def features_vs_target(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The six scaled macro lags beside the target on each day."""
    lags = [f"{c}_lag1" for c in cfg.macro_columns]
    return _regression_features(spark, base, cfg).long.where(F.col("feature").isin(lags))


def chronological_split(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Modeling days of the regression dataset split 80/20 in time."""
    return S.chronological_split(_regression_features(spark, base, cfg).long, cfg.split_fraction)


def panel_split(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The long modeling panel split by date rank, no date on both sides."""
    m = _modeling(spark, base, cfg, causal=False)
    return S.panel_split(m.rows, cfg.split_fraction)


def approx_split_date(spark: SparkSession, base: str) -> DataFrame:
    """A cut date with about 80 percent of all clean bars before it."""
    return S.approx_split_date(_bars(spark, base), 0.8)


# ---------------------------------------------------------------- quality and profiles


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the raw bar download, repeats included."""
    return P.null_counts(read_raw(spark, base, "price_bars")).select(
        "column", F.col("nulls").cast("bigint")
    )


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of each input table."""
    names = (
        "price_bars", "listings", "index_members", "index_levels",
        "macro_series", "macro_observations", "forecasts",
    )
    shapes = [P.table_shape(n, read_raw(spark, base, n)) for n in names]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


def bar_quality_report(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per symbol, how dirty its downloaded bars are."""
    lt = _landed(spark, base)
    calendar = lt.clean(spark, "index_levels").where(F.col("index_id") == F.lit(cfg.index_id))
    return Q.bar_quality_report(
        read_raw(spark, base, "price_bars"), lt.all_winners(spark, "price_bars"), calendar
    )


def symbol_coverage(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Whether each symbol requested through index membership has bars."""
    bars = _landed(spark, base).clean(spark, "price_bars", cfg.start, cfg.end)
    return Q.symbol_coverage(read_raw(spark, base, "index_members"), bars, cfg.start, cfg.end)


def listing_check(spark: SparkSession, base: str) -> DataFrame:
    """Clean bars whose symbol is unlisted or outside every listing period."""
    return Q.listing_check(_bars(spark, base), read_raw(spark, base, "listings"))


def csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Clean bars written as CSV with a header and read back with their schema."""
    path = _landed(spark, base).folder(spark, "csv", "price_bars")
    bars = _bars(spark, base)
    write_csv(bars, path)
    return read_csv(spark, path, bars.schema)


# ---------------------------------------------------------------- stored forecasts


def _scored(spark: SparkSession, base: str) -> DataFrame:
    lt = _landed(spark, base)
    return FC.scored_forecasts(lt.clean(spark, "forecasts"), lt.clean(spark, "index_levels"))


def scored_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Each kept stored forecast beside its realised next-day return and classes."""
    return _scored(spark, base)


def flag_correct(spark: SparkSession, base: str) -> DataFrame:
    """Scored forecasts marked correctly or wrongly classified."""
    return FC.flag_correct(_scored(spark, base))


def rmse_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Root mean squared error of each run's return forecasts."""
    return FC.rmse_by_run(_scored(spark, base))


def r2_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Coefficient of determination of each run's return forecasts."""
    return FC.r2_by_run(_scored(spark, base))


def accuracy_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Share of correctly classified days per run."""
    return FC.accuracy_by_run(_scored(spark, base))


def classification_report_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support per class and averages, per run."""
    return FC.classification_report_by_run(_scored(spark, base))


def confusion_matrix_by_run(spark: SparkSession, base: str) -> DataFrame:
    """True-by-predicted counts per run, empty cells included."""
    return FC.confusion_matrix_by_run(_scored(spark, base))


def log_loss_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Mean binary cross-entropy of each run's up-probabilities."""
    return FC.log_loss_by_run(_scored(spark, base))


def confidence_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Correct and incorrect counts in 20 probability bins per run."""
    return FC.confidence_histogram_by_run(_scored(spark, base), 20)


def predicted_vs_actual(spark: SparkSession, base: str) -> DataFrame:
    """Forecast and realised pairs per run with the identity line's end points."""
    lt = _landed(spark, base)
    return FC.predicted_vs_actual(_scored(spark, base), lt.clean(spark, "index_levels"))


def prediction_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Realised and forecast returns of each run in time order."""
    return FC.prediction_timeline(_scored(spark, base))


def direction_timeline(spark: SparkSession, base: str) -> DataFrame:
    """True and predicted direction of each run by observation number."""
    return FC.direction_timeline(_scored(spark, base))


# ---------------------------------------------------------------- models


_EXPERIMENTS: dict[tuple, EX.Experiment] = {}
_EXPERIMENT_LOCKS: dict[tuple, threading.Lock] = {}


def experiment(
    spark: SparkSession, base: str, kind: str, causal: bool = False, cfg: JobConfig = DEFAULT, side_by_side: int = 1
) -> EX.Experiment:
    """Run (once per process and input) and return one experiment's tables.

    Safe to call from several threads: each experiment trains once, and
    different experiments may train at the same time.
    """
    lt = _landed(spark, base)
    key = (id(lt), kind, causal, cfg)
    with _LOCKS_GUARD:
        lock = _EXPERIMENT_LOCKS.setdefault(key, threading.Lock())
    with lock:
        return _experiment(spark, base, kind, causal, cfg, key, side_by_side)


def _experiment(spark, base, kind, causal, cfg, key, side_by_side) -> EX.Experiment:
    found = _EXPERIMENTS.get(key)
    if found is not None:
        return found
    if causal:
        build = regression_dataset_causal if kind == "regression" else classification_dataset_causal
        long = build(spark, base, cfg)
    else:
        build = _regression_features if kind == "regression" else _classification_features
        long = build(spark, base, cfg).long
    name = f"{kind}_causal" if causal else kind
    folder = _landed(spark, base).folder(spark, settings_folder("experiments", cfg), name)
    found = EX.run_experiment(spark, long, kind, folder, cfg, side_by_side)
    _EXPERIMENTS[key] = found
    return found


def assemble_features(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """One feature vector (values ordered by feature name) and label per modeling day."""
    return ML.assemble_features(_regression_features(spark, base, cfg).long, "target_return")


def fit_regressor(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Train and save the return regressor; one row describing the fit."""
    return experiment(spark, base, "regression", cfg=cfg).table(spark, "fit")


def fit_classifier(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Train and save the direction classifier; one row describing the fit."""
    return experiment(spark, base, "classification", cfg=cfg).table(spark, "fit")


def predict_return(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The regressor's forecasts for every test day beside the realised return."""
    return experiment(spark, base, "regression", cfg=cfg).table(spark, "predictions")


def predict_direction(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The classifier's up-probabilities and directions for every test day."""
    return experiment(spark, base, "classification", cfg=cfg).table(spark, "predictions")


def _both(spark: SparkSession, base: str, name: str, cfg: JobConfig) -> DataFrame:
    """Table ``name`` of both classic experiments, which train side by side."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        reg, cls = pool.map(
            lambda kind: experiment(spark, base, kind, cfg=cfg, side_by_side=2), ("regression", "classification")
        )
    return reg.table(spark, name).unionByName(cls.table(spark, name))


def learning_curve(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Test loss after every boosting round of both models."""
    return _both(spark, base, "curve", cfg)


def best_iteration(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The round with the lowest test loss of each model."""
    return _both(spark, base, "best", cfg)


def feature_importance(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Each feature's share of each model's split gain."""
    return _both(spark, base, "importance", cfg)


def top_features(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The ten most important features of each model."""
    return _both(spark, base, "top", cfg)


def bottom_features(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The ten least important features of each model."""
    return _both(spark, base, "bottom", cfg)


def regression_experiment(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Split, fit, score and explain the return regressor; one summary row."""
    return experiment(spark, base, "regression", cfg=cfg).table(spark, "summary")


def classification_experiment(
    spark: SparkSession, base: str, cfg: JobConfig = DEFAULT
) -> DataFrame:
    """Split, fit, score and explain the direction classifier; one summary row."""
    return experiment(spark, base, "classification", cfg=cfg).table(spark, "summary")


def regression_experiment_causal(
    spark: SparkSession, base: str, cfg: JobConfig = DEFAULT
) -> DataFrame:
    """The return experiment on leak-free inputs; one summary row."""
    return experiment(spark, base, "regression", causal=True, cfg=cfg).table(spark, "summary")


def classification_experiment_causal(
    spark: SparkSession, base: str, cfg: JobConfig = DEFAULT
) -> DataFrame:
    """The direction experiment on leak-free inputs; one summary row."""
    return experiment(spark, base, "classification", causal=True, cfg=cfg).table(
        spark, "summary"
    )


# ---------------------------------------------------------------- the whole run


# Datasets and reports that the whole run writes.
RUN_DATASETS = (
    "index_target", "index_levels_nulls", "stock_panel", "stock_panel_nulls",
    "stock_panel_missing_cells", "stock_panel_wide", "target_spine", "target_spine_shape",
    "macro_grid", "macro_grid_nulls_before", "macro_grid_nulls",
    *[f"modeling_dataset{x}" for x in ("", "_nulls", "_daily", "_returns")],
    *[f"modeling_dataset_causal{x}" for x in ("", "_daily", "_returns")],
    "regression_dataset", *[f"regression_dataset_{x}" for x in FEATURE_REPORTS],
    "classification_dataset", *[f"classification_dataset_{x}" for x in FEATURE_REPORTS],
    "regression_dataset_causal", "classification_dataset_causal",
)


def forecast_run(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The forecasting job end to end, rerunnable: land the raw tables, write
    every dataset, run both experiments in the classic and the leak-free
    form, and return one row per written table with its location and rows.
    """
    for job in (
        index_target, stock_panel, target_spine, macro_grid, modeling_dataset,
        modeling_dataset_causal, regression_dataset, classification_dataset,
    ):
        job(spark, base, cfg)
    # Each boosted-tree fit is a long sequence of small jobs on a small
    # matrix, so the four fits run side by side from driver threads.
    runs = [(k, c) for k in ("regression", "classification") for c in (False, True)]
    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        done = list(pool.map(lambda kc: experiment(spark, base, kc[0], kc[1], cfg), runs))
    lt = _landed(spark, base)
    written = [(f"ingest_{n}", lt.location(spark, n)) for n in ("price_bars", "index_levels", "macro_observations")]
    written += [(name, dataset_dir(spark, base, cfg, name)) for name in RUN_DATASETS]
    for (kind, causal), ex in zip(runs, done):
        name = f"{kind}_experiment" + ("_causal" if causal else "")
        written += [(f"{name}/{table}", f"{ex.folder}/{table}") for table in ex.tables]
    counts = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(counts, "table string, location string, rows bigint")


# ---------------------------------------------------------------- feed monitoring


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined bar keys per broken rule, exchange and fetch day."""
    return Q.quarantine_summary(_landed(spark, base).all_winners(spark, "price_bars"))


def macro_release_lags(spark: SparkSession, base: str) -> DataFrame:
    """Per macro series: periods, vintages and first-release lag statistics."""
    return Q.macro_release_lags(read_raw(spark, base, "macro_observations"))
