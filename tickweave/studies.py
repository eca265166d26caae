"""Studies beyond the daily forecasting run, one entry function per job.

Each takes a session and the folder of raw tables, like ``tickweave.jobs``, and
works on the same landed tables and datasets. What a study writes lies in a folder
of its own below the datasets of its settings.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import jobs
from tickweave.config import DEFAULT, JobConfig
from tickweave.operators import metrics as MT
from tickweave.operators import models as ML
from tickweave.operators.boosting import fit_trees
from tickweave.operators.profile import value_drift
from tickweave.operators.split import chronological_split
from tickweave.plans import datasets as D
from tickweave.plans import events as EV
from tickweave.plans import forecasts as FC
from tickweave.plans import market as K
from tickweave.plans import stocks as ST
from tickweave.session import area
from tickweave.sources.tables import read_raw

FOLDS = 4
KINDS = ("regression", "classification")
LABELS = {"regression": "target_return", "classification": "label"}


def _clean_bars(spark: SparkSession, base: str) -> DataFrame:
    return jobs.ingest_price_bars(spark, base)


# ---------------------------------------------------------------- stocks and indexes


def top_constituents(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The 20 most traded members of each index for every month, ranked on the month before."""
    return ST.top_constituents(_clean_bars(spark, base), read_raw(spark, base, "index_members"), cfg)


def market_breadth(spark: SparkSession, base: str) -> DataFrame:
    """How many members of each index rose, fell or reached an extreme on each day."""
    return ST.market_breadth(_clean_bars(spark, base), read_raw(spark, base, "index_members"))


def rolling_zscore_features(spark: SparkSession, base: str, window: int = 20) -> DataFrame:
    """How unusual each stock's return and volume are against its latest ``window`` rows."""
    return ST.rolling_zscores(_clean_bars(spark, base), window)


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What each stored run would have earned by holding its index after forecasts of a rise; written by day."""
    days = jobs.publish(spark, FC.backtest_days(jobs.scored_forecasts(spark, base)), base, "forecast_backtest_days")
    return FC.backtest(days)


def run_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Which stored runs beat a forecast that needs no model, allowing for how many runs were tried.

    Gains per run are written first, so the adjustment ranks the same values that it reports.
    """
    return FC.run_leaderboard(jobs.publish(spark, FC.run_gains(jobs.scored_forecasts(spark, base)), base, "run_gains"))


def release_event_study(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """How stocks moved from five trading days before to five after each series' publications."""
    levels = jobs.ingest_index_levels(spark, base).where(F.col("index_id") == cfg.index_id)
    releases = EV.first_releases(read_raw(spark, base, "macro_observations"), cfg.series)
    return EV.event_study(releases, jobs.stock_returns(spark, base), levels)


# ---------------------------------------------------------------- one model for all stocks


@jobs.written_once
def _stock_examples(spark: SparkSession, base: str, cfg: JobConfig) -> DataFrame:
    examples = ST.stock_examples(_clean_bars(spark, base), read_raw(spark, base, "macro_observations"), cfg)
    sides = chronological_split(examples, cfg.split_fraction).select("date", "split")
    return jobs.publish(spark, examples.join(F.broadcast(sides), "date"), base, "stock_examples", cfg)


def stock_return_experiment(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Next-day return forecasts of every stock by one model trained on all of them.

    The newest fifth of the dates is forecast. The model, its feature importances and
    the errors over all forecasts and per symbol are written beside the forecasts.
    """
    examples = _stock_examples(spark, base, cfg)
    folder = jobs.dataset_dir(spark, base, cfg, "stock_return_experiment", jobs.settings_folder("models", cfg))
    model = fit_trees(examples.where("split = 'train'"), "regression", cfg.boosting, ("symbol", "date"))
    model.save(spark, f"{folder}/model")
    ML.predict_return(model, examples.where("split = 'test'"), ("symbol", "date")).write.mode("overwrite").parquet(f"{folder}/predictions")
    forecasts = spark.read.parquet(f"{folder}/predictions")
    tagged = forecasts.withColumn("model", F.lit("stock_return"))
    for name, table in {
        "scores": MT.rmse(tagged, ["model"]).join(MT.r2(tagged, ["model"]), "model"),
        "symbol_scores": MT.rmse(tagged, ["symbol"]),
        "importance": ML.feature_importance(spark, model, ST.example_features(cfg)),
    }.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
    return forecasts


# ---------------------------------------------------------------- several chronological folds


def causal_dataset(kind: str) -> Callable[..., DataFrame]:
    """The job that writes the leak-free feature dataset of ``kind``."""
    return jobs.regression_dataset_causal if kind == "regression" else jobs.classification_dataset_causal


def fold_sides(long: DataFrame, fold: int, folds: int = FOLDS) -> DataFrame:
    """``date`` and ``split`` of one fold: all dates before its test dates train."""
    days = chronological_split(long).select("date", "ordinal")
    n = days.count()
    cut, end = fold * n // (folds + 1), (fold + 1) * n // (folds + 1)
    return days.where(F.col("ordinal") < end).select(
        "date", F.when(F.col("ordinal") < cut, "train").otherwise("test").alias("split")
    )


def sided_matrix(long: DataFrame, sides: DataFrame, kind: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The model matrix of the dates in ``sides`` with their ``split``; scaled features are fitted on its "train" dates."""
    rows = long.join(F.broadcast(sides), "date")
    if kind == "regression":
        rows = D.rescaled(rows, F.col("split") == "train", cfg)
    sides = rows.groupBy("date").agg(F.first("split").alias("split"))
    return ML.assemble_features(rows, LABELS[kind]).join(sides, "date")


def fold_matrix(long: DataFrame, kind: str, fold: int, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The model matrix of one fold, with scaled features fitted on its own training dates."""
    return sided_matrix(long, fold_sides(long, fold), kind, cfg)


def scores(kind: str, forecasts: DataFrame) -> tuple[float | None, ...]:
    """``rmse``, ``r2``, ``accuracy``, ``f1`` of class 1 and ``log_loss`` of stored forecasts; NULL for the other kind."""
    every = forecasts.withColumn("model", F.lit(kind))
    if kind == "regression":
        return MT.rmse(every, ["model"]).first().rmse, MT.r2(every, ["model"]).first().r2, None, None, None
    f1 = MT.classification_report(every, ["model"]).where("class = '1'").first().f1
    return None, None, MT.accuracy(every, ["model"]).first().accuracy, f1, MT.log_loss(every, ["model"]).first().log_loss


def walk_forward_experiment(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Scores of both leak-free models on four growing chronological folds; forecasts are written."""
    folder = jobs.dataset_dir(spark, base, cfg, "walk_forward", jobs.settings_folder("models", cfg))

    def run(task: tuple[str, int]) -> tuple | None:
        kind, fold = task
        matrix = fold_matrix(causal_dataset(kind)(spark, base, cfg), kind, fold, cfg).cache()
        train, test = matrix.where("split = 'train'"), matrix.where("split = 'test'")
        rows = train.count()
        span = test.agg(F.count("*"), F.min("date"), F.max("date")).first()
        if not rows or not span[0]:
            matrix.unpersist()
            return None
        model = fit_trees(train, kind, cfg.boosting, side_by_side=len(KINDS) * FOLDS)
        predict = ML.predict_return if kind == "regression" else ML.predict_direction
        path = f"{folder}/{kind}-{fold}"
        predict(model, test).write.mode("overwrite").parquet(path)
        matrix.unpersist()
        return (kind, fold, rows, *span, *scores(kind, spark.read.parquet(path)))

    for kind in KINDS:
        causal_dataset(kind)(spark, base, cfg)
    # The folds are independent and each fit is one long task, so they run side by side.
    with ThreadPoolExecutor(max_workers=len(KINDS) * FOLDS) as pool:
        done = list(pool.map(run, [(kind, fold) for kind in KINDS for fold in range(1, FOLDS + 1)]))
    return spark.createDataFrame(
        [r for r in done if r],
        "model string, fold int, train_rows bigint, test_rows bigint, first_test_date date, last_test_date date, "
        "rmse double, r2 double, accuracy double, f1 double, log_loss double",
    )


def feature_drift(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Which leak-free classification features left their training range in the test period, where trees can't follow."""
    long = jobs.classification_dataset_causal(spark, base, cfg)
    sides = chronological_split(long, cfg.split_fraction).select("date", "split")
    return value_drift(long.join(F.broadcast(sides), "date"))


# ---------------------------------------------------------------- the coming day


def next_day_forecast(spark: SparkSession, base: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The target index's forecast for the day after the newest trading day.

    Both models train on all earlier days, with macro values as published by each day.
    The forecast replaces an earlier one for the same index and date in the stored
    table; no trading day gives no row.
    """
    inp = jobs.inputs(spark, base, cfg)
    panel = jobs.written_panel(spark, base, cfg)
    levels = K.index_closes(inp.levels, cfg)
    day = levels.join(panel.select("date").distinct(), "date").agg(F.max("date")).first()[0]
    schema = (
        "index_id string, date date, predicted_return double, prob_up double, direction int, "
        "regression_rows bigint, classification_rows bigint"
    )
    if day is None:
        return spark.createDataFrame([], schema)
    # The day's own target is unknown, even where a later close exists.
    target = levels.where(F.col("date") <= F.lit(day)).withColumn(
        "target_return", F.when(F.col("date") < F.lit(day), F.col("target_return"))
    )
    published = read_raw(spark, base, "macro_observations")
    modeling = D.modeling(inp, cfg, causal=True, panel=panel, target=target, published=published)
    folder = jobs.dataset_dir(spark, base, cfg, "next_day", jobs.settings_folder("models", cfg))

    def forecast(kind: str) -> tuple[float | None, int]:
        label = "target_return" if kind == "regression" else "label"
        matrix = ML.assemble_features(D.next_day_features(modeling, kind, day, cfg), label).cache()
        train = matrix.where(F.col("date") < F.lit(day))
        rows = train.count()
        model = fit_trees(train, kind, cfg.boosting, side_by_side=len(KINDS))
        model.save(spark, f"{folder}/{kind}")
        known = matrix.where(F.col("date") == F.lit(day)).where(~F.exists("features", lambda x: x.isNull()))
        found = model.predict(known, ["date"]).first() if rows else None
        matrix.unpersist()
        return (found.predicted if found else None), rows

    with ThreadPoolExecutor(max_workers=2) as pool:
        (value, regression_rows), (up, classification_rows) = pool.map(forecast, KINDS)
    direction = None if up is None else int(up > 0.5)
    row = [(cfg.index_id, day, value, up, direction, regression_rows, classification_rows)]
    store = area(spark, base, "next_day_forecasts")
    keys = ["index_id", "date"]
    spark.createDataFrame(row, schema).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(store)
    stored = spark.read.schema(schema).parquet(store)
    mine = (F.col("index_id") == F.lit(cfg.index_id)) & (F.col("date") == F.lit(day))
    return stored.where(mine).select([c.split()[0] for c in schema.split(", ")])
