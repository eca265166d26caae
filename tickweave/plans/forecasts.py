"""Scoring stored forecasts against realised index returns.

Forecast runs grow with the data, and so does the realised-return table (one
row per index and trading day), so it joins without a broadcast hint: Spark
broadcasts it while its estimated size is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides by
(index_id, date) beyond that. Per-run metrics are aggregations keyed by
``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.operators import metrics as MT
from tickweave.operators import significance as SG
from tickweave.operators import windows as W

RUN = ["run_id"]


def realised_returns(levels: DataFrame) -> DataFrame:
    """Each index's next-row return over all its clean dates (last date has none)."""
    w = W.series_window(["index_id"])
    out = levels.select("index_id", "date", W.forward_return("close", w).alias("actual"))
    return out.where(F.col("actual").isNotNull())


def scored_forecasts(forecasts: DataFrame, levels: DataFrame) -> DataFrame:
    """Each kept forecast beside its realised return and the up/down classes.

    ``forecasts`` holds one winner per (run_id, date) (the latest creation).
    Forecasts without a realised return or with a NULL forecast are dropped;
    a probability of exactly 0.5 predicts class 0.
    """
    kept = forecasts.where(
        F.col("predicted_return").isNotNull() & F.col("prob_up").isNotNull()
    )
    actual = realised_returns(levels)
    joined = kept.join(actual, ["index_id", "date"])
    return joined.select(
        "run_id",
        "index_id",
        "date",
        "actual",
        F.col("predicted_return").alias("predicted"),
        (F.col("actual") > 0).cast("int").alias("label"),
        (F.col("prob_up") > 0.5).cast("int").alias("prediction"),
        F.col("prob_up").alias("probability"),
    )


def flag_correct(scored: DataFrame) -> DataFrame:
    """Each scored forecast's probability and whether its class was right."""
    return scored.select(
        "run_id", "date", "probability", (F.col("label") == F.col("prediction")).alias("correct")
    )


def predicted_vs_actual(scored: DataFrame, levels: DataFrame) -> DataFrame:
    """Forecast and realised pairs with the identity line's end points per index.

    The end points are the smallest and largest realised return of the run's
    index over all its dates, not only the run's dates. They have one row per
    index, so they are broadcast.
    """
    ends = realised_returns(levels).groupBy("index_id").agg(
        F.min("actual").alias("line_min"), F.max("actual").alias("line_max")
    )
    return scored.join(F.broadcast(ends), "index_id").select(
        "run_id", "date", "actual", "predicted", "line_min", "line_max"
    )


def prediction_timeline(scored: DataFrame) -> DataFrame:
    """Each run's realised and forecast returns by position in time."""
    w = W.series_window(RUN)
    return scored.select(
        "run_id", W.row_ordinal(w).alias("position"), "date", "actual", "predicted"
    )


def direction_timeline(scored: DataFrame) -> DataFrame:
    """Each run's true and predicted direction by observation number."""
    w = W.series_window(RUN)
    return scored.select(
        "run_id", W.row_ordinal(w).alias("observation"), "label", "prediction"
    )


def backtest_days(scored: DataFrame) -> DataFrame:
    """What a run's forecasts would have made of 1 by the end of each day.

    ``strategy_value`` holds the index only after a forecast of a rise, and
    ``hold_value`` always. ``drawdown`` is the strategy's fall below its highest value
    so far. Returns are multiplied in date order, so a total loss stays one.
    """
    so_far = W.series_window(["run_id", "index_id"]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = F.when(F.col("prediction") == 1, F.col("actual")).otherwise(0.0)
    values = scored.select(
        "run_id", "index_id", "date", "prediction",
        F.product(1 + held).over(so_far).alias("strategy_value"), F.product(1 + F.col("actual")).over(so_far).alias("hold_value"),
    )
    peak = F.greatest(F.lit(1.0), F.max("strategy_value").over(so_far))
    return values.withColumn("drawdown", 1 - F.col("strategy_value") / peak)


def backtest(days: DataFrame) -> DataFrame:
    """One row per run and index from its ``backtest_days``."""
    return days.groupBy("run_id", "index_id").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("prediction") == 1).alias("days_held"),
        (F.max_by("strategy_value", "date") - 1).alias("strategy_return"),
        (F.max_by("hold_value", "date") - 1).alias("hold_return"), F.max("drawdown").alias("max_drawdown"),
    )


def run_gains(scored: DataFrame) -> DataFrame:
    """How much smaller each run's losses are than those of a forecast that needs no model.

    A return forecast competes with 0 by squared error, a probability with 0.5 by log
    loss. One row per model, run and index; ``p_value`` is the chance of a gain this
    large, against its spread over the days, for a run without skill.
    """
    gains = scored.select(
        "run_id", "index_id", (F.pow("actual", F.lit(2)) - F.pow(F.col("actual") - F.col("predicted"), F.lit(2))).alias("regression"),
        (F.log(F.lit(2.0)) - MT.row_log_loss()).alias("classification"),
    )
    measured = gains.groupBy("run_id", "index_id").agg(F.count(F.lit(1)).alias("days"), F.array(*[
        F.struct(F.lit(m).alias("model"), F.avg(m).alias("mean_gain"), SG.t_value(m).alias("t_value"))
        for m in ("regression", "classification")
    ]).alias("models"))
    rows = measured.select("run_id", "index_id", "days", F.inline("models"))
    return rows.select("model", "run_id", "index_id", "days", "mean_gain", "t_value", SG.upper_tail("t_value").alias("p_value"))


def run_leaderboard(gains: DataFrame) -> DataFrame:
    """Stored ``run_gains`` with p values adjusted for the number of runs tried per model."""
    return SG.adjusted_p_values(gains, ["model"]).select(
        "model", "run_id", "index_id", "days", "mean_gain", "t_value",
        F.round("p_value", 6).alias("p_value"), F.round("q_value", 6).alias("q_value"),
    )


def rmse_by_run(scored: DataFrame) -> DataFrame:
    return MT.rmse(scored, RUN)


def r2_by_run(scored: DataFrame) -> DataFrame:
    return MT.r2(scored, RUN)


def accuracy_by_run(scored: DataFrame) -> DataFrame:
    return MT.accuracy(scored, RUN)


def classification_report_by_run(scored: DataFrame) -> DataFrame:
    return MT.classification_report(scored, RUN)


def confusion_matrix_by_run(scored: DataFrame) -> DataFrame:
    return MT.confusion_matrix(scored, RUN)


def log_loss_by_run(scored: DataFrame) -> DataFrame:
    return MT.log_loss(scored, RUN)


def confidence_histogram_by_run(scored: DataFrame, bins: int = 20) -> DataFrame:
    return MT.confidence_histogram(scored, RUN, bins)
