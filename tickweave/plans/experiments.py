"""The return and direction experiments: split, fit, score and explain.

An experiment writes every table it produces into its own folder: the model
matrix with its split, the saved model, test predictions, the learning curve,
importances with the top and bottom ten, and the evaluation tables. Readers
(the job entry points) read those tables back, so one fit serves every
report of an experiment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.config import DEFAULT, JobConfig
from tickweave.operators import metrics as MT
from tickweave.operators import models as ML
from tickweave.operators import windows as W
from tickweave.operators.split import chronological_split

MODEL = ["model"]


@dataclass(frozen=True)
class Experiment:
    """Where one experiment's tables live."""

    kind: str
    folder: str

    @property
    def tables(self) -> tuple[str, ...]:
        """Names of the tables that the experiment writes."""
        own = {
            "regression": ("predicted_vs_actual",),
            "classification": ("report", "confusion", "histogram", "direction_timeline"),
        }
        shared = ("matrix", "fit", "predictions", "curve", "best", "importance", "top", "bottom")
        return (*shared, *own[self.kind], "summary")

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def run_experiment(
    spark: SparkSession,
    long: DataFrame,
    kind: str,
    folder: str,
    cfg: JobConfig = DEFAULT,
    side_by_side: int = 1,
) -> Experiment:
    """Run the ``kind`` ("regression" or "classification") experiment on a
    long feature dataset and write its tables below ``folder``.

    ``side_by_side`` experiments run at the same time and share the cluster's tasks."""
    label = "target_return" if kind == "regression" else "label"
    names = ML.feature_names(long)
    # Only the dates are ranked; the feature vectors join their side and stay spread out.
    sides = F.broadcast(chronological_split(long, cfg.split_fraction))
    matrix = ML.assemble_features(long, label).join(sides, "date").orderBy("date")
    _write(matrix, f"{folder}/matrix")
    matrix = spark.read.parquet(f"{folder}/matrix")
    train = matrix.where(F.col("split") == "train").cache()
    test = matrix.where(F.col("split") == "test").cache()
    settings = cfg.boosting

    if kind == "regression":
        model = ML.fit_regressor(train, settings, side_by_side)
        preds = ML.predict_return(model, test)
    else:
        model = ML.fit_classifier(train, settings, side_by_side)
        preds = ML.predict_direction(model, test)
    model.save(spark, f"{folder}/model")
    _write(preds, f"{folder}/predictions")
    preds = spark.read.parquet(f"{folder}/predictions")

    curve = ML.learning_curve(spark, model, test)
    _write(curve, f"{folder}/curve")
    curve = spark.read.parquet(f"{folder}/curve")
    best = ML.best_iteration(curve)
    _write(best, f"{folder}/best")

    importance = ML.feature_importance(spark, model, names)
    _write(importance, f"{folder}/importance")
    importance = spark.read.parquet(f"{folder}/importance")
    top = ML.ranked_features(importance, 10, top=True)
    _write(top, f"{folder}/top")
    _write(ML.ranked_features(importance, 10, top=False), f"{folder}/bottom")

    split = matrix.groupBy().agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("train_rows"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("test_rows"),
        F.max(F.when(F.col("split") == "train", F.col("date"))).alias("last_train_date"),
        F.min(F.when(F.col("split") == "test", F.col("date"))).alias("first_test_date"),
    )
    fit = split.select(
        "train_rows",
        "test_rows",
        F.lit(len(names)).cast("int").alias("features"),
        F.lit(settings.rounds).cast("int").alias("rounds"),
        "last_train_date",
        "first_test_date",
    )
    _write(fit, f"{folder}/fit")
    fit = spark.read.parquet(f"{folder}/fit")

    tagged = preds.withColumn("model", F.lit(kind))
    fit_row = fit.first()
    best_row = spark.read.parquet(f"{folder}/best").first()
    # The summary and the identity line are built from one-row results
    # (a handful of numbers), read on the driver.
    if kind == "regression":
        ends = matrix.agg(F.min("label").alias("lo"), F.max("label").alias("hi")).first()
        pva = preds.select(
            "date",
            "actual",
            "predicted",
            F.lit(ends["lo"]).cast("double").alias("line_min"),
            F.lit(ends["hi"]).cast("double").alias("line_max"),
        )
        _write(pva, f"{folder}/predicted_vs_actual")
        scores = MT.rmse(tagged, MODEL).join(MT.r2(tagged, MODEL), MODEL).first()
        top1 = spark.read.parquet(f"{folder}/top").where(F.col("rank") == 1).first()
        summary = spark.createDataFrame(
            [
                (
                    fit_row["train_rows"],
                    fit_row["test_rows"],
                    scores["rmse"] if scores else None,
                    scores["r2"] if scores else None,
                    best_row["round"] if best_row else None,
                    best_row["loss"] if best_row else None,
                    top1["feature"] if top1 else None,
                )
            ],
            "train_rows bigint, test_rows bigint, rmse double, r2 double, "
            "best_round int, best_loss double, top_feature string",
        )
    else:
        _write(MT.classification_report(tagged, MODEL), f"{folder}/report")
        _write(MT.confusion_matrix(tagged, MODEL), f"{folder}/confusion")
        _write(MT.confidence_histogram(tagged, MODEL, 20), f"{folder}/histogram")
        _write(direction_timeline(preds), f"{folder}/direction_timeline")
        report = {r["class"]: r for r in spark.read.parquet(f"{folder}/report").collect()}
        acc = MT.accuracy(tagged, MODEL).first()
        loss = MT.log_loss(tagged, MODEL).first()
        summary = spark.createDataFrame(
            [
                (
                    fit_row["train_rows"],
                    fit_row["test_rows"],
                    acc["accuracy"] if acc else None,
                    report["1"]["f1"] if "1" in report else None,
                    report["weighted avg"]["f1"] if "weighted avg" in report else None,
                    loss["log_loss"] if loss else None,
                    best_row["round"] if best_row else None,
                )
            ],
            "train_rows bigint, test_rows bigint, accuracy double, f1 double, "
            "weighted_f1 double, log_loss double, best_round int",
        )
    _write(summary, f"{folder}/summary")
    train.unpersist()
    test.unpersist()
    return Experiment(kind, folder)


def direction_timeline(preds: DataFrame) -> DataFrame:
    """Test observations in date order with true and predicted direction.

    Test predictions are bounded by the calendar, so the window runs in one task.
    """
    w = W.series_window()
    return preds.select(W.row_ordinal(w).alias("observation"), "label", "prediction")
