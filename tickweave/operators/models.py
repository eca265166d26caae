"""The return and direction models, and the tables that explain them.

Feature vectors are assembled from long feature tables: one row per date
with the values ordered by feature name, so every row has the same layout.
The models are boosted trees (``tickweave.operators.boosting``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.config import BoostingSettings
from tickweave.operators.boosting import BoostedTrees, fit_trees


def feature_names(long: DataFrame) -> list[str]:
    """Feature names of a long feature table in ascending code-point order.

    One name per feature (a fixed set plus one per symbol), so the list is
    small enough for the driver.
    """
    names = [r[0] for r in long.select("feature").distinct().collect()]
    return sorted(names, key=lambda s: s.encode("utf-8"))


def assemble_features(long: DataFrame, label: str) -> DataFrame:
    """One row per date: feature values ordered by name, and the label.

    Values are gathered per date (one value per feature); sorting the
    (feature, value) pairs orders them by feature name in byte order, which
    is code-point order for UTF-8.
    """
    grouped = long.groupBy("date").agg(
        F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("fv"),
        F.max(label).alias("label"),
    )
    return grouped.select(
        "date",
        F.transform("fv", lambda x: x["value"]).alias("features"),
        F.col("label").cast("double").alias("label"),
    )


def fit_regressor(train: DataFrame, settings: BoostingSettings, side_by_side: int = 1) -> BoostedTrees:
    """Boosted regression trees on half the squared error."""
    return fit_trees(train, "regression", settings, side_by_side=side_by_side)


def fit_classifier(train: DataFrame, settings: BoostingSettings, side_by_side: int = 1) -> BoostedTrees:
    """Boosted classification trees on the log loss."""
    return fit_trees(train, "classification", settings, side_by_side=side_by_side)


def predict_return(model: BoostedTrees, rows: DataFrame, keys: tuple[str, ...] = ("date",)) -> DataFrame:
    """``keys``, ``actual`` (the label) and ``predicted`` for each row."""
    return model.predict(rows.withColumn("actual", F.col("label")), [*keys, "actual"])


def predict_direction(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """``date``, ``label``, ``prediction`` and the class-1 ``probability``.

    The prediction follows from the probability exactly: 1 when above 0.5.
    """
    out = model.predict(rows, ["date", "label"], "probability")
    return out.select(
        "date",
        F.col("label").cast("int").alias("label"),
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
        "probability",
    )


def learning_curve(spark: SparkSession, model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """Loss on ``rows`` after each boosting round, in one pass; NULL without rows."""
    rounds = spark.range(1, len(model.threshold) + 1).select(F.col("id").cast("int").alias("round"))
    return rounds.join(model.losses(rows), "round", "left").select(F.lit(model.kind).alias("model"), "round", "loss")


def best_iteration(curve: DataFrame) -> DataFrame:
    """The round with the lowest loss per model, ties to the earliest round."""
    w = Window.partitionBy("model").orderBy(F.col("loss").asc(), F.col("round").asc())
    ranked = curve.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") == 1).select("model", "round", "loss")


def feature_importance(spark: SparkSession, model: BoostedTrees, names: list[str]) -> DataFrame:
    """Each feature's share of the model's split gain (0 when unused)."""
    total = float(model.gains.sum()) or 1.0
    gains = dict(zip(names, (model.gains / total).tolist()))
    rows = [(model.kind, n, gains.get(n, 0.0)) for n in names]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def ranked_features(importance: DataFrame, k: int = 10, top: bool = True) -> DataFrame:
    """The ``k`` most (or least) important features per model, ties by name."""
    order = F.col("importance").desc() if top else F.col("importance").asc()
    w = Window.partitionBy("model").orderBy(order, F.col("feature").asc())
    ranked = importance.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("model", "rank", "feature", "importance")

