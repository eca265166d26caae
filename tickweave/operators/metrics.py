"""Forecast evaluation metrics, grouped by any key (a run, a model).

Every metric is one aggregation per group over a scored table with columns
``actual``, ``predicted``, ``label``, ``prediction`` and ``probability``.
Groups are combined from partial aggregates, so a very large group never has
to fit in one task. Divisions that may be 0/0 give 0, as the classic
classification report does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-15


def _div0(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def rmse(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count and root mean squared error per group."""
    err = F.col("actual") - F.col("predicted")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def r2(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Coefficient of determination ``1 - SSE / SST`` per group.

    SST is ``n`` times the population variance of the actual values. With a
    constant actual (SST = 0) the score is 1 for an exact fit, else 0.
    """
    err = F.col("actual") - F.col("predicted")
    agg = scored.groupBy(*keys).agg(
        F.sum(err * err).alias("sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("sst"),
    )
    score = (
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
        .when(F.col("sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(*keys, score.alias("r2"))


def accuracy(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Share of rows whose prediction equals the label."""
    hit = (F.col("label") == F.col("prediction")).cast("double")
    return scored.groupBy(*keys).agg(F.avg(hit).alias("accuracy"))


def _cells(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    y, p = F.col("label"), F.col("prediction")
    return scored.groupBy(*keys).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts of every (label, prediction) pair of 0 and 1, zero cells included."""
    cells = F.array(
        *[
            F.struct(
                F.lit(y).alias("label"), F.lit(p).alias("prediction"), F.col(c).alias("count")
            )
            for y, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    out = _cells(scored, keys).select(*keys, F.inline(cells))
    return out.select(
        *keys,
        F.col("label").cast("int"),
        F.col("prediction").cast("int"),
        F.col("count").cast("bigint"),
    )


def classification_report(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, plus their
    plain (macro) and support-weighted averages."""
    c = _cells(scored, keys)
    tn, fp, fn, tp = (F.col(k) for k in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    per = {}
    for cls, hit, pred, sup in (("0", tn, tn + fn, tn + fp), ("1", tp, tp + fp, tp + fn)):
        prec = _div0(hit, pred)
        rec = _div0(hit, sup)
        per[cls] = (prec, rec, _div0(2 * prec * rec, prec + rec), sup)
    rows = []
    for cls in ("0", "1"):
        prec, rec, f1, sup = per[cls]
        rows.append((F.lit(cls), prec, rec, f1, sup))
    macro = tuple((per["0"][i] + per["1"][i]) / 2 for i in range(3))
    rows.append((F.lit("macro avg"), *macro, n))
    weighted = tuple(
        _div0(per["0"][i] * per["0"][3] + per["1"][i] * per["1"][3], n) for i in range(3)
    )
    rows.append((F.lit("weighted avg"), *weighted, n))
    structs = F.array(
        *[
            F.struct(
                name.alias("class"),
                p.cast("double").alias("precision"),
                r.cast("double").alias("recall"),
                f.cast("double").alias("f1"),
                s.cast("bigint").alias("support"),
            )
            for name, p, r, f, s in rows
        ]
    )
    return c.select(*keys, F.inline(structs))


def row_log_loss(eps: float = EPS) -> Column:
    """Binary cross-entropy of a row's probability, clipped to ``[eps, 1 - eps]``."""
    p = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label").cast("double")
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def log_loss(scored: DataFrame, keys: Sequence[str], eps: float = EPS) -> DataFrame:
    """Mean binary cross-entropy of the probabilities per group."""
    return scored.groupBy(*keys).agg(F.avg(row_log_loss(eps)).alias("log_loss"))


def confidence_histogram(scored: DataFrame, keys: Sequence[str], bins: int = 20) -> DataFrame:
    """Correct and incorrect counts in ``bins`` equal probability bins per group.

    Bins span the group's observed probabilities (widened by 0.5 on each side
    when all are equal); the top bin includes the maximum. Every (bin,
    correct) cell appears, with 0 when empty.
    """
    ranges = scored.groupBy(*keys).agg(
        F.min("probability").alias("lo0"), F.max("probability").alias("hi0")
    )
    same = F.col("lo0") == F.col("hi0")
    ranges = ranges.select(
        *keys,
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    rows = scored.select(*keys, "probability", (F.col("label") == F.col("prediction")).alias("correct"))
    binned = rows.join(ranges, list(keys)).select(
        *keys,
        F.least(
            F.lit(bins - 1), F.floor((F.col("probability") - F.col("lo")) / F.col("w")).cast("int")
        ).alias("bin"),
        "correct",
    )
    counts = binned.groupBy(*keys, "bin", "correct").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(
        *keys,
        "lo",
        "w",
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
    ).select(*keys, "lo", "w", "bin", F.explode(F.array(F.lit(True), F.lit(False))).alias("correct"))
    out = grid.join(counts, [*keys, "bin", "correct"], "left")
    return out.select(
        *keys,
        F.col("bin").cast("int"),
        "correct",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
