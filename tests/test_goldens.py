"""Small hand-built cases with known answers for the core operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickweave.config import DEFAULT
from tickweave.functions.columns import ratio_change
from tickweave.operators import metrics as MT
from tickweave.operators import split as S
from tickweave.operators import windows as W
from tickweave.operators.scaling import zscore_columns
from tickweave.plans import macro as M


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=0, abs_tol=tol)


def test_windows_on_one_series(spark):
    xs = [100.0, 110.0, 110.0, 99.0, 99.0, 99.0]
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, i + 1), x) for i, x in enumerate(xs)], "k string, date date, x double"
    )
    w = W.series_window(["k"])
    out = df.select(
        "date",
        W.forward_return("x", w).alias("fwd"),
        (W.forward_return("x", w) > 0).cast("int").alias("dir"),
        W.pct_change("x", w).alias("chg"),
        ratio_change(W.lag_of("x", w, 1), W.lag_of("x", w, 2)).alias("chg_lag"),
        W.rolling_mean("x", w, 3).alias("m3"),
        W.rolling_std("x", w, 3).alias("s3"),
        W.change_flag("x", w).alias("changed"),
    ).orderBy("date")
    rows = out.collect()
    fwd = [0.1, 0.0, -0.1, 0.0, 0.0, None]
    chg = [None, 0.1, 0.0, -0.1, 0.0, 0.0]
    m3 = [None, None, 106.666667, 106.333333, 102.666667, 99.0]
    s3 = [None, None, 5.773503, 6.350853, 6.350853, 0.0]
    changed = [1, 1, 0, 1, 0, 0]
    chg_lag = [None, None, 0.1, 0.0, -0.1, 0.0]
    for r, f, c, cl, m, s, ch in zip(rows, fwd, chg, chg_lag, m3, s3, changed):
        assert _close(r.fwd, f)
        assert _close(r.chg_lag, cl)
        assert _close(r.chg, c)
        assert _close(r.m3, m)
        assert _close(r.s3, s)
        assert r.changed == ch
    assert [r.dir for r in rows] == [1, 0, 0, 0, 0, None]


def test_zscore_population_and_constant(spark):
    xs = [100.0, 110.0, 110.0, 99.0, 99.0, 99.0]
    df = spark.createDataFrame(
        [(i, x, 5.0, None if i == 0 else 1.0) for i, x in enumerate(xs)],
        "i int, x double, c double, n double",
    )
    out = zscore_columns(df, ["x", "c", "n"], suffix="_z").orderBy("i").collect()
    expect = [-0.557752, 1.410784, 1.410784, -0.754606, -0.754606, -0.754606]
    for r, e in zip(out, expect):
        assert _close(r.x_z, e)
        assert r.c_z == 0.0
    assert out[0].n_z is None and all(r.n_z == 0.0 for r in out[1:])


def test_fills(spark):
    vals = [None, None, 5.0, None, 7.0, None]
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, i + 1), v) for i, v in enumerate(vals)]
        + [("B", dt.date(2024, 1, i + 1), None) for i in range(3)],
        "k string, date date, v double",
    )
    w, wd = W.series_window(["k"]), W.reverse_window(["k"])
    out = df.select(
        "k",
        "date",
        W.forward_fill("v", w).alias("f"),
        W.backward_fill("v", wd).alias("b"),
    )
    both = W.fill_both_ways(df, ["v"], keys=["k"])
    a = {r.date: r for r in out.where(F.col("k") == "A").collect()}
    days = sorted(a)
    assert [a[d].f for d in days] == [None, None, 5.0, 5.0, 7.0, 7.0]
    assert [a[d].b for d in days] == [5.0, 5.0, 5.0, 7.0, 7.0, None]
    ab = {r.date: r.v for r in both.where(F.col("k") == "A").collect()}
    assert [ab[d] for d in days] == [5.0, 5.0, 5.0, 5.0, 7.0, 7.0]
    assert all(r.v is None for r in both.where(F.col("k") == "B").collect())
    twice = W.fill_forward(W.fill_forward(df, ["v"], ["k"]), ["v"], ["k"])
    once = W.fill_forward(df, ["v"], ["k"])
    assert sorted(twice.collect()) == sorted(once.collect())


def test_exact_carry_against_asof(spark):
    cfg = DEFAULT
    cols = cfg.macro_columns
    values = {dt.date(2024, 4, 1): 1.0, dt.date(2024, 5, 1): 2.0, dt.date(2024, 6, 1): 3.0,
              dt.date(2024, 7, 1): 4.0}
    wide = spark.createDataFrame(
        [(d, v, v, v, v, v, v) for d, v in values.items()],
        "date date, " + ", ".join(f"{c} double" for c in cols),
    )
    spine = [dt.date(2024, 4, 30), dt.date(2024, 5, 1), dt.date(2024, 5, 31),
             dt.date(2024, 6, 3), dt.date(2024, 6, 28), dt.date(2024, 7, 1)]
    dates = spark.createDataFrame([(d,) for d in spine], "date date")
    carried = {r.date: r.polrate for r in M.carry_join(dates, M.macro_grid(wide, cfg), cfg).collect()}
    asof = {r.date: r.polrate for r in M.asof_join(dates, wide, cfg).collect()}
    assert [carried[d] for d in spine] == [2.0, 2.0, 2.0, 2.0, 2.0, 4.0]
    assert [asof[d] for d in spine] == [1.0, 2.0, 2.0, 3.0, 3.0, 4.0]


def test_regression_metrics(spark):
    df = spark.createDataFrame(
        [("r", 1.0, 2.0), ("r", 2.0, 2.0), ("r", 3.0, 4.0), ("r", 4.0, 4.0),
         ("c", 2.0, 2.0), ("c", 2.0, 2.0), ("d", 2.0, 2.0), ("d", 2.0, 3.0)],
        "g string, actual double, predicted double",
    )
    rmse = {r.g: r.rmse for r in MT.rmse(df, ["g"]).collect()}
    r2 = {r.g: r.r2 for r in MT.r2(df, ["g"]).collect()}
    assert _close(rmse["r"], 0.707107)
    assert _close(r2["r"], 0.6)
    assert r2["c"] == 1.0 and r2["d"] == 0.0


def _classified(spark):
    ones = [0.875, 0.75, 0.625, 0.5, 0.25]
    zeros = [0.625, 0.375, 0.125]
    rows = [("r", 1, p) for p in ones] + [("r", 0, p) for p in zeros]
    df = spark.createDataFrame(rows, "g string, label int, probability double")
    return df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def test_classification_metrics(spark):
    df = _classified(spark)
    cm = {(r.label, r.prediction): r["count"] for r in MT.confusion_matrix(df, ["g"]).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 2, (1, 1): 3}
    acc = MT.accuracy(df, ["g"]).first().accuracy
    assert _close(acc, 0.625)
    assert _close(MT.log_loss(df, ["g"]).first().log_loss, 0.569378)
    rep = {r["class"]: r for r in MT.classification_report(df, ["g"]).collect()}
    expect = {
        "0": (0.5, 0.666667, 0.571429, 3),
        "1": (0.75, 0.6, 0.666667, 5),
        "macro avg": (0.625, 0.633333, 0.619048, 8),
        "weighted avg": (0.65625, 0.625, 0.630952, 8),
    }
    for cls, (p, r, f, s) in expect.items():
        row = rep[cls]
        assert _close(row.precision, p) and _close(row.recall, r) and _close(row.f1, f)
        assert row.support == s


def test_confidence_histogram_three_bins(spark):
    df = _classified(spark)
    h = MT.confidence_histogram(df, ["g"], bins=3).collect()
    got = {(r.bin, r.correct): r["count"] for r in h}
    assert [(got[(b, True)], got[(b, False)]) for b in range(3)] == [(1, 1), (1, 1), (3, 1)]
    assert len(h) == 6


def test_empty_classes_give_zero_not_error(spark):
    df = spark.createDataFrame([("r", 1, 1, 0.9)], "g string, label int, prediction int, probability double")
    rep = {r["class"]: r for r in MT.classification_report(df, ["g"]).collect()}
    assert rep["0"].precision == 0.0 and rep["0"].recall == 0.0 and rep["0"].f1 == 0.0
    h = MT.confidence_histogram(df, ["g"], bins=20).collect()
    assert len(h) == 40 and sum(r["count"] for r in h) == 1


@pytest.mark.parametrize("n,train", [(10, 8), (7, 5), (1, 0)])
def test_chronological_split_sizes(spark, n, train):
    dates = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(n)], "date date")
    out = S.chronological_split(dates, 0.8).collect()
    tr = [r.date for r in out if r.split == "train"]
    te = [r.date for r in out if r.split == "test"]
    assert len(tr) == train and len(te) == n - train
    assert not tr or max(tr) < min(te)


def test_asof_join_with_publication_delay(spark):
    cfg = DEFAULT
    cols = cfg.macro_columns
    values = {dt.date(2024, 5, 1): 2.0, dt.date(2024, 6, 1): 3.0}
    wide = spark.createDataFrame(
        [(d, v, v, v, v, v, v) for d, v in values.items()],
        "date date, " + ", ".join(f"{c} double" for c in cols),
    )
    spine = [dt.date(2024, 5, 3), dt.date(2024, 5, 6), dt.date(2024, 6, 3), dt.date(2024, 6, 6)]
    dates = spark.createDataFrame([(d,) for d in spine], "date date")
    got = {r.date: r.cpxall for r in M.asof_join(dates, wide, cfg, delay_days=5).collect()}
    assert [got[d] for d in spine] == [None, 2.0, 2.0, 3.0]
