"""Models learn a planted signal; job plans stay on the JVM and avoid cross products."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import numpy as np
import pytest

from tickweave import jobs
from tickweave.config import BoostingSettings, JobConfig
from tickweave.operators import metrics as MT
from tickweave.operators import models as ML
from tickweave.plans import experiments as EX
from tickweave.plans import market
from tickweave.sources.csv import read_csv, write_csv


def _planted(spark, n=1900, k=32, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, k))
    y = 0.01 * x[:, 0] + 0.01 * rng.standard_normal(n)
    day0 = dt.date(2010, 1, 1)
    rows = []
    for i in range(n):
        d = day0 + dt.timedelta(days=i)
        for j in range(k):
            rows.append((d, f"x{j:02d}", float(x[i, j]), float(y[i]), int(y[i] > 0)))
    return spark.createDataFrame(
        rows, "date date, feature string, value double, target_return double, label int"
    )


@pytest.fixture(scope="module")
def planted(spark):
    return _planted(spark)


def test_assemble_orders_features_by_name(spark):
    long = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "b", 2.0, 0.1), (dt.date(2024, 1, 2), "B", 1.0, 0.1),
         (dt.date(2024, 1, 2), "a_x", 3.0, 0.1)],
        "date date, feature string, value double, target_return double",
    )
    row = ML.assemble_features(long, "target_return").first()
    assert row.features == [1.0, 3.0, 2.0]
    assert ML.feature_names(long) == ["B", "a_x", "b"]


@pytest.mark.parametrize("kind", ["regression", "classification"])
def test_experiment_learns_planted_signal(spark, planted, kind):
    cfg = JobConfig(boosting=BoostingSettings(rounds=25))
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "models", uuid.uuid4().hex[:8])
    ex = EX.run_experiment(spark, planted, kind, folder, cfg)
    top = ex.table(spark, "top").orderBy("rank").first()
    assert top.feature == "x00"
    imp = ex.table(spark, "importance").collect()
    assert len(imp) == 32 and abs(sum(r.importance for r in imp) - 1) < 1e-9
    preds = ex.table(spark, "predictions")
    curve = ex.table(spark, "curve").orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, 26))
    fit = ex.table(spark, "fit").first()
    assert fit.train_rows == 1520 and fit.test_rows == 380 and fit.features == 32
    assert fit.last_train_date < fit.first_test_date
    if kind == "regression":
        rmse = MT.rmse(preds.selectExpr("'m' AS model", "*"), ["model"]).first().rmse
        assert abs(curve[-1].loss - rmse) <= 1e-6 * rmse
        mean = preds.agg({"actual": "avg"}).first()[0]
        const = (preds.selectExpr(f"avg(pow(actual - {mean}, 2))").first()[0]) ** 0.5
        assert rmse < const
        assert preds.count() == 380
    else:
        rows = preds.collect()
        assert all(0.0 <= r.probability <= 1.0 for r in rows)
        assert all(r.prediction == int(r.probability > 0.5) for r in rows)
        loss = MT.log_loss(preds.selectExpr("'m' AS model", "*"), ["model"]).first().log_loss
        assert abs(curve[-1].loss - loss) <= 1e-6 * loss
        assert ex.table(spark, "summary").first().accuracy > 0.5


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.stock_panel, jobs.modeling_dataset, jobs.regression_dataset,
        jobs.classification_dataset_causal, jobs.macro_known_asof, jobs.bar_quality_report,
        jobs.listing_check, jobs.confidence_histogram, jobs.standardize,
    ],
)
def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_forecast_run_writes_every_table(spark, sf001):
    cfg = JobConfig(boosting=BoostingSettings(rounds=5))
    listed = jobs.forecast_run(spark, sf001, cfg).collect()
    rows = {r.table: r.rows for r in listed}
    assert all(spark.read.parquet(r.location).count() == r.rows for r in listed[::10])
    assert rows["classification_experiment/report"] > 0 and rows["regression_dataset_wide"] > 0
    assert rows["ingest_price_bars"] > 0 and rows["modeling_dataset"] > 0
    for kind in ("regression", "classification"):
        for suffix in ("", "_causal"):
            name = f"{kind}_experiment{suffix}"
            assert rows[f"{name}/summary"] == 1
            assert rows[f"{name}/curve"] == 5
            assert rows[f"{name}/predictions"] > 0
    best = {r.model: r for r in jobs.best_iteration(spark, sf001, cfg).collect()}
    assert set(best) == {"regression", "classification"}


def test_other_settings_leave_earlier_tables_readable(spark, sf001):
    panel = jobs.stock_panel(spark, sf001)
    modeling = jobs.modeling_dataset(spark, sf001)
    expected = (panel.count(), modeling.count())
    # Another window changes the datasets; other model settings change only the fits.
    jobs.stock_panel(spark, sf001, JobConfig(window=5))
    jobs.modeling_dataset(spark, sf001, JobConfig(window=5))
    jobs.modeling_dataset(spark, sf001, JobConfig(boosting=BoostingSettings(rounds=5)))
    assert (panel.count(), modeling.count()) == expected
    assert jobs.stock_panel(spark, sf001, JobConfig(boosting=BoostingSettings(rounds=5))) is panel


def test_window_and_series_settings_take_effect(spark, sf001):
    cfg = JobConfig(window=5, series=("YLD10", "POLRATE"))
    names = {r.feature for r in jobs.regression_dataset(spark, sf001, cfg).select("feature").distinct().collect()}
    daily = {n for n in names if not n.endswith("_return_lag1")}
    assert daily == {"yld10_lag1", "polrate_lag1", "polrate_ma5", "target_mean5", "target_std5"}


def test_later_jobs_leave_a_dataset_in_use_readable(spark, sf001):
    held = jobs.regression_dataset(spark, sf001)
    for job in (jobs.chronological_split, jobs.features_vs_target, jobs.assemble_features, jobs.regression_dataset):
        assert job(spark, sf001).count() > 0
    assert held.count() > 0


def test_wide_panel_keeps_symbols_that_differ_in_case(spark):
    day = dt.date(2024, 3, 4)
    rows = [(day, "abcd", *[2.0] * 4, 20), (day, "ABCD", *[1.0] * 4, 10)]
    panel = spark.createDataFrame(rows, "date date, symbol string, open double, high double, low double, close double, volume long")
    row = market.widen_panel(panel).first()
    assert row["ABCD_Close"] == 1.0 and row["abcd~2_Close"] == 2.0 and row["abcd~2_Volume"] == 20


def test_csv_returns_strings_exactly(spark):
    # Made up: strings that CSV files easily change.
    odd = [" A", "A ", "", None, '"', '""', 'a"b', "\\", 'a\\"', "a,b", "a\nb", " ", "#x"]
    df = spark.createDataFrame(list(enumerate(odd)), "n int, s string")
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "csv", uuid.uuid4().hex[:8])
    write_csv(df, path)
    assert [r.s for r in read_csv(spark, path, df.schema).orderBy("n").collect()] == odd
