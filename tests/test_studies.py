"""Studies over all stocks, stored runs and chronological folds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tickweave import jobs, studies
from tickweave.config import BoostingSettings, JobConfig
from tickweave.plans import datasets as D
from tickweave.plans import forecasts as FC
from tickweave.plans import stocks_sql as Q

FEW = JobConfig(boosting=BoostingSettings(rounds=5))
CASES = {
    # Sums of large amounts differ in their last digits with the order of their rows.
    "top_constituents": (
        lambda *a: studies.top_constituents(*a).withColumn("traded_value", F.round("traded_value", 1)),
        f"SELECT * REPLACE (round(traded_value, 1) AS traded_value) FROM ({Q.TOP_CONSTITUENTS_SQL})",
    ),
    "market_breadth": (studies.market_breadth, Q.MARKET_BREADTH_SQL),
    "rolling_zscore_features": (studies.rolling_zscore_features, Q.ROLLING_ZSCORE_FEATURES_SQL),
    "forecast_backtest": (studies.forecast_backtest, Q.FORECAST_BACKTEST_SQL),
    "stock_forecast_days": (lambda *a: studies.stock_return_experiment(*a, FEW).drop("predicted"), Q.STOCK_FORECAST_DAYS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_root, name):
    job, sql = CASES[name]
    for base in filter(os.path.isdir, (f"{data_root}/sf0.01", f"{data_root}/odd")):
        assert_same(job(spark, base), duck(base), sql)


def _day(i: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=i)


def _bars(spark, closes: dict[str, list[float]], volume: int = 10):
    rows = [(s, _day(i), c, volume) for s, values in closes.items() for i, c in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, date date, close double, volume long")


def _members(spark, rows):
    return spark.createDataFrame(rows, "index_id string, symbol string, start_date date, end_date date")


def test_backtest_worked_by_hand(spark):
    def scored(actual, held):
        rows = [("r", "i", _day(k), a, p) for k, (a, p) in enumerate(zip(actual, held))]
        return spark.createDataFrame(rows, "run_id string, index_id string, date date, actual double, prediction int")

    row = FC.backtest(FC.backtest_days(scored([0.1, -0.5, 0.2, -0.1], [1, 0, 1, 1]))).first()
    assert tuple(row)[2:] == pytest.approx((4, 3, 0.188, -0.406, 0.1))
    lost = FC.backtest(FC.backtest_days(scored([0.5, -1.0, 0.7], [1, 1, 1]))).first()
    assert tuple(lost)[2:] == pytest.approx((3, 3, -1.0, -1.0, 1.0))
    idle = FC.backtest(FC.backtest_days(scored([-0.5], [0]))).first()
    assert tuple(idle)[2:] == pytest.approx((1, 0, 0.0, -0.5, 0.0))


def _macro(spark):
    rows = [("POLRATE", dt.date(2019, 12, 1), 7.0, _day(3)), ("POLRATE", dt.date(2019, 12, 1), 8.0, _day(6))]
    return spark.createDataFrame(rows, "series_id string, date date, value double, realtime_start date")


def test_stock_model_finds_a_planted_signal(spark, tmp_path):
    """Made-up stocks whose return repeats the day before with the opposite sign."""
    import numpy as np

    rng, rows = np.random.default_rng(1), []
    for s in range(8):
        close, last = 100.0, 0.01
        for i in range(200):
            last = -0.8 * last + rng.normal(0, 0.004)
            close *= 1 + last
            day = dt.date(2020, 1, 6) + dt.timedelta(days=i + 2 * (i // 5))
            rows.append((f"S{s}", "X", day, close, close, close, close, close, 5, dt.datetime(2021, 1, 1)))
    schema = "symbol string, exchange string, date date, open double, high double, low double, close double, adj_close double, volume long, fetched_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/price_bars.parquet")
    _macro(spark).write.parquet(f"{tmp_path}/macro_observations.parquet")
    got = studies.stock_return_experiment(spark, str(tmp_path), JobConfig(boosting=BoostingSettings(rounds=150, learning_rate=0.1)))
    error, spread = got.selectExpr("sqrt(avg(pow(actual - predicted, 2)))", "stddev_pop(actual)").first()
    assert got.count() == 8 * 40 and error < 0.7 * spread


def test_walk_forward_folds(spark, sf01):
    got = {(r.model, r.fold): r for r in studies.walk_forward_experiment(spark, sf01, FEW).collect()}
    assert len(got) == 8
    for (kind, fold), r in got.items():
        n = jobs.regression_dataset_causal(spark, sf01, FEW) if kind == "regression" else jobs.classification_dataset_causal(spark, sf01, FEW)
        n = n.select("date").distinct().count()
        assert (r.train_rows, r.test_rows) == (fold * n // 5, (fold + 1) * n // 5 - fold * n // 5)
        if fold > 1:
            assert got[kind, fold - 1].last_test_date < r.first_test_date
        scores = [r.rmse, r.r2], [r.accuracy, r.f1, r.log_loss]
        own, other = scores if kind == "regression" else scores[::-1]
        assert None not in own and set(other) == {None}


def test_a_folds_scaler_ignores_its_test_dates(spark):
    rows = [(_day(i), "polrate_lag1", float(i * i), 0.1) for i in range(20)]
    changed = [(d, f, v + 50 * (i >= 12), t) for i, (d, f, v, t) in enumerate(rows)]
    schema = "date date, feature string, value double, target_return double"
    first, second = (
        {r.date: r.features for r in studies.fold_matrix(spark.createDataFrame(x, schema), "regression", 3).where("split = 'train'").collect()}
        for x in (rows, changed)
    )
    assert first == second and len(first) == 12
    assert sum(v[0] for v in first.values()) == pytest.approx(0) and sum(v[0] ** 2 for v in first.values()) == pytest.approx(12)


def test_next_day_forecast(spark, sf01):
    first = studies.next_day_forecast(spark, sf01, FEW).collect()
    again = studies.next_day_forecast(spark, sf01, FEW).collect()
    assert first == again and len(first) == 1
    row = first[0]
    panel = jobs.stock_panel(spark, sf01).select("date").distinct()
    levels = jobs.ingest_index_levels(spark, sf01).where("index_id = 'TCX100' AND date < '2024-12-31'")
    assert row.date == panel.join(levels, "date").agg(F.max("date")).first()[0]
    assert 0 <= row.prob_up <= 1 and row.direction == int(row.prob_up > 0.5)
    assert row.predicted_return is not None and row.regression_rows > 1000 < row.classification_rows


def test_rescaling_twice_equals_scaling_once(spark):
    rows = [(_day(i), f, float((i * 7) % 5 + k), 0.0) for i in range(10) for k, f in enumerate(("cpxall_lag1", "X_return_lag1"))]
    long = spark.createDataFrame(rows, "date date, feature string, value double, target_return double")
    early = F.col("date") < F.lit(_day(6))
    once = D.rescaled(long, early).orderBy("date", "feature").collect()
    twice = D.rescaled(D.rescaled(long, F.lit(True)), early).orderBy("date", "feature").collect()
    assert [r.value for r in once] == pytest.approx([r.value for r in twice])
    assert [r.value for r in once if r.feature[0] == "X"] == [v for _, f, v, _ in rows if f[0] == "X"]
