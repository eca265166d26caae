"""Scoring of stored forecasts and per-run metrics match the DuckDB SQL that states their results."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from tickweave import jobs
from tickweave.plans import forecasts_sql as Q

CASES = {
    "scored_forecasts": (jobs.scored_forecasts, Q.SCORED_FORECASTS_SQL),
    "flag_correct": (jobs.flag_correct, Q.FLAG_CORRECT_SQL),
    "rmse_by_run": (jobs.rmse_by_run, Q.RMSE_BY_RUN_SQL),
    "r2_by_run": (jobs.r2_by_run, Q.R2_BY_RUN_SQL),
    "accuracy_by_run": (jobs.accuracy_by_run, Q.ACCURACY_BY_RUN_SQL),
    "classification_report_by_run": (
        jobs.classification_report_by_run,
        Q.CLASSIFICATION_REPORT_BY_RUN_SQL,
    ),
    "confusion_matrix_by_run": (jobs.confusion_matrix_by_run, Q.CONFUSION_MATRIX_BY_RUN_SQL),
    "log_loss_by_run": (jobs.log_loss_by_run, Q.LOG_LOSS_BY_RUN_SQL),
    "confidence_histogram": (jobs.confidence_histogram, Q.CONFIDENCE_HISTOGRAM_SQL),
    "predicted_vs_actual": (jobs.predicted_vs_actual, Q.PREDICTED_VS_ACTUAL_SQL),
    "prediction_timeline": (jobs.prediction_timeline, Q.PREDICTION_TIMELINE_SQL),
    "direction_timeline": (jobs.direction_timeline, Q.DIRECTION_TIMELINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_root, name):
    job, sql = CASES[name]
    folders = [f"{data_root}/sf0.01"] + (
        [f"{data_root}/odd"] if os.path.isdir(f"{data_root}/odd") else []
    )
    for base in folders:
        assert_same(job(spark, base), duck(base), sql)
