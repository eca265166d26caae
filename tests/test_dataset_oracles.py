"""Modeling datasets match the DuckDB SQL that states their results on the sample tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from tickweave import jobs
from tickweave.plans import datasets_sql as Q

CASES = {
    "modeling_dataset": (jobs.modeling_dataset, Q.MODELING_DATASET_SQL),
    "modeling_dataset_causal": (jobs.modeling_dataset_causal, Q.MODELING_DATASET_CAUSAL_SQL),
    "panel_stock_features": (jobs.panel_stock_features, Q.PANEL_STOCK_FEATURES_SQL),
    "macro_daily_features": (jobs.macro_daily_features, Q.MACRO_DAILY_FEATURES_SQL),
    "regression_dataset": (jobs.regression_dataset, Q.REGRESSION_DATASET_SQL),
    "regression_dataset_causal": (jobs.regression_dataset_causal, Q.REGRESSION_DATASET_CAUSAL_SQL),
    "classification_dataset": (jobs.classification_dataset, Q.CLASSIFICATION_DATASET_SQL),
    "classification_dataset_causal": (
        jobs.classification_dataset_causal,
        Q.CLASSIFICATION_DATASET_CAUSAL_SQL,
    ),
    "features_vs_target": (jobs.features_vs_target, Q.FEATURES_VS_TARGET_SQL),
    "chronological_split": (jobs.chronological_split, Q.CHRONOLOGICAL_SPLIT_SQL),
    "panel_split": (jobs.panel_split, Q.PANEL_SPLIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_root, name):
    job, sql = CASES[name]
    folders = [f"{data_root}/sf0.01"] + (
        [f"{data_root}/odd"] if os.path.isdir(f"{data_root}/odd") else []
    )
    for base in folders:
        assert_same(job(spark, base), duck(base), sql)
