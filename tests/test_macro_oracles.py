"""Macro jobs match the DuckDB SQL that states their results on the sample tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from tickweave import jobs
from tickweave.plans import macro_sql as Q

CASES = {
    "scan_macro": (jobs.scan_macro_job, Q.SCAN_MACRO_SQL),
    "macro_wide": (jobs.macro_wide, Q.MACRO_WIDE_SQL),
    "macro_grid": (jobs.macro_grid, Q.MACRO_GRID_SQL),
    "missing_timeline": (jobs.missing_timeline, Q.MISSING_TIMELINE_SQL),
    "macro_exact_join": (jobs.macro_exact_join, Q.MACRO_EXACT_JOIN_SQL),
    "macro_carry_join": (jobs.macro_carry_join, Q.MACRO_CARRY_JOIN_SQL),
    "macro_asof_join": (jobs.macro_asof_join, Q.MACRO_ASOF_JOIN_SQL),
    "macro_known_asof": (jobs.macro_known_asof, Q.MACRO_KNOWN_ASOF_SQL),
    "standardize": (jobs.standardize, Q.STANDARDIZE_SQL),
    "change_flag": (jobs.change_flag, Q.CHANGE_FLAG_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_root, name):
    job, sql = CASES[name]
    folders = [f"{data_root}/sf0.01"] + (
        [f"{data_root}/odd"] if os.path.isdir(f"{data_root}/odd") else []
    )
    for base in folders:
        assert_same(job(spark, base), duck(base), sql)
