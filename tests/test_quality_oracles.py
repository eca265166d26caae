"""Profiles, quality reports and the CSV round trip match DuckDB SQL or exact laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tickweave import jobs
from tickweave.operators import quality_sql as Q
from tickweave.sources import landing_sql as L

CASES = {
    "null_counts": (jobs.null_counts, Q.NULL_COUNTS_SQL),
    "table_shape": (jobs.table_shape, Q.TABLE_SHAPE_SQL),
    "bar_quality_report": (jobs.bar_quality_report, Q.BAR_QUALITY_REPORT_SQL),
    "symbol_coverage": (jobs.symbol_coverage, Q.SYMBOL_COVERAGE_SQL),
    "listing_check": (jobs.listing_check, Q.LISTING_CHECK_SQL),
    "csv_round_trip": (jobs.csv_round_trip, L.CLEAN_PRICE_BARS_SQL),
    "quarantine_summary": (jobs.quarantine_summary, Q.QUARANTINE_SUMMARY_SQL),
    "macro_release_lags": (jobs.macro_release_lags, Q.MACRO_RELEASE_LAGS_SQL),
}


def _folders(root):
    return [f"{root}/sf0.01"] + ([f"{root}/odd"] if os.path.isdir(f"{root}/odd") else [])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_root, name):
    job, sql = CASES[name]
    for base in _folders(data_root):
        assert_same(job(spark, base), duck(base), sql)


def test_csv_round_trip_is_exact(spark, data_root):
    for base in _folders(data_root):
        original = jobs.ingest_price_bars(spark, base)
        jobs.csv_round_trip(spark, base).count()
        # A second write to the same folder replaces the first copy.
        back = jobs.csv_round_trip(spark, base)
        assert back.schema == original.schema
        assert back.count() == original.count()
        assert back.exceptAll(original).count() == 0
        assert original.exceptAll(back).count() == 0


def test_approx_split_date_share(spark, data_root):
    for base in _folders(data_root):
        out = jobs.approx_split_date(spark, base).collect()
        assert len(out) == 1
        row = out[0]
        total = jobs.ingest_price_bars(spark, base).count()
        before = jobs.ingest_price_bars(spark, base).where(F.col("date") < F.lit(row.cut_date)).count()
        assert row.train_rows == before
        assert row.train_rows + row.test_rows == total
        assert abs(row.train_rows / total - 0.8) <= 0.01
