"""Price-side jobs match the DuckDB SQL that states their results on the sample tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from tickweave import jobs
from tickweave.plans import market_sql as Q
from tickweave.sources import landing_sql as L

CASES = {
    "ingest_price_bars": (jobs.ingest_price_bars, L.CLEAN_PRICE_BARS_SQL),
    "ingest_index_levels": (jobs.ingest_index_levels, L.CLEAN_INDEX_LEVELS_SQL),
    "ingest_macro_observations": (jobs.ingest_macro_observations, L.CURRENT_MACRO_SQL),
    "quarantined_price_bars": (jobs.quarantined_price_bars, L.QUARANTINED_PRICE_BARS_SQL),
    "scan_bars": (jobs.scan_bars_job, Q.SCAN_BARS_SQL),
    "scan_index": (jobs.scan_index_job, Q.SCAN_INDEX_SQL),
    "index_target": (jobs.index_target, Q.INDEX_TARGET_SQL),
    "direction_label": (jobs.direction_label, Q.DIRECTION_LABEL_SQL),
    "target_rolling_stats": (jobs.target_rolling_stats, Q.TARGET_ROLLING_STATS_SQL),
    "value_range": (jobs.value_range, Q.VALUE_RANGE_SQL),
    "stock_panel": (jobs.stock_panel, Q.STOCK_PANEL_SQL),
    "target_spine": (jobs.target_spine, Q.TARGET_SPINE_SQL),
    "drop_incomplete": (jobs.drop_incomplete, Q.DROP_INCOMPLETE_SQL),
    "null_total": (jobs.null_total, Q.NULL_TOTAL_SQL),
    "incomplete_rows": (jobs.incomplete_rows, Q.INCOMPLETE_ROWS_SQL),
    "forward_fill": (jobs.forward_fill, Q.FORWARD_FILL_SQL),
    "backward_fill": (jobs.backward_fill, Q.BACKWARD_FILL_SQL),
    "forward_return": (jobs.forward_return, Q.FORWARD_RETURN_SQL),
    "lag_features": (jobs.lag_features, Q.LAG_FEATURES_SQL),
    "stock_returns": (jobs.stock_returns, Q.STOCK_RETURNS_SQL),
    "lagged_returns": (jobs.lagged_returns, Q.LAGGED_RETURNS_SQL),
    "rolling_mean": (jobs.rolling_mean, Q.ROLLING_MEAN_SQL),
    "rolling_std": (jobs.rolling_std, Q.ROLLING_STD_SQL),
    "row_ordinal": (jobs.row_ordinal, Q.ROW_ORDINAL_SQL),
}


def _folders(root: str) -> list[str]:
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_root, name):
    job, sql = CASES[name]
    for base in _folders(data_root):
        assert_same(job(spark, base), duck(base), sql)
