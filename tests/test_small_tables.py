"""Jobs over one small folder of made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tickweave import jobs
from tickweave.operators import models as ML
from tickweave.sources.schemas import RAW_TABLES

LAST = dt.date(2024, 12, 31)


def day(i: int) -> dt.date:
    """Day ``i`` of January 2024, whose first is a Monday."""
    return dt.date(2024, 1, i)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    at = dt.datetime(2025, 1, 2)

    def bar(symbol, date, close, opened=1.0, fetched=at):
        return symbol, "X", date, opened, close, 1.0, close, close, 5, fetched

    rows = {
        "price_bars": [
            bar("A", day(1), 10.0), bar("A", day(2), 11.0), bar("A", day(4), 12.0), bar("A", LAST, 13.0),
            bar("A", day(1), 99.0, fetched=dt.datetime(2025, 1, 1)),
            bar("B", day(1), 20.0), bar("B", day(2), 21.0, None), bar("B", day(3), 22.0), bar("Z", day(5), 5.0),
        ],
        "index_members": [("TCX100", s, day(1), None) for s in ("A", "A", "B", "absent")] + [("OTHER", "Z", day(1), None)],
        "index_levels": [
            (i, d, c, c, c, c, 1, at)
            for i, d, c in (("TCX100", day(1), 100.0), ("TCX100", day(2), 110.0), ("TCX100", day(3), 99.0),
                            ("TCX100", day(4), 99.0), ("TCX100", LAST, 500.0), ("OTHER", day(1), 7.0))
        ],
        "macro_observations": [
            ("POLRATE", day(1), 1.0, day(2)), ("POLRATE", day(1), 2.0, day(9)), ("POLRATE", LAST, 3.0, LAST),
            ("CPXALL", day(2), 4.0, day(3)), ("GOLD", day(1), 8.0, day(1)),
        ],
        "forecasts": [
            (1, "r", "TCX100", day(1), 0.2, 0.9, at), (2, "r", "TCX100", day(2), 0.0, 0.6, at),
            (3, "r", "TCX100", day(3), 0.1, 0.5, at), (4, "r", "TCX100", day(4), None, 0.5, at),
        ],
        "listings": [], "macro_series": [],
    }
    base = str(tmp_path_factory.mktemp("tables"))
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{base}/{name}.parquet")
    return base


def rows(df, *columns):
    """The rows of ``df`` as a sorted list of tuples, with numbers rounded."""
    found = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*columns or df.columns).collect()]
    return sorted(found, key=str)


def test_scans_keep_the_asked_keys_and_dates(spark, tables):
    assert rows(jobs.scan_bars_job(spark, tables), "symbol", "date", "close") == [
        ("A", day(1), 10.0), ("A", day(2), 11.0), ("A", day(4), 12.0), ("B", day(1), 20.0), ("B", day(2), 21.0), ("B", day(3), 22.0)
    ]
    assert rows(jobs.scan_index_job(spark, tables)) == [
        ("TCX100", day(1), 100.0), ("TCX100", day(2), 110.0), ("TCX100", day(3), 99.0), ("TCX100", day(4), 99.0)
    ]
    # The date range of macro values includes its last day.
    assert rows(jobs.scan_macro_job(spark, tables)) == [("CPXALL", day(2), 4.0), ("POLRATE", day(1), 2.0), ("POLRATE", LAST, 3.0)]


def test_panel_aligns_symbols_on_all_their_dates(spark, tables):
    closes = {("A", 1): 10.0, ("A", 2): 11.0, ("A", 3): None, ("A", 4): 12.0, ("B", 1): 20.0, ("B", 2): 21.0, ("B", 3): 22.0, ("B", 4): None}
    panel = rows(jobs.stock_panel(spark, tables), "symbol", "date", "close")
    assert panel == [(s, day(i), c) for (s, i), c in closes.items()]
    assert rows(jobs.widen_panel(spark, tables), "date", "A_Close", "B_Close", "B_Open") == [
        (day(1), 10.0, 20.0, 1.0), (day(2), 11.0, 21.0, None), (day(3), None, 22.0, 1.0), (day(4), 12.0, None, None)
    ]
    # Two rows lack all five fields and one lacks its opening price.
    assert rows(jobs.null_total(spark, tables)) == [(11, 40)]
    assert rows(jobs.incomplete_rows(spark, tables)) == [(8, 3)]
    assert rows(jobs.drop_incomplete(spark, tables), "symbol", "date") == [
        ("A", day(1)), ("A", day(2)), ("A", day(4)), ("B", day(1)), ("B", day(3))
    ]


def test_target_is_attached_to_the_days_that_have_one(spark, tables):
    # The close of the last day of the range is not read, so day 4 has no target.
    assert rows(jobs.direction_label(spark, tables)) == [(day(1), 0.1, 1), (day(2), -0.1, 0), (day(3), 0.0, 0)]
    assert rows(jobs.value_range(spark, tables)) == [(-0.1, 0.1)]
    assert rows(jobs.target_spine(spark, tables), "symbol", "date", "close", "index_close", "target_return") == [
        ("A", day(1), 10.0, 100.0, 0.1), ("A", day(2), 11.0, 110.0, -0.1), ("A", day(3), None, 99.0, 0.0),
        ("B", day(1), 20.0, 100.0, 0.1), ("B", day(2), 21.0, 110.0, -0.1), ("B", day(3), 22.0, 99.0, 0.0),
    ]


def test_macro_series_side_by_side(spark, tables):
    assert rows(jobs.macro_wide(spark, tables), "date", "polrate", "cpxall", "jobless") == [
        (day(1), 2.0, None, None), (day(2), None, 4.0, None), (LAST, 3.0, None, None)
    ]
    present = {(r.date, r.series_id) for r in jobs.missing_timeline(spark, tables).collect() if not r.missing}
    assert present == {(day(1), "POLRATE"), (day(2), "CPXALL"), (LAST, "POLRATE")}
    assert jobs.missing_timeline(spark, tables).count() == 18


def test_profiles_of_raw_tables(spark, tables):
    nulls = {r.column: r.nulls for r in jobs.null_counts(spark, tables).collect()}
    assert nulls.pop("open") == 1 and set(nulls.values()) == {0}
    shapes = {r.table: (r.rows, r.columns) for r in jobs.table_shape(spark, tables).collect()}
    assert shapes["price_bars"] == (9, 10) and shapes["forecasts"] == (4, 7) and shapes["listings"] == (0, 8)


def test_stored_forecasts_beside_what_happened(spark, tables):
    assert rows(jobs.flag_correct(spark, tables)) == [("r", day(1), 0.9, True), ("r", day(2), 0.6, False), ("r", day(3), 0.5, True)]
    # The identity line spans all returns of the index, from day 3 to the last day included.
    assert rows(jobs.predicted_vs_actual(spark, tables)) == [
        ("r", day(1), 0.1, 0.2, -0.1, 4.050505051), ("r", day(2), -0.1, 0.0, -0.1, 4.050505051), ("r", day(3), 0.0, 0.1, -0.1, 4.050505051)
    ]
    assert rows(jobs.prediction_timeline(spark, tables)) == [
        ("r", 0, day(1), 0.1, 0.2), ("r", 1, day(2), -0.1, 0.0), ("r", 2, day(3), 0.0, 0.1)
    ]
    assert rows(jobs.direction_timeline(spark, tables)) == [("r", 0, 1, 1), ("r", 1, 0, 1), ("r", 2, 0, 0)]


def test_best_round_and_least_important_features(spark):
    curve = spark.createDataFrame([("m", 1, 0.5), ("m", 2, 0.3), ("m", 3, 0.3), ("n", 1, 1.0)], "model string, round int, loss double")
    assert rows(ML.best_iteration(curve)) == [("m", 2, 0.3), ("n", 1, 1.0)]
    shares = spark.createDataFrame([("m", "d", 0.0), ("m", "b", 0.2), ("m", "c", 0.0), ("m", "a", 0.8)], "model string, feature string, importance double")
    assert rows(ML.ranked_features(shares, 3, top=False)) == [("m", 1, "c", 0.0), ("m", 2, "d", 0.0), ("m", 3, "b", 0.2)]
    assert rows(ML.ranked_features(shares, 1)) == [("m", 1, "a", 0.8)]
