"""Column utilities on a small wide table (made-up tickers and series)."""

from __future__ import annotations

import datetime as dt

from tickweave.operators import columns as C


def _wide(spark):
    return spark.createDataFrame(
        [("2024-01-02", 1.0, 2.0, 3.0, 4.0, 5.0)],
        "date string, ABCD_Close double, ABCD_Volume double, `EF.G_Close` double, "
        "CPI_lag1 double, CPIX_Close double",
    )


def test_matching_and_dropping(spark):
    df = _wide(spark)
    assert C.matching_columns(df, suffixes=["_Close"]) == ["ABCD_Close", "EF.G_Close", "CPIX_Close"]
    assert C.matching_columns(df, prefixes=["CPI"], exclude=["CPIX_Close"]) == ["CPI_lag1"]
    picked = C.select_matching(df, suffixes=["_Close"], keep=["date"])
    assert picked.columns == ["date", "ABCD_Close", "EF.G_Close", "CPIX_Close"]
    dropped = C.drop_matching(df, suffixes=["_Close"], names=["CPI_lag1"])
    assert dropped.columns == ["date", "ABCD_Volume"]


def test_rename_parse_and_sort(spark):
    df = _wide(spark)
    out = C.rename_columns(df.select("date", "ABCD_Close"), {"date": "day"}, prefix="x_")
    assert out.columns == ["day", "x_ABCD_Close"]
    parsed = C.parse_dates(df, ["date"])
    assert parsed.first().date == dt.date(2024, 1, 2)
    two = spark.createDataFrame([("b", dt.date(2024, 1, 3)), ("a", dt.date(2024, 1, 2))], "k string, date date")
    assert [r.k for r in C.sort_by_time(two).collect()] == ["a", "b"]
