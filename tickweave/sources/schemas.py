"""Declared schemas of the raw input tables and of the landed tables.

Reading with a declared schema skips inference and fails loudly when a file
changes shape, instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE_BARS = _schema(
    ("symbol", StringType()),
    ("exchange", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("fetched_at", TimestampType()),
)

LISTINGS = _schema(
    ("listing_id", LongType()),
    ("symbol", StringType()),
    ("exchange", StringType()),
    ("name", StringType()),
    ("currency", StringType()),
    ("listed_on", DateType()),
    ("delisted_on", DateType()),
    ("updated_at", TimestampType()),
)

INDEX_MEMBERS = _schema(
    ("index_id", StringType()),
    ("symbol", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

INDEX_LEVELS = _schema(
    ("index_id", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("fetched_at", TimestampType()),
)

MACRO_SERIES = _schema(
    ("series_id", StringType()),
    ("title", StringType()),
    ("frequency", StringType()),
    ("units", StringType()),
    ("seasonal_adjustment", StringType()),
    ("notes", StringType()),
)

MACRO_OBSERVATIONS = _schema(
    ("series_id", StringType()),
    ("date", DateType()),
    ("value", DoubleType()),
    ("realtime_start", DateType()),
)

FORECASTS = _schema(
    ("forecast_id", LongType()),
    ("run_id", StringType()),
    ("index_id", StringType()),
    ("date", DateType()),
    ("predicted_return", DoubleType()),
    ("prob_up", DoubleType()),
    ("created_at", TimestampType()),
)

RAW_TABLES: dict[str, StructType] = {
    "price_bars": PRICE_BARS,
    "listings": LISTINGS,
    "index_members": INDEX_MEMBERS,
    "index_levels": INDEX_LEVELS,
    "macro_series": MACRO_SERIES,
    "macro_observations": MACRO_OBSERVATIONS,
    "forecasts": FORECASTS,
}
