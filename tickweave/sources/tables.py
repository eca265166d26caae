"""Reading the raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.sources.schemas import RAW_TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of raw table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(base_dir, name))
