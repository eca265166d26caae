"""Column utilities: renaming, picking columns by name pattern, date parsing
and time ordering.

These only change the plan's projection, so Catalyst prunes the columns that
are dropped before they are read. Pipelines pass explicit column lists; the
pattern helpers are for exploring wide tables, where a symbol named like a
macro series could otherwise be misfiled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] | None = None, prefix: str = ""
) -> DataFrame:
    """Rename columns by ``mapping``, then prefix every other column name."""
    mapping = dict(mapping or {})
    if prefix:
        for c in df.columns:
            mapping.setdefault(c, f"{prefix}{c}")
    return df.withColumnsRenamed(mapping) if mapping else df


def matching_columns(
    df: DataFrame,
    prefixes: Iterable[str] = (),
    suffixes: Iterable[str] = (),
    exclude: Iterable[str] = (),
) -> list[str]:
    """Names of columns that start with a prefix or end with a suffix."""
    prefixes, suffixes, exclude = tuple(prefixes), tuple(suffixes), set(exclude)
    return [
        c
        for c in df.columns
        if c not in exclude
        and ((prefixes and c.startswith(prefixes)) or (suffixes and c.endswith(suffixes)))
    ]


def select_matching(
    df: DataFrame,
    prefixes: Iterable[str] = (),
    suffixes: Iterable[str] = (),
    exclude: Iterable[str] = (),
    keep: Iterable[str] = (),
) -> DataFrame:
    """``keep`` plus the columns that match a prefix or suffix."""
    keep = list(keep)
    picked = [c for c in matching_columns(df, prefixes, suffixes, exclude) if c not in keep]
    return df.select(*[F.col(f"`{c}`") for c in keep + picked])


def drop_matching(
    df: DataFrame, suffixes: Iterable[str] = (), names: Iterable[str] = ()
) -> DataFrame:
    """Drop the named columns and those ending with a suffix."""
    doomed = set(names) | set(matching_columns(df, suffixes=suffixes))
    return df.drop(*[c for c in df.columns if c in doomed])


def parse_dates(df: DataFrame, cols: Iterable[str], fmt: str | None = None) -> DataFrame:
    """Turn text or timestamp columns into dates, so join keys share one type."""
    return df.withColumns({c: F.to_date(F.col(c), fmt) if fmt else F.to_date(F.col(c)) for c in cols})


def sort_by_time(df: DataFrame, col: str = "date", keys: Iterable[str] = ()) -> DataFrame:
    """Rows in ascending time (within ``keys``); for output only, since Spark
    plans need no physical order."""
    return df.orderBy(*keys, col)
