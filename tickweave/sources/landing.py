"""Landing raw downloads as one current row per key.

Raw feeds repeat rows, restate a key with a later fetch, and carry invalid
bars. Landing keeps, for every key, the newest version (the *winner*) and
checks it against the table's rules. Winners that break a rule stay in the
landed table with the rule's name in ``rule``; they are the quarantine, and
they keep their key out of the clean view. An older valid version never
replaces a quarantined winner.

The landed table is Parquet partitioned by the month of ``date``, in numbered
versions (``tickweave.sources.versions``). Newly fetched rows mostly touch recent
months, so merges write only the months a batch touches; a merge that breaks off
leaves the table as it was.

Deduplication is an aggregation (``max_by`` over the version), not a window:
Spark combines repeated rows on the map side before the shuffle, so a key
with very many copies never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweave.functions.columns import clean_doubles, is_weekend, month_start
from tickweave.sources import versions
from tickweave.sources.schemas import RAW_TABLES


@dataclass(frozen=True)
class LandingSpec:
    """How one raw table lands: key, version order, output columns and rules."""

    name: str
    keys: tuple[str, ...]
    version: tuple[str, ...]
    columns: tuple[str, ...]
    rule: Callable[[], Column] | None = None

    @property
    def values(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]


def _bar_rule() -> Column:
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    return (
        F.when(close.isNull(), F.lit("close_missing"))
        .when(close <= 0, F.lit("close_not_positive"))
        .when(high < low, F.lit("high_below_low"))
        .when(F.col("volume") < 0, F.lit("negative_volume"))
        .when(is_weekend("date"), F.lit("weekend_date"))
    )


def _level_rule() -> Column:
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    return (
        F.when(close.isNull(), F.lit("close_missing"))
        .when(close <= 0, F.lit("close_not_positive"))
        .when(high < low, F.lit("high_below_low"))
        .when(is_weekend("date"), F.lit("weekend_date"))
    )


PRICE_BARS = LandingSpec(
    name="price_bars",
    keys=("symbol", "date"),
    version=("fetched_at",),
    columns=(
        "symbol", "date", "exchange", "open", "high", "low", "close",
        "adj_close", "volume", "fetched_at",
    ),
    rule=_bar_rule,
)

INDEX_LEVELS = LandingSpec(
    name="index_levels",
    keys=("index_id", "date"),
    version=("fetched_at",),
    columns=("index_id", "date", "open", "high", "low", "close", "volume", "fetched_at"),
    rule=_level_rule,
)

MACRO_OBSERVATIONS = LandingSpec(
    name="macro_observations",
    keys=("series_id", "date"),
    version=("realtime_start",),
    columns=("series_id", "date", "value", "realtime_start"),
)

# A forecast rewritten for the same run and date gets a new id and a later
# creation time; the latest creation wins, ties to the larger id.
FORECASTS = LandingSpec(
    name="forecasts",
    keys=("run_id", "date"),
    version=("created_at", "forecast_id"),
    columns=(
        "run_id", "date", "forecast_id", "index_id", "predicted_return",
        "prob_up", "created_at",
    ),
)

SPECS = {s.name: s for s in (PRICE_BARS, INDEX_LEVELS, MACRO_OBSERVATIONS, FORECASTS)}


def winners(raw: DataFrame, spec: LandingSpec) -> DataFrame:
    """One row per key: the newest version, with its broken rule (or NULL).

    NaN in any double counts as NULL. Exact repeats collapse because they
    share the version; ties in the version are copies of one row.
    """
    rows = clean_doubles(raw.select(*spec.columns))
    version = F.struct(*[F.col(c) for c in spec.version])
    body = F.struct(*[F.col(c) for c in spec.values])
    reduced = rows.groupBy(*spec.keys).agg(F.max_by(body, version).alias("_w"))
    out = reduced.select(*spec.keys, *[F.col("_w")[c].alias(c) for c in spec.values])
    out = out.select(*spec.columns)
    rule = spec.rule() if spec.rule is not None else F.lit(None).cast("string")
    return out.withColumn("rule", rule)


def clean_view(landed: DataFrame, spec: LandingSpec) -> DataFrame:
    """The valid winners, in the table's column order."""
    return landed.where(F.col("rule").isNull()).select(*spec.columns)


def quarantine_view(landed: DataFrame, spec: LandingSpec) -> DataFrame:
    """Winners that broke a rule, with the rule's name."""
    return landed.where(F.col("rule").isNotNull()).select(*spec.columns, "rule")


def land(raw: DataFrame, spec: LandingSpec, path: str) -> versions.Version:
    """Land a raw table: publish each key's winner as the whole table at ``path``."""
    return versions.write(winners(raw, spec), path)


def read_landed(
    spark: SparkSession,
    path: str,
    spec: LandingSpec,
    months: Sequence | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
    number: int | None = None,
) -> DataFrame:
    """All winners of a landed table, clean and quarantined, with ``rule``.

    ``months`` (first days of months), or dates in the ``first`` and ``last`` month,
    restrict the read; ``number`` reads an earlier version. A table without rows,
    or not written yet, is empty.
    """
    df = versions.read(spark, path, first, last, months, number)
    if df is None:
        types = RAW_TABLES[spec.name]
        df = spark.createDataFrame([], StructType([types[c] for c in spec.columns])).withColumn("rule", F.lit(None).cast("string"))
    return df.select(*spec.columns, "rule")


def read_clean(
    spark: SparkSession, path: str, spec: LandingSpec, months: Sequence | None = None, number: int | None = None
) -> DataFrame:
    """The clean rows of a landed table (optionally of some months or an earlier version)."""
    return clean_view(read_landed(spark, path, spec, months, number=number), spec)


def merge_into(
    spark: SparkSession,
    path: str,
    spec: LandingSpec,
    batch: DataFrame,
    months: Sequence | None = None,
) -> versions.Version | None:
    """Merge newly fetched raw rows into the landed table at ``path``.

    For each key the newest version among the stored winner and the batch
    wins and is checked again; an invalid winner stays as quarantine. Only
    the months the batch touches are read and written, and readers see them
    together. Merging the same batch twice leaves the rows unchanged, which
    makes at-least-once replays of a batch safe. Returns the published version,
    or None for an empty batch.
    """
    if months is None:
        # The months of a batch are bounded by the calendar, so this list is small.
        months = [
            r[0] for r in batch.select(month_start("date").alias("m")).distinct().collect()
        ]
    if not months:
        return None
    stored = read_landed(spark, path, spec, months).select(*spec.columns)
    return versions.write(winners(stored.unionByName(batch.select(*spec.columns)), spec), path, months)


def version_changes(spark: SparkSession, path: str, spec: LandingSpec, number: int) -> dict[str, int]:
    """How many clean keys a version ``added``, ``removed`` and ``replaced`` against the one before it.

    A key is replaced when its version columns differ. Only months whose files
    differ between the two versions are read.
    """
    new = versions.version(spark, path, number)
    old = versions.version(spark, path, number - 1) or versions.Version(0, {})
    months = [m for m in {*new.months, *old.months} if new.months.get(m) != old.months.get(m)]
    stamp = F.struct(*spec.version)

    def rows(of: versions.Version, name: str) -> DataFrame:
        own = months if of.number else []
        return read_clean(spark, path, spec, own, of.number).select(*spec.keys, stamp.alias(name))

    both = rows(new, "new").join(rows(old, "old"), [*spec.keys], "full")
    return both.agg(
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("old") != F.col("new")).alias("replaced"),
    ).first().asDict()
