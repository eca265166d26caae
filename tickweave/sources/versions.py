"""Tables in numbered versions, each visible only once it is complete.

A table is a folder. Every write puts its months into a new folder below ``data``
and then publishes a version: a small file below ``versions`` that names, for each
month of the table, the folder that holds it. Readers follow the newest version,
so a write that breaks off changes nothing and can be repeated, and tables that are
being read never change. Months that a write doesn't replace are shared with the
version before. Nothing is deleted, so all versions stay readable. One writer at a
time may publish to a table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickweave.functions.columns import month_start
from tickweave.session import file_system

MONTH = "month"


@dataclass(frozen=True)
class Version:
    """A published version: its number and the folder of each of its months."""

    number: int
    months: dict[str, str]


def _numbers(spark: SparkSession, path: str) -> list[int]:
    fs, where = file_system(spark, f"{path}/versions")
    if not fs.exists(where):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(where)]
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))


def version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The newest version of the table at ``path``, or the one with ``number``; None where there is none."""
    numbers = _numbers(spark, path)
    number = numbers[-1] if number is None and numbers else number
    if number not in numbers:
        return None
    fs, where = file_system(spark, f"{path}/versions/{number:08d}.json")
    stream = fs.open(where)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(number, json.loads(text))


def _publish(spark: SparkSession, path: str, months: dict[str, str]) -> Version:
    number = (_numbers(spark, path) or [0])[-1] + 1
    name = f"{number:08d}.json"
    fs, draft = file_system(spark, f"{path}/versions/.{name}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(json.dumps(months, sort_keys=True).encode())
    out.close()
    _, final = file_system(spark, f"{path}/versions/{name}")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"version {number} of {path} was published by another writer")
    return Version(number, months)


def write(
    df: DataFrame, path: str, replaced: Iterable[dt.date] | None = None, base: int | None = None
) -> Version:
    """Publish ``df`` as the new content of the months ``replaced``, or of the whole table.

    ``df`` has a ``date``; its rows lie in those months. Other months stay as in version
    ``base``, or the newest.
    """
    spark, folder = df.sparkSession, f"write=w{uuid.uuid4().hex}"
    # Adaptive execution splits large months and combines small ones, so files have the advisory size.
    parts = df.withColumn(MONTH, month_start("date")).hint("rebalance", MONTH)
    parts.write.partitionBy(MONTH).parquet(f"{path}/data/{folder}")
    fs, where = file_system(spark, f"{path}/data/{folder}")
    names = [s.getPath().getName() for s in fs.listStatus(where)]
    months = {n.removeprefix(f"{MONTH}="): folder for n in names if n.startswith(f"{MONTH}=")}
    if replaced is not None and (before := version(spark, path, base)):
        gone = {str(m) for m in replaced}
        months = {m: f for m, f in before.months.items() if m not in gone} | months
    return _publish(spark, path, months)


def restore(spark: SparkSession, path: str, number: int) -> Version:
    """Make an earlier version current again, as a new version with the same content."""
    earlier = version(spark, path, number)
    if earlier is None:
        raise ValueError(f"{path} has no version {number}")
    return _publish(spark, path, earlier.months)


def read(
    spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None,
    months: Iterable[dt.date] | None = None, number: int | None = None,
) -> DataFrame | None:
    """The table at ``path``, of some months only if asked; None where it has no such rows.

    ``first`` and ``last`` are dates in the first and last month wanted. Files of other
    months are neither listed nor opened.
    """
    found = version(spark, path, number)
    wanted = None if months is None else {str(m) for m in months}
    low, high = str(first.replace(day=1)) if first else "", str(last) if last else "~"
    paths = [
        f"{path}/data/{folder}/{MONTH}={m}" for m, folder in sorted((found.months if found else {}).items())
        if low <= m <= high and (wanted is None or m in wanted)
    ]
    if not paths:
        return None
    return spark.read.option("basePath", f"{path}/data").parquet(*paths).drop("write")
