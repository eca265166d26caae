"""Landed tables of one input folder, each landed once per process and input.

Jobs read clean bars, index levels, macro vintages and forecasts. A table is landed
into the shared work folder when a job first needs it, and later jobs read it from
there, which also cuts the lineage to the raw files. When any raw table changes,
the next call starts over in a new folder: results built from the older input stay
readable, and no job mixes old and new rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickweave.session import area, path_mark
from tickweave.sources import landing
from tickweave.sources.schemas import RAW_TABLES
from tickweave.sources.tables import read_raw, table_path


@dataclass(frozen=True)
class Landed:
    """One state of an input folder and the tables landed from it."""

    source_dir: str
    state: str
    landed: dict[str, landing.versions.Version] = field(default_factory=dict)
    locks: dict[str, threading.Lock] = field(default_factory=lambda: {n: threading.Lock() for n in landing.SPECS})

    def folder(self, spark: SparkSession, *parts: str) -> str:
        """A folder for tables derived from this state of the input."""
        return area(spark, self.source_dir, self.state, *parts)

    def ready(self, spark: SparkSession, *names: str) -> None:
        """Land the named tables where that isn't done yet, side by side."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            list(pool.map(lambda name: self._land(spark, name), names))

    def _land(self, spark: SparkSession, name: str) -> str:
        path = self.folder(spark, "landed", name)
        with self.locks[name]:
            if name not in self.landed:
                self.landed[name] = landing.land(read_raw(spark, self.source_dir, name), landing.SPECS[name], path)
        return path

    def location(self, spark: SparkSession, name: str) -> str:
        """The folder of a landed table's files."""
        path = self._land(spark, name)
        return f"{path}/data/{next(iter(self.landed[name].months.values()), '')}"

    def clean(
        self,
        spark: SparkSession,
        name: str,
        start: dt.date | None = None,
        end: dt.date | None = None,
    ) -> DataFrame:
        """Clean rows of a landed table.

        ``start`` and ``end`` (both inclusive) prune whole months before any file
        is opened; callers still filter exact dates.
        """
        path, spec = self._land(spark, name), landing.SPECS[name]
        return landing.clean_view(
            landing.read_landed(spark, path, spec, first=start, last=end, number=self.landed[name].number), spec
        )

    def all_winners(self, spark: SparkSession, name: str) -> DataFrame:
        return landing.read_landed(spark, self._land(spark, name), landing.SPECS[name], number=self.landed[name].number)


_LANDED: dict[tuple, Landed] = {}
_LOCK = threading.Lock()


def landed_tables(spark: SparkSession, base_dir: str) -> Landed:
    """The landed tables of the present state of ``base_dir``; every raw table counts for that state."""
    marks = [(name, path_mark(spark, table_path(base_dir, name))) for name in sorted(RAW_TABLES)]
    state = hashlib.sha1(repr(marks).encode()).hexdigest()[:12]
    with _LOCK:
        return _LANDED.setdefault((id(spark), base_dir, state), Landed(base_dir, state))
