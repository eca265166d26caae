"""Landing, in-place merges and the landing stream on small built tables.

All rows below are made up for the tests: a few symbols with repeats,
restatements, NaN, an invalid newest fetch and a Saturday bar.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tickweave.sources import landing, versions
from tickweave.sources.schemas import PRICE_BARS
from tickweave.streaming import landing as SL

UTC = dt.timezone.utc


def _ts(day: int, hour: int = 20) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


def _bars(spark):
    d = dt.date
    rows = [
        # symbol, exchange, date, open, high, low, close, adj_close, volume, fetched_at
        ("ABCD", "XAVO", d(2024, 3, 4), 10.0, 11.0, 9.0, 10.5, 10.4, 100, _ts(4)),
        ("ABCD", "XAVO", d(2024, 3, 4), 10.0, 11.0, 9.0, 10.5, 10.4, 100, _ts(4)),
        ("ABCD", "XAVO", d(2024, 3, 4), 10.0, 11.0, 9.0, 10.7, 10.6, 120, _ts(9)),
        ("ABCD", "XAVO", d(2024, 3, 5), float("nan"), 11.0, 9.0, 10.9, None, 90, _ts(5)),
        ("ABCD", "XAVO", d(2024, 3, 6), 10.0, 11.0, 9.0, 11.0, 11.0, 80, _ts(6)),
        ("ABCD", "XAVO", d(2024, 3, 6), 10.0, 11.0, 9.0, -1.0, 11.0, 80, _ts(8)),
        ("ABCD", "XAVO", d(2024, 3, 9), 10.0, 11.0, 9.0, 11.0, 11.0, 80, _ts(9)),
        ("EFGH.B", None, d(2024, 3, 4), None, 8.0, 9.0, 8.5, 8.5, 10, _ts(4)),
        ("EFGH.B", None, d(2024, 3, 5), None, None, None, 8.6, 8.6, -1, _ts(5)),
        ("efgh.b", "XAVO", d(2024, 3, 5), None, None, None, 8.6, 8.6, 5, _ts(5)),
        ("IJKL", "XBRQ", d(2024, 3, 5), 1.0, 1.0, 1.0, float("nan"), None, 0, _ts(5)),
        ("IJKL", "XBRQ", d(2024, 4, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 0, _ts(5)),
    ]
    return spark.createDataFrame(rows, PRICE_BARS)


def _folder(spark) -> str:
    base = spark.conf.get("spark.checkpoint.dir")
    return os.path.join(base, "laws", uuid.uuid4().hex[:8])


def _clean(spark, raw):
    return landing.clean_view(landing.winners(raw, landing.PRICE_BARS), landing.PRICE_BARS)


def test_newest_fetch_wins_and_invalid_winner_is_quarantined(spark):
    raw = _bars(spark)
    win = {(r.symbol, r.date): r for r in landing.winners(raw, landing.PRICE_BARS).collect()}
    assert win[("ABCD", dt.date(2024, 3, 4))].close == 10.7
    assert win[("ABCD", dt.date(2024, 3, 5))].open is None
    assert win[("ABCD", dt.date(2024, 3, 6))].rule == "close_not_positive"
    assert win[("ABCD", dt.date(2024, 3, 9))].rule == "weekend_date"
    assert win[("EFGH.B", dt.date(2024, 3, 4))].rule == "high_below_low"
    assert win[("EFGH.B", dt.date(2024, 3, 5))].rule == "negative_volume"
    assert win[("efgh.b", dt.date(2024, 3, 5))].rule is None
    assert win[("IJKL", dt.date(2024, 3, 5))].rule == "close_missing"
    clean = {(r.symbol, r.date) for r in _clean(spark, raw).collect()}
    assert clean == {
        ("ABCD", dt.date(2024, 3, 4)), ("ABCD", dt.date(2024, 3, 5)),
        ("efgh.b", dt.date(2024, 3, 5)), ("IJKL", dt.date(2024, 4, 1)),
    }


def test_copies_change_nothing(spark):
    raw = _bars(spark)
    once = sorted(_clean(spark, raw).collect())
    thrice = sorted(_clean(spark, raw.unionByName(raw).unionByName(raw.limit(3))).collect())
    assert once == thrice
    assert all(r.close > 0 for r in once)


def test_merge_equals_full_landing_and_is_idempotent(spark):
    raw = _bars(spark)
    cut = F.lit(_ts(6, 0))
    path = _folder(spark)
    landing.land(raw.where(F.col("fetched_at") < cut), landing.PRICE_BARS, path)
    new = raw.where(F.col("fetched_at") >= cut)
    landing.merge_into(spark, path, landing.PRICE_BARS, new)
    first = sorted(landing.read_clean(spark, path, landing.PRICE_BARS).collect())
    landing.merge_into(spark, path, landing.PRICE_BARS, new)
    second = sorted(landing.read_clean(spark, path, landing.PRICE_BARS).collect())
    full = sorted(_clean(spark, raw).collect())
    assert first == full == second


def test_merge_into_a_table_it_cannot_read_loses_nothing(spark):
    path, raw = _folder(spark), _bars(spark)
    versions.write(landing.winners(raw, landing.PRICE_BARS).drop("adj_close"), path)
    before = versions.read(spark, path).count()
    with pytest.raises(AnalysisException):
        landing.merge_into(spark, path, landing.PRICE_BARS, raw.limit(1))
    assert versions.read(spark, path).count() == before > 1


@pytest.mark.parametrize("earlier_rows", [0, 4])
def test_a_merge_that_breaks_off_changes_nothing_and_can_be_repeated(spark, monkeypatch, earlier_rows):
    """Stopped in the first write or a later one, after its files and before its version."""
    path, raw, spec = _folder(spark), _bars(spark), landing.PRICE_BARS
    if earlier_rows:
        landing.merge_into(spark, path, spec, raw.limit(earlier_rows))
    before = sorted(landing.read_clean(spark, path, spec).collect())

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(versions, "_publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            landing.merge_into(spark, path, spec, raw)
    assert sorted(landing.read_clean(spark, path, spec).collect()) == before
    landing.merge_into(spark, path, spec, raw)
    assert sorted(landing.read_clean(spark, path, spec).collect()) == sorted(_clean(spark, raw).collect())


def test_versions_stay_readable_and_can_be_restored(spark):
    path, raw, spec = _folder(spark), _bars(spark), landing.PRICE_BARS
    march = raw.where("date < '2024-04-01'")
    one = landing.merge_into(spark, path, spec, march)
    held = landing.read_clean(spark, path, spec)
    two = landing.merge_into(spark, path, spec, raw.where("date >= '2024-04-01'"))
    assert (one.number, two.number) == (1, 2) and two.months["2024-03-01"] == one.months["2024-03-01"]
    counts = [landing.read_clean(spark, path, spec, number=n).count() for n in (1, 2)]
    assert counts == [3, 4] and held.count() == 3
    assert landing.version_changes(spark, path, spec, 1) == {"added": 3, "removed": 0, "replaced": 0}
    assert landing.version_changes(spark, path, spec, 2) == {"added": 1, "removed": 0, "replaced": 0}
    assert versions.restore(spark, path, 1).number == 3
    assert landing.read_clean(spark, path, spec).count() == 3
    with pytest.raises(ValueError):
        versions.restore(spark, path, 9)


def test_version_changes_count_restated_and_quarantined_keys(spark):
    path, raw, spec = _folder(spark), _bars(spark), landing.PRICE_BARS
    early = F.col("fetched_at") < F.lit(_ts(7, 0))
    landing.merge_into(spark, path, spec, raw.where(early))
    landing.merge_into(spark, path, spec, raw.where(~early))
    # The fetch of the 9th restates a bar; the one of the 8th is invalid and takes its key out.
    assert landing.version_changes(spark, path, spec, 2) == {"added": 0, "removed": 1, "replaced": 1}


def test_stream_survives_restart(spark):
    raw = _bars(spark)
    root = tempfile.mkdtemp(prefix="stream-law-", dir=spark.conf.get("spark.checkpoint.dir"))
    src, out, chk = f"{root}/src", f"{root}/table", f"{root}/chk"
    raw.where(F.col("date") >= F.lit(dt.date(2024, 3, 5))).repartition(2).write.parquet(src)
    SL.start_landing(SL.file_stream(spark, src, "price_bars", 1), landing.PRICE_BARS, out, chk).awaitTermination()
    # Older dates arrive after newer ones, after a restart.
    raw.where(F.col("date") < F.lit(dt.date(2024, 3, 5))).repartition(2).write.mode("append").parquet(src)
    SL.start_landing(SL.file_stream(spark, src, "price_bars", 1), landing.PRICE_BARS, out, chk).awaitTermination()
    got = sorted(landing.read_clean(spark, out, landing.PRICE_BARS).collect())
    assert got == sorted(_clean(spark, raw).collect())
