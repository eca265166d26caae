"""Refreshed datasets against a full rebuild, after random merges of made-up bars, levels and macro values."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

from tickweave.config import JobConfig
from tickweave.plans import datasets as D
from tickweave.plans import refresh as R
from tickweave.session import checkpointed
from tickweave.sources import landing
from tickweave.sources.schemas import RAW_TABLES

UTC = dt.timezone.utc
CFG = JobConfig(start=dt.date(2024, 1, 1), end=dt.date(2024, 4, 1))
DAYS = [d for d in (dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(90)) if d.weekday() < 5]
SYMBOLS = ["AAA", "BBB", "CCC", "DDD"]


class Feed:
    """Random batches; every batch is fetched later than those before it."""

    def __init__(self, spark, seed: int):
        self.spark, self.rng, self.batch = spark, random.Random(seed), 0

    def _frame(self, name, rows):
        self.batch += 1
        return self.spark.createDataFrame(rows, RAW_TABLES[name])

    def _row(self, name, **values):
        return tuple(values.get(f.name) for f in RAW_TABLES[name].fields)

    def bars(self, pairs):
        when, rows = dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(days=self.batch), []
        for s, d in pairs:
            x = [None if self.rng.random() < 0.08 else round(self.rng.uniform(5, 50), 2) for _ in range(2)]
            close = -1.0 if self.rng.random() < 0.05 else round(self.rng.uniform(5, 50), 2)
            rows.append(self._row("price_bars", symbol=s, date=d, open=x[0], high=99.0, low=1.0, close=close, volume=x[1] and int(x[1]), fetched_at=when))
        return self._frame("price_bars", rows)

    def levels(self, days):
        when = dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(days=self.batch)
        rows = [self._row("index_levels", index_id=CFG.index_id, date=d, high=999.0, low=1.0, close=round(self.rng.uniform(90, 110), 2), fetched_at=when) for d in days]
        return self._frame("index_levels", rows)

    def macro(self, days):
        when = dt.date(2024, 6, 1) + dt.timedelta(days=self.batch)
        rows = [self._row("macro_observations", series_id=s, date=d, value=round(self.rng.uniform(1, 9), 1), realtime_start=when) for s in CFG.series for d in days]
        return self._frame("macro_observations", rows)


def _rows(df):
    return sorted(tuple(round(v, 9) + 0.0 if isinstance(v, float) else v for v in r) for r in df.fillna(-7.5).collect())


def _check(spark, tables, members, folder):
    def clean(spec):
        return landing.read_clean(spark, f"{tables}/{spec.name}", spec)

    inputs = D.Inputs(clean(landing.PRICE_BARS), members, clean(landing.INDEX_LEVELS), clean(landing.MACRO_OBSERVATIONS))
    built = D.modeling(inputs, CFG)
    m = D.Modeling(checkpointed(built.rows), checkpointed(built.daily))
    for name, whole in {"modeling": m.rows, "regression": D.regression_dataset(m, CFG), "classification": D.classification_dataset(m, CFG)}.items():
        got = R.refreshed(spark, folder, name)
        assert got.columns == whole.columns
        assert _rows(got) == _rows(whole), name


def test_refreshed_datasets_equal_a_full_rebuild(spark):
    feed, rng = Feed(spark, 2), random.Random(2)
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "refresh", uuid.uuid4().hex)
    tables, folder = f"{base}/tables", f"{base}/datasets"
    members = spark.createDataFrame([(CFG.index_id, s, CFG.start, None) for s in SYMBOLS], "index_id string, symbol string, start_date date, end_date date")

    def merge(name, batch):
        landing.merge_into(spark, f"{tables}/{name}", landing.SPECS[name], batch)

    late = DAYS[4:7]  # no bar at first on these days, and BBB starts late
    merge("price_bars", feed.bars([(s, d) for s in SYMBOLS for d in DAYS if d not in late and rng.random() < 0.9 and (s != "BBB" or d > DAYS[12])]))
    merge("index_levels", feed.levels([d for d in DAYS if d != DAYS[30]]))
    merge("macro_observations", feed.macro([dt.date(2024, m, 1) for m in (1, 2, 3)]))
    assert R.refresh(spark, tables, members, folder, CFG)
    _check(spark, tables, members, folder)

    one = feed.bars([("AAA", DAYS[45])])
    for change in (
        [("price_bars", one)],
        [("price_bars", feed.bars([("BBB", DAYS[2]), ("CCC", DAYS[5]), ("DDD", DAYS[-1])]))],
        [
            ("index_levels", feed.levels([DAYS[30], DAYS[50]])), ("macro_observations", feed.macro([dt.date(2024, 3, 1)])),
            ("price_bars", feed.bars([(rng.choice(SYMBOLS), rng.choice(DAYS)) for _ in range(4)])),
        ],
    ):
        for name, batch in change:
            merge(name, batch)
        days = R.refresh(spark, tables, members, folder, CFG)
        if change[0][1] is one:
            assert 0 < len(days) < 15
        _check(spark, tables, members, folder)
    merge("price_bars", one)
    assert R.refresh(spark, tables, members, folder, CFG) == []
