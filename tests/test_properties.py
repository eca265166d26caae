"""Property tests: results ignore row order, partitioning and copies, and
series never affect each other.

The generated bars are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickweave.functions.columns import clean_doubles
from tickweave.operators import windows as W
from tickweave.sources import landing
from tickweave.sources.schemas import PRICE_BARS

UTC = dt.timezone.utc
DAYS = [dt.date(2024, 3, 4) + dt.timedelta(days=i) for i in range(12)]

bar = st.tuples(
    st.sampled_from(["AAAA", "BBBB", "CC.D"]),
    st.sampled_from(DAYS),
    st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-5, max_value=50)),
    st.one_of(st.none(), st.integers(min_value=-2, max_value=1000)),
    st.integers(min_value=0, max_value=5),
)


def _frame(spark, rows):
    out = []
    for sym, day, close, vol, lag in rows:
        fetched = dt.datetime(day.year, day.month, day.day, 20, tzinfo=UTC) + dt.timedelta(days=lag)
        # Rows equal in (symbol, date, fetched_at) must be copies, so the
        # values are derived from the key.
        c = None if close is None else close + lag
        out.append((sym, "XAVO", day, c, c, c, c, c, vol, fetched))
    return spark.createDataFrame(out, PRICE_BARS)


def _canon(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bar, min_size=1, max_size=25), st.integers(min_value=1, max_value=5))
def test_landing_ignores_order_partitioning_and_copies(spark, rows, parts):
    dedup = {}
    for r in rows:
        dedup.setdefault((r[0], r[1], r[4]), r)
    rows = list(dedup.values())
    df = _frame(spark, rows)
    base = _canon(landing.winners(df, landing.PRICE_BARS))
    shuffled = df.unionByName(df).orderBy(F.rand(3)).repartition(parts)
    assert _canon(landing.winners(shuffled, landing.PRICE_BARS)) == base


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bar, min_size=2, max_size=25))
def test_series_never_affect_each_other(spark, rows):
    dedup = {}
    for r in rows:
        dedup.setdefault((r[0], r[1]), r)
    df = clean_doubles(_frame(spark, list(dedup.values())))
    w, wd = W.series_window(["symbol"]), W.reverse_window(["symbol"])

    def feats(frame):
        return frame.select(
            "symbol",
            "date",
            W.pct_change("close", w).alias("r"),
            W.rolling_std("close", w, 3).alias("s"),
            W.forward_fill("close", w).alias("f"),
            W.backward_fill("close", wd).alias("b"),
        )

    together = feats(df)
    for sym in ("AAAA", "BBBB", "CC.D"):
        alone = feats(df.where(F.col("symbol") == sym))
        assert _canon(alone) == _canon(together.where(F.col("symbol") == sym))
