"""Leak-free datasets and joins keep every earlier row when later inputs change."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickweave.config import JobConfig
from tickweave.plans import datasets as D
from tickweave.plans import macro as M
from tickweave.sources import landing
from tickweave.sources.schemas import INDEX_LEVELS, INDEX_MEMBERS, MACRO_OBSERVATIONS, PRICE_BARS

CHANGE = dt.date(2020, 2, 14)
CFG = JobConfig(start=dt.date(2020, 1, 1), end=dt.date(2020, 4, 1), split_fraction=0.2)
DAYS = [d for d in (dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(91)) if d.weekday() < 5]


def _inputs(spark, factor: float) -> tuple[D.Inputs, object]:
    """Made-up prices, levels and macro values; those after the day of change are scaled by ``factor``."""
    when = dt.datetime(2021, 1, 1)

    def value(i: int, day: dt.date, base: float) -> float:
        return (base + math.sin(i * 1.7 + base)) * (factor if day > CHANGE else 1.0)

    def clean(rows, schema, spec):
        return landing.clean_view(landing.winners(spark.createDataFrame(rows, schema), spec), spec)

    bars = [(s, "X", d, *[value(i, d, 50.0 + k)] * 5, 100 + i, when) for k, s in enumerate("AB") for i, d in enumerate(DAYS)]
    levels = [("TCX100", d, *[value(i, d, 900.0)] * 4, 5, when) for i, d in enumerate(DAYS)]
    macro = [(s, d, value(i, d, 5.0 + k), d) for k, s in enumerate(CFG.series) for i, d in enumerate(DAYS[::9])]
    raw = spark.createDataFrame(macro, MACRO_OBSERVATIONS)
    return D.Inputs(
        clean(bars, PRICE_BARS, landing.PRICE_BARS),
        spark.createDataFrame([("TCX100", s, dt.date(2019, 1, 1), None) for s in "AB"], INDEX_MEMBERS),
        clean(levels, INDEX_LEVELS, landing.INDEX_LEVELS),
        clean(macro, MACRO_OBSERVATIONS, landing.MACRO_OBSERVATIONS),
    ), raw


def _before_change(df) -> list:
    """Rows whose day, and the next day that their target needs, lie before the change."""
    return sorted(tuple(r) for r in df.where(F.col("date") < F.lit(CHANGE)).collect())


@pytest.mark.parametrize("build", [D.regression_dataset, D.classification_dataset, lambda m, cfg, causal: m.rows])
def test_causal_datasets(spark, build):
    old, new = (_before_change(build(D.modeling(_inputs(spark, f)[0], CFG, causal=True), CFG, causal=True)) for f in (1.0, 3.0))
    assert old == new and len(old) > 20


def test_the_classic_dataset_does_look_ahead(spark):
    """The same change reaches earlier rows through the scaler, so the law above can fail."""
    old, new = (_before_change(D.regression_dataset(D.modeling(_inputs(spark, f)[0], CFG), CFG)) for f in (1.0, 3.0))
    assert old != new


@pytest.mark.parametrize("known", [False, True])
def test_asof_joins(spark, known):
    days = spark.createDataFrame([(d,) for d in DAYS], "date date")

    def joined(factor):
        inputs, raw = _inputs(spark, factor)
        return M.known_asof(days, raw, CFG) if known else M.asof_join(days, M.macro_wide(M.macro_rows(inputs.macro, CFG), CFG), CFG)

    assert _before_change(joined(1.0)) == _before_change(joined(3.0)) != []
