"""Jobs follow changes of their raw tables, and results built before a change stay readable."""

from __future__ import annotations

import datetime as dt

import pytest

from tickweave import jobs
from tickweave.sources.schemas import INDEX_LEVELS, INDEX_MEMBERS, MACRO_OBSERVATIONS, PRICE_BARS

WHEN = dt.datetime(2021, 1, 1)


@pytest.fixture
def tables(spark, tmp_path):
    """A folder of made-up tables: three symbols over four days."""
    days = [dt.date(2020, 1, d) for d in (6, 7, 8, 9)]
    _write(spark, tmp_path, "price_bars", PRICE_BARS, [(s, "X", d, 1.0, 1.0, 1.0, 1.0, 1.0, 5, WHEN) for s in "ABC" for d in days])
    _write(spark, tmp_path, "index_levels", INDEX_LEVELS, [("TCX100", d, 1.0, 1.0, 1.0, 1.0, 5, WHEN) for d in days])
    _write(spark, tmp_path, "macro_observations", MACRO_OBSERVATIONS, [("POLRATE", days[0], 1.0, days[0])])
    _members(spark, tmp_path, "AB")
    return tmp_path


def _write(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _members(spark, folder, symbols):
    _write(spark, folder, "index_members", INDEX_MEMBERS, [("TCX100", s, dt.date(2019, 1, 1), None) for s in symbols])


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_new_members_reach_the_panel(spark, tables, scheme):
    base = f"{scheme}{tables}"
    assert jobs.drop_incomplete(spark, base).count() == 8
    _members(spark, tables, "C")
    assert {r.symbol for r in jobs.drop_incomplete(spark, base).collect()} == {"C"}
    assert {r.symbol for r in jobs.scan_bars_job(spark, base).collect()} == {"C"}


def test_results_of_the_older_input_stay_readable(spark, tables):
    held = jobs.ingest_price_bars(spark, str(tables)), jobs.stock_panel(spark, str(tables))
    _write(spark, tables, "price_bars", PRICE_BARS, [("A", "X", dt.date(2020, 1, 6), 1.0, 1.0, 1.0, 2.0, 1.0, 5, WHEN)])
    assert jobs.ingest_price_bars(spark, str(tables)).count() == 1 == jobs.stock_panel(spark, str(tables)).count()
    assert [df.count() for df in held] == [12, 8]


def test_jobs_land_only_what_they_read(spark, tables):
    """There is no table of forecasts in the folder."""
    assert jobs.scan_index_job(spark, str(tables)).count() == 4


@pytest.mark.parametrize("job", [jobs.modeling_dataset, jobs.modeling_dataset_causal])
def test_modeling_rows_are_grouped_by_symbol_once(spark, tables, monkeypatch, job):
    plans, publish = {}, jobs.publish

    def seen(spark, df, base, name, *args, **kwargs):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return publish(spark, df, base, name, *args, **kwargs)

    monkeypatch.setattr(jobs, "publish", seen)
    name = job.__name__
    job(spark, str(tables))
    assert sum(plans[n].count("hashpartitioning(symbol") for n in (name, f"{name}_returns")) == 1
