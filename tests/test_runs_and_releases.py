"""Tests of stored runs against luck, and of stock returns around macro publications."""

from __future__ import annotations

import datetime as dt
import os
from statistics import NormalDist

import pytest

from tests.oracle import assert_same, duck
from tickweave import studies
from tickweave.operators.significance import adjusted_p_values
from tickweave.plans import events as EV
from tickweave.plans import forecasts as FC
from tickweave.plans import stocks_sql as Q


def _folders(data_root: str) -> list[str]:
    return [f for f in (f"{data_root}/sf0.01", f"{data_root}/odd") if os.path.isdir(f)]


def _adjusted(p: list[float]) -> list[float]:
    """The definition, value by value: the smallest m * v / (number of values up to v) over v >= x."""
    return [min(len(p) * v / sum(u <= v for u in p) for v in p if v >= x) for x in p]


def test_leaderboard_matches_sql_and_the_normal_distribution(spark, data_root):
    for base in _folders(data_root):
        board = studies.run_leaderboard(spark, base)
        assert_same(board.drop("p_value", "q_value"), duck(base), Q.RUN_GAINS_SQL)
        for model in ("regression", "classification"):
            rows = [r for r in board.collect() if r.model == model and r.t_value is not None]
            p = [NormalDist().cdf(-r.t_value) for r in rows]
            assert [r.p_value for r in rows] == pytest.approx(p, abs=1e-6)
            assert [r.q_value for r in rows] == pytest.approx(_adjusted(p), abs=2e-6)


@pytest.mark.parametrize("parts", [2, 7])
def test_adjustment_equals_its_definition(spark, parts):
    p = {"a": [0.01 * (i % 37) ** 2 / 14 for i in range(90)], "b": [1.0, 1.0, 0.2], "c": [0.5]}
    rows = [(f, i, v) for f, values in p.items() for i, v in enumerate(values)] + [("a", 900, None), ("d", 0, None)]
    table = spark.createDataFrame(rows, "family string, id int, p_value double")
    got = {(r.family, r.id): r.q_value for r in adjusted_p_values(table, ["family"], parts=parts).collect()}
    assert len(got) == len(rows) and got["a", 900] is None and got["d", 0] is None
    for family, values in p.items():
        assert [got[family, i] for i in range(len(values))] == pytest.approx(_adjusted(values))


def test_gains_worked_by_hand(spark):
    def day(i, actual, predicted, probability, run="r"):
        return run, "i", dt.date(2020, 1, i), actual, predicted, int(actual > 0), probability

    rows = [day(1, 0.2, 0.1, 0.5), day(2, -0.1, -0.1, 0.5), day(1, 0.1, 0.0, 1.0, "one")]
    scored = spark.createDataFrame(rows, "run_id string, index_id string, date date, actual double, predicted double, label int, probability double")
    got = {(r.model, r.run_id): r for r in FC.run_gains(scored).collect()}
    # Gains 0.03 and 0.01: mean 0.02, standard error 0.01.
    r = got["regression", "r"]
    assert (r.days, r.mean_gain, r.t_value, r.p_value) == pytest.approx((2, 0.02, 2.0, 0.022750132))
    equal, single = got["classification", "r"], got["classification", "one"]
    assert (equal.mean_gain, equal.t_value, equal.p_value) == (0.0, None, None)
    assert (single.days, single.t_value) == (1, None) and single.mean_gain == pytest.approx(0.693147)


def test_event_study_matches_sql(spark, data_root):
    for base in _folders(data_root):
        assert_same(studies.release_event_study(spark, base), duck(base), Q.RELEASE_EVENT_STUDY_SQL)


def test_event_study_worked_by_hand(spark):
    def day(i):
        return dt.date(2020, 1, i)

    nan = float("nan")
    observations = [
        ("A", day(1), 1.0, day(2)), ("A", day(2), nan, day(3)), ("A", day(2), 2.0, day(9)), ("A", day(2), 0.0, day(10)),
        ("A", day(3), 2.0, day(30)), ("B", day(1), 5.0, day(1)), ("B", day(2), 4.0, day(5)), ("C", day(1), 1.0, day(9)),
    ]
    raw = spark.createDataFrame(observations, "series_id string, date date, value double, realtime_start date")
    releases = EV.first_releases(raw, ["A", "B"])
    assert {(r.series_id, r.released_on, r.move) for r in releases.collect()} == {
        ("A", day(9), "up"), ("A", day(30), "flat"), ("B", day(5), "down")
    }
    # The index trades on days 6, 8, 10 and 12, so the release of day 9 meets day 10.
    levels = spark.createDataFrame([(day(d), c) for d, c in ((6, 1.0), (8, 2.0), (10, 2.0), (12, 3.0))], "date date, close double")
    returns = spark.createDataFrame(
        [("X", day(8), 0.5), ("Y", day(8), 1.0), ("X", day(10), 0.25), ("X", day(12), None), ("X", day(9), 9.0), ("X", day(6), 9.0)],
        "symbol string, date date, return double",
    )
    got = {tuple(r) for r in EV.event_study(releases, returns, levels).collect()}
    assert got == {("A", "up", -1, 1, 2, 0.75, -0.25), ("A", "up", 0, 1, 1, 0.25, 0.25)}
