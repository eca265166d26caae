"""Drift of feature values from the training to the test period."""

from __future__ import annotations

import random

import pytest

from tickweave.operators.profile import value_drift
from tickweave.studies import feature_drift

SCHEMA = "feature string, value double, split string"


def test_worked_example_and_missing_sides(spark):
    rows = [("a", float(v), "train") for v in (1, 2, 3, 4)] + [("a", 3.0, "test"), ("a", 5.0, "test"), ("b", 1.0, "train"), ("c", 1.0, "test")]
    got = value_drift(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("a", 1.0, 4.0, 0.5, 0.5)]
    assert value_drift(spark.createDataFrame([], SCHEMA)).collect() == []


def test_drift_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(f, float(rng.randint(0, 9) + (s == "test") * k), s) for k, f in enumerate("xyz") for s in ("train", "test") for _ in range(30)]
    for r in value_drift(spark.createDataFrame(rows, SCHEMA)).collect():
        train, test = ([v for f, v, s in rows if f == r.feature and s == side] for side in ("train", "test"))
        apart = max(abs(sum(v <= x for v in train) / 30 - sum(v <= x for v in test) / 30) for x in train + test)
        outside = sum(not min(train) <= v <= max(train) for v in test) / 30
        assert (r.train_min, r.train_max) == (min(train), max(train))
        assert (r.outside_share, r.distance) == (pytest.approx(outside), pytest.approx(apart))


def test_every_feature_of_the_dataset_has_a_row(spark, sf001):
    got = feature_drift(spark, sf001).collect()
    assert len({r.feature for r in got}) == len(got) > 10
    assert all(0 <= r.outside_share <= 1 and 0 <= r.distance <= 1 and r.train_min <= r.train_max for r in got)
