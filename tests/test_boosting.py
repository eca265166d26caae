"""Boosted trees: hand-worked leaves, sums over several blocks, missing values and saved models."""

from __future__ import annotations

import gc
import math
from dataclasses import replace

import numpy as np
import pytest

from tickweave.config import BoostingSettings
from tickweave.operators import boosting
from tickweave.operators.boosting import fit_trees, load_trees

ONE_TREE = BoostingSettings(rounds=1, depth=1, row_sampling=1.0, feature_sampling=1.0)


def _rows(spark, x, y):
    rows = [(i, [float(v) if v is not None else None for v in a], float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "date long, features array<double>, label double")


def _noise(seed=0, n=400, k=6):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, k))
    return x, 0.5 * x[:, 1] - (x[:, 2] > 0) + 0.1 * rng.standard_normal(n)


def test_regression_leaves_worked_by_hand(spark):
    # Labels 0, 0, 3, 5 start from their mean, 2. Left of the split G = 2 + 2 and H = 2,
    # right G = -1 - 3 and H = 2, so the leaves are -(4 - 0.1) / (2 + 1) and +1.3, times 0.01.
    rows = _rows(spark, [[1], [2], [3], [4]], [0, 0, 3, 5])
    model = fit_trees(rows, "regression", ONE_TREE)
    assert model.base == 2 and model.threshold[0, 0] == 2.0
    assert model.trees.value[0].tolist() == pytest.approx([-0.013, 0.013])
    got = {r.date: r.predicted for r in model.predict(rows, ["date"]).collect()}
    assert got == pytest.approx({0: 1.987, 1: 1.987, 2: 2.013, 3: 2.013})


def test_classification_leaves_worked_by_hand(spark):
    # All rows start from a probability of 1/2: first derivatives +-1/2, second 1/4 each.
    # A pure leaf of four rows has G = 2 and H = 1, so its value is (2 - 0.1) / (1 + 1) * 0.01.
    rows = _rows(spark, [[k] for k in range(8)], [0, 0, 0, 0, 1, 1, 1, 1])
    model = fit_trees(rows, "classification", ONE_TREE)
    assert model.trees.value[0].tolist() == pytest.approx([-0.0095, 0.0095])
    top = model.predict(rows, ["date"]).where("date = 7").first().predicted
    assert top == pytest.approx(1 / (1 + math.exp(-0.0095)))


def test_penalty_keeps_small_sums_at_zero(spark):
    model = fit_trees(_rows(spark, [[1], [2]], [0.0, 0.1]), "regression", ONE_TREE)
    assert model.trees.value.tolist() == [[0.0, 0.0]] and model.gains.tolist() == [0.0]


def test_missing_values_sort_below_all_others(spark):
    rows = _rows(spark, [[None], [None], [-9], [5]], [4, 4, 0, 0])
    model = fit_trees(rows, "regression", ONE_TREE)
    assert model.threshold[0, 0] == -math.inf and model.trees.value[0, 0] > 0 > model.trees.value[0, 1]
    got = {r.date: r.predicted for r in model.predict(rows, ["date"]).collect()}
    assert got[0] == got[1] > 2 > got[2] == got[3]


@pytest.mark.parametrize("kind", ["regression", "classification"])
def test_several_blocks_grow_the_same_trees(spark, monkeypatch, kind):
    x, y = _noise()
    rows = _rows(spark, x, y > 0 if kind == "classification" else y)
    settings = BoostingSettings(rounds=7)
    one = fit_trees(rows, kind, settings)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 120)
    monkeypatch.setattr(boosting, "TREES_KEPT_OPEN", 3)
    several = fit_trees(rows, kind, settings)
    assert np.array_equal(one.trees.feature, several.trees.feature)
    assert np.allclose(one.trees.value, several.trees.value, atol=1e-12)


@pytest.mark.parametrize("kind", ["regression", "classification"])
def test_wide_tables_are_dealt_out_by_features_and_grow_the_same_trees(spark, monkeypatch, kind):
    x, y = _noise(k=30)
    x[::7, 3] = np.nan
    rows = _rows(spark, x, y > 0 if kind == "classification" else y)
    one = fit_trees(rows, kind, BoostingSettings(rounds=4))
    monkeypatch.setattr(boosting, "ONE_TASK_VALUES", 1000)
    held = []
    deal = boosting._feature_shares
    monkeypatch.setattr(boosting, "_feature_shares", lambda *a: held.append(deal(*a)) or held[0])
    several = fit_trees(rows, kind, BoostingSettings(rounds=4))
    assert max(held[0].map(lambda share: len(share.bins)).collect()) < 30
    assert np.array_equal(one.threshold, several.threshold) and np.array_equal(one.trees.feature, several.trees.feature)
    assert np.array_equal(one.trees.value, several.trees.value)


def test_workers_of_a_wide_fit_leave_loaded_modules_out_of_their_search_for_garbage(spark, monkeypatch):
    x, y = _noise(k=30)
    monkeypatch.setattr(boosting, "ONE_TASK_VALUES", 1000)
    fit_trees(_rows(spark, x, y), "regression", BoostingSettings(rounds=2))
    assert spark.sparkContext.range(0, 4, 1, 4).map(lambda _: gc.get_freeze_count()).max() > 0


def test_best_splits_do_not_depend_on_how_many_features_are_rated_at_once(monkeypatch):
    x, y = _noise(k=40)
    edges = [boosting._quantiles(v, 256) for v in x.T]
    bins = np.stack([boosting._binned(v, e) for v, e in zip(x.T, edges)])
    share = boosting.Share(0, bins, edges, np.arange(400, dtype=np.uint64), y, np.zeros(400))
    place, sizes, rate = np.arange(400) % 4, [], boosting._splits
    whole = np.stack([np.bincount(place, -y), np.bincount(place).astype(float)])
    monkeypatch.setattr(boosting, "_splits", lambda sums, *a: sizes.append(sums[0].size) or rate(sums, *a))
    asked = share, np.arange(40), whole, place, -y, None, BoostingSettings()
    few, right = boosting._best_of_share(*asked)
    assert len(sizes) > 1 and max(sizes) <= boosting.SUMS_AT_ONCE
    monkeypatch.setattr(boosting, "SUMS_AT_ONCE", 10**9)
    many, same = boosting._best_of_share(*asked)
    assert np.array_equal(few, many) and np.array_equal(right, same)


def test_trees_learn_and_their_losses_fall(spark):
    x, y = _noise()
    rows = _rows(spark, x, y)
    model = fit_trees(rows.where("date < 300"), "regression", BoostingSettings(rounds=300, learning_rate=0.1))
    losses = {r["round"]: r.loss for r in model.losses(rows.where("date >= 300")).collect()}
    assert len(losses) == 300 and losses[300] < 0.4 * losses[1]
    assert set(np.argsort(model.gains)[-2:]) == {1, 2}


def test_saved_model_predicts_alike(spark, tmp_path):
    x, y = _noise(n=100)
    rows = _rows(spark, x, y)
    model = fit_trees(rows, "regression", BoostingSettings(rounds=5))
    model.save(spark, str(tmp_path))
    again = load_trees(spark, str(tmp_path))
    assert sorted(again.predict(rows, ["date"]).collect()) == sorted(model.predict(rows, ["date"]).collect())


def test_no_rows(spark):
    rows = _rows(spark, [[1.0]], [1.0])
    for kind, outcome in (("regression", 0.0), ("classification", 0.5)):
        model = fit_trees(rows.limit(0), kind, replace(ONE_TREE, rounds=3))
        assert model.predict(rows, ["date"]).first().predicted == outcome
        assert model.losses(rows.limit(0)).count() == 0
