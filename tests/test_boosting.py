"""Boosted trees grown for many settings at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from millstone.operators import boosting
from millstone.operators.boosting import Fit, boosted_accuracies
from millstone.operators.models import fold_accuracy, random_search, search_space_draws


@pytest.fixture(scope="module")
def rows(spark):
    """Two noisy classes in five folds."""
    rng = np.random.default_rng(3)
    x = rng.integers(-12, 12, size=(600, 2)) / 8 + 0.0625  # few values: their bins don't depend on partitions
    y = (x[:, 0] * x[:, 1] + rng.normal(size=600) * 0.2 > 0).astype(int)
    data = [(i, float(a), float(b), int(c), "ab"[c], i % 5) for i, ((a, b), c) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "id long, u double, v double, y int, name string, fold int").coalesce(1).cache()


FITS = [Fit(0, 6, 0.1, 3, 1.0), Fit(1, 4, 0.3, 5, 0.7), Fit(2, 25, 0.2, 2, 0.8)]


def test_blocks_make_no_difference(rows):
    alone = boosted_accuracies(rows, "id", ["u", "v"], "y", FITS)
    assert boosted_accuracies(rows.repartition(3), "id", ["u", "v"], "y", FITS, block_rows=150) == pytest.approx(alone)


def test_small_branches_make_no_difference_and_save_passes(rows, monkeypatch):
    """Deep trees take one pass over all rows in each round, and one task for each branch below the root."""
    alone, passes = boosted_accuracies(rows, "id", ["u", "v"], "y", FITS), []
    reduce = RDD.treeReduce
    monkeypatch.setattr(RDD, "treeReduce", lambda self, *args: passes.append(1) or reduce(self, *args))
    assert boosted_accuracies(rows, "id", ["u", "v"], "y", FITS, block_rows=150) == pytest.approx(alone)
    assert len(passes) == max(fit.rounds for fit in FITS) + 1
    monkeypatch.setattr(boosting, "NODE_ROWS", 100)
    assert boosted_accuracies(rows, "id", ["u", "v"], "y", FITS, block_rows=150) == pytest.approx(alone)


def test_features_counted_in_pairs_give_the_same_sums(monkeypatch):
    rng = np.random.default_rng(5)
    bins, slot, residual = rng.integers(0, 32, (3, 500)).astype(np.int8), rng.integers(0, 4, 500), rng.normal(size=500)
    alone = boosting._sums(bins, np.arange(500), slot, residual, 4)
    monkeypatch.setattr(boosting, "PAIR_ROWS", 1)
    assert boosting._sums(bins, np.arange(500), slot, residual, 4) == pytest.approx(alone)


def test_ended_fits_leave_only_their_hits():
    fits, labels = [Fit(f, rounds, 0.1, 2, 1.0) for f, rounds in enumerate((3, 2, 1))], np.array([1.0, -1.0, 1.0, 1.0])
    scores = np.array([[1, 1, 1, 1], [1, 1, -1, 1], [-1, -1, -1, -1]], float)
    block = boosting.Block(np.arange(4), np.zeros((1, 4), np.int8), labels, np.array([0, 1, 1, 2]), scores)
    later = boosting._settled(boosting._settled(block, fits, 2), fits, 1)
    assert later.scores.tolist() == [[1, 1, 1, 1]] and later.hits.tolist() == [[2, 1], [0, 0]]
    assert boosting._settled(later, fits, 0).hits.tolist() == boosting._hits(block, fits).tolist()


def test_rows_of_one_partition_are_spread_over_all_cores(rows, monkeypatch):
    parts, together = [], boosting._fit_together
    monkeypatch.setattr(boosting, "_fit_together", lambda blocks, fits: parts.append(blocks.glom().map(len).collect()) or together(blocks, fits))
    boosted_accuracies(rows, "id", ["u", "v"], "y", [Fit(0, 1, 0.1, 1, 1.0)], block_rows=400)
    assert parts == [[1] * rows.sparkSession.sparkContext.defaultParallelism]


def test_as_accurate_as_mllib(rows):
    ours = boosted_accuracies(rows, "id", ["u", "v"], "y", [Fit(f, 10, 0.1, 4, 1.0) for f in range(2)])
    params = {"n_estimators": 10, "learning_rate": 0.1, "max_depth": 4, "subsample": 1.0}
    theirs = [fold_accuracy(rows, ["u", "v"], "name", ["a", "b"], "gbm", params, f)[2] for f in range(2)]
    assert ours == pytest.approx(theirs, abs=0.05)
    assert min(ours) > 0.8


def test_one_class_and_an_empty_fold(rows):
    same = rows.withColumn("y", F.lit(1))
    first, none = boosted_accuracies(same, "id", ["u", "v"], "y", [Fit(0, 3, 0.1, 3, 1.0), Fit(9, 3, 0.1, 3, 1.0)])
    assert first == 1.0 and np.isnan(none)


def test_search_goes_on_from_stored_fits(rows):
    draws = search_space_draws(7, 42)
    known = {(t, f): 0.5 for t, family, _ in draws for f in range(5) if family == "rf"}
    stored = {}
    trials = random_search(
        rows, "id", ["u", "v"], "name", ["a", "b"], 7, 42, known=known,
        store=lambda t, f, accuracy: stored.update({(t, f): accuracy}),
    )
    assert [t["status"] for t in trials] == ["complete"] * 7
    assert len(stored) == 35 - len(known) and not stored.keys() & known.keys()
    boosted = [t["cv_accuracy"] for t in trials if t["family"] == "gbm"]
    assert boosted and min(boosted) > 0.8


def test_search_scores_each_forest_on_each_fold(rows):
    draws = search_space_draws(4, 42)
    known = {(t, f): 0.5 for t, family, _ in draws for f in range(5) if family != "rf"}
    stored = {}
    trials = random_search(
        rows, "id", ["u", "v"], "name", ["a", "b"], 4, 42, known=known,
        store=lambda t, f, accuracy: stored.update({(t, f): accuracy}),
    )
    forests = [t for t, family, _ in draws if family == "rf"]
    assert stored.keys() == {(t, f) for t in forests for f in range(5)}
    for t in forests:
        assert trials[t]["status"] == "complete" and trials[t]["cv_accuracy"] == pytest.approx(sum(stored[t, f] for f in range(5)) / 5)
        assert trials[t]["cv_accuracy"] > 0.8
