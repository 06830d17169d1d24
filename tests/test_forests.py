"""Random forests grown over blocks of rows and branches."""

from __future__ import annotations

import operator

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from millstone.operators import forests
from millstone.operators.forests import fit_forest
from millstone.operators.models import fold_accuracy, forest_accuracies, importances, train
from millstone.plans import modelling
from millstone.sources import registry


@pytest.fixture(scope="module")
def rows(spark):
    """Two noisy classes that the first two of three features tell apart."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 3))
    y = (x[:, 0] * x[:, 1] + rng.normal(size=3000) * 0.1 > 0).astype(int)
    data = [(i, *map(float, v), int(c), "ab"[c]) for i, (v, c) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "id long, u double, v double, w double, y int, name string").cache()


def columns(rows):
    return [np.array(c) for c in zip(*rows.select("u", "v", "w").collect())]


@pytest.mark.parametrize("node_rows", [100, 20_000])
def test_large_nodes_are_split_over_blocks(rows, node_rows):
    known, new = rows.where("id < 2000"), rows.where("id >= 2000")
    forest = fit_forest(known, ["u", "v", "w"], "y", 2, trees=20, depth=8, node_rows=node_rows)
    shares = forest.shares(columns(new))
    assert shares.sum(1) == pytest.approx(np.ones(1000))
    assert ((shares[:, 1] > 0.5) == np.array([r.y for r in new.collect()])).mean() > 0.88


def test_tasks_get_about_as_many_rows(spark, monkeypatch):
    """The root splits off a sixth of the rows in every tree; no task gets the large branches only."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=3000)
    y = (x > 1) ^ (rng.random(3000) < 0.1)
    rows, dealt, group = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "u double, y int"), [], RDD.groupByKey

    def counted(parts, tasks, turn):
        sizes = parts.map(lambda part: (turn(part[0]) % tasks, part[1].shape[1]))
        dealt.append(sizes.reduceByKey(operator.add).values().collect())
        return group(parts, tasks, turn)

    monkeypatch.setattr(RDD, "groupByKey", counted)
    fit_forest(rows, ["u"], "y", 2, trees=2 * spark.sparkContext.defaultParallelism, depth=4, node_rows=2900)
    assert len(dealt) == 1 and max(dealt[0]) < 1.5 * min(dealt[0])


def test_trees_share_the_rows_that_are_sent(rows, monkeypatch):
    """Two hundred trees draw 1,900 of 3,000 rows each; branches over the same part of the feature space get its rows once."""
    sent, group = [], RDD.groupByKey
    monkeypatch.setattr(RDD, "groupByKey", lambda parts, *args: sent.append(parts.map(lambda part: part[1].shape[1]).sum()) or group(parts, *args))
    fit_forest(rows.select((F.col("u") > 1).cast("int").alias("y"), "u"), ["u"], "y", 2, trees=200, depth=3, node_rows=2900)
    assert len(sent) == 1 and sent[0] < 200 * 1900 / 4


def test_rows_sent_once_or_for_each_tree_give_the_same_trees(rows, monkeypatch):
    known, shares = rows.coalesce(1), []
    for alike in (1, 3, 1000):
        monkeypatch.setattr(forests, "ALIKE", alike)
        shares.append(fit_forest(known, ["u", "v", "w"], "y", 2, trees=12, depth=6, node_rows=1500).shares(columns(rows)))
    assert (shares[0] == shares[1]).all() and (shares[0] == shares[2]).all()


def test_partitions_make_no_difference(rows):
    one, other = (
        fit_forest(part, ["u", "v", "w"], "y", 2, trees=5, depth=6, node_rows=500) for part in (rows.coalesce(1), rows.repartition(7, "u"))
    )
    # Quantile edges are approximate and may differ a little.
    assert np.abs(one.shares(columns(rows)) - other.shares(columns(rows))).mean() < 0.05


def test_depth_and_least_rows_of_a_node(rows):
    forest = fit_forest(rows, ["u", "v", "w"], "y", 2, trees=5, depth=2, leaf=200)
    assert all(3 <= len(tree.left) <= 7 for tree in forest.trees)
    same = fit_forest(rows.withColumn("y", F.lit(1)), ["u", "v", "w"], "y", 2, trees=2, depth=5)
    assert [len(tree.left) for tree in same.trees] == [1, 1] and same.trees[0].share.tolist() == [[0.0, 1.0]]


def test_saved_forest_is_loaded_whole(spark, rows, scratch):
    bundle = train(rows, ["u", "v", "w"], "name", ["a", "b"], "rf", {"n_estimators": 7, "max_depth": 6})
    registry.save_bundle(spark, bundle, scratch + "/bundle", None)
    loaded = registry.load_bundle(spark, scratch + "/bundle")[0]
    assert len(loaded.model.trees) == 7
    assert (loaded.model.shares(columns(rows)) == bundle.model.shares(columns(rows))).all()


def test_useless_feature_comes_last(rows):
    found = dict(importances(train(rows, ["u", "v", "w"], "name", ["a", "b"], "rf", {"n_estimators": 20, "max_depth": 6})))
    assert sum(found.values()) == pytest.approx(1.0) and found["w"] < min(found["u"], found["v"])


def test_smaller_forests_are_parts_of_a_larger_one(rows):
    known = rows.coalesce(1)
    large = fit_forest(known, ["u", "v", "w"], "y", 2, trees=12, depth=9, node_rows=500)
    cuts = [(12, 9), (5, 9), (12, 3), (7, 30)]
    for (trees, depth), shares in zip(cuts, large.cut_shares(columns(rows), cuts)):
        alone = fit_forest(known, ["u", "v", "w"], "y", 2, trees=trees, depth=min(depth, 9), node_rows=500)
        assert shares == pytest.approx(alone.shares(columns(rows)))


def test_one_fit_scores_forests_that_differ_in_size(rows):
    folded = rows.withColumn("fold", (F.col("id") % 3).cast("int")).coalesce(1)
    settings = [
        {"n_estimators": n, "max_depth": depth, "min_samples_split": 4, "min_samples_leaf": 2, "max_features": "sqrt"} for n, depth in [(9, 4), (4, 10)]
    ]
    found = forest_accuracies(folded, ["u", "v", "w"], "name", ["a", "b"], settings, 1)
    assert found == [fold_accuracy(folded, ["u", "v", "w"], "name", ["a", "b"], "rf", p, 1)[2] for p in settings]


def test_only_nodes_too_large_for_a_task_take_passes(spark, rows):
    """A branch of 60,000 rows fits in a task, so that a forest over it takes no more jobs than one over few rows."""
    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext
    many = spark.range(20).withColumnRenamed("id", "copy").crossJoin(rows.select("u", "v", "w", "y")).coalesce(1).cache()
    jobs = []
    for name, part in (("few", many.where("copy = 0")), ("many", many)):
        part.count()
        context.setJobGroup(name, "growing a forest")
        fit_forest(part, ["u", "v", "w"], "y", 2, trees=4, depth=10)
        jobs.append(len(tracker.getJobIdsForGroup(name)))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_rows_to_score_are_spread_and_scored_once(spark, rows):
    bundle = train(rows, ["u", "v", "w"], "name", ["a", "b"], "rf", {"n_estimators": 3, "max_depth": 4})
    scored = modelling._scored(bundle, rows.coalesce(1), "p")
    assert scored.count() == 3000 and len(scored.inputFiles()) == spark.sparkContext.defaultParallelism
