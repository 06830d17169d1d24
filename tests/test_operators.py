"""Operators on small hand-built tables, including the edge cases the jobs must get right."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from millstone.operators import cleaning, evaluate, features, profile, runs
from millstone.operators.quantiles import exact_quantiles
from millstone.operators.splitting import split_quotas, stratified_folds, stratified_split

NAN = float("nan")


def grain(spark, rows):
    schema = "sample_id long, a long, b double, label string"
    return spark.createDataFrame(rows, schema)


def test_drop_missing_drops_null_nan_and_null_label(spark):
    df = grain(spark, [(1, 1, 1.0, "x"), (2, None, 1.0, "x"), (3, 1, NAN, "x"), (4, 1, 1.0, None)])
    kept = [r.sample_id for r in cleaning.drop_missing(df, ["a", "b", "label"]).collect()]
    assert kept == [1]


def test_drop_duplicates_keeps_smallest_key_and_different_labels(spark):
    df = grain(spark, [(5, 1, 2.0, "x"), (3, 1, 2.0, "x"), (4, 1, 2.0, "y"), (6, None, NAN, "x"), (7, None, NAN, "x")])
    out = sorted(r.sample_id for r in cleaning.drop_duplicates(df, ["a", "b", "label"], "sample_id").collect())
    # NULL matches NULL and NaN matches NaN; equal features with another label stay.
    assert out == [3, 4, 6]


def test_scaler_population_std_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    stats = {r.feature: r for r in features.fit_scaler(df, ["x", "c"]).collect()}
    assert stats["x"].mean == pytest.approx(2.0)
    assert stats["x"].scale == pytest.approx(0.816497, abs=1e-6)
    assert stats["c"].scale == 1.0
    scaled = features.apply_scaler(df, features.fit_scaler(df, ["x", "c"])).collect()
    assert [r.c for r in scaled] == [0.0, 0.0, 0.0]


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "value double").withColumn("feature", F.lit("f"))
    q = exact_quantiles(df, ["feature"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"]).first()
    assert (q.q1, q.median, q.q3) == pytest.approx((1.75, 2.5, 4.75))


def test_quantiles_over_many_partitions_and_groups(spark):
    import random

    rng = random.Random(3)
    rows = [(f"g{i % 7}", rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(13)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "value", [0.1, 0.5, 0.99], ["a", "b", "c"], partitions=11).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        for p, name in [(0.1, "a"), (0.5, "b"), (0.99, "c")]:
            pos = p * (len(vals) - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert getattr(got[g], name) == pytest.approx(want)


def test_histogram_maximum_in_last_bin_and_empty_bins_kept(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "x double")
    h = {r.bin: r["count"] for r in profile.histograms(df, ["x"], bins=5).collect()}
    assert len(h) == 5 and h[4] == 1 and h[0] == 2 and h[2] == 0


def test_correlation_null_for_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 2.0, 5.0), (3.0, 2.0, 7.5)], "x double, c double, y double")
    r = {(x.feature_a, x.feature_b): x.r for x in profile.correlation_matrix(df, ["x", "c", "y"]).collect()}
    assert r[("x", "c")] is None and r[("c", "c")] is None
    assert r[("x", "x")] == 1.0
    assert r[("x", "y")] == pytest.approx(r[("y", "x")])


def test_split_quotas_largest_remainder():
    q = split_quotas({"round": 1630, "long": 2180}, 0.2)
    assert q == {"round": 1304, "long": 1744}
    assert sum(q.values()) == 3810 - 762


def test_split_is_exact_disjoint_and_independent_of_partitioning(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "k long, label string")
    one = {(r.k, r.split) for r in stratified_split(df.repartition(1), "label", "k").collect()}
    many = {(r.k, r.split) for r in stratified_split(df.repartition(7), "label", "k").collect()}
    assert one == many
    test = [k for k, s in one if s == "test"]
    assert len(one) == 1000 and len(test) == 200
    by_label = {lab: sum(1 for k, s in one if s == "test" and (k % 3 == 0) == (lab == "b")) for lab in "ab"}
    assert by_label == {"a": 667 - split_quotas({"a": 667, "b": 333}, 0.2)["a"], "b": 333 - split_quotas({"a": 667, "b": 333}, 0.2)["b"]}


def test_folds_balanced_per_class(spark):
    rows = [(i, "a" if i % 4 else "b") for i in range(1, 503)]
    out = stratified_folds(spark.createDataFrame(rows, "k long, label string"), "label", "k", 5, 10).collect()
    for lab in "ab":
        sizes = [sum(1 for r in out if r.label == lab and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_binary_metrics_zero_denominators(spark):
    pred = spark.createDataFrame([("N", "N"), ("P", "N")], "actual string, predicted string")
    m = evaluate.binary_metrics(pred, "actual", "predicted", "P").first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0) and m.accuracy == 0.5


def test_auc_ties_and_single_class(spark):
    tied = spark.createDataFrame([("P", 0.3), ("N", 0.3), ("P", 0.3), ("N", 0.3)], "actual string, p double")
    assert evaluate.roc_auc(tied, "actual", "p", "P").first().auc == 0.5
    one = spark.createDataFrame([("P", 0.3), ("P", 0.7)], "actual string, p double")
    assert evaluate.roc_auc(one, "actual", "p", "P").first().auc is None


def test_auc_equals_pair_count(spark):
    import random

    rng = random.Random(1)
    rows = [("P" if rng.random() < 0.4 else "N", round(rng.random(), 2)) for _ in range(300)]
    pos = [p for a, p in rows if a == "P"]
    neg = [p for a, p in rows if a == "N"]
    want = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in pos for y in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "actual string, p double")
    assert evaluate.roc_auc(df, "actual", "p", "P").first().auc == pytest.approx(want)
    curve = sorted(evaluate.roc_curve(df, "actual", "p", "P").collect(), key=lambda r: -r.threshold)
    assert (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)
    assert all(a.tpr <= b.tpr and a.fpr <= b.fpr for a, b in zip(curve, curve[1:]))


def test_ranking_metrics_by_group_equal_pair_counts(spark):
    """One group holds nine tenths of the rows, one score a third of them, and one group a single class."""
    import random

    rng = random.Random(6)
    rows = []
    for i in range(3000):
        group = "big" if i % 10 else rng.choice(["small", None])
        rows.append((group, "P" if rng.random() < 0.3 else "N", 0.999 if i % 3 == 0 else round(0.99 + rng.random() / 100, 5)))
    rows += [("one", "P", 0.5), ("one", "P", None)]
    df = spark.createDataFrame(rows, "g string, actual string, p double").repartition(7)
    found = {r.g: r for r in evaluate.separation(df, "actual", "p", "P", ["g"]).collect()}
    curves, precisions = evaluate.roc_curve(df, "actual", "p", "P", ["g"]).collect(), evaluate.pr_curve(df, "actual", "p", "P", ["g"]).collect()
    assert found["one"].auc is None and found["one"].max_gap is None and found["one"].positives == 2
    assert {r.g: r.auc for r in evaluate.roc_auc(df, "actual", "p", "P", ["g"]).collect()} == {g: r.auc for g, r in found.items()}
    for g in ("big", "small", None):
        pos, neg = ([p for h, a, p in rows if h == g and a == label] for label in "PN")
        pairs = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in pos for y in neg)
        assert found[g].auc == pytest.approx(pairs / (len(pos) * len(neg)))
        above = {t: (sum(p >= t for p in pos), sum(p >= t for p in neg)) for t in {*pos, *neg}}
        assert found[g].max_gap == pytest.approx(max(abs(a / len(pos) - b / len(neg)) for a, b in above.values()))
        assert {r.threshold: (r.tp, r.fp) for r in curves if r.g == g} == above | {math.inf: (0, 0)}
        assert {r.threshold: (r.tp, r.fp) for r in precisions if r.g == g} == above
        assert all(r.tpr == r.tp / len(pos) and r.fpr == r.fp / len(neg) for r in curves if r.g == g)


def test_confusion_keeps_zero_cells(spark):
    pred = spark.createDataFrame([("A", "A"), ("A", "A")], "actual string, predicted string")
    cm = {(r.actual, r.predicted): r["count"] for r in evaluate.confusion_matrix(pred, "actual", "predicted", ["A", "B"]).collect()}
    assert cm == {("A", "A"): 2, ("A", "B"): 0, ("B", "A"): 0, ("B", "B"): 0}


def test_promotion_gate_threshold(spark):
    rows = [
        ("r1", "grain-tuning", "m", "FINISHED", {"accuracy": 0.92}),
        ("r2", "grain-tuning", "m", "FINISHED", {"accuracy": 0.9199}),
        ("r3", "grain-tuning", "m", "FINISHED", {"accuracy": NAN}),
        ("r4", "grain-tuning", "m", "FINISHED", {}),
    ]
    df = spark.createDataFrame(rows, "run_id string, experiment string, model_name string, status string, metrics map<string,double>")
    got = {r.run_id: (r.promoted, r.stage) for r in runs.promotion_gate(df).collect()}
    assert got == {"r1": (True, "Production"), "r2": (False, "None"), "r3": (False, "None"), "r4": (False, "None")}


def test_best_trial_earliest_on_ties_and_failures_never_win(spark):
    rows = [(1, 0, "lr", 0.9, "COMPLETE"), (1, 1, "rf", 0.95, "COMPLETE"), (1, 2, "gbm", 0.95, "COMPLETE"),
            (1, 3, "gbm", float("-inf"), "FAIL"), (2, 0, "lr", None, "RUNNING")]
    df = spark.createDataFrame(rows, "study_id long, trial int, family string, cv_accuracy double, state string").withColumn(
        "params", F.create_map(F.lit("family"), F.col("family")))
    best = runs.best_trial(df).collect()
    assert [(r.study_id, r.trial) for r in best] == [(1, 1)]


def test_population_stability_zero_for_same_rows_and_large_for_shift(spark):
    import random

    from millstone.operators.drift import population_stability

    rng = random.Random(5)
    ref = spark.createDataFrame([(rng.gauss(0, 1),) for _ in range(4000)], "x double")
    same = ref.withColumn("g", F.lit("same"))
    moved = spark.createDataFrame([(rng.gauss(1.5, 1),) for _ in range(4000)], "x double").withColumn("g", F.lit("moved"))
    psi = {r.g: r.psi for r in population_stability(ref, same.unionByName(moved), ["x"], ["g"]).collect()}
    assert psi["same"] == pytest.approx(0.0, abs=1e-9)
    assert psi["moved"] > 0.5


def test_calibration_bins(spark):
    pred = spark.createDataFrame([("P", 0.95), ("N", 0.91), ("N", 0.05), ("P", 0.5)], "actual string, p double")
    rows = {r.bin: r for r in evaluate.calibration(pred, "actual", "p", "P").collect()}
    assert rows[9].n == 2 and rows[9].observed_share == 0.5 and rows[5].n == 1 and rows[0].observed_share == 0.0


def test_approx_quartiles_within_rank_error(spark):
    import random

    rng = random.Random(11)
    values = [rng.expovariate(1.0) for _ in range(5000)] + [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = profile.approx_quartiles(df, ["x"]).first()
    present = sorted(v for v in values if v is not None and v == v)
    m = len(present)
    assert row["count"] == m
    for p, got in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
        rank = present.index(got)
        assert abs(rank - p * m) <= 0.01 * m
    assert row.q1 <= row.median <= row.q3


def test_missing_values_stay_out_of_bins_and_losses(spark):
    df = spark.createDataFrame([(1.0, 1.0, "a"), (2.0, None, "a"), (3.0, 3.0, "a")], "x double, y double, label string")
    cells = profile.pair_density(df, ["x", "y"], "label", 2).collect()
    assert sum(r["count"] for r in cells) == 2
    pred = spark.createDataFrame([("P", 0.9), ("N", None)], "actual string, p double")
    assert evaluate.log_loss(pred, "actual", "p", "P").first().log_loss == pytest.approx(-math.log(0.9))


def test_drift_reads_current_rows_once(spark, scratch, capsys):
    from millstone.operators.drift import population_stability

    spark.createDataFrame([("a", float(i % 5)) for i in range(50)] + [("b", 7.0)] * 3, "g string, x double").write.parquet(scratch + "/now")
    reference = spark.createDataFrame([(float(i % 10),) for i in range(100)], "x double")
    drift = population_stability(reference, spark.read.parquet(scratch + "/now"), ["x"], ["g"])
    drift.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
    found = {r.g: (r.n, r.psi) for r in drift.collect()}
    assert found["a"][0] == 50 and found["b"][0] == 3 and found["b"][1] > found["a"][1] > 0
