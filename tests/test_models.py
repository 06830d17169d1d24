"""Model training, cross-validation, importances and bundles."""

from __future__ import annotations

import itertools
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from millstone.operators import features as feat
from millstone.operators import models
from millstone.plans import modelling
from millstone.plans.preparation import cleaned_samples
from millstone.sources import registry
from millstone.sources.tables import FEATURES, LABEL


def newton_logistic(x: np.ndarray, y: np.ndarray, c: float, free_intercept: bool = True) -> np.ndarray:
    """Minimiser of 0.5*|w|^2 + c * sum(log-loss) by Newton's method, the intercept free or penalised too."""
    xt = np.hstack([np.ones((len(x), 1)), x])
    theta = np.zeros(xt.shape[1])
    penalty = np.eye(xt.shape[1])
    penalty[0, 0] = 0.0 if free_intercept else 1.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xt @ theta))
        grad = c * xt.T @ (p - y) + penalty @ theta
        hess = c * (xt.T * (p * (1 - p))) @ xt + penalty
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def test_logistic_weights_match_newton_solve(spark, sf001):
    got = {r.term: r.coefficient for r in modelling.fit_logistic_weights(spark, sf001).collect()}
    cleaned = cleaned_samples(spark, sf001)
    scaled = feat.apply_scaler(cleaned, feat.fit_scaler(cleaned, FEATURES)).toPandas()
    x = scaled[FEATURES].to_numpy(dtype=float)
    y = (scaled[LABEL] == "Talisa").to_numpy(dtype=float)
    want = newton_logistic(x, y, 1.0)
    for term, value in zip(["intercept", *FEATURES], want):
        assert got[term] == pytest.approx(value, rel=1e-4, abs=1e-6)


def test_penalised_intercept_matches_newton_solve(spark, sf001, scratch):
    path = {(r.c, r.term): r.coefficient for r in modelling.regularization_path(spark, sf001).collect()}
    cleaned = cleaned_samples(spark, sf001)
    scaled = feat.apply_scaler(cleaned, feat.fit_scaler(cleaned, FEATURES))
    rows = scaled.toPandas()
    x, y = rows[FEATURES].to_numpy(dtype=float), (rows[LABEL] == "Talisa").to_numpy(dtype=float)
    norms = []
    for c in modelling.REGULARIZATION_PATH:
        want = newton_logistic(x, y, c, free_intercept=False)
        assert [path[c, term] for term in ["intercept", *FEATURES]] == pytest.approx(want.tolist(), rel=1e-3, abs=1e-4)
        norms.append((want**2).sum())
    assert norms == sorted(norms)

    bundle = models.train(scaled, FEATURES, LABEL, ["Corvana", "Talisa"], "lr", {"C": 0.3, "penalize_intercept": True})
    registry.save_bundle(spark, bundle, scratch + "/bundle", None)
    loaded = registry.load_bundle(spark, scratch + "/bundle")[0]
    intercept, weights = models.logistic_coefficients(loaded)
    row = models.predict(loaded, scaled).select(*FEATURES, "p_positive").first()
    logit = intercept + sum(w * row[f] for w, f in zip(weights, FEATURES))
    assert row.p_positive == pytest.approx(1 / (1 + np.exp(-logit)))


@pytest.mark.parametrize("job", [modelling.train_logistic, modelling.train_random_forest, modelling.train_gbm])
def test_each_family_beats_majority_class(spark, sf001, job):
    rows = job(spark, sf001).collect()
    acc = sum(r.prediction == r.variety for r in rows) / len(rows)
    majority = max(sum(r.variety == c for r in rows) for c in ("Corvana", "Talisa")) / len(rows)
    assert acc >= 0.85 and acc > majority
    assert all(0.0 <= r.p_talisa <= 1.0 for r in rows)


def test_importances_sum_to_one(spark, sf0001):
    rows = modelling.feature_importance(spark, sf0001).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r.rank for r in rows) == list(range(1, 8))
    assert all(r.importance >= 0 for r in rows)


def test_cross_validation_folds(spark, sf0001):
    rows = modelling.cross_validate(spark, sf0001).collect()
    assert [r.fold for r in rows] == list(range(5))
    train, _, _ = modelling._prepared(spark, sf0001)
    assert sum(r.n_valid for r in rows) == train.where(F.col("split") == "train").count()
    assert all(0.0 <= r.accuracy <= 1.0 for r in rows)


def test_bundle_round_trip_keeps_predictions(spark, sf0001, scratch):
    rows, scaler, classes = modelling._prepared(spark, sf0001)
    bundle = models.train(rows.where("split = 'train'"), FEATURES, LABEL, classes, "rf", {"n_estimators": 20, "max_depth": 4})
    registry.save_bundle(spark, bundle, scratch + "/bundle", scaler)
    loaded, loaded_scaler = registry.load_bundle(spark, scratch + "/bundle")
    test = rows.where("split = 'test'")
    a = [r.probabilities for r in models.predict(bundle, test).orderBy("sample_id").collect()]
    b = [r.probabilities for r in models.predict(loaded, test).orderBy("sample_id").collect()]
    assert a == b and loaded.classes == classes and loaded.family == "rf"
    assert loaded_scaler.count() == len(FEATURES)


def test_search_draws_stay_in_bounds():
    for _, family, p in models.search_space_draws(200, 7):
        if family == "rf":
            assert set(p) == {"n_estimators", "max_depth", "min_samples_split", "min_samples_leaf", "max_features"}
            assert 200 <= p["n_estimators"] <= 500 and 6 <= p["max_depth"] <= 30 and p["max_features"] in ("sqrt", "log2")
        elif family == "gbm":
            assert set(p) == {"n_estimators", "learning_rate", "max_depth", "subsample"}
            assert 0.02 <= p["learning_rate"] <= 0.3 and 0.6 <= p["subsample"] <= 1.0 and 3 <= p["max_depth"] <= 8
        else:
            assert set(p) == {"C"} and 0.1 <= p["C"] <= 10.0


def test_best_of_prefers_earliest_and_skips_failures():
    trials = [
        {"trial": 0, "status": "failed", "cv_accuracy": None},
        {"trial": 1, "status": "complete", "cv_accuracy": 0.9},
        {"trial": 2, "status": "complete", "cv_accuracy": 0.9},
    ]
    assert models.best_of(trials)["trial"] == 1


def test_interrupted_search_goes_on(spark, sf0001, monkeypatch):
    rows = modelling._train_with_folds(spark, sf0001)[1]
    draws = [(0, "lr", {"C": 0.5}), (1, "lr", {"C": 2.0})]
    monkeypatch.setattr(models, "search_space_draws", lambda n, seed: draws)
    monkeypatch.setattr(modelling, "workspace", lambda spark, source, *parts: f"{folder}/{'/'.join(parts)}")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fit, numbers, fitted = models.fold_accuracy, itertools.count(), []

    def counted(*args):
        fitted.append(args[-2])
        if next(numbers) == 3:
            raise RuntimeError("made up for the test: a lost fit")
        return fit(*args)

    monkeypatch.setattr(models, "fold_accuracy", counted)
    first = modelling._search(spark, rows, ["Corvana", "Talisa"], sf0001)
    assert sorted(t["status"] for t in first) == ["complete", "failed"]
    second = modelling._search(spark, rows, ["Corvana", "Talisa"], sf0001)
    assert [t["status"] for t in second] == ["complete", "complete"] and len(fitted) == 11
    assert modelling._search(spark, rows, ["Corvana", "Talisa"], sf0001) == second and len(fitted) == 11
