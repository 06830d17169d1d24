"""Training, cross-validation and hyper-parameter search, with Spark MLlib where it fits a model fast enough.

Each fit is a distributed job over the training rows. The search runs its trials
and folds from a small pool of driver threads, so independent fits share the cluster
instead of queueing; the data stays on the executors and only scores come back. Its boosted
trials grow together (see ``boosting``), as fitting them one by one takes a job per tree level. Forests that differ
only in the number and depth of their trees are parts of the largest of them, so that one is grown for all.

Families and their estimators:

* ``rf``: ``forests.fit_forest``, the method of MLlib's ``RandomForestClassifier``, which sums counts for every node of
  every tree over all partitions, however few rows the node holds (``min_samples_leaf`` and ``min_samples_split`` give the least rows of a node);
* ``gbm``: ``GBTClassifier`` with logistic loss (``n_estimators`` -> maxIter,
  ``learning_rate`` -> stepSize, ``subsample`` -> subsamplingRate);
* ``lr``: ``LogisticRegression`` minimising ``0.5 * |w|^2 + C * sum(log-loss)`` with a free
  intercept, i.e. ``regParam = 1 / (C * n)`` without feature standardisation. With ``penalize_intercept``
  the intercept is a weight like the others (see ``_fit_penalized``).
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.operators.boosting import Fit, boosted_accuracies
from millstone.operators.forests import Forest, fit_forest, tried_features

FAMILIES = ("rf", "gbm", "lr")


@dataclass
class Bundle:
    """A fitted model with what scoring needs beside it: the class list (sorted; index =
    label), the model family and the ordered feature columns."""

    model: PipelineModel | Forest
    classes: list[str]
    family: str
    features: list[str]
    params: dict = field(default_factory=dict)


def _label_index(df: DataFrame, label: str, classes: Sequence[str]) -> DataFrame:
    pairs = []
    for i, c in enumerate(classes):
        pairs += [F.lit(c), F.lit(float(i))]
    return df.withColumn("_y", F.element_at(F.create_map(*pairs), F.col(label)))


def estimator(family: str, params: dict, n_rows: int, seed: int = 42):
    """The MLlib estimator for a family other than ``rf`` and its parameters (see the module notes)."""
    if family == "gbm":
        return GBTClassifier(
            featuresCol="_x",
            labelCol="_y",
            maxIter=int(params.get("n_estimators", 100)),
            stepSize=float(params.get("learning_rate", 0.1)),
            maxDepth=int(params.get("max_depth", 3)),
            subsamplingRate=float(params.get("subsample", 1.0)),
            lossType="logistic",
            seed=seed,
        )
    if family == "lr":
        c = float(params.get("C", 1.0))
        return LogisticRegression(
            featuresCol="_x",
            labelCol="_y",
            regParam=1.0 / (c * max(n_rows, 1)),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=not params.get("penalize_intercept"),
            maxIter=int(params.get("max_iter", 2000)),
            tol=1e-10,
        )
    raise ValueError(f"unknown model family {family!r}; expected one of {FAMILIES}")


def _least_rows(params: dict) -> int:
    """The least rows of a forest's node."""
    return max(int(params.get("min_samples_leaf", 1)), math.ceil(int(params.get("min_samples_split", 2)) / 2))


def train(
    train_rows: DataFrame, features: Sequence[str], label: str, classes: Sequence[str], family: str, params: dict, seed: int = 42
) -> Bundle:
    """Fits one family on the training rows (labels indexed in ``classes`` order)."""
    data = _label_index(train_rows, label, classes)
    n = data.count() if family == "lr" else 0
    if family == "rf":
        model = fit_forest(
            data, features, "_y", len(classes), int(params.get("n_estimators", 300)), int(params.get("max_depth", 12)),
            _least_rows(params), str(params.get("max_features", "sqrt")), seed,
        )
    elif family == "lr" and params.get("penalize_intercept"):
        model = _fit_penalized(data, features, estimator(family, params, n, seed))
    else:
        assembler = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="keep")
        model = Pipeline(stages=[assembler, estimator(family, params, n, seed)]).fit(data)
    return Bundle(model=model, classes=list(classes), family=family, features=list(features), params=dict(params))


def _fit_penalized(data: DataFrame, features: Sequence[str], regression: LogisticRegression) -> PipelineModel:
    """A regression whose intercept is the weight of a column of ones, and so penalised.

    MLlib gives a constant column no weight. Every row therefore comes twice, once with all its values,
    the one included, negated and the other label. Without a free intercept both copies lose the same
    whatever the weights, so the mean loss and its minimum are those of the plain rows."""
    ones = SQLTransformer(statement="SELECT *, 1.0D AS _one FROM __THIS__")
    columns = [*features, "_one"]
    rows = ones.transform(data).select(*[F.col(c).cast("double").alias(c) for c in columns], "_y")
    mirrored = rows.select(*[(-F.col(c)).alias(c) for c in columns], (1 - F.col("_y")).alias("_y"))
    assembler = VectorAssembler(inputCols=columns, outputCol="_x", handleInvalid="keep")
    fitted = Pipeline(stages=[assembler, regression]).fit(rows.unionByName(mirrored))
    return PipelineModel([ones, *fitted.stages])


def predict(bundle: Bundle, rows: DataFrame, p_col: str = "p_positive", pred_col: str = "prediction") -> DataFrame:
    """Adds the class probabilities (``probabilities``, in class order), the positive
    (second) class probability and the predicted label: the class with the larger
    probability, the first class on a tie."""
    if isinstance(bundle.model, Forest):
        scored = bundle.model.transform(rows, bundle.features)
    else:
        scored = bundle.model.transform(rows).withColumn("probabilities", vector_to_array(F.col("probability")))
    neg, pos = bundle.classes[0], bundle.classes[1]
    out = scored.withColumn(p_col, F.col("probabilities")[1])
    out = out.withColumn(
        pred_col, F.when(F.col("probabilities")[1] > F.col("probabilities")[0], F.lit(pos)).otherwise(F.lit(neg))
    )
    return out.drop("_x", "_one", "rawPrediction", "probability")


def fold_accuracy(
    rows: DataFrame, features, label, classes, family, params, fold: int, seed: int = 42
) -> tuple[int, int, float]:
    """Fit on every fold but ``fold`` and score accuracy on it."""
    fit_rows = rows.where(F.col("fold") != fold)
    valid = rows.where(F.col("fold") == fold)
    bundle = train(fit_rows, features, label, classes, family, params, seed)
    scored = predict(bundle, valid)
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col(label)).alias("ok")).first()
    n = int(r["n"])
    return fold, n, (r["ok"] / n if n else float("nan"))


def forest_accuracies(
    rows: DataFrame, features, label, classes, settings: Sequence[dict], fold: int, seed: int = 42
) -> list[float]:
    """What ``fold_accuracy`` gives for forests that differ only in their trees' number and depth, from one fit."""
    cuts = [(p["n_estimators"], p["max_depth"]) for p in settings]
    largest = {**settings[0], "n_estimators": max(n for n, _ in cuts), "max_depth": max(depth for _, depth in cuts)}
    forest = train(rows.where(F.col("fold") != fold), features, label, classes, "rf", largest, seed).model
    return forest.cut_accuracies(_label_index(rows.where(F.col("fold") == fold), label, classes), features, "_y", cuts)


def cross_validate(
    rows: DataFrame, features, label, classes, family: str, params: dict, k: int = 5, seed: int = 42, threads: int = 5
) -> list[tuple[int, int, float]]:
    """Accuracy of each of ``k`` folds (rows carry a ``fold`` column), fitted in parallel."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, k))) as pool:
        futures = [pool.submit(fold_accuracy, rows, features, label, classes, family, params, f, seed) for f in range(k)]
        return [f.result() for f in futures]


def _log_uniform(rng: random.Random, lo: float, hi: float) -> float:
    return math.exp(rng.uniform(math.log(lo), math.log(hi)))


def sample_params(rng: random.Random) -> tuple[str, dict]:
    """One draw of the conditional search space; bounds inclusive."""
    family = rng.choice(FAMILIES)
    if family == "rf":
        return family, {
            "n_estimators": rng.randint(200, 500),
            "max_depth": rng.randint(6, 30),
            "min_samples_split": rng.randint(2, 8),
            "min_samples_leaf": rng.randint(1, 4),
            "max_features": rng.choice(["sqrt", "log2"]),
        }
    if family == "gbm":
        return family, {
            "n_estimators": rng.randint(100, 500),
            "learning_rate": _log_uniform(rng, 0.02, 0.3),
            "max_depth": rng.randint(3, 8),
            "subsample": rng.uniform(0.6, 1.0),
        }
    return family, {"C": _log_uniform(rng, 0.1, 10.0)}


def search_space_draws(n_trials: int, seed: int) -> list[tuple[int, str, dict]]:
    rng = random.Random(seed)
    return [(t, *sample_params(rng)) for t in range(n_trials)]


def random_search(
    rows: DataFrame, key: str, features, label, classes, n_trials: int = 40, seed: int = 42, k: int = 5, threads: int = 8,
    known: dict[tuple[int, int], float] | None = None, store: Callable[[int, int, float], None] | None = None,
) -> list[dict]:
    """Seeded random search: each trial draws a family and its parameters and scores the mean
    ``k``-fold accuracy; a trial whose fit fails is recorded with status 'failed' and no score.

    ``store`` gets each trial, fold and accuracy when the fit ends, and fits whose accuracy is ``known``
    are not repeated, so an interrupted search can go on. ``key`` numbers the rows."""
    draws = search_space_draws(n_trials, seed)
    known = known or {}
    jobs = [(t, fam, p, f) for t, fam, p in draws for f in range(k) if (t, f) not in known]

    def run(job):
        t, fam, p, f = job
        try:
            accuracy = fold_accuracy(rows, features, label, classes, fam, p, f, seed)[2]
        except Exception as exc:
            return t, None, repr(exc)
        if store:
            store(t, f, accuracy)
        return t, accuracy, None

    def run_boosted(boosted):
        fits = [
            Fit(f, p["n_estimators"], p["learning_rate"], p["max_depth"], p["subsample"], seed) for _, _, p, f in boosted
        ]
        try:
            scores = boosted_accuracies(_label_index(rows, label, classes), key, features, "_y", fits)
        except Exception as exc:
            return [(t, None, repr(exc)) for t, *_ in boosted]
        for (t, _, _, f), accuracy in zip(boosted, scores):
            if store:
                store(t, f, accuracy)
        return [(t, accuracy, None) for (t, *_), accuracy in zip(boosted, scores)]

    def run_forests(group):
        fold = group[0][3]
        try:
            scores = forest_accuracies(rows, features, label, classes, [p for _, _, p, _ in group], fold, seed)
        except Exception as exc:
            return [(t, None, repr(exc)) for t, *_ in group]
        for (t, *_), accuracy in zip(group, scores):
            if store:
                store(t, fold, accuracy)
        return [(t, accuracy, None) for (t, *_), accuracy in zip(group, scores)]

    forests: dict[tuple, list] = {}
    for job in jobs:
        if job[1] == "rf":
            alike = job[3], _least_rows(job[2]), tried_features(job[2]["max_features"], len(features))
            forests.setdefault(alike, []).append(job)

    # One forest at a time: each has work for all cores, and the driver holds its trees.
    with ThreadPoolExecutor(max_workers=threads) as pool, ThreadPoolExecutor(max_workers=1) as grower:
        boosted = [job for job in jobs if job[1] == "gbm"]
        together = pool.submit(run_boosted, boosted) if boosted else None
        grown = [grower.submit(run_forests, group) for group in forests.values()]
        results = [(t, accuracy, None) for (t, _), accuracy in known.items()]
        results += pool.map(run, [job for job in jobs if job[1] == "lr"])
        results += [result for group in grown for result in group.result()]
        results += together.result() if together else []
    per_trial: dict[int, list] = {}
    failed: dict[int, str] = {}
    for t, accuracy, err in results:
        if err is not None:
            failed[t] = err
        else:
            per_trial.setdefault(t, []).append(accuracy)
    out = []
    for t, fam, p in draws:
        ok = t not in failed and len(per_trial.get(t, [])) == k
        score = math.fsum(per_trial[t]) / k if ok else None
        out.append({
            "trial": t,
            "family": fam,
            "params": {key: str(v) for key, v in p.items()},
            "cv_accuracy": score,
            "status": "complete" if ok else "failed",
        })
    return out


def best_of(trials: list[dict]) -> dict | None:
    """Highest cross-validated accuracy among completed trials, the earliest on ties."""
    done = [t for t in trials if t["status"] == "complete" and t["cv_accuracy"] is not None]
    if not done:
        return None
    return sorted(done, key=lambda t: (-t["cv_accuracy"], t["trial"]))[0]


def typed_params(family: str, params: dict[str, str]) -> dict:
    kinds = {"n_estimators": int, "max_depth": int, "min_samples_split": int, "min_samples_leaf": int,
             "max_features": str, "learning_rate": float, "subsample": float, "C": float}
    return {k: kinds.get(k, str)(v) for k, v in params.items()}


def importances(bundle: Bundle) -> list[tuple[str, float]]:
    """Impurity importances of a tree model per feature, normalised to sum 1."""
    forest = isinstance(bundle.model, Forest)
    values = bundle.model.importances() if forest else bundle.model.stages[-1].featureImportances.toArray().tolist()
    total = sum(values) or 1.0
    return [(f, v / total) for f, v in zip(bundle.features, values)]


def logistic_coefficients(bundle: Bundle) -> tuple[float, list[float]]:
    est = bundle.model.stages[-1]
    weights = [float(x) for x in est.coefficients.toArray()]
    if bundle.params.get("penalize_intercept"):
        return weights[-1], weights[:-1]
    return float(est.intercept), weights
