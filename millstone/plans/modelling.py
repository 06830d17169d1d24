"""Jobs that train, tune, evaluate, register and apply the grain classifier."""

from __future__ import annotations

import datetime as dt
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, MapType, StringType, StructField, StructType

from millstone.functions.columns import all_present
from millstone.operators import evaluate, features as feat, models, requests as req
from millstone.operators.prepare import clean
from millstone.operators.splitting import stratified_folds
from millstone.plans.preparation import FOLD_SEED, FOLDS, default_rows_of, prepared_samples
from millstone.sources import registry
from millstone.sources.files import save_table
from millstone.sources.tables import FEATURES, KEY, LABEL, grain_samples, read_table
from millstone.sources.workspace import input_fingerprint, materialize, path_has_data, workspace

MODEL_NAME = "grain-classifier"
BASELINE_MODEL_NAME = "grain-classifier-baseline"
SEED = 42
N_TRIALS = 40
PROMOTION_THRESHOLD = 0.92
# Fits in flight at once during the search: each fit is a chain of small Spark jobs, so
# overlapping them keeps the executors busy.
SEARCH_THREADS = 16


def _classes(rows: DataFrame) -> list[str]:
    return feat.sorted_labels(rows, LABEL)


# Rows per partition of a training set. Iterative learners run several small jobs per
# round, so a training set is packed into as few partitions as its size allows, and
# spread over more as it grows.
TRAIN_ROWS_PER_PARTITION = 200_000


def sized_for_training(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the checkpoint folder in partitions sized for MLlib."""
    n = rows.count()
    parts = max(1, -(-n // TRAIN_ROWS_PER_PARTITION))
    return materialize(rows.repartition(parts))


def _prepared(spark: SparkSession, source: str):
    prepared = prepared_samples(spark, source)
    rows = sized_for_training(prepared.rows)
    return rows, prepared.scaler, _classes(rows)


def _split(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col("split") == name)


def _scored(bundle, test: DataFrame, p_col: str) -> DataFrame:
    """The model's predictions, written once. Training sets have few partitions, so the rows are first spread over all cores."""
    spread = test.repartition(test.sparkSession.sparkContext.defaultParallelism)
    return materialize(models.predict(bundle, spread, p_col))


def _test_predictions(spark: SparkSession, source: str, family: str, params: dict) -> DataFrame:
    rows, _, classes = _prepared(spark, source)
    bundle = models.train(_split(rows, "train"), FEATURES, LABEL, classes, family, params, SEED)
    scored = _scored(bundle, _split(rows, "test"), "p_talisa")
    return scored.select(KEY, LABEL, "prediction", "p_talisa")


def train_random_forest(spark: SparkSession, source: str) -> DataFrame:
    """Forest of 300 trees (depth 12, sqrt features) fitted on train; test predictions."""
    return _test_predictions(spark, source, "rf", {"n_estimators": 300, "max_depth": 12, "max_features": "sqrt"})


def train_gbm(spark: SparkSession, source: str) -> DataFrame:
    """Boosted trees (100 rounds, rate 0.1, depth 3) fitted on train; test predictions."""
    return _test_predictions(
        spark, source, "gbm", {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3, "subsample": 1.0}
    )


def train_logistic(spark: SparkSession, source: str) -> DataFrame:
    """L2 logistic regression (C = 1, free intercept) fitted on train; test predictions."""
    return _test_predictions(spark, source, "lr", {"C": 1.0, "max_iter": 2000})


def calibration_curve(spark: SparkSession, source: str) -> DataFrame:
    """How well the C = 1 logistic regression's Talisa probabilities on the test split match
    the observed Talisa share, in ten probability bins."""
    pred = train_logistic(spark, source)
    return evaluate.calibration(pred, LABEL, "p_talisa", "Talisa", 10)


def _standardised(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """All cleaned rows, and the same rows standardised over them."""
    cleaned = materialize(clean(grain_samples(spark, source), FEATURES, LABEL, KEY))
    return cleaned, feat.apply_scaler(cleaned, feat.fit_scaler(cleaned, FEATURES))


REGULARIZATION_PATH = (0.1, 0.3, 1.0, 3.0, 10.0)


def regularization_path(spark: SparkSession, source: str) -> DataFrame:
    """Weights of logistic regressions from strong to weak regularisation, the intercept penalised like
    the features: which features keep their weight when the penalty grows."""
    cleaned, scaled = _standardised(spark, source)
    rows, classes = sized_for_training(scaled), _classes(cleaned)

    def weights(c: float) -> list[tuple[float, str, float]]:
        params = {"C": c, "max_iter": 5000, "penalize_intercept": True}
        intercept, coefs = models.logistic_coefficients(models.train(rows, FEATURES, LABEL, classes, "lr", params, SEED))
        return [(c, "intercept", intercept), *((c, name, value) for name, value in zip(FEATURES, coefs))]

    with ThreadPoolExecutor(max_workers=len(REGULARIZATION_PATH)) as pool:
        found = [row for some in pool.map(weights, REGULARIZATION_PATH) for row in some]
    return spark.createDataFrame(found, "c double, term string, coefficient double")


def fit_logistic_weights(spark: SparkSession, source: str) -> DataFrame:
    """Weights of the C = 1 logistic regression on all cleaned rows, standardised over them."""
    cleaned, scaled = _standardised(spark, source)
    bundle = models.train(scaled, FEATURES, LABEL, _classes(cleaned), "lr", {"C": 1.0, "max_iter": 5000}, SEED)
    intercept, coefs = models.logistic_coefficients(bundle)
    rows = [("intercept", intercept)] + list(zip(FEATURES, coefs))
    return spark.createDataFrame(rows, "term string, coefficient double")


def _train_with_folds(spark: SparkSession, source: str):
    rows, scaler, classes = _prepared(spark, source)
    train = _split(rows, "train")
    folded = sized_for_training(stratified_folds(train, LABEL, KEY, FOLDS, FOLD_SEED))
    return rows, folded, scaler, classes


def cross_validate(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy of each of five stratified folds for the C = 1 logistic regression."""
    _, folded, _, classes = _train_with_folds(spark, source)
    res = models.cross_validate(folded, FEATURES, LABEL, classes, "lr", {"C": 1.0}, FOLDS, SEED)
    return spark.createDataFrame(res, "fold int, n_valid long, accuracy double")


TRIALS_SCHEMA = StructType(
    [
        StructField("trial", IntegerType()),
        StructField("family", StringType()),
        StructField("params", MapType(StringType(), StringType())),
        StructField("cv_accuracy", DoubleType()),
        StructField("status", StringType()),
    ]
)


def _search(spark: SparkSession, folded: DataFrame, classes, source: str) -> list[dict]:
    """The seeded search over the prepared train folds. Its result depends only on the input
    and the search settings, so every fit's accuracy is stored under the input's fingerprint and the
    settings as soon as it is known. Jobs that need the search share it (tuning, the trials report,
    the first scoring run), and one that was interrupted goes on where it stopped."""
    key = f"{input_fingerprint(spark, source, 'grain_samples')}-n{N_TRIALS}-s{SEED}-k{FOLDS}"
    path = workspace(spark, source, "search", key)
    known = {}
    if path_has_data(spark, path):
        stored = spark.read.schema("accuracy double, trial int, fold int").parquet(path)
        known = {(r.trial, r.fold): r.accuracy for r in stored.collect()}

    def store(trial: int, fold: int, accuracy: float) -> None:
        # A folder for each fit, as fits end at the same time.
        one = spark.createDataFrame([(accuracy,)], "accuracy double").coalesce(1)
        save_table(one, posixpath.join(path, f"trial={trial}", f"fold={fold}"))

    return models.random_search(
        folded, KEY, FEATURES, LABEL, classes, N_TRIALS, SEED, FOLDS, threads=SEARCH_THREADS, known=known, store=store
    )


def _trials_frame(spark: SparkSession, trials: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(t["trial"], t["family"], t["params"], t["cv_accuracy"], t["status"]) for t in trials], TRIALS_SCHEMA
    )


def random_search_trials(spark: SparkSession, source: str) -> DataFrame:
    """Forty seeded trials over the three families, each scored by 5-fold accuracy."""
    _, folded, _, classes = _train_with_folds(spark, source)
    return _trials_frame(spark, _search(spark, folded, classes, source))


def _test_metrics(bundle, test: DataFrame, positive: str) -> dict:
    scored = _scored(bundle, test, "p_pos")
    m = evaluate.binary_metrics(scored, LABEL, "prediction", positive).first()
    auc = evaluate.roc_auc(scored, LABEL, "p_pos", positive).first()
    return {
        "n_test": m["n"],
        "accuracy": m["accuracy"],
        "precision": m["precision"],
        "recall": m["recall"],
        "f1": m["f1"],
        "roc_auc": auc["auc"],
    }, scored


def registry_paths(spark: SparkSession, source: str) -> dict:
    root = workspace(spark, source, "registry")
    return {
        "runs": posixpath.join(root, "runs"),
        "versions": posixpath.join(root, "versions"),
        "bundles": posixpath.join(root, "bundles"),
    }


def tune_select_promote(spark: SparkSession, source: str) -> DataFrame:
    """Search, refit the best trial on all of train, test it, record the run, and register a
    Production version when test accuracy reaches the gate. The bundle is saved either way."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows, folded, scaler, classes = _train_with_folds(spark, source)
    trials = _search(spark, folded, classes, source)
    paths = registry_paths(spark, source)
    run_id = registry.new_run_id()
    save_table(_trials_frame(spark, trials).drop("status"), posixpath.join(paths["runs"] + "_trials", run_id))
    best = models.best_of(trials)
    if best is None:
        raise RuntimeError("every trial failed; nothing to promote")
    params = models.typed_params(best["family"], best["params"])
    bundle = models.train(_split(rows, "train"), FEATURES, LABEL, classes, best["family"], params, SEED)
    metrics, _ = _test_metrics(bundle, _split(rows, "test"), classes[1])
    promoted = metrics["accuracy"] is not None and metrics["accuracy"] >= PROMOTION_THRESHOLD
    bundle_path = posixpath.join(paths["bundles"], run_id)
    registry.save_bundle(spark, bundle, bundle_path, scaler)
    run_params = {f"best_{k}": v for k, v in best["params"].items()}
    run_params["family"] = best["family"]
    run_metrics = {k: metrics[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")}
    run_metrics["best_cv_accuracy"] = best["cv_accuracy"]
    registry.record_run(
        spark, paths["runs"], run_id, "grain-tuning", f"tuning-{run_id[:8]}", MODEL_NAME, started,
        run_params, run_metrics, {"run_kind": "tuning", "source": source},
    )
    if promoted:
        registry.register_version(spark, paths["versions"], MODEL_NAME, run_id, "Production", bundle_path)
    row = (best["family"], best["cv_accuracy"], metrics["accuracy"], metrics["precision"], metrics["recall"],
           metrics["f1"], metrics["roc_auc"], promoted)
    return spark.createDataFrame(
        [row],
        "best_family string, best_cv_accuracy double, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double, promoted boolean",
    )


BASELINE_PARAMS = {"n_estimators": 300, "max_depth": 12}


def _baseline(spark: SparkSession, source: str):
    rows, scaler, classes = _prepared(spark, source)
    bundle = models.train(_split(rows, "train"), FEATURES, LABEL, classes, "rf", BASELINE_PARAMS, SEED)
    return rows, scaler, classes, bundle


def train_baseline_forest(spark: SparkSession, source: str) -> DataFrame:
    """The baseline forest: fit, test, record the run (tagged Staging), register a version
    without a gate, write the confusion matrix and importances, save the bundle."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows, scaler, classes, bundle = _baseline(spark, source)
    metrics, scored = _test_metrics(bundle, _split(rows, "test"), classes[1])
    paths = registry_paths(spark, source)
    run_id = registry.new_run_id()
    bundle_path = posixpath.join(paths["bundles"], run_id)
    registry.save_bundle(spark, bundle, bundle_path, scaler)
    out = posixpath.join(workspace(spark, source, "baseline"), run_id)
    save_table(evaluate.confusion_matrix(scored, LABEL, "prediction", classes), posixpath.join(out, "confusion_matrix"))
    save_table(_importance_frame(spark, bundle), posixpath.join(out, "feature_importance"))
    registry.record_run(
        spark, paths["runs"], run_id, "grain-baseline", f"baseline-{run_id[:8]}", BASELINE_MODEL_NAME, started,
        {**BASELINE_PARAMS, "random_state": SEED},
        {k: metrics[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")},
        {"run_kind": "baseline", "stage": "Staging", "source": source},
    )
    registry.register_version(spark, paths["versions"], BASELINE_MODEL_NAME, run_id, "None", bundle_path)
    return spark.createDataFrame(
        [(metrics["n_test"], metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1"], metrics["roc_auc"])],
        "n_test long, accuracy double, precision double, recall double, f1 double, roc_auc double",
    )


def _importance_frame(spark: SparkSession, bundle) -> DataFrame:
    imp = models.importances(bundle)
    order = sorted(range(len(imp)), key=lambda i: (-imp[i][1], i))
    ranks = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame(
        [(f, v, ranks[i]) for i, (f, v) in enumerate(imp)], "feature string, importance double, rank int"
    )


def feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """The baseline forest's impurity importances, ranked."""
    _, _, _, bundle = _baseline(spark, source)
    return _importance_frame(spark, bundle)


def production_version(spark: SparkSession, source: str):
    """The latest Production version's row in the registry; runs the tuning job first when there is none yet."""
    paths = registry_paths(spark, source)
    latest = registry.latest_in_stage(spark, paths["versions"], MODEL_NAME, "Production")
    if latest is None:
        tune_select_promote(spark, source)
        latest = registry.latest_in_stage(spark, paths["versions"], MODEL_NAME, "Production")
    if latest is None:
        raise RuntimeError(f"no Production version of {MODEL_NAME}: the tuned model missed the promotion gate")
    return latest


def production_bundle(spark: SparkSession, source: str):
    """The latest Production version's bundle and its scaler."""
    return registry.load_bundle(spark, production_version(spark, source)["bundle"])


def batch_score_samples(spark: SparkSession, source: str) -> DataFrame:
    """Every grain row scored by the Production model (after its train scaler), written to
    the dataset's scored table; rows with a missing feature get no prediction."""
    bundle, scaler = production_bundle(spark, source)
    raw = grain_samples(spark, source)
    complete = all_present(raw, FEATURES)
    flagged = raw.withColumn("_ok", complete)
    scaled = feat.apply_scaler(flagged, scaler) if scaler is not None else flagged
    scored = models.predict(bundle, scaled.where(F.col("_ok")), "p_pos")
    ok = scored.select(KEY, "prediction", "probabilities")
    missing = scaled.where(~F.col("_ok")).select(
        KEY, F.lit(None).cast("string").alias("prediction"), F.lit(None).cast("array<double>").alias("probabilities")
    )
    out_path = workspace(spark, source, "scored", "grain_samples")
    ok.unionByName(missing).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def score_requests_with(bundle, requests: DataFrame, defaults, keep) -> DataFrame:
    """Scores each request as a whole with a fitted bundle: rows are exploded, scored by the
    model in one pass and regrouped per request (one shuffle on the request's row id)."""
    width = len(bundle.features)
    tagged = requests.withColumn("_rid", F.monotonically_increasing_id())
    parsed = req.parse_requests(tagged, "body", ["_rid", *keep], defaults, width)
    exploded = parsed.select("_rid", *keep, "error", F.posexplode_outer("rows").alias("pos", "_f"))
    cols = exploded.select("*", *[F.col("_f")[i].alias(c) for i, c in enumerate(bundle.features)])
    scored = models.predict(bundle, cols, "_p")
    item = F.when(F.col("pos").isNotNull(), F.struct("pos", "prediction", "probabilities"))
    grouped = scored.groupBy("_rid", *keep, "error").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    ok = F.col("error").isNull()
    return grouped.select(
        *keep,
        F.when(ok, 200).otherwise(500).alias("status"),
        F.when(ok, F.size("_items")).cast("int").alias("n_rows"),
        F.when(ok, F.transform("_items", lambda x: x["prediction"])).alias("predictions"),
        F.when(ok, F.transform("_items", lambda x: x["probabilities"])).alias("probabilities"),
        "error",
    )


def request_log_rows(answered: DataFrame, started: dt.datetime, finished: dt.datetime, version: int) -> DataFrame:
    """A log row for each request answered by the model's ``version``. Requests are answered together, so each one's latency is the
    time from ``started`` to ``finished``, however long ago it was received."""
    return answered.select(
        "request_id", "instance", F.lit(started).alias("started_at"), F.lit(finished).alias("logged_at"),
        "status", F.lit((finished - started).total_seconds()).alias("latency_s"), "n_rows",
        F.lit(version).cast("int").alias("model_version"),
    )


def serve_request_batch(spark: SparkSession, source: str) -> DataFrame:
    """Answer every request in the table with the Production model, isolate bad requests,
    write the responses and append a request log row per request."""
    production = production_version(spark, source)
    bundle, _ = registry.load_bundle(spark, production["bundle"])
    requests = read_table(spark, source, "score_requests")
    defaults = default_rows_of(spark, source)
    keep = ["request_id", "received_at", "instance"]
    started = dt.datetime.now(dt.timezone.utc)
    scored = score_requests_with(bundle, requests, defaults, keep)
    answered = scored.withColumn("response", req.encode_responses(scored, bundle.classes)).withColumn(
        "answered_at", F.current_timestamp()
    )
    out = workspace(spark, source, "serving")
    answered.select("request_id", "received_at", "instance", "status", "n_rows", "response", "answered_at").write.mode(
        "overwrite"
    ).parquet(posixpath.join(out, "responses"))
    written = spark.read.parquet(posixpath.join(out, "responses"))
    log = request_log_rows(written, started, dt.datetime.now(dt.timezone.utc), production["version"])
    log.write.mode("overwrite").parquet(posixpath.join(out, "request_log"))
    return written.select("request_id", "received_at", "status", "n_rows", "response")
