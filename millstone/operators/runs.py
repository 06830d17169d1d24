"""Queries over tracked runs, model versions and hyper-parameter trials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.functions import windows
from millstone.operators.quantiles import mean_ranks
from millstone.sources.workspace import materialize

NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def run_log(runs: DataFrame) -> DataFrame:
    """One row per param, metric and tag of every run, keys kept exactly (``best_`` prefixes
    included): strings in ``value_string``, metrics in ``value_double``."""
    base = ["run_id", "experiment"]
    params = runs.select(*base, F.explode("params").alias("key", "value_string")).select(
        *base, F.lit("param").alias("kind"), "key", "value_string", F.lit(None).cast("double").alias("value_double")
    )
    metrics = runs.select(*base, F.explode("metrics").alias("key", "value_double")).select(
        *base, F.lit("metric").alias("kind"), "key", F.lit(None).cast("string").alias("value_string"), "value_double"
    )
    tags = runs.select(*base, F.explode("tags").alias("key", "value_string")).select(
        *base, F.lit("tag").alias("kind"), "key", "value_string", F.lit(None).cast("double").alias("value_double")
    )
    return params.unionByName(metrics).unionByName(tags)


def _accuracy(runs: DataFrame) -> Column:
    return F.try_element_at(F.col("metrics"), F.lit("accuracy"))


def _passes(acc: Column, threshold: float) -> Column:
    """True when accuracy reaches the threshold; NULL and NaN never pass (Spark orders NaN
    above every number, so it is excluded explicitly)."""
    return F.coalesce(acc.isNotNull() & ~F.isnan(acc) & (acc >= F.lit(threshold)), F.lit(False))


def promotion_gate(runs: DataFrame, threshold: float = 0.92, experiment: str = "grain-tuning") -> DataFrame:
    """Finished tuning runs with their test accuracy and whether they reach Production."""
    acc = _accuracy(runs)
    finished = runs.where((F.col("experiment") == experiment) & (F.col("status") == "FINISHED"))
    promoted = _passes(acc, threshold)
    return finished.select(
        "run_id",
        "model_name",
        acc.alias("accuracy"),
        promoted.alias("promoted"),
        F.when(promoted, "Production").otherwise("None").alias("stage"),
    )


def model_versions(runs: DataFrame, threshold: float = 0.92) -> DataFrame:
    """Registered versions: every finished baseline and every finished tuning run that passes
    the gate, numbered per model name by start time then run id. Tuning versions go to
    Production; baselines register without a stage.

    The numbering is a running count per model name, bucketed by start day so one model name
    with most of the runs is not one task."""
    kind = F.try_element_at(F.col("tags"), F.lit("run_kind"))
    registers = (kind == "baseline") | ((kind == "tuning") & _passes(_accuracy(runs), threshold))
    regs = runs.where((F.col("status") == "FINISHED") & F.coalesce(registers, F.lit(False))).select(
        "model_name", "run_id", "started_at", F.when(kind == "tuning", "Production").otherwise("None").alias("stage")
    )
    numbered = windows.row_number_within(
        regs, ["model_name"], F.to_date("started_at"), ["started_at", "run_id"], "version"
    )
    return numbered.select("model_name", F.col("version").cast("int"), "run_id", "started_at", "stage")


def resolve_stage(versions: DataFrame, stage: str = "Production") -> DataFrame:
    """The highest version in ``stage`` per model name, with its run id."""
    return (
        versions.where(F.col("stage") == stage)
        .groupBy("model_name")
        .agg(F.max("version").alias("version"), F.max_by("run_id", "version").alias("run_id"))
    )


def _distinct_trials(trials: DataFrame) -> DataFrame:
    # Rows equal in (study_id, trial) are exact copies: keep one.
    return trials.dropDuplicates(["study_id", "trial"])


def _scored(trials: DataFrame) -> Column:
    acc = F.col("cv_accuracy")
    return (
        (F.col("state") == "COMPLETE")
        & acc.isNotNull()
        & ~F.isnan(acc)
        & (acc != F.lit(float("inf")))
        & (acc != F.lit(float("-inf")))
    )


def best_trial(trials: DataFrame) -> DataFrame:
    """Per study, the completed trial with the highest finite score, the earliest on ties.
    ``max_by`` over (score, -trial) aggregates partially, with no window."""
    t = _distinct_trials(trials).where(_scored(trials))
    best = F.max_by(
        F.struct("trial", "family", "params", "cv_accuracy"), F.struct(F.col("cv_accuracy"), -F.col("trial"))
    )
    return t.groupBy("study_id").agg(best.alias("b")).select("study_id", "b.*")


def search_history(trials: DataFrame) -> DataFrame:
    """Each completed trial's score and the best score of the study so far."""
    t = _distinct_trials(trials).where(_scored(trials)).select("study_id", "trial", "cv_accuracy")
    # Running maximum per study, bucketed by blocks of trials so a huge study spreads out.
    bucket = F.floor(F.col("trial") / F.lit(1024))
    return windows.running(t, ["study_id"], bucket, ["trial"], {"best_so_far": (F.col("cv_accuracy"), "max")})


def trial_family_summary(trials: DataFrame) -> DataFrame:
    """Per study and family: trials by state, best and mean completed score, total duration."""
    t = _distinct_trials(trials)
    done = _scored(t)
    return t.groupBy("study_id", "family").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(done).alias("completed"),
        F.count_if(F.col("state") == "FAIL").alias("failed"),
        F.count_if(F.col("state") == "RUNNING").alias("running"),
        F.max(F.when(done, F.col("cv_accuracy"))).alias("best"),
        F.avg(F.when(done, F.col("cv_accuracy"))).alias("mean"),
        F.sum("duration_s").alias("total_duration_s"),
    )


def parameter_effects(trials: DataFrame) -> DataFrame:
    """Per family and numeric parameter over all studies: completed trials that have it, its range, and
    Spearman's correlation with the cross-validated accuracy; NULL when either side never varies.
    A parameter with any value that is no number is left out."""
    group = ["family", "parameter"]
    scored = _distinct_trials(trials).where(_scored(trials)).select(
        "family", "cv_accuracy", F.explode("params").alias("parameter", "_text")
    )
    value = F.when(F.col("_text").rlike(NUMBER), F.col("_text").try_cast("double"))
    values = materialize(scored.where("parameter != 'family'").select(*group, "cv_accuracy", value.alias("value")))
    ranked = values
    for column in ("value", "cv_accuracy"):
        ranks = mean_ranks(values, group, column, f"{column}_rank")
        ranked = windows.join_null_safe(ranked, ranks, [*group, column])
    spread = F.stddev_pop("value_rank") * F.stddev_pop("cv_accuracy_rank")
    correlation = F.try_divide(F.covar_pop("value_rank", "cv_accuracy_rank"), spread)
    varies = (F.min("value") < F.max("value")) & (F.min("cv_accuracy") < F.max("cv_accuracy"))
    return (
        ranked.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("trials"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("rank_correlation"),
            F.every(F.col("value").isNotNull()).alias("_numeric"),
        )
        .where("_numeric")
        .drop("_numeric")
    )
