"""Jobs over the tracked-run and trial tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstone.operators import runs
from millstone.sources.tables import read_table

PROMOTION_THRESHOLD = 0.92
TUNING_EXPERIMENT = "grain-tuning"


def run_log(spark: SparkSession, source: str) -> DataFrame:
    """Tracked runs flattened to one row per param, metric and tag."""
    return runs.run_log(read_table(spark, source, "model_runs"))


def promotion_gate(spark: SparkSession, source: str) -> DataFrame:
    """Finished tuning runs and whether each reaches Production."""
    return runs.promotion_gate(read_table(spark, source, "model_runs"), PROMOTION_THRESHOLD, TUNING_EXPERIMENT)


def model_versions(spark: SparkSession, source: str) -> DataFrame:
    """Model versions numbered per model name from the runs that register."""
    return runs.model_versions(read_table(spark, source, "model_runs"), PROMOTION_THRESHOLD)


def resolve_stage(spark: SparkSession, source: str) -> DataFrame:
    """The latest Production version of each model name."""
    versions = runs.model_versions(read_table(spark, source, "model_runs"), PROMOTION_THRESHOLD)
    return runs.resolve_stage(versions, "Production")


def best_trial(spark: SparkSession, source: str) -> DataFrame:
    """Each study's best completed trial."""
    return runs.best_trial(read_table(spark, source, "tuning_trials"))


def search_history(spark: SparkSession, source: str) -> DataFrame:
    """Each study's completed trials with the best score so far."""
    return runs.search_history(read_table(spark, source, "tuning_trials"))


def trial_family_summary(spark: SparkSession, source: str) -> DataFrame:
    """Trial counts by state and completed scores per study and family."""
    return runs.trial_family_summary(read_table(spark, source, "tuning_trials"))


def parameter_effects(spark: SparkSession, source: str) -> DataFrame:
    """How strongly each numeric hyper-parameter goes with accuracy, to choose the next ranges."""
    return runs.parameter_effects(read_table(spark, source, "tuning_trials"))


PROMOTION_GATE_SQL = """
SELECT run_id, model_name, metrics['accuracy'] AS accuracy,
       coalesce(metrics['accuracy'] >= 0.92 AND NOT isnan(metrics['accuracy']), false) AS promoted,
       CASE WHEN coalesce(metrics['accuracy'] >= 0.92 AND NOT isnan(metrics['accuracy']), false)
            THEN 'Production' ELSE 'None' END AS stage
FROM model_runs WHERE experiment = 'grain-tuning' AND status = 'FINISHED'
"""

MODEL_VERSIONS_SQL = """
WITH r AS (
  SELECT model_name, run_id, started_at,
         CASE WHEN tags['run_kind'] = 'tuning' THEN 'Production' ELSE 'None' END AS stage
  FROM model_runs
  WHERE status = 'FINISHED'
    AND (tags['run_kind'] = 'baseline'
         OR (tags['run_kind'] = 'tuning' AND coalesce(metrics['accuracy'] >= 0.92 AND NOT isnan(metrics['accuracy']), false)))
)
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS INTEGER) AS version,
       run_id, started_at, stage
FROM r
"""

RESOLVE_STAGE_SQL = """
WITH v AS (""" + MODEL_VERSIONS_SQL + """)
SELECT model_name, max(version) AS version, arg_max(run_id, version) AS run_id
FROM v WHERE stage = 'Production' GROUP BY model_name
"""

BEST_TRIAL_SQL = """
WITH t AS (SELECT DISTINCT ON (study_id, trial) * FROM tuning_trials),
c AS (SELECT * FROM t WHERE state = 'COMPLETE' AND cv_accuracy IS NOT NULL AND isfinite(cv_accuracy))
SELECT study_id, trial, family, params, cv_accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY cv_accuracy DESC, trial) AS rk FROM c
) WHERE rk = 1
"""

SEARCH_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT ON (study_id, trial) * FROM tuning_trials),
c AS (SELECT * FROM t WHERE state = 'COMPLETE' AND cv_accuracy IS NOT NULL AND isfinite(cv_accuracy))
SELECT study_id, trial, cv_accuracy,
       max(cv_accuracy) OVER (PARTITION BY study_id ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM c
"""

TRIAL_FAMILY_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT ON (study_id, trial) * FROM tuning_trials),
d AS (SELECT *, (state = 'COMPLETE' AND cv_accuracy IS NOT NULL AND isfinite(cv_accuracy)) AS done FROM t)
SELECT study_id, family, count(*) AS trials,
       count(*) FILTER (WHERE done) AS completed,
       count(*) FILTER (WHERE state = 'FAIL') AS failed,
       count(*) FILTER (WHERE state = 'RUNNING') AS running,
       max(cv_accuracy) FILTER (WHERE done) AS best,
       avg(cv_accuracy) FILTER (WHERE done) AS mean,
       sum(duration_s) AS total_duration_s
FROM d GROUP BY study_id, family
"""

RUN_LOG_SQL = """
SELECT run_id, experiment, 'param' AS kind, k.key AS key, k.value AS value_string, NULL::DOUBLE AS value_double
FROM model_runs, unnest(map_entries(params)) AS e(k)
UNION ALL
SELECT run_id, experiment, 'metric', k.key, NULL, k.value FROM model_runs, unnest(map_entries(metrics)) AS e(k)
UNION ALL
SELECT run_id, experiment, 'tag', k.key, k.value, NULL FROM model_runs, unnest(map_entries(tags)) AS e(k)
"""
