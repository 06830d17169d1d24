"""Model bundles, tracked runs and registered versions, stored as tables.

* a bundle is a folder: the MLlib ``PipelineModel`` under ``model/`` or a forest's trees under ``trees/``, and ``meta/`` (family,
  classes, features, params) and ``scaler/`` (training statistics) as small Parquet tables;
* runs are appended to a table with the columns of a tracked-run log (run id, experiment,
  names, times, status, params, metrics, tags);
* versions are appended to a table ``(model_name, version, run_id, stage, bundle, created_at)``.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millstone.operators.forests import Forest
from millstone.operators.models import Bundle
from millstone.sources.workspace import path_has_data

RUN_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("experiment", StringType()),
        StructField("run_name", StringType()),
        StructField("model_name", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("status", StringType()),
        StructField("params", MapType(StringType(), StringType())),
        StructField("metrics", MapType(StringType(), DoubleType())),
        StructField("tags", MapType(StringType(), StringType())),
    ]
)

VERSION_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("version", IntegerType()),
        StructField("run_id", StringType()),
        StructField("stage", StringType()),
        StructField("bundle", StringType()),
        StructField("created_at", TimestampType()),
    ]
)


def save_bundle(spark: SparkSession, bundle: Bundle, folder: str, scaler: DataFrame | None = None) -> None:
    if isinstance(bundle.model, Forest):
        bundle.model.save(spark, posixpath.join(folder, "trees"))
    else:
        bundle.model.write().overwrite().save(posixpath.join(folder, "model"))
    meta = spark.createDataFrame(
        [(bundle.family, bundle.classes, bundle.features, {k: str(v) for k, v in bundle.params.items()})],
        "family string, classes array<string>, features array<string>, params map<string,string>",
    )
    meta.coalesce(1).write.mode("overwrite").parquet(posixpath.join(folder, "meta"))
    if scaler is not None:
        scaler.select("feature", "mean", "scale").coalesce(1).write.mode("overwrite").parquet(posixpath.join(folder, "scaler"))


def load_bundle(spark: SparkSession, folder: str) -> tuple[Bundle, DataFrame | None]:
    trees = posixpath.join(folder, "trees")
    model = Forest.load(spark, trees) if path_has_data(spark, trees) else PipelineModel.load(posixpath.join(folder, "model"))
    meta = spark.read.parquet(posixpath.join(folder, "meta")).first()
    scaler_path = posixpath.join(folder, "scaler")
    scaler = spark.read.parquet(scaler_path) if path_has_data(spark, scaler_path) else None
    bundle = Bundle(model=model, classes=list(meta["classes"]), family=meta["family"], features=list(meta["features"]), params=dict(meta["params"] or {}))
    return bundle, scaler


def new_run_id() -> str:
    return uuid.uuid4().hex


def record_run(
    spark: SparkSession,
    path: str,
    run_id: str,
    experiment: str,
    run_name: str,
    model_name: str,
    started_at: dt.datetime,
    params: dict,
    metrics: dict,
    tags: dict,
    status: str = "FINISHED",
) -> None:
    """Appends one tracked run."""
    row = (
        run_id,
        experiment,
        run_name,
        model_name,
        started_at,
        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        status,
        {k: str(v) for k, v in params.items()},
        {k: (None if v is None else float(v)) for k, v in metrics.items()},
        {k: str(v) for k, v in tags.items()},
    )
    spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def register_version(spark: SparkSession, path: str, model_name: str, run_id: str, stage: str, bundle: str) -> int:
    """Appends the next version of ``model_name`` and returns its number."""
    version = 1
    if path_has_data(spark, path):
        current = spark.read.parquet(path).where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
        version = (current or 0) + 1
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(model_name, version, run_id, stage, bundle, now)], VERSION_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(path)
    return version


def latest_in_stage(spark: SparkSession, path: str, model_name: str, stage: str = "Production"):
    """The highest version of ``model_name`` in ``stage`` as a Row, or None."""
    if not path_has_data(spark, path):
        return None
    return (
        spark.read.parquet(path)
        .where((F.col("model_name") == model_name) & (F.col("stage") == stage))
        .orderBy(F.col("version").desc())
        .limit(1)
        .first()
    )
