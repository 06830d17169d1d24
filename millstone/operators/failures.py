"""What scoring requests fail on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def error_cause(error: Column) -> Column:
    """The first line of a message, trimmed, with every number replaced by ``#``."""
    first_line = F.substring_index(error, "\n", 1)
    return F.regexp_replace(F.regexp_replace(first_line, r"^\s+|\s+$", ""), "[0-9]+", "#")


def error_causes(log: DataFrame) -> DataFrame:
    """Failed requests per cause and model version, with the instances they hit, when they were seen
    and their share of the version's requests. Copies of a log row count once. Requests are counted
    per instance first, so a frequent cause is never one task."""
    slim = log.select(
        "request_id", "model_version", "instance", "started_at",
        (F.col("status") == 500).alias("failed"),
        F.when(F.col("status") == 500, error_cause(F.col("error"))).alias("cause"),
    )
    group = ["model_version", "failed", "cause"]
    per_instance = slim.dropDuplicates(["request_id"]).groupBy(*group, "instance").agg(
        F.count(F.lit(1)).alias("n"), F.min("started_at").alias("first"), F.max("started_at").alias("last")
    )
    causes = per_instance.groupBy(*group).agg(
        F.sum("n").alias("requests"),
        F.count("instance").alias("instances"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    # One row per version and cause is left, so a window over a version is small.
    of_version = F.sum("requests").over(Window.partitionBy("model_version"))
    return causes.withColumn("request_share", F.col("requests") / of_version).where("failed").select(
        "cause", "model_version", "requests", "instances", "first_seen", "last_seen", "request_share"
    )
