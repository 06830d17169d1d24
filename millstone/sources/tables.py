"""The input tables and their column roles."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from millstone.sources.workspace import use_session_checkpoint_dir

# The labelled grain table: key, seven measured features in table order, label last.
KEY = "sample_id"
FEATURES = [
    "area",
    "perimeter",
    "major_axis_length",
    "minor_axis_length",
    "eccentricity",
    "convex_area",
    "extent",
]
LABEL = "variety"

# Job name the scorer exports its metrics under.
EXPORTER_JOB = "grain-exporter"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source>/<name>.parquet``."""
    use_session_checkpoint_dir(spark)
    return spark.read.parquet(posixpath.join(source, f"{name}.parquet"))


def grain_samples(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "grain_samples")
