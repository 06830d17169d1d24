"""Sliding-window request metrics kept up to date while the request log streams in.

Each micro-batch is stored under its epoch by the hour in which its requests started, with only the
columns that are counted. Windows that these hours can change are then counted anew from the stored
rows. Copies of a request share its start, so they are dropped within the hour, and a request
counts however late it arrives.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.functions.columns import floor_to_step
from millstone.operators.series import LATENCY_BOUNDS
from millstone.sources.workspace import path_has_data
from millstone.streaming.common import run_until_drained, stream_folder, table_stream

WINDOW_S = 300
SLIDE_S = 30
HOUR_FORMAT = "yyyy-MM-dd-HH"
COUNTED = ("request_id", "instance", "started_at", "status", "latency_s", "n_rows")


def window_partials(batch: DataFrame, window_s: int = WINDOW_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Counts of one batch per (instance, window start): each request lands in the
    ``window / slide`` windows whose range [start, start + window) holds its start time."""
    first = floor_to_step(F.col("started_at"), slide_s)
    starts = F.sequence(
        F.unix_micros(first) - F.lit((window_s - slide_s) * 1_000_000),
        F.unix_micros(first),
        F.lit(slide_s * 1_000_000),
    )
    lat = F.col("latency_s")
    aggs = [
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 500).alias("errors"),
        F.coalesce(F.sum(F.when(F.col("status") == 200, F.col("n_rows"))), F.lit(0)).alias("rows_scored"),
    ] + [F.count_if(lat <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    return (
        batch.withColumn("_s", F.explode(starts))
        .withColumn("window_start", F.timestamp_micros("_s"))
        .groupBy("instance", "window_start")
        .agg(*aggs)
        .withColumn("window_hour", F.date_format("window_start", HOUR_FORMAT))
    )


def finish(partials: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ["requests", "errors", "rows_scored", *[f"b{i}" for i in range(len(LATENCY_BOUNDS))]]]
    out = partials.groupBy("instance", "window_start", "window_hour").agg(*sums)
    return out.select(
        "instance",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {window_s} SECONDS")).alias("window_end"),
        F.col("requests").cast("long"),
        F.col("errors").cast("long"),
        F.col("rows_scored").cast("long"),
        F.array(*[F.col(f"b{i}").cast("long") for i in range(len(LATENCY_BOUNDS))]).alias("latency_buckets"),
        "window_hour",
    )


def maintain_windows(stream: DataFrame, requests_path: str, result_path: str, checkpoint: str) -> None:
    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(
            *COUNTED, F.date_format("started_at", HOUR_FORMAT).alias("start_hour"), F.lit(epoch_id).alias("epoch")
        )
        rows.persist()
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("start_hour", "epoch").parquet(requests_path))

        def hours(*steps: int) -> list[str]:
            """The hours so many steps from one in which a request of the batch started."""
            names = [F.date_format(F.col("started_at") + F.expr(f"INTERVAL {n} HOURS"), HOUR_FORMAT) for n in steps]
            return [r[0] for r in rows.select(F.explode(F.array(*names))).distinct().collect()]

        # A window begins in the hour of its requests or in the one before, and may need the next.
        changed, needed = hours(-1, 0), hours(-1, 0, 1)
        rows.unpersist()
        if not changed:
            return
        stored = spark.read.schema(rows.schema).parquet(requests_path).where(F.col("start_hour").isin(needed))
        counted = window_partials(stored.dropDuplicates(["start_hour", "request_id"]))
        (finish(counted.where(F.col("window_hour").isin(changed))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("window_hour").parquet(result_path))

    run_until_drained(stream.writeStream.foreachBatch(merge), checkpoint)


def live_metrics_stream(spark: SparkSession, source: str) -> DataFrame:
    """Streams the request log into per-instance sliding 5-minute window counts; returns the
    window table."""
    folder = stream_folder(spark, source, "metrics")
    result = posixpath.join(folder, "windows")
    maintain_windows(
        table_stream(spark, source, "request_log"),
        posixpath.join(folder, "requests"),
        result,
        posixpath.join(folder, "checkpoint"),
    )
    if not path_has_data(spark, result):
        return spark.createDataFrame(
            [], "instance string, window_start timestamp, window_end timestamp, requests long, errors long, rows_scored long, latency_buckets array<long>"
        )
    return spark.read.parquet(result).drop("window_hour")
