"""Notification bodies appended to the notice log as they arrive."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from millstone.operators.notices import normalise_notices
from millstone.sources.workspace import path_has_data
from millstone.streaming.common import run_until_drained, stream_folder, table_stream, write_epoch

COLUMNS = ["received_at", "raw_body", "is_json", "body_json", "status", "n_alerts"]


def ingest_notices(stream: DataFrame, log: str, checkpoint: str) -> None:
    """Normalises each micro-batch of received bodies and appends it to ``log`` once."""

    def append(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(normalise_notices(batch).select(*COLUMNS), log, epoch_id)

    run_until_drained(stream.writeStream.foreachBatch(append), checkpoint)


def ingest_notices_stream(spark: SparkSession, source: str) -> DataFrame:
    """Reads the notice table as a stream and appends each micro-batch to the notice log;
    returns the log."""
    folder = stream_folder(spark, source, "notices")
    log = posixpath.join(folder, "log")
    ingest_notices(table_stream(spark, source, "alert_notices"), log, posixpath.join(folder, "checkpoint"))
    if not path_has_data(spark, log):
        return spark.createDataFrame([], "received_at timestamp, raw_body string, is_json boolean, body_json string, status string, n_alerts int")
    return spark.read.parquet(log).select(*COLUMNS)
