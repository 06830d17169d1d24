"""Alert rules evaluated while scraped samples stream in.

Samples can arrive hours late. Each micro-batch therefore re-evaluates the rules from the
first evaluation time it can change (the step at or after its earliest sample, or the
step after the last one evaluated) up to the latest evaluation time seen, seeded with the
alert state stored for the step just before. Everything is append-only and written once
per epoch:

* ``samples``: the received samples, by sample day and epoch;
* ``states``: pending and firing states per evaluation time;
* ``events``: firing and resolved notifications;
* ``ranges``: per epoch, the evaluated range ``[t0, h]`` and the earliest evaluation time.

An epoch's rows replace those of earlier epochs from its ``t0`` on: a row written by epoch
``e`` is current while no later epoch started at or before its time. Reading the current
rows is one join with a table of one row per epoch. When the input is drained the current
events equal the batch evaluation of the whole table, however late samples arrived, and a
restart from the checkpoint replays nothing twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.operators import alerting, timeseries
from millstone.plans.alerts import EVENT_KEYS, notification_log_path
from millstone.sources.logs import append_new
from millstone.sources.tables import EXPORTER_JOB, read_table
from millstone.sources.workspace import materialize, path_has_data
from millstone.streaming.common import run_until_drained, stream_folder, table_stream

STEP_US = timeseries.EVAL_STEP_S * 1_000_000
RANGE_US = timeseries.RANGE_S * 1_000_000
EVENT_COLUMNS = ["event_time", "rule_name", "job", "instance", "status", "severity", "summary", "fired_at"]


def _ceil_step(us: int) -> int:
    return -(-us // STEP_US) * STEP_US


def _floor_step(us: int) -> int:
    return (us // STEP_US) * STEP_US


def current_rows(rows: DataFrame, ranges: DataFrame, time_col: str) -> DataFrame:
    """Rows still current: written by an epoch that no later epoch overrides at their time."""
    later = Window.orderBy(F.col("epoch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per epoch: the earliest start of any later epoch. It grows with the number of
    # micro-batches, so adaptive execution picks the join by its measured size.
    cutoff = ranges.select("epoch", F.min("t0").over(later).alias("_next_t0"))
    joined = rows.join(cutoff, "epoch")
    keep = F.col("_next_t0").isNull() | (F.unix_micros(time_col) < F.col("_next_t0"))
    return joined.where(keep).drop("_next_t0", "epoch")


class AlertStream:
    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame, exporter_job: str = EXPORTER_JOB):
        self.spark = spark
        self.rules = rules.cache()
        self.exporter_job = exporter_job
        self.samples = posixpath.join(folder, "samples")
        self.states = posixpath.join(folder, "states")
        self.events = posixpath.join(folder, "events")
        self.ranges = posixpath.join(folder, "ranges")

    def _ranges_before(self, epoch_id: int) -> DataFrame | None:
        if not path_has_data(self.spark, self.ranges):
            return None
        return self.spark.read.parquet(self.ranges).where(F.col("epoch") < epoch_id)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = self.spark
        stats = batch.agg(F.unix_micros(F.min("ts")).alias("lo"), F.unix_micros(F.max("ts")).alias("hi")).first()
        if stats["lo"] is None:
            return
        (batch.withColumn("sample_date", F.to_date("ts")).withColumn("epoch", F.lit(epoch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("sample_date", "epoch").parquet(self.samples))

        previous = self._ranges_before(epoch_id)
        last = None
        if previous is not None:
            last = previous.orderBy(F.col("epoch").desc()).limit(1).first()
        first_us = _ceil_step(stats["lo"]) if last is None else min(last["first_us"], _ceil_step(stats["lo"]))
        max_seen = stats["hi"] if last is None else max(last["max_seen"], stats["hi"])
        h = _floor_step(max_seen)
        t0 = first_us if last is None else min(_ceil_step(stats["lo"]), last["h"] + STEP_US)
        t0 = max(t0, first_us)
        ranges_row = spark.createDataFrame(
            [(epoch_id, t0, h, first_us, max_seen)], "epoch long, t0 long, h long, first_us long, max_seen long"
        )
        if t0 <= h:
            self._evaluate(epoch_id, t0, h, previous)
        else:
            # Nothing to re-evaluate; keep the progress with an empty range that overrides nothing.
            ranges_row = ranges_row.withColumn("t0", F.lit(h + STEP_US))
        ranges_row.write.mode("overwrite").parquet(posixpath.join(self.ranges, f"epoch={epoch_id}"))

    def _evaluate(self, epoch_id: int, t0: int, h: int, previous: DataFrame | None) -> None:
        spark = self.spark
        lo = t0 - RANGE_US
        days = F.col("sample_date").between(F.to_date(F.timestamp_micros(F.lit(lo))), F.to_date(F.timestamp_micros(F.lit(h))))
        window = (F.unix_micros("ts") > F.lit(lo)) & (F.unix_micros("ts") <= F.lit(h))
        samples = timeseries.distinct_samples(
            spark.read.parquet(self.samples).where(days & window & (F.col("epoch") <= epoch_id)).drop("sample_date", "epoch")
        )
        conditions = alerting.alert_conditions(samples, self.rules, t0, h, self.exporter_job)
        carry = None
        if previous is not None and path_has_data(spark, self.states):
            # Only the states at the step before t0 are needed; the time filter goes first so
            # the scan skips everything else, then the currency test picks the live rows.
            at = F.timestamp_micros(F.lit(t0 - STEP_US))
            stored = spark.read.parquet(self.states).where((F.col("ts") == at) & (F.col("epoch") < epoch_id))
            carry = current_rows(stored, previous, "ts")
        states = materialize(alerting.alert_states(conditions, self.rules, t0 - STEP_US, timeseries.EVAL_STEP_S, carry))
        (states.where(F.unix_micros("ts") >= F.lit(t0)).withColumn("epoch", F.lit(epoch_id))
         .write.mode("overwrite").parquet(posixpath.join(self.states, f"epoch={epoch_id}")))
        events = alerting.alert_events(states, self.rules, h).where(F.unix_micros("event_time") >= F.lit(t0))
        (events.withColumn("epoch", F.lit(epoch_id))
         .write.mode("overwrite").parquet(posixpath.join(self.events, f"epoch={epoch_id}")))

    def current_events(self) -> DataFrame:
        spark = self.spark
        if not path_has_data(spark, self.events):
            return spark.createDataFrame(
                [], "event_time timestamp, rule_name string, job string, instance string, status string, "
                "severity string, summary string, fired_at timestamp",
            )
        ranges = spark.read.parquet(self.ranges)
        return current_rows(spark.read.parquet(self.events), ranges, "event_time").select(*EVENT_COLUMNS)


def evaluate_stream(stream: DataFrame, alert_stream: AlertStream, checkpoint: str) -> None:
    run_until_drained(stream.writeStream.foreachBatch(alert_stream.process), checkpoint)


def live_alerts_stream(spark: SparkSession, source: str) -> DataFrame:
    """Streams scraped samples through the alert rules, appends the firing and resolved notifications to
    the notification log, each once however often the job restarts, and returns the current ones."""
    events = materialize(stream_alerts(spark, source))
    append_new(alerting.notification_bodies(events), notification_log_path(spark, source), EVENT_KEYS, "event_time")
    return events


def stream_alerts(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """``live_alerts_stream`` with a bound on the sample files per micro-batch."""
    folder = stream_folder(spark, source, "alerts")
    job = AlertStream(spark, folder, read_table(spark, source, "alert_rules"))
    evaluate_stream(table_stream(spark, source, "metric_samples", files_per_batch), job, posixpath.join(folder, "checkpoint"))
    return job.current_events()
