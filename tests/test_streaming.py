"""Streams equal their batch twins across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from millstone.operators.notices import normalise_notices
from millstone.plans import alerts as batch_alerts
from millstone.streaming import alerts as live_alerts
from millstone.streaming import metrics as live_metrics
from millstone.streaming import notices as live_notices


def split_table(src: str, dst: str, name: str, parts: int) -> list:
    """``name`` from ``src`` cut into ``parts`` slices in row order, each with the file name it
    gets in ``dst``; ``write`` puts slices there."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    return [
        (os.path.join(dst, f"{name}{'' if i == 0 else f'-{i:03d}'}.parquet"), table.slice(i * size, size))
        for i in range(parts)
    ]


def write(slices) -> None:
    for path, table in slices:
        pq.write_table(table, path)


def test_notice_stream_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    slices = split_table(sf001, scratch, "alert_notices", 3)
    write(slices[:1])
    first = live_notices.ingest_notices_stream(spark, scratch).count()
    write(slices[1:])
    out = live_notices.ingest_notices_stream(spark, scratch)
    again = live_notices.ingest_notices_stream(spark, scratch)
    whole = normalise_notices(spark.read.parquet(os.path.join(sf001, "alert_notices.parquet"))).select(*live_notices.COLUMNS)
    assert 0 < first < whole.count()
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, whole.collect()))
    assert again.count() == whole.count()


def _events(df):
    return Counter(tuple(r) for r in df.select(*live_alerts.EVENT_COLUMNS).collect())


def test_live_alerts_equal_batch_over_batches_and_restart(spark, sf001, scratch):
    slices = split_table(sf001, scratch, "metric_samples", 6)
    write(split_table(sf001, scratch, "alert_rules", 1))
    write(slices[:3])
    live_alerts.stream_alerts(spark, scratch, files_per_batch=1)
    write(slices[3:])
    live = live_alerts.stream_alerts(spark, scratch, files_per_batch=1)
    batch = batch_alerts.alert_notifications(spark, sf001)
    assert _events(live) == _events(batch)
    assert sum(_events(batch).values()) > 0


def test_live_alerts_reach_the_notification_log_once(spark, sf001, scratch):
    slices = split_table(sf001, scratch, "metric_samples", 2)
    write(split_table(sf001, scratch, "alert_rules", 1))
    write(slices)
    events = _events(live_alerts.live_alerts_stream(spark, scratch))
    log = lambda: _events(spark.read.parquet(batch_alerts.notification_log_path(spark, scratch)))
    assert log() == events and sum(events.values()) > 0
    assert _events(live_alerts.live_alerts_stream(spark, scratch)) == events and log() == events


def _window_counts(rows, window_s=300, slide_s=30):
    seen, out = set(), Counter()
    for r in rows:
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        t = int(r["started_at"].timestamp())
        first = t - t % slide_s
        for start in range(first - window_s + slide_s, first + 1, slide_s):
            key = (r["instance"], start)
            out[key + ("requests",)] += 1
            out[key + ("errors",)] += int(r["status"] == 500)
            out[key + ("rows",)] += r["n_rows"] if r["status"] == 200 and r["n_rows"] is not None else 0
    return out


@pytest.mark.parametrize("parts", [4])
def test_live_metrics_equal_batch_windows(spark, sf0001, scratch, parts):
    write(split_table(sf0001, scratch, "request_log", parts))
    live = live_metrics.live_metrics_stream(spark, scratch).collect()
    got = Counter()
    for r in live:
        key = (r.instance, int(r.window_start.timestamp()))
        got[key + ("requests",)] += r.requests
        got[key + ("errors",)] += r.errors
        got[key + ("rows",)] += r.rows_scored
    want = _window_counts([r.asDict() for r in spark.read.parquet(os.path.join(sf0001, "request_log.parquet")).collect()])
    assert +got == +want


def test_metrics_stream_counts_late_requests(spark, scratch):
    from millstone.streaming import metrics

    def request(i, minute, logged):
        at = dt.datetime(2026, 1, 1, 9, 58) + dt.timedelta(minutes=minute)
        return i, "a:1", at, dt.datetime(2026, 1, 2, logged), 200, 0.1, 1

    schema = "request_id long, instance string, started_at timestamp, logged_at timestamp, status int, latency_s double, n_rows int"
    parts = [[request(1, 0, 9), request(2, 60, 9)], [request(3, 1, 1), request(1, 0, 9)], [request(4, 4, 0)]]
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/log")
        metrics.maintain_windows(stream, f"{scratch}/requests", f"{scratch}/windows", f"{scratch}/checkpoint")
    found = spark.read.parquet(f"{scratch}/windows").drop("window_hour").orderBy("window_start").collect()
    everything = spark.createDataFrame([r for part in parts for r in part], schema).dropDuplicates(["request_id"])
    expected = metrics.finish(metrics.window_partials(everything)).drop("window_hour").orderBy("window_start").collect()
    assert found == expected
