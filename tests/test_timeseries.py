"""Counter rates, bucket quantiles and alert states on small hand-built series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millstone.operators import alerting, timeseries

T0 = dt.datetime(2026, 11, 2, 0, 0, 0)


def us(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def samples(spark, values, start=T0, step_s=5, metric="prediction_total"):
    rows = [(start + dt.timedelta(seconds=i * step_s), "job", "i1", metric, None, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ts timestamp, job string, instance string, metric string, le double, value double")


def test_rate_corrects_resets(spark):
    # 10, 15, 3, 8: increases 5, then a reset counted as 3, then 5 -> 13.
    s = samples(spark, [10, 15, 3, 8], start=T0 + dt.timedelta(seconds=5))
    t = us(T0 + dt.timedelta(seconds=30))
    rate = timeseries.counter_rate(s, t, t).first().rate
    span, n = 15.0, 4
    gap = span / (n - 1)
    ds = min(5.0 + 270.0, span * 10 / 13)  # capped where the counter would reach zero
    ds = gap / 2 if ds >= 1.1 * gap else ds
    de = 10.0
    de = gap / 2 if de >= 1.1 * gap else de
    assert rate == pytest.approx(13 * (span + ds + de) / span / 300)


def test_rate_needs_two_samples(spark):
    s = samples(spark, [10], start=T0 + dt.timedelta(seconds=5))
    t = us(T0 + dt.timedelta(seconds=30))
    assert timeseries.counter_rate(s, t, t).count() == 0


def test_rate_ignores_samples_outside_window(spark):
    # Samples every 60 s; the window (t - 300, t] at t = 600 s holds 360..600.
    s = samples(spark, [0, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100], step_s=60)
    t = us(T0 + dt.timedelta(seconds=600))
    r = timeseries.counter_rate(s, t, t).first().rate
    # The first sample is 60 s after the window start, under 1.1 gaps: extrapolate fully.
    assert r == pytest.approx(40 * (240 + 60 + 0) / 240 / 300)


def test_histogram_quantile_interpolates_in_bucket(spark):
    rows = [(T0, 0.75, 90.0), (T0, 1.0, 100.0), (T0, float("inf"), 100.0)]
    b = spark.createDataFrame(rows, "ts timestamp, le double, value double")
    assert timeseries.histogram_quantile(b, 0.95).first().quantile == pytest.approx(0.875)


def test_histogram_quantile_empty_and_inf_bucket(spark):
    empty = spark.createDataFrame([(T0, 1.0, 0.0), (T0, float("inf"), 0.0)], "ts timestamp, le double, value double")
    assert [r.quantile for r in timeseries.histogram_quantile(empty, 0.95).collect()] == [None]
    endless = spark.createDataFrame([(T0, 1.0, 5.0), (T0, 2.0, 9.0)], "ts timestamp, le double, value double")
    assert [r.quantile for r in timeseries.histogram_quantile(endless, 0.95).collect()] == [None]
    top = spark.createDataFrame([(T0, 1.0, 1.0), (T0, 10.0, 2.0), (T0, float("inf"), 100.0)], "ts timestamp, le double, value double")
    assert timeseries.histogram_quantile(top, 0.95).first().quantile == 10.0


def _rules(spark, hold_s):
    return spark.createDataFrame(
        [("R", "m", "value", None, ">", 0.0, None, hold_s, "warning", "s")],
        "rule_name string, metric string, reducer string, quantile double, op string, threshold double, "
        "window_s long, hold_s long, severity string, summary string",
    )


def _conditions(spark, truth):
    rows = [(T0 + dt.timedelta(seconds=30 * i), "R", "job", "i1", 1.0, c) for i, c in enumerate(truth)]
    return spark.createDataFrame(rows, "ts timestamp, rule_name string, job string, instance string, value double, condition boolean")


def test_hold_time_pending_then_firing(spark):
    states = alerting.alert_states(_conditions(spark, [True] * 5), _rules(spark, 120), us(T0))
    got = [(r.ts, r.state) for r in states.orderBy("ts").collect()]
    assert [s for _, s in got] == ["pending", "pending", "pending", "pending", "firing"]


def test_false_evaluation_restarts_hold(spark):
    truth = [True, True, True, False, True, True, True, True, True]
    states = alerting.alert_states(_conditions(spark, truth), _rules(spark, 120), us(T0)).orderBy("ts").collect()
    assert [r.state for r in states] == ["pending"] * 3 + ["pending"] * 4 + ["firing"]
    assert states[-1].active_since == T0 + dt.timedelta(seconds=120)


def test_events_fire_and_resolve_once(spark):
    truth = [True, True, True, True, True, True, False, True]
    rules = _rules(spark, 60)
    states = alerting.alert_states(_conditions(spark, truth), rules, us(T0))
    last = us(T0 + dt.timedelta(seconds=30 * (len(truth) - 1)))
    ev = sorted((r.status, r.event_time, r.fired_at) for r in alerting.alert_events(states, rules, last).collect())
    fired = T0 + dt.timedelta(seconds=60)
    assert ev == [("firing", fired, fired), ("resolved", T0 + dt.timedelta(seconds=180), fired)]


def test_missing_evaluation_counts_false(spark):
    cond = _conditions(spark, [True, True]).unionByName(
        _conditions(spark, [True] * 6).withColumn("ts", F.col("ts") + F.expr("INTERVAL 90 SECONDS"))
    )
    states = alerting.alert_states(cond, _rules(spark, 120), us(T0)).orderBy("ts").collect()
    assert {r.active_since for r in states} == {T0, T0 + dt.timedelta(seconds=90)}


def test_down_intervals_group_consecutive_ticks(spark):
    ups = [1, 0, 0, 1, 0, 0, 0, 1]
    rows = [("job", "t1", T0 + dt.timedelta(seconds=5 * i), u, 0.0) for i, u in enumerate(ups)]
    health = spark.createDataFrame(rows, "job string, instance string, ts timestamp, up int, inference_up double")
    got = sorted((r.down_from, r.down_to, r.ticks) for r in timeseries.down_intervals(health, us(T0), 5).collect())
    assert got == [
        (T0 + dt.timedelta(seconds=5), T0 + dt.timedelta(seconds=10), 2),
        (T0 + dt.timedelta(seconds=20), T0 + dt.timedelta(seconds=30), 3),
    ]


def test_state_changes_per_run(spark):
    truth = [True, True, True, True, False, True, False, True]
    rules = _rules(spark, 60)
    states = alerting.alert_states(_conditions(spark, truth), rules, us(T0))
    last = us(T0 + dt.timedelta(seconds=30 * (len(truth) - 1)))
    got = sorted((r.change_time, r.change) for r in alerting.state_changes(states, last).collect())

    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    assert got == [
        (at(0), "started"), (at(60), "fired"), (at(120), "ended"),
        (at(150), "started"), (at(180), "ended"),
        (at(210), "started"),
    ]
    hourly = alerting.flapping(alerting.state_changes(states, last)).first()
    assert (hourly.changes, hourly.started, hourly.fired, hourly.ended) == (6, 3, 1, 2)


RULES = "rule_name string, metric string, reducer string, quantile double, op string, threshold double, window_s long, hold_s long"


def test_state_history_shows_silence_and_failed_rules(spark):
    """Instance i1 is up, then down for two minutes, then silent; i2 never reports and is removed early."""
    down = [1] * 12 + [0] * 24
    s = samples(spark, down, metric="up", start=T0).unionByName(samples(spark, [1] * 240, metric="other", start=T0))
    rules = [("Down", "up", "value", None, "==", 0.0, 60, 60), ("Broken", "up", "value", None, "~", 0.0, 60, 60), ("Slow", "none_bucket", "quantile", 0.9, ">", 1.0, 60, 60)]
    targets = [("job", "i1", T0, None), ("job", "i2", T0, T0 + dt.timedelta(minutes=5)), ("monitor", "i3", T0, None)]
    last = T0 + dt.timedelta(minutes=19, seconds=30)
    history = alerting.alert_state_history(
        s, spark.createDataFrame(rules, RULES), spark.createDataFrame(targets, "job string, instance string, added_at timestamp, removed_at timestamp"),
        us(T0), us(last), "job",
    )
    minutes = lambda t: (t - T0).total_seconds() / 60
    found = sorted((r.rule_name, r.instance or "", minutes(r.from_time), minutes(r.to_time), r.state) for r in history.collect())
    assert found == [
        ("Broken", "i1", 0, 19.5, "error"),
        ("Broken", "i2", 0, 4.5, "error"),
        ("Down", "i1", 0, 0.5, "normal"),
        ("Down", "i1", 1, 1.5, "pending"),
        ("Down", "i1", 2, 3.5, "firing"),
        ("Down", "i1", 4, 19.5, "nodata"),
        ("Down", "i2", 0, 4.5, "nodata"),
        ("Slow", "", 0, 19.5, "nodata"),
    ]
