"""Reports on rejected rows, failed requests, alerts and parameters, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from millstone.operators import cleaning, failures, notices, profile, runs
from millstone.operators.quantiles import exact_quantiles

T = dt.datetime(2026, 11, 2, 12)


def test_reasons(spark):
    nan = float("nan")
    rows = [
        (1, 1.0, 2.0, "a"), (2, 1.0, 2.0, "a"), (3, 1.0, 2.0, "b"), (4, 5.0, 1.0, "a"),
        (5, 5.0, 1.0, "a"), (6, nan, 1.0, "a"), (7, -1.0, None, "a"), (8, 1.0, 2.0, None), (9, 7.0, 7.0, "b"),
    ]
    df = spark.createDataFrame(rows, "id long, x double, y double, label string")
    checked = cleaning.with_reasons(df, ["x", "y"], "label", "id", F.col("x") < 0)
    assert checked.columns == [*df.columns, "reasons"]
    assert {r.id: r.reasons for r in checked.collect()} == {
        1: ["conflict"], 2: ["conflict", "repeat"], 3: ["conflict"], 4: [], 5: ["repeat"],
        6: ["missing"], 7: ["impossible", "missing"], 8: ["missing"], 9: [],
    }


def test_error_causes(spark):
    later = T + dt.timedelta(hours=1)
    rows = [
        (1, "i1", T, 500, 1, " shape 6 of 17 \n at line 3"), (1, "i1", T, 500, 1, " shape 6 of 17 \n at line 3"),
        (2, "i2", later, 500, 1, "shape 8 of 7"), (3, "i1", T, 200, 1, None), (4, "i1", T, 200, 1, None),
        (5, "i1", T, 500, 2, None),
    ]
    log = spark.createDataFrame(rows, "request_id long, instance string, started_at timestamp, status int, model_version int, error string")
    assert {tuple(r) for r in failures.error_causes(log).collect()} == {
        ("shape # of #", 1, 2, 2, T, later, 0.5), (None, 2, 1, 1, T, T, 1.0),
    }


def test_alert_durations(spark):
    def alert(start, end=None, **labels):
        return {"status": "resolved" if end else "firing", "labels": labels, "startsAt": start, "endsAt": end or "0001-01-01T00:00:00Z"}

    slow = {"alertname": "Slow", "severity": "warning", "instance": "i1"}
    first, same = "2026-11-02T23:59:00Z", "2026-11-03T00:59:00+01:00"
    bodies = [
        {"alerts": [alert(first, **slow), alert(same, "2026-11-03T00:00:00.5Z", **slow)]},
        {"alerts": [alert(first, "2026-11-03T00:01:00Z", **slow), alert(first, alertname="Slow", severity="warning")]},
        {"alerts": "none"}, [1], {},
    ]
    texts = [json.dumps(b) for b in bodies] + [json.dumps(bodies[1], indent=1), json.dumps(bodies[1]) + " x", "", None]
    got = notices.alert_durations(spark.createDataFrame([(t,) for t in texts], "body string")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 11, 2), "Slow", "warning", 2, 1, 120.0, 120.0)]


def test_parameter_effects(spark):
    def trial(n, x, kind, score, state="COMPLETE"):
        return (1, n, "rf", {"family": "rf", "x": x, "kind": kind, "same": "3"}, score, state)

    rows = [trial(0, "1", "a", 0.1), trial(1, "10", "2", 0.2), trial(2, "2", "3", 0.2), trial(3, "2", "3", 0.4)]
    rows += [rows[0], trial(4, "99", "a", float("-inf")), trial(5, "99", "a", None, "RUNNING")]
    df = spark.createDataFrame(rows, "study_id long, trial int, family string, params map<string,string>, cv_accuracy double, state string")
    got = {r.parameter: r for r in runs.parameter_effects(df).collect()}
    assert set(got) == {"x", "same"}
    assert tuple(got["same"])[2:] == (4, 3.0, 3.0, None)
    # Ranks 1, 4, 2.5, 2.5 against 1, 2.5, 2.5, 4.
    assert tuple(got["x"])[2:5] == (4, 1.0, 10.0) and got["x"].rank_correlation == pytest.approx(0.5)


def test_quantiles_of_a_value_that_fills_the_table(spark):
    df = spark.range(2000).select(F.when(F.col("id") < 1800, 5.0).otherwise(F.col("id").cast("double")).alias("v"), F.lit("g").alias("g"))
    row = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.95], ["a", "b", "c"], partitions=8).first()
    assert (row.m, row.a, row.b) == (2000, 5.0, 5.0) and row.c == pytest.approx(1899.05)


def test_box_stats_keep_a_feature_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, y double")
    got = {r.feature: r for r in profile.box_stats(df, ["x", "y"]).collect()}
    assert got["y"].n_outliers == 0 and got["y"].median is None and got["x"].median == 1.5


def test_numeric_columns(spark):
    df = spark.createDataFrame([(1, "7", 2.0, True)], "a int, b string, c double, d boolean")
    assert profile.numeric_columns(df).columns == ["a", "c"]
