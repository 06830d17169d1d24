"""Alert rules over scraped samples: conditions, hold-time states, notifications, and the
notification log.

Rules are a small table (one row per rule), collected once to build one plan per reducer:

* ``rate``: the counter rate of the rule's metric per (job, instance);
* ``value``: the latest sample of the metric in the look-back per instance of the exporter job;
* ``quantile``: the histogram quantile of the metric's bucket rates summed over every series
  per bound, as one global series (NULL job and instance).
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.functions.columns import add_seconds
from millstone.operators import timeseries as ts_ops
from millstone.operators.series import tick_grid
from millstone.sources.workspace import materialize

KEYS = ["rule_name", "job", "instance"]


# Rules are configuration, collected to build one plan per rule; more than this is not a
# rule table.
MAX_RULES = 10_000


def _rules(rules: DataFrame) -> list[dict]:
    rows = rules.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} alert rules")
    return [r.asDict() for r in rows]


def _compare(value, op: str, threshold: float):
    ops = {
        ">": value > F.lit(threshold),
        ">=": value >= F.lit(threshold),
        "<": value < F.lit(threshold),
        "<=": value <= F.lit(threshold),
        "==": value == F.lit(threshold),
        "!=": value != F.lit(threshold),
    }
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    return ops[op]


def alert_conditions(
    samples: DataFrame,
    rules: DataFrame,
    first_us: int,
    last_us: int,
    exporter_job: str,
    step_s: int = ts_ops.EVAL_STEP_S,
) -> DataFrame:
    """One row per rule, series and evaluation time with a value: the value and whether it
    meets the rule's threshold. ``samples`` must already hold one row per sample."""
    rules_list = _rules(rules)
    parts = []
    # One rate computation per look-back length, over the metrics of the rules that use it.
    rate_windows: dict[int, list[str]] = {}
    for rule in rules_list:
        if rule["reducer"] == "rate":
            rate_windows.setdefault(int(rule.get("window_s") or ts_ops.RANGE_S), []).append(rule["metric"])
    rates = {
        w: ts_ops.counter_rate(samples.where(F.col("metric").isin(metrics)), first_us, last_us, step_s, w)
        for w, metrics in rate_windows.items()
    }
    for rule in rules_list:
        window_s = int(rule.get("window_s") or ts_ops.RANGE_S)
        name, metric, reducer = rule["rule_name"], rule["metric"], rule["reducer"]
        if reducer == "rate":
            v = rates[window_s].where(F.col("metric") == metric).select("ts", "job", "instance", F.col("rate").alias("value"))
        elif reducer == "value":
            iv = ts_ops.instant_value(
                samples.where((F.col("metric") == metric) & (F.col("job") == exporter_job)), first_us, last_us, step_s, window_s
            )
            v = iv.select("ts", "job", "instance", "value")
        elif reducer == "quantile":
            bucket_rates = ts_ops.counter_rate(samples.where(F.col("metric") == metric), first_us, last_us, step_s, window_s)
            summed = ts_ops.sum_by(bucket_rates, ["le"])
            q = ts_ops.histogram_quantile(summed, float(rule["quantile"]))
            v = q.where(F.col("quantile").isNotNull()).select(
                "ts", F.lit(None).cast("string").alias("job"), F.lit(None).cast("string").alias("instance"), F.col("quantile").alias("value")
            )
        else:
            raise ValueError(f"unknown reducer {reducer!r}")
        cond = _compare(F.col("value"), rule["op"], float(rule["threshold"]))
        parts.append(v.select("ts", F.lit(name).alias("rule_name"), "job", "instance", "value", F.coalesce(cond, F.lit(False)).alias("condition")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alert_states(
    conditions: DataFrame, rules: DataFrame, first_us: int, step_s: int = ts_ops.EVAL_STEP_S, carry: DataFrame | None = None
) -> DataFrame:
    """Pending or firing state per rule, series and evaluation time. A run of consecutive
    true evaluations starts at ``active_since``; it is pending while ``t - active_since`` is
    below the rule's hold and firing from then on. A false or missing evaluation ends the run.

    ``carry`` holds states ``(ts, rule_name, job, instance, active_since)`` at the evaluation
    just before ``conditions`` start, so runs continue across separately evaluated ranges."""
    holds = rules.select("rule_name", F.col("hold_s").cast("long").alias("hold_s"))
    true_rows = conditions.where(F.col("condition")).select("ts", *KEYS, F.lit(None).cast("timestamp").alias("_since"))
    if carry is not None:
        true_rows = carry.select("ts", *KEYS, F.col("active_since").alias("_since")).unionByName(true_rows)
    runs = ts_ops.islands(true_rows, KEYS, first_us, step_s, since="_since")
    held = runs.join(F.broadcast(holds), "rule_name")
    elapsed = F.unix_micros("ts") - F.unix_micros("active_since")
    state = F.when(elapsed >= F.col("hold_s") * F.lit(1_000_000), "firing").otherwise("pending")
    return held.select("ts", *KEYS, state.alias("state"), "active_since")


def alert_events(states: DataFrame, rules: DataFrame, last_us: int, step_s: int = ts_ops.EVAL_STEP_S) -> DataFrame:
    """A 'firing' event when a run turns firing and a 'resolved' event at the first evaluation
    after its last firing time; a run still firing at the last evaluation has no resolved
    event, and runs that never fire give none. Severity and summary come from the rules.

    A run turns firing at the first evaluation at least the hold after its start, so
    ``fired_at`` follows from ``active_since`` alone and stays right when ``states`` covers
    only part of a run."""
    firing = states.where(F.col("state") == "firing")
    runs = firing.groupBy(*KEYS, "active_since").agg(F.max("ts").alias("last_firing"))
    meta = F.broadcast(rules.select("rule_name", "severity", "summary", F.col("hold_s").cast("long").alias("_hold")))
    runs = runs.join(meta, "rule_name")
    steps = F.ceil(F.col("_hold") / F.lit(step_s)) * F.lit(step_s)
    runs = runs.withColumn("fired_at", add_seconds(F.col("active_since"), steps))
    fired = runs.select(F.col("fired_at").alias("event_time"), *KEYS, F.lit("firing").alias("status"), "fired_at", "severity", "summary")
    resolved_at = add_seconds(F.col("last_firing"), step_s)
    resolved = runs.where(F.unix_micros("last_firing") < F.lit(last_us)).select(
        resolved_at.alias("event_time"), *KEYS, F.lit("resolved").alias("status"), "fired_at", "severity", "summary"
    )
    return fired.unionByName(resolved)


def expected_series(rules: DataFrame, targets: DataFrame, exporter_job: str) -> DataFrame:
    """``rule_name, job, instance, added_at, removed_at`` of each series that should have a value: one per
    rule and configured target of the exporter, or one without job and instance for quantile rules."""
    names = [[F.lit(r["rule_name"]) for r in _rules(rules) if (r["reducer"] == "quantile") == whole] for whole in (False, True)]
    per_target = targets.where(F.col("job") == exporter_job).select(
        F.explode(F.array(*names[0]).cast("array<string>")).alias("rule_name"), "job", "instance", "added_at", "removed_at"
    )
    nothing = {c: F.lit(None).cast(per_target.schema[c].dataType) for c in per_target.columns[1:]}
    overall = rules.where(F.col("reducer") == "quantile").select("rule_name").withColumns(nothing)
    return per_target.unionByName(overall)


def evaluated_apart(
    samples: DataFrame, rules: DataFrame, first_us: int, last_us: int, exporter_job: str, step_s: int = ts_ops.EVAL_STEP_S
) -> tuple[DataFrame | None, list[str]]:
    """The conditions of the rules, each evaluated and stored by itself, and the names of those whose
    evaluation fails, whether the rule makes no sense or its job ends with an error."""
    found, failed = None, []
    for rule in _rules(rules):
        name = rule["rule_name"]
        try:
            one = alert_conditions(samples, rules.where(F.col("rule_name") == name), first_us, last_us, exporter_job, step_s)
            one = materialize(one)
        except (ValueError, TypeError, PySparkException, Py4JError):
            logging.getLogger(__name__).exception("alert rule %s cannot be evaluated", name)
            failed.append(name)
        else:
            found = one if found is None else found.unionByName(one)
    return found, failed


def alert_state_history(
    samples: DataFrame,
    rules: DataFrame,
    targets: DataFrame,
    first_us: int | None,
    last_us: int | None,
    exporter_job: str,
    step_s: int = ts_ops.EVAL_STEP_S,
) -> DataFrame:
    """The states of every expected series, one row per longest run of evaluations in one state:
    ``rule_name, job, instance, from_time, to_time, state``.

    An expected series without a value is in the state 'nodata', so a target that stops reporting, or
    never did, is seen. All series of a rule whose evaluation fails are in the state 'error'. Otherwise the
    state is 'normal', 'pending' or 'firing'. Each expected evaluation lies in exactly one row."""
    # Names and values of a series meet by grouping, which takes missing labels for equal.
    grid = tick_grid(expected_series(rules, targets, exporter_job), first_us, last_us, step_s)
    active = F.coalesce(F.col("added_at") <= F.col("ts"), F.lit(True)) & F.coalesce(F.col("removed_at") > F.col("ts"), F.lit(True))
    seen = grid.where(active).select("ts", *KEYS, F.lit(True).alias("expected"), F.lit(None).cast("boolean").alias("condition"))
    failed: list[str] = []
    if first_us is not None:
        conditions, failed = evaluated_apart(samples, rules, first_us, last_us, exporter_job, step_s)
        if conditions is not None:
            seen = seen.unionByName(conditions.select("ts", *KEYS, F.lit(False).alias("expected"), "condition"))
    seen = materialize(
        seen.groupBy("ts", *KEYS).agg(F.max("expected").alias("expected"), F.max("condition").alias("condition")).where("expected")
    )
    quiet = F.when(F.col("rule_name").isin(failed), "error").when(F.col("condition").isNull(), "nodata").otherwise("normal")
    rest = seen.where(F.col("condition").isNull() | ~F.col("condition")).select("ts", *KEYS, quiet.alias("state"))
    states = rest.unionByName(alert_states(seen, rules, first_us or 0, step_s).drop("active_since"))
    runs = ts_ops.islands(states, [*KEYS, "state"], first_us or 0, step_s)
    return runs.groupBy(*KEYS, "state", F.col("active_since").alias("from_time")).agg(F.max("ts").alias("to_time")).select(
        *KEYS, "from_time", "to_time", "state"
    )


def _iso(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def notification_bodies(events: DataFrame) -> DataFrame:
    """Adds ``body``: the JSON notification with status, alertname, severity, instance,
    summary, startsAt and endsAt (the resolve time, or null while firing)."""
    ends = F.when(F.col("status") == "resolved", _iso(F.col("event_time")))
    body = F.to_json(
        F.struct(
            F.col("status"),
            F.col("rule_name").alias("alertname"),
            F.col("severity"),
            F.col("instance"),
            F.col("summary"),
            _iso(F.col("fired_at")).alias("startsAt"),
            ends.alias("endsAt"),
        ),
        {"ignoreNullFields": "false"},
    )
    return events.withColumn("body", body)


def state_changes(states: DataFrame, last_us: int, step_s: int = ts_ops.EVAL_STEP_S) -> DataFrame:
    """Every change of alert state as ``(change_time, rule_name, job, instance, change)``: a run
    starting ('started'), a pending run turning firing ('fired'), and a run ending at the
    first evaluation after its last true one ('ended'; not for a run still true at the last
    evaluation). One grouped pass over the runs; no window."""
    runs = states.groupBy(*KEYS, "active_since").agg(
        F.max("ts").alias("_last"),
        F.min(F.when(F.col("state") == "firing", F.col("ts"))).alias("_fired"),
    )
    started = F.struct(F.col("active_since").alias("t"), F.lit("started").alias("change"))
    fired = F.when(F.col("_fired") > F.col("active_since"), F.struct(F.col("_fired").alias("t"), F.lit("fired").alias("change")))
    ended = F.when(
        F.unix_micros("_last") < F.lit(last_us),
        F.struct(add_seconds(F.col("_last"), step_s).alias("t"), F.lit("ended").alias("change")),
    )
    changes = runs.select(*KEYS, F.explode(F.filter(F.array(started, fired, ended), lambda c: c.isNotNull())).alias("c"))
    return changes.select(F.col("c.t").alias("change_time"), *KEYS, F.col("c.change").alias("change"))


def flapping(changes: DataFrame) -> DataFrame:
    """State changes per rule, series and UTC hour, by kind."""
    return changes.groupBy(F.date_trunc("hour", "change_time").alias("hour"), *KEYS).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("change") == "started").alias("started"),
        F.count_if(F.col("change") == "fired").alias("fired"),
        F.count_if(F.col("change") == "ended").alias("ended"),
    )
