"""Jobs over scraped samples: series selection, range queries, alert rules, dashboards."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.operators import alerting, timeseries
from millstone.sources.logs import append_new
from millstone.sources.tables import EXPORTER_JOB, read_table
from millstone.sources.workspace import workspace

HOT_INSTANCE = "scorer-0000:8000"
LATENCY_PREFIX = "prediction_latency_seconds"
BUCKET_METRIC = "prediction_latency_seconds_bucket"
P95 = 0.95


def samples(spark: SparkSession, source: str) -> DataFrame:
    """Scraped samples, one row per (series, ts)."""
    return timeseries.distinct_samples(read_table(spark, source, "metric_samples"))


def _bounds(spark: SparkSession, source: str) -> tuple[int, int]:
    """First and last evaluation time. Copies of a sample do not move the minimum or the
    maximum, so this reads the raw table without the deduplicating shuffle."""
    return timeseries.eval_bounds(read_table(spark, source, "metric_samples").select("ts"))


def select_series(spark: SparkSession, source: str) -> DataFrame:
    """The exporter's ``up`` and latency series of one instance, as stored."""
    raw = read_table(spark, source, "metric_samples")
    return timeseries.select_series(
        raw, names=["up"], prefixes=[LATENCY_PREFIX], labels={"job": EXPORTER_JOB, "instance": HOT_INSTANCE}
    )


def instant_value(spark: SparkSession, source: str) -> DataFrame:
    """Latest sample of every series at each 30-second evaluation time (5-minute look-back)."""
    s = samples(spark, source)
    first, last = _bounds(spark, source)
    return timeseries.instant_value(s, first, last)


def counter_rate(spark: SparkSession, source: str) -> DataFrame:
    """Per-second rate of every counter series over sliding 5-minute windows."""
    s = samples(spark, source)
    first, last = _bounds(spark, source)
    counters = s.where(F.col("metric").isin(timeseries.COUNTERS))
    return timeseries.counter_rate(counters, first, last)


def _bucket_sums(spark: SparkSession, source: str) -> DataFrame:
    s = samples(spark, source)
    first, last = _bounds(spark, source)
    rates = timeseries.counter_rate(s.where(F.col("metric") == BUCKET_METRIC), first, last)
    return timeseries.sum_by(rates, ["le"])


def sum_by(spark: SparkSession, source: str) -> DataFrame:
    """Latency-bucket rates summed over all instances per bound and time."""
    return _bucket_sums(spark, source)


def histogram_quantile(spark: SparkSession, source: str) -> DataFrame:
    """The p95 latency at each time from the summed bucket rates."""
    q = timeseries.histogram_quantile(_bucket_sums(spark, source), P95)
    return q.select("ts", F.col("quantile").alias("p95"))


def target_health(spark: SparkSession, source: str) -> DataFrame:
    """Up or down per configured target at every 5-second tick."""
    targets = read_table(spark, source, "scrape_targets")
    return timeseries.target_health(targets, samples(spark, source), 5, read_table(spark, source, "metric_samples").select("ts"))


def scrape_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Each configured target's outages as intervals of consecutive 5-second ticks without a
    successful scrape, with their length in ticks and seconds."""
    targets = read_table(spark, source, "scrape_targets")
    health = timeseries.target_health(targets, samples(spark, source), 5, read_table(spark, source, "metric_samples").select("ts"))
    first = read_table(spark, source, "metric_samples").agg(
        F.unix_micros(F.min("ts")).alias("a")
    ).first()["a"]
    gaps = timeseries.down_intervals(health, first - first % 5_000_000, 5)
    return gaps.withColumn("seconds", F.col("ticks") * 5)


def _conditions(spark: SparkSession, source: str):
    s = samples(spark, source)
    first, last = _bounds(spark, source)
    rules = read_table(spark, source, "alert_rules")
    return alerting.alert_conditions(s, rules, first, last, EXPORTER_JOB), rules, first, last


def alert_conditions(spark: SparkSession, source: str) -> DataFrame:
    """Each rule's value and threshold test per series and evaluation time."""
    conditions, _, _, _ = _conditions(spark, source)
    return conditions


def _states(spark: SparkSession, source: str):
    conditions, rules, first, last = _conditions(spark, source)
    return alerting.alert_states(conditions, rules, first), rules, first, last


def alert_states(spark: SparkSession, source: str) -> DataFrame:
    """Pending and firing states per rule and series."""
    states, _, _, _ = _states(spark, source)
    return states


def alert_notifications(spark: SparkSession, source: str) -> DataFrame:
    """Firing and resolved events with severity and summary."""
    states, rules, _, last = _states(spark, source)
    return alerting.alert_events(states, rules, last)


def alert_state_history(spark: SparkSession, source: str) -> DataFrame:
    """Each rule's states per configured target as intervals, with missing data as a state of its own."""
    first, last = _bounds(spark, source)
    rules, targets = read_table(spark, source, "alert_rules"), read_table(spark, source, "scrape_targets")
    return alerting.alert_state_history(samples(spark, source), rules, targets, first, last, EXPORTER_JOB)


def alert_flapping(spark: SparkSession, source: str) -> DataFrame:
    """How often each rule and series changes state per hour (runs started, turned firing,
    ended), to find rules whose hold time is too short for their signal."""
    states, _, _, last = _states(spark, source)
    return alerting.flapping(alerting.state_changes(states, last))


def notification_log_path(spark: SparkSession, source: str) -> str:
    return workspace(spark, source, "alerts", "notifications_by_day")


EVENT_KEYS = ["event_time", "rule_name", "job", "instance", "status"]


def evaluate_alert_rules(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the rules every 30 seconds, write the states table, and append the state
    changes to the notification log (once, however often the job reruns)."""
    states, rules, _, last = _states(spark, source)
    folder = workspace(spark, source, "alerts")
    states_path = posixpath.join(folder, "states")
    states.withColumn("eval_date", F.to_date("ts")).write.mode("overwrite").partitionBy("eval_date").parquet(states_path)
    written = spark.read.parquet(states_path).drop("eval_date")
    events = alerting.notification_bodies(alerting.alert_events(written, rules, last))
    append_new(events, notification_log_path(spark, source), EVENT_KEYS, "event_time")
    return written.select(F.col("ts").alias("eval_time"), "rule_name", "job", "instance", "state", "active_since")


def alert_notification_log(spark: SparkSession, source: str) -> DataFrame:
    """State changes as notifications with a JSON body, appended to the notification log where they are new."""
    states, rules, _, last = _states(spark, source)
    events = alerting.notification_bodies(alerting.alert_events(states, rules, last))
    return append_new(events, notification_log_path(spark, source), EVENT_KEYS, "event_time").select(
        "event_time", "rule_name", "job", "instance", "status", "severity", "summary", "fired_at", "body"
    )


def dashboard_panels(spark: SparkSession, source: str) -> DataFrame:
    """The five dashboard panels per instance every 30 seconds."""
    s = samples(spark, source).where(F.col("job") == EXPORTER_JOB)
    # The panels cover the exporter's samples only, so its own first and last times bound them.
    raw = read_table(spark, source, "metric_samples").where(F.col("job") == EXPORTER_JOB).select("ts")
    first, last = timeseries.eval_bounds(raw)
    iv = timeseries.instant_value(s, first, last)
    panels = iv.groupBy("ts", "instance").agg(
        F.max(F.when(F.col("metric") == "prediction_total", F.col("value"))).alias("prediction_total"),
        F.max(F.when(F.col("metric") == "model_probability_corvana", F.col("value"))).alias("prob_corvana"),
        F.max(F.when(F.col("metric") == "model_probability_talisa", F.col("value"))).alias("prob_talisa"),
    )
    counters = s.where(F.col("metric").isin("prediction_errors_total", BUCKET_METRIC))
    rates = timeseries.counter_rate(counters, first, last)
    errors = rates.where(F.col("metric") == "prediction_errors_total").select(
        "ts", "instance", F.col("rate").alias("error_rate")
    )
    p95 = timeseries.histogram_quantile(
        timeseries.sum_by(rates.where(F.col("metric") == BUCKET_METRIC), ["le"]), P95
    ).select("ts", F.col("quantile").alias("p95_latency"))
    return (
        panels.join(errors, ["ts", "instance"], "left")
        # One p95 row per evaluation time: it grows with the span, so the join strategy is left
        # to adaptive execution, which broadcasts it only when it is measured small.
        .join(p95, "ts", "left")
        .select("ts", "instance", "prediction_total", "p95_latency", "error_rate", "prob_corvana", "prob_talisa")
    )


def ingest_alert_notices(spark: SparkSession, source: str) -> DataFrame:
    """Received notification bodies appended to the notice log with their parsed form."""
    from millstone.operators.notices import normalise_notices

    notices = normalise_notices(read_table(spark, source, "alert_notices"))
    path = workspace(spark, source, "alerts", "notices_by_day")
    logged = append_new(notices, path, ["received_at", "body_sha", "occurrence"], "received_at")
    return logged.select("received_at", "raw_body", "is_json", "body_json", "status", "n_alerts")


def alert_duration_report(spark: SparkSession, source: str) -> DataFrame:
    """Alerts in the received notifications by day, name and severity, and how long they lasted."""
    from millstone.operators.notices import alert_durations

    return alert_durations(read_table(spark, source, "alert_notices"))


# Reference SQL (DuckDB) for two of the range queries above.
SELECT_SERIES_SQL = """
SELECT * FROM metric_samples
WHERE job = 'grain-exporter' AND instance = 'scorer-0000:8000'
  AND (metric = 'up' OR starts_with(metric, 'prediction_latency_seconds'))
"""

COUNTER_RATE_SQL = """
WITH s AS (
  SELECT DISTINCT ON (job, instance, metric, le, ts) * FROM metric_samples
  WHERE metric IN ('prediction_total', 'prediction_errors_total', 'prediction_latency_seconds_bucket',
                   'prediction_latency_seconds_count', 'prediction_latency_seconds_sum')
), b AS (
  SELECT to_timestamp(ceil(epoch_us(min(ts)) / 30e6) * 30) AS t0,
         to_timestamp(floor(epoch_us(max(ts)) / 30e6) * 30) AS t1 FROM metric_samples
), d AS (
  SELECT *, lag(value) OVER (PARTITION BY job, instance, metric, le ORDER BY ts) AS prev FROM s
), d2 AS (
  SELECT *, CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END AS delta FROM d
), t AS (SELECT unnest(generate_series(t0, t1, INTERVAL 30 SECOND)) AS t FROM b),
w AS (SELECT t.t, d2.* FROM t JOIN d2 ON d2.ts > t.t - INTERVAL 300 SECOND AND d2.ts <= t.t),
a AS (
  SELECT t, job, instance, metric, le, count(*) AS n, sum(delta) AS sd, arg_min(coalesce(delta, 0), ts) AS fd,
         min(ts) AS fts, arg_min(value, ts) AS fv, max(ts) AS lts
  FROM w GROUP BY ALL HAVING count(*) >= 2
), c AS (
  SELECT *, coalesce(sd, 0) - coalesce(fd, 0) AS inc, (epoch_us(lts) - epoch_us(fts)) / 1e6 AS span,
         (epoch_us(fts) - epoch_us(t)) / 1e6 + 300 AS ds0, (epoch_us(t) - epoch_us(lts)) / 1e6 AS de0
  FROM a
), e AS (
  SELECT *, span / (n - 1) AS gap,
         CASE WHEN inc > 0 AND fv >= 0 THEN least(ds0, span * fv / inc) ELSE ds0 END AS ds1 FROM c
), f AS (
  SELECT *, CASE WHEN ds1 >= 1.1 * gap THEN gap / 2 ELSE ds1 END AS ds2,
            CASE WHEN de0 >= 1.1 * gap THEN gap / 2 ELSE de0 END AS de2 FROM e
)
SELECT t AS ts, job, instance, metric, le, inc * (span + ds2 + de2) / span / 300 AS rate FROM f WHERE span > 0
"""

INSTANT_VALUE_SQL = """
WITH s AS (SELECT DISTINCT ON (job, instance, metric, le, ts) * FROM metric_samples),
b AS (
  SELECT to_timestamp(ceil(epoch_us(min(ts)) / 30e6) * 30) AS t0,
         to_timestamp(floor(epoch_us(max(ts)) / 30e6) * 30) AS t1 FROM metric_samples
), t AS (SELECT unnest(generate_series(t0, t1, INTERVAL 30 SECOND)) AS t FROM b)
SELECT t.t AS ts, s.job, s.instance, s.metric, s.le, arg_max(s.value, s.ts) AS value, max(s.ts) AS sample_ts
FROM t JOIN s ON s.ts > t.t - INTERVAL 300 SECOND AND s.ts <= t.t
GROUP BY ALL
"""

SUM_BY_SQL = COUNTER_RATE_SQL.replace(
    "SELECT t AS ts, job, instance, metric, le, inc * (span + ds2 + de2) / span / 300 AS rate FROM f WHERE span > 0",
    "SELECT t AS ts, le, sum(inc * (span + ds2 + de2) / span / 300) AS value, count(*) AS n_series FROM f "
    "WHERE span > 0 AND metric = 'prediction_latency_seconds_bucket' GROUP BY ALL",
)

HISTOGRAM_QUANTILE_SQL = """
WITH sb AS (""" + SUM_BY_SQL + """),
c AS (
  SELECT ts, le, max(value) OVER (PARTITION BY ts ORDER BY le ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM sb
), d AS (
  SELECT *, coalesce(lag(cum) OVER (PARTITION BY ts ORDER BY le), 0) AS prev_cum,
         coalesce(lag(le) OVER (PARTITION BY ts ORDER BY le), 0) AS prev_le,
         max(CASE WHEN le = 'inf'::DOUBLE THEN cum END) OVER (PARTITION BY ts) AS total,
         max(CASE WHEN le <> 'inf'::DOUBLE THEN le END) OVER (PARTITION BY ts) AS top
  FROM c
), h AS (
  SELECT ts, arg_min((le, cum, prev_cum, prev_le, total, top), le) AS x
  FROM d WHERE total > 0 AND cum >= 0.95 * total GROUP BY ts
)
SELECT ts, CASE WHEN x[1] = 'inf'::DOUBLE THEN x[6]
                ELSE x[4] + (x[1] - x[4]) * (0.95 * x[5] - x[3]) / (x[2] - x[3]) END AS p95
FROM h
"""

TARGET_HEALTH_SQL = """
WITH b AS (
  SELECT to_timestamp(ceil(epoch_us(min(ts)) / 5e6) * 5) AS t0,
         to_timestamp(ceil(epoch_us(max(ts)) / 5e6) * 5) AS t1 FROM metric_samples
), g AS (
  SELECT st.job, st.instance, st.added_at, st.removed_at, unnest(generate_series(b.t0, b.t1, INTERVAL 5 SECOND)) AS ts
  FROM scrape_targets st, b
), m AS (
  SELECT job, instance, to_timestamp(ceil(epoch_us(ts) / 5e6) * 5) AS tick,
         max(CASE WHEN metric = 'up' AND value = 1 THEN 1 ELSE 0 END) AS up,
         arg_max(value, ts) FILTER (WHERE metric = 'inference_up') AS inference_up
  FROM metric_samples WHERE metric IN ('up', 'inference_up') GROUP BY ALL
)
SELECT g.job, g.instance, g.ts, coalesce(m.up, 0)::INTEGER AS up, coalesce(m.inference_up, 0.0) AS inference_up
FROM g LEFT JOIN m ON g.job = m.job AND g.instance = m.instance AND g.ts = m.tick
WHERE g.added_at <= g.ts AND (g.removed_at IS NULL OR g.removed_at > g.ts)
"""

ALERT_CONDITIONS_SQL = """
WITH rates AS (""" + COUNTER_RATE_SQL + """),
iv AS (""" + INSTANT_VALUE_SQL + """),
hq AS (""" + HISTOGRAM_QUANTILE_SQL + """),
v AS (
  SELECT ts, 'HighPredictionErrorRate' AS rule_name, job, instance, rate AS value FROM rates WHERE metric = 'prediction_errors_total'
  UNION ALL SELECT ts, 'InferenceTrafficDrop', job, instance, rate FROM rates WHERE metric = 'prediction_total'
  UNION ALL SELECT ts, 'ExporterDown', job, instance, value FROM iv WHERE metric = 'up' AND job = 'grain-exporter'
  UNION ALL SELECT ts, 'HighPredictionLatencyP95', NULL, NULL, p95 FROM hq WHERE p95 IS NOT NULL
)
SELECT v.ts, v.rule_name, v.job, v.instance, v.value,
       coalesce(CASE r.op WHEN '>' THEN v.value > r.threshold WHEN '==' THEN v.value = r.threshold END, false) AS condition
FROM v JOIN alert_rules r USING (rule_name)
"""

ALERT_STATES_SQL = """
WITH c AS (""" + ALERT_CONDITIONS_SQL + """),
b AS (SELECT to_timestamp(ceil(epoch_us(min(ts)) / 30e6) * 30) AS t0 FROM metric_samples),
t AS (
  SELECT c.ts, c.rule_name, c.job, c.instance,
         (epoch_us(c.ts) - epoch_us(b.t0)) / 30000000
           - row_number() OVER (PARTITION BY c.rule_name, c.job, c.instance ORDER BY c.ts) AS grp
  FROM c, b WHERE c.condition
), s AS (
  SELECT *, min(ts) OVER (PARTITION BY rule_name, job, instance, grp) AS active_since FROM t
)
SELECT s.ts, s.rule_name, s.job, s.instance,
       CASE WHEN epoch_us(s.ts) - epoch_us(s.active_since) >= r.hold_s * 1000000 THEN 'firing' ELSE 'pending' END AS state,
       s.active_since
FROM s JOIN alert_rules r USING (rule_name)
"""

ALERT_STATE_HISTORY_SQL = """
WITH c AS (""" + ALERT_CONDITIONS_SQL + """),
b AS (
  SELECT to_timestamp(ceil(epoch_us(min(ts)) / 30e6) * 30) AS t0,
         to_timestamp(floor(epoch_us(max(ts)) / 30e6) * 30) AS t1 FROM metric_samples
), t AS (SELECT unnest(generate_series(t0, t1, INTERVAL 30 SECOND)) AS ts FROM b),
e AS (
  SELECT r.rule_name, s.job, s.instance, t.ts, r.hold_s FROM alert_rules r, scrape_targets s, t
  WHERE r.reducer <> 'quantile' AND s.job = 'grain-exporter'
    AND s.added_at <= t.ts AND (s.removed_at IS NULL OR s.removed_at > t.ts)
  UNION ALL SELECT r.rule_name, NULL, NULL, t.ts, r.hold_s FROM alert_rules r, t WHERE r.reducer = 'quantile'
), s AS (
  SELECT e.*, c.condition,
         count(*) FILTER (WHERE c.condition IS NOT TRUE) OVER (PARTITION BY e.rule_name, e.job, e.instance ORDER BY e.ts) AS run
  FROM e LEFT JOIN c ON c.ts = e.ts AND c.rule_name = e.rule_name
    AND c.job IS NOT DISTINCT FROM e.job AND c.instance IS NOT DISTINCT FROM e.instance
), h AS (
  SELECT *, CASE WHEN condition IS NULL THEN 'nodata' WHEN NOT condition THEN 'normal'
                 WHEN epoch_us(ts) - epoch_us(min(ts) FILTER (WHERE condition) OVER (PARTITION BY rule_name, job, instance, run))
                      >= hold_s * 1000000 THEN 'firing' ELSE 'pending' END AS state FROM s
), i AS (
  SELECT *, row_number() OVER (PARTITION BY rule_name, job, instance ORDER BY ts)
            - row_number() OVER (PARTITION BY rule_name, job, instance, state ORDER BY ts) AS span FROM h
)
SELECT rule_name, job, instance, min(ts) AS from_time, max(ts) AS to_time, state FROM i GROUP BY rule_name, job, instance, state, span
"""

ALERT_NOTIFICATIONS_SQL = """
WITH st AS (""" + ALERT_STATES_SQL + """),
b AS (SELECT to_timestamp(floor(epoch_us(max(ts)) / 30e6) * 30) AS t1 FROM metric_samples),
runs AS (
  SELECT rule_name, job, instance, active_since, min(ts) AS fired_at, max(ts) AS last_firing
  FROM st WHERE state = 'firing' GROUP BY ALL
), ev AS (
  SELECT fired_at AS event_time, rule_name, job, instance, 'firing' AS status, fired_at FROM runs
  UNION ALL
  SELECT last_firing + INTERVAL 30 SECOND, rule_name, job, instance, 'resolved', fired_at FROM runs, b WHERE last_firing < b.t1
)
SELECT ev.event_time, ev.rule_name, ev.job, ev.instance, ev.status, ev.fired_at, r.severity, r.summary
FROM ev JOIN alert_rules r USING (rule_name)
"""

EVALUATE_ALERT_RULES_SQL = """
SELECT ts AS eval_time, rule_name, job, instance, state, active_since FROM (""" + ALERT_STATES_SQL + """)
"""

DASHBOARD_PANELS_SQL = """
WITH s AS (SELECT DISTINCT ON (job, instance, metric, le, ts) * FROM metric_samples WHERE job = 'grain-exporter'),
b AS (
  SELECT to_timestamp(ceil(epoch_us(min(ts)) / 30e6) * 30) AS t0,
         to_timestamp(floor(epoch_us(max(ts)) / 30e6) * 30) AS t1 FROM s
), t AS (SELECT unnest(generate_series(t0, t1, INTERVAL 30 SECOND)) AS t FROM b),
w AS (SELECT t.t, s.* FROM t JOIN s ON s.ts > t.t - INTERVAL 300 SECOND AND s.ts <= t.t),
latest AS (
  SELECT t, instance,
         arg_max(value, ts) FILTER (WHERE metric = 'prediction_total') AS prediction_total,
         arg_max(value, ts) FILTER (WHERE metric = 'model_probability_corvana') AS prob_corvana,
         arg_max(value, ts) FILTER (WHERE metric = 'model_probability_talisa') AS prob_talisa
  FROM w GROUP BY t, instance
), d AS (
  SELECT *, lag(value) OVER (PARTITION BY job, instance, metric, le ORDER BY ts) AS prev FROM s
  WHERE metric IN ('prediction_errors_total', 'prediction_latency_seconds_bucket')
), d2 AS (
  SELECT *, CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END AS delta FROM d
), w2 AS (SELECT t.t, d2.* FROM t JOIN d2 ON d2.ts > t.t - INTERVAL 300 SECOND AND d2.ts <= t.t),
a AS (
  SELECT t, job, instance, metric, le, count(*) AS n, sum(delta) AS sd, arg_min(coalesce(delta, 0), ts) AS fd,
         min(ts) AS fts, arg_min(value, ts) AS fv, max(ts) AS lts
  FROM w2 GROUP BY ALL HAVING count(*) >= 2
), c AS (
  SELECT *, coalesce(sd, 0) - coalesce(fd, 0) AS inc, (epoch_us(lts) - epoch_us(fts)) / 1e6 AS span,
         (epoch_us(fts) - epoch_us(t)) / 1e6 + 300 AS ds0, (epoch_us(t) - epoch_us(lts)) / 1e6 AS de0 FROM a
), e AS (
  SELECT *, span / (n - 1) AS gap, CASE WHEN inc > 0 AND fv >= 0 THEN least(ds0, span * fv / inc) ELSE ds0 END AS ds1 FROM c
), f AS (
  SELECT *, CASE WHEN ds1 >= 1.1 * gap THEN gap / 2 ELSE ds1 END AS ds2,
            CASE WHEN de0 >= 1.1 * gap THEN gap / 2 ELSE de0 END AS de2 FROM e
), r AS (SELECT t, instance, metric, le, inc * (span + ds2 + de2) / span / 300 AS rate FROM f WHERE span > 0),
sb AS (SELECT t AS ts, le, sum(rate) AS value FROM r WHERE metric = 'prediction_latency_seconds_bucket' GROUP BY ALL),
cu AS (SELECT ts, le, max(value) OVER (PARTITION BY ts ORDER BY le ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM sb),
dq AS (
  SELECT *, coalesce(lag(cum) OVER (PARTITION BY ts ORDER BY le), 0) AS prev_cum,
         coalesce(lag(le) OVER (PARTITION BY ts ORDER BY le), 0) AS prev_le,
         max(CASE WHEN le = 'inf'::DOUBLE THEN cum END) OVER (PARTITION BY ts) AS total,
         max(CASE WHEN le <> 'inf'::DOUBLE THEN le END) OVER (PARTITION BY ts) AS top
  FROM cu
), h AS (
  SELECT ts, arg_min((le, cum, prev_cum, prev_le, total, top), le) AS x FROM dq WHERE total > 0 AND cum >= 0.95 * total GROUP BY ts
), p95 AS (
  SELECT ts, CASE WHEN x[1] = 'inf'::DOUBLE THEN x[6] ELSE x[4] + (x[1] - x[4]) * (0.95 * x[5] - x[3]) / (x[2] - x[3]) END AS p95_latency FROM h
)
SELECT l.t AS ts, l.instance, l.prediction_total, p.p95_latency, er.rate AS error_rate, l.prob_corvana, l.prob_talisa
FROM latest l
LEFT JOIN r er ON er.t = l.t AND er.instance = l.instance AND er.metric = 'prediction_errors_total'
LEFT JOIN p95 p ON p.ts = l.t
"""
