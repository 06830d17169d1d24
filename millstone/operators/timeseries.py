"""Range queries over scraped samples ``(ts, job, instance, metric, le, value)``.

A series is ``(job, instance, metric, le)``; copies of a sample (same series and ts) count
once. Evaluation times are UTC multiples of a step (30 s) between the first at or after the
earliest sample and the last at or before the latest.

Look-back windows ``(t - range, t]`` are built by giving every sample the few evaluation
times whose window holds it (``range / step`` of them, 10 by default) and aggregating per
(series, t). That is an explode followed by a partially aggregated group-by: the work per
sample is constant, and no series is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstone.functions.columns import ceil_to_step, floor_to_step
from millstone.functions.windows import join_null_safe, row_number_within
from millstone.operators.series import tick_grid

SERIES = ["job", "instance", "metric", "le"]
EVAL_STEP_S = 30
RANGE_S = 300
COUNTERS = [
    "prediction_total",
    "prediction_errors_total",
    "prediction_latency_seconds_bucket",
    "prediction_latency_seconds_count",
    "prediction_latency_seconds_sum",
]


def distinct_samples(samples: DataFrame) -> DataFrame:
    return samples.dropDuplicates([*SERIES, "ts"])


def eval_bounds(samples: DataFrame, step_s: int = EVAL_STEP_S) -> tuple[int | None, int | None]:
    """First and last evaluation time in epoch microseconds (one aggregation)."""
    row = samples.agg(
        F.unix_micros(ceil_to_step(F.min("ts"), step_s)).alias("a"),
        F.unix_micros(floor_to_step(F.max("ts"), step_s)).alias("b"),
    ).first()
    return row["a"], row["b"]


def select_series(
    samples: DataFrame,
    names: Sequence[str] = (),
    prefixes: Sequence[str] = (),
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """Samples whose metric is one of ``names`` or starts with one of ``prefixes``, and whose
    label columns equal ``labels``; any metric without names and prefixes. Exact, case-sensitive, a
    map-only filter."""
    cond = F.lit(not names and not prefixes)
    if names:
        cond = cond | F.col("metric").isin(list(names))
    for p in prefixes:
        cond = cond | F.col("metric").startswith(p)
    for k, v in (labels or {}).items():
        cond = cond & (F.col(k) == F.lit(v))
    return samples.where(cond)


def in_windows(
    samples: DataFrame, first_us: int, last_us: int, step_s: int = EVAL_STEP_S, range_s: int = RANGE_S
) -> DataFrame:
    """Each sample once per evaluation time ``t`` (column ``t``) with ``ts`` in ``(t - range, t]``."""
    step_us, range_us = step_s * 1_000_000, range_s * 1_000_000
    ts_us = F.unix_micros("ts")
    t0 = ts_us + F.pmod(-ts_us, F.lit(step_us))
    times = F.sequence(t0, ts_us + F.lit(range_us - 1), F.lit(step_us))
    return (
        samples.withColumn("_t", F.explode(times))
        .where((F.col("_t") >= F.lit(first_us)) & (F.col("_t") <= F.lit(last_us)))
        .withColumn("t", F.timestamp_micros("_t"))
        .drop("_t")
    )


def instant_value(
    samples: DataFrame, first_us: int, last_us: int, step_s: int = EVAL_STEP_S, range_s: int = RANGE_S
) -> DataFrame:
    """Per series and evaluation time with a sample in the look-back: the latest sample's
    value and time."""
    w = in_windows(samples, first_us, last_us, step_s, range_s)
    latest = F.max_by(F.struct("value", "ts"), "ts")
    return w.groupBy("t", *SERIES).agg(latest.alias("s")).select(
        F.col("t").alias("ts"), *SERIES, F.col("s.value").alias("value"), F.col("s.ts").alias("sample_ts")
    )


def with_increments(samples: DataFrame) -> DataFrame:
    """Adds ``delta``: the counter increase since the series' previous sample, where a drop
    is a reset and the increase is the new value itself. The previous sample is found by
    ``lag`` inside (series, day); the first sample of a day takes the last sample of the
    series' previous day with data, from a small per-day table."""
    day = F.to_date("ts")
    s = samples.withColumn("_day", day)
    w = Window.partitionBy(*SERIES, "_day").orderBy("ts")
    s = s.withColumn("_prev", F.lag("value").over(w))
    last_of_day = s.groupBy(*SERIES, "_day").agg(F.max_by("value", "ts").alias("_day_last"))
    carried = last_of_day.withColumn(
        "_carry", F.lag("_day_last").over(Window.partitionBy(*SERIES).orderBy("_day"))
    ).drop("_day_last")
    s = join_null_safe(s, carried, [*SERIES, "_day"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    delta = F.when(prev.isNull(), F.lit(None).cast("double")).when(
        F.col("value") < prev, F.col("value")
    ).otherwise(F.col("value") - prev)
    return s.withColumn("delta", delta).drop("_day", "_prev", "_carry")


def counter_rate(
    samples: DataFrame, first_us: int, last_us: int, step_s: int = EVAL_STEP_S, range_s: int = RANGE_S
) -> DataFrame:
    """Per-second increase of each counter series over ``(t - range, t]``, reset-corrected and
    extrapolated towards the window edges; no row with fewer than two samples."""
    inc = with_increments(samples)
    w = in_windows(inc, first_us, last_us, step_s, range_s)
    agg = w.groupBy("t", *SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("delta").alias("_sum"),
        F.min_by(F.struct("ts", "value", "delta"), "ts").alias("_first"),
        F.max_by(F.struct("ts", "value"), "ts").alias("_last"),
    )
    agg = agg.where(F.col("n") >= 2)
    first_ts, last_ts = F.col("_first.ts"), F.col("_last.ts")
    increase = F.coalesce(F.col("_sum"), F.lit(0.0)) - F.coalesce(F.col("_first.delta"), F.lit(0.0))
    span = (F.unix_micros(last_ts) - F.unix_micros(first_ts)) / F.lit(1e6)
    gap = span / (F.col("n") - 1)
    # Distances from the first sample back to the window start and from the last to t.
    ds = (F.unix_micros(first_ts) - F.unix_micros("t")) / F.lit(1e6) + F.lit(float(range_s))
    de = (F.unix_micros("t") - F.unix_micros(last_ts)) / F.lit(1e6)
    out = agg.withColumn("_inc", increase).withColumn("_span", span).withColumn("_gap", gap)
    out = out.withColumn("_ds", ds).withColumn("_de", de)
    # A counter cannot have been below zero: extrapolate back no further than to zero.
    v_first = F.col("_first.value")
    to_zero = F.col("_span") * v_first / F.col("_inc")
    out = out.withColumn(
        "_ds", F.when((F.col("_inc") > 0) & (v_first >= 0), F.least(F.col("_ds"), to_zero)).otherwise(F.col("_ds"))
    )
    # Far from an edge (1.1 average gaps or more), extrapolate only half a gap.
    for edge in ("_ds", "_de"):
        out = out.withColumn(
            edge, F.when(F.col(edge) >= F.lit(1.1) * F.col("_gap"), F.col("_gap") / 2).otherwise(F.col(edge))
        )
    rate = F.try_divide(F.col("_inc") * (F.col("_span") + F.col("_ds") + F.col("_de")), F.col("_span")) / F.lit(float(range_s))
    return out.select(F.col("t").alias("ts"), *SERIES, rate.alias("rate")).where(F.col("rate").isNotNull())


def sum_by(rates: DataFrame, by: Sequence[str], value: str = "rate") -> DataFrame:
    """Sum of the series sharing ``by`` labels at each time, with how many were summed."""
    return rates.groupBy("ts", *by).agg(F.sum(value).alias("value"), F.count(F.lit(1)).alias("n_series"))


def histogram_quantile(buckets: DataFrame, q: float, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """The q-quantile per time (and ``by``) from cumulative buckets ``(le, value)``: counts
    made non-decreasing, rank ``q * total``, linear interpolation inside the first bucket that
    reaches the rank (lower bound 0 for the first bucket); the largest finite bound when that
    is the +Inf bucket; NULL without a +Inf bucket or with no observations."""
    part = ["ts", *by]
    w = Window.partitionBy(*part).orderBy("le")
    every = Window.partitionBy(*part)
    b = (
        buckets.select(*part, "le", F.col(value).alias("c"))
        .withColumn("cum", F.max("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("prev_cum", F.coalesce(F.lag("cum").over(w), F.lit(0.0)))
        .withColumn("prev_le", F.coalesce(F.lag("le").over(w), F.lit(0.0)))
        .withColumn("total", F.max(F.when(F.col("le") == F.lit(float("inf")), F.col("cum"))).over(every))
        .withColumn("top", F.max(F.when(F.col("le") != F.lit(float("inf")), F.col("le"))).over(every))
        .withColumn("rank", F.lit(q) * F.col("total"))
    )
    hit = (F.col("total") > 0) & (F.col("cum") >= F.col("rank"))
    bucket = F.struct("le", "cum", "prev_cum", "prev_le", "rank", "top")
    first = b.groupBy(*part).agg(F.min_by(F.when(hit, bucket), F.when(hit, F.col("le"))).alias("h"))
    h = F.col("h")
    est = F.when(h["le"] == F.lit(float("inf")), h["top"]).otherwise(
        h["prev_le"] + (h["le"] - h["prev_le"]) * (h["rank"] - h["prev_cum"]) / (h["cum"] - h["prev_cum"])
    )
    return first.select(*part, est.alias("quantile"))


def target_health(targets: DataFrame, samples: DataFrame, step_s: int = 5, times: DataFrame | None = None) -> DataFrame:
    """Per configured target active at a tick: ``up`` is 1 when an ``up`` sample of 1 landed in
    ``(t - step, t]``, else 0 (silence is down); ``inference_up`` is the latest such sample of
    that gauge, else 0. ``times`` holds the times of all samples where a table does that is cheaper to
    read than ``samples``."""
    first, last = (
        (samples if times is None else times).agg(
            F.unix_micros(ceil_to_step(F.min("ts"), step_s)).alias("a"),
            F.unix_micros(ceil_to_step(F.max("ts"), step_s)).alias("b"),
        ).first()
    )
    tick = ceil_to_step(F.col("ts"), step_s)
    marks = (
        samples.where(F.col("metric").isin("up", "inference_up"))
        .groupBy("job", "instance", tick.alias("ts"))
        .agg(
            F.max(F.when((F.col("metric") == "up") & (F.col("value") == 1), 1).otherwise(0)).alias("up"),
            F.max_by(F.when(F.col("metric") == "inference_up", F.col("value")), F.when(F.col("metric") == "inference_up", F.col("ts"))).alias("inference_up"),
        )
    )
    grid = tick_grid(targets.select("job", "instance", "added_at", "removed_at"), first, last, step_s)
    active = grid.where(
        (F.col("added_at") <= F.col("ts")) & (F.col("removed_at").isNull() | (F.col("removed_at") > F.col("ts")))
    )
    return active.join(marks, ["job", "instance", "ts"], "left").select(
        "job",
        "instance",
        "ts",
        F.coalesce("up", F.lit(0)).cast("int").alias("up"),
        F.coalesce("inference_up", F.lit(0.0)).alias("inference_up"),
    )



def islands(
    true_rows: DataFrame, keys: Sequence[str], first_us: int, step_s: int = EVAL_STEP_S, since: str | None = None
) -> DataFrame:
    """Adds ``active_since``: the start of the run of consecutive evaluation times (``ts``)
    each row belongs to, per ``keys``. A run is found as the rows whose step index minus
    their row number is constant; the row number is computed in day buckets and the run start
    is a grouped minimum, so no window spans a whole series. With ``since``, a row may carry
    a known earlier start for its run (state carried over from an earlier evaluation)."""
    idx = ((F.unix_micros("ts") - F.lit(first_us)) / F.lit(step_s * 1_000_000)).cast("long")
    numbered = row_number_within(true_rows.withColumn("_idx", idx), list(keys), F.to_date("ts"), ["ts"], "_rn")
    grouped = numbered.withColumn("_run", F.col("_idx") - F.col("_rn"))
    start = F.coalesce(F.col(since), F.col("ts")) if since else F.col("ts")
    starts = grouped.groupBy(*keys, "_run").agg(F.min(start).alias("active_since"))
    out = join_null_safe(grouped, starts, [*keys, "_run"]).drop("_idx", "_rn", "_run")
    return out.drop(since) if since else out


def down_intervals(health: DataFrame, first_us: int, step_s: int = 5) -> DataFrame:
    """Runs of consecutive ticks with ``up = 0`` per target, as intervals: first and last down
    tick and the number of ticks. Built on ``islands``, so a long outage is never one task."""
    down = health.where(F.col("up") == 0).select("job", "instance", "ts")
    runs = islands(down, ["job", "instance"], first_us, step_s)
    return runs.groupBy("job", "instance", F.col("active_since").alias("down_from")).agg(
        F.max("ts").alias("down_to"), F.count(F.lit(1)).alias("ticks")
    )
