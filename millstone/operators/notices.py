"""Received notification bodies: keep the raw text and add a parsed, normalised form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.functions.columns import whole_json


def normalise_notices(notices: DataFrame, body: str = "body", received: str = "received_at") -> DataFrame:
    """One row per received body: the raw text, whether it is one JSON value, its compact form
    with sorted object keys, the top-level ``status`` string and the length of the top-level
    ``alerts`` array. ``body_sha`` and ``occurrence`` identify the row for idempotent appends:
    repeated deliveries are numbered 1, 2, ..., never dropped.

    Identical deliveries are counted with a partially aggregated group-by and regenerated
    with an explode, so each distinct body is parsed once and a body delivered very many
    times never lands in one task."""
    counted = notices.groupBy(F.col(received).alias("received_at"), F.col(body).alias("raw_body")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    parsed = counted.withColumn("_v", whole_json(F.col("raw_body")))
    out = parsed.select(
        "received_at",
        "raw_body",
        F.col("_v").isNotNull().alias("is_json"),
        F.to_json(F.col("_v")).alias("body_json"),
        F.when(F.schema_of_variant(F.try_variant_get("_v", "$.status", "variant")) == "STRING",
               F.try_variant_get("_v", "$.status", "string")).alias("status"),
        F.when(F.schema_of_variant(F.try_variant_get("_v", "$.alerts", "variant")).startswith("ARRAY"),
               F.size(F.try_variant_get("_v", "$.alerts", "array<variant>"))).cast("int").alias("n_alerts"),
        F.sha2(F.coalesce(F.col("raw_body"), F.lit("")), 256).alias("body_sha"),
        F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("occurrence"),
    )
    return out


def alert_durations(notices: DataFrame, body: str = "body") -> DataFrame:
    """Alerts that began on a UTC day, by name and severity: how many, how many were resolved, and how
    long those lasted. An alert is known by its name, severity, instance and start, however often it
    was sent; it lasts until the latest end that a resolved entry gives. Bodies that are not one
    JSON object with an ``alerts`` array are skipped."""
    entries = notices.select(F.explode(F.try_variant_get(whole_json(F.col(body)), "$.alerts", "array<variant>")).alias("_a"))
    text = lambda path: F.try_variant_get("_a", path, "string")
    labels = ["alertname", "severity", "instance"]
    resolved = F.coalesce(text("$.status") == "resolved", F.lit(False))
    read = entries.select(
        *[text(f"$.labels.{name}").alias(name) for name in labels],
        text("$.startsAt").try_cast("timestamp").alias("starts_at"),
        resolved.alias("resolved"),
        F.when(resolved, text("$.endsAt").try_cast("timestamp")).alias("ends_at"),
    )
    alerts = read.groupBy(*labels, "starts_at").agg(F.bool_or("resolved").alias("resolved"), F.max("ends_at").alias("ends_at"))
    lasted = F.unix_micros("ends_at") - F.unix_micros("starts_at")
    return alerts.groupBy(F.to_date("starts_at").alias("day"), "alertname", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if("resolved").alias("resolved"),
        (F.avg(lasted) / 1e6).alias("mean_duration_s"),
        (F.max(lasted) / 1e6).alias("max_duration_s"),
    )
