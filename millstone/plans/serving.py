"""Jobs that turn scoring requests into rows, scores and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstone.operators import requests as req
from millstone.plans.preparation import cleaned_samples, default_rows_of
from millstone.sources.tables import FEATURES, KEY, read_table

REQUEST_KEYS = ["request_id", "received_at"]


def default_rows(spark: SparkSession, source: str) -> list[list[float]]:
    return default_rows_of(spark, source)


def score_requests_table(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "score_requests")


def decode_requests(spark: SparkSession, source: str) -> DataFrame:
    """Each request's rows with their positions, or one error row for a bad request."""
    return req.decode_requests(
        score_requests_table(spark, source), "body", REQUEST_KEYS, default_rows(spark, source), len(FEATURES)
    )


def encode_requests(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned rows packed five at a time into split-frame request bodies."""
    return req.encode_requests(cleaned_samples(spark, source), KEY, FEATURES, 5)


def request_payload_summary(spark: SparkSession, source: str) -> DataFrame:
    """Requests per hour, instance and payload kind, to watch the share of bad or empty
    requests each scorer receives."""
    return req.payload_summary(score_requests_table(spark, source), "body", "received_at", len(FEATURES))


def feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Population stability index of each feature between the prepared train split and the
    rows that clients sent for scoring, per scorer instance and UTC day. Requests answered
    with the default rows and bad requests are left out; request values are standardised
    features, as the train split is."""
    from pyspark.sql import functions as F

    from millstone.operators.drift import population_stability
    from millstone.plans.preparation import prepared_samples

    train = prepared_samples(spark, source).rows.where(F.col("split") == "train")
    decoded = req.decode_requests(
        score_requests_table(spark, source), "body", ["request_id", "received_at", "instance"], None, len(FEATURES)
    ).where(F.col("source").isin("instances", "dataframe_split"))
    rows = decoded.select(
        "instance", F.to_date("received_at").alias("day"), *[F.col("features")[i].alias(c) for i, c in enumerate(FEATURES)]
    )
    return population_stability(train, rows, FEATURES, ["instance", "day"])
