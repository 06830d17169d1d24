"""Keyed joins between tables of the same samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_labels(measured: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Features and labels side by side by key, keeping samples that lack either side
    (full outer join; one shuffle on the key). The key is never NULL in the output."""
    return measured.join(labels, on=key, how="full").where(F.col(key).isNotNull())
