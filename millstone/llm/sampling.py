"""Bounded, repeatable samples of labelled documents, to fit small models on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int, seed: int = 5) -> DataFrame:
    """The rows of ``docs`` that ``labels (doc_id, label)`` names, for at most ``per_label`` ids of
    each label, drawn by a hash of the id.

    The number of ids with a label tells below which hash its sample lies. Only ids below a limit
    slightly above that are ranked, so one task gets little more than ``per_label`` of them, however many
    there are. The limit leaves six standard deviations, so that enough ids lie below it. What is
    broadcast is no larger than the sample for each label."""
    labels = labels.select("doc_id", label)
    sizes = labels.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed(label, "_label")
    enough = per_label + 6 * math.sqrt(per_label) + 40
    draw = F.xxhash64(F.lit(seed), "doc_id")
    near = labels.join(sizes, F.col(label).eqNullSafe(F.col("_label"))).filter((draw / F.lit(2.0**64) + 0.5) * F.col("_n") <= enough)
    order = Window.partitionBy(label).orderBy(draw, "doc_id")
    chosen = near.select("doc_id", label).withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= per_label)
    return docs.select("doc_id", "text").join(F.broadcast(chosen.drop("_place")), "doc_id")
