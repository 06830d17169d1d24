"""Exact quantiles by distributed order statistics.

``percentile`` keeps every distinct value of a group in one aggregation buffer, and a window
sorts a whole group in one task; neither survives a group of billions of values. Here:

1. equal values of a group are counted first, so a value that fills most of the table is one row;
2. the counted values are range-partitioned on (group, value): every partition holds a
   contiguous slice, and a large group spreads over many partitions;
3. running totals over the slices, a table of about ``partitions + groups`` rows, give the
   ranks that each slice covers;
4. only slices that cover a rank some quantile needs are ranked value by value.

Quantiles interpolate linearly between the order statistics at 0-based position
``p * (m - 1)``, as pandas, DuckDB's ``quantile_cont`` and Spark's ``percentile`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstone.functions.windows import join_null_safe
from millstone.sources.workspace import materialize

# Target rows per range partition of the sorted values.
ROWS_PER_RANGE_PARTITION = 2_000_000


def _counted(values: DataFrame, groups: Sequence[str], partitions: int | None) -> DataFrame:
    """``_n`` rows of each distinct ``_v`` of a group, in range partitions ``_pid``. Written once to the
    shared folder, so that slice totals and ranks see the same partitions."""
    if partitions is None:
        # As many range partitions as the session's default, more when the input is large.
        floor = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(floor, -(-values.count() // ROWS_PER_RANGE_PARTITION))
    return materialize(
        values.groupBy(*groups, "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(partitions, *groups, "_v")
        .withColumn("_pid", F.spark_partition_id())
    )


def _slices(counted: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per slice of a group its rows ``_n``, the rank ``_first`` it begins at, and the group's rows ``m``."""
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.groupBy("_pid", *groups)
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("m", F.sum("_n").over(Window.partitionBy(*groups)))
    )


def _ranked(counted: DataFrame, slices: DataFrame, groups: Sequence[str]) -> DataFrame:
    """The counted values of ``slices`` with the 0-based rank ``_first`` of their first row."""
    lower = Window.partitionBy("_pid", *groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumnRenamed("_first", "_offset").drop("_n")
    return join_null_safe(counted, offsets, ["_pid", *groups]).withColumn(
        "_first", F.col("_offset") + F.coalesce(F.sum("_n").over(lower), F.lit(0))
    )


def mean_ranks(df: DataFrame, groups: Sequence[str], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Each distinct ``value`` of a group with its rank from 1, equal values sharing their mean rank."""
    groups = list(groups)
    counted = _counted(df.select(*groups, F.col(value).alias("_v")), groups, partitions)
    ranked = _ranked(counted, _slices(counted, groups), groups)
    return ranked.select(*groups, F.col("_v").alias(value), (F.col("_first") + (F.col("_n") + 1) / 2).alias(name))


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """One row per group with present values: ``m`` and one column per probability."""
    groups = list(groups)
    values = df.select(*groups, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    counted = _counted(values, groups, partitions)
    positions = [F.lit(p) * (F.col("m") - 1) for p in probs]
    wanted = F.array(*[F.floor(x) for x in positions], *[F.ceil(x) for x in positions])
    covers = F.exists(wanted, lambda rank: (rank >= F.col("_first")) & (rank < F.col("_first") + F.col("_n")))
    ranked = _ranked(counted, _slices(counted, groups).where(covers), groups)
    picked = ranked.where(covers)
    at = lambda rank: F.max(F.when((rank >= F.col("_first")) & (rank < F.col("_first") + F.col("_n")), F.col("_v")))
    aggs = []
    for i, x in enumerate(positions):
        aggs += [at(F.floor(x)).alias(f"_lo{i}"), at(F.ceil(x)).alias(f"_hi{i}")]
    out = picked.groupBy(*groups, "m").agg(*aggs)
    cols = [*groups, "m"]
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(p) * (F.col("m") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        cols.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return out.select(*cols)
