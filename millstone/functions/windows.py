"""Running aggregates that never put a whole series into one task.

A plain ``Window.partitionBy(series).orderBy(t)`` sends every row of a series to one task, so
one hot series (a third of the table, say) becomes one huge task. These helpers split the
order into buckets that grow monotonically with it (a day of timestamps, a range of ranks):

1. aggregate each (series, bucket) once;
2. take the running aggregate over the buckets, a table of ``series x buckets`` rows;
3. take the running aggregate inside each (series, bucket) and combine it with the
   carried value of the buckets before.

The result equals the plain window, for sums, counts and maxima.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstone.sources.workspace import materialize

_AGG = {"sum": F.sum, "max": F.max}


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond).drop(*[f"_r_{c}" for c in cols])


def running(
    df: DataFrame,
    partition: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    values: dict[str, tuple[Column, str]],
) -> DataFrame:
    """Adds one column per entry of ``values``: ``name -> (expression, 'sum' | 'max')``, the
    running aggregate of the expression over rows of the same ``partition`` up to and including
    this row in ``order``. ``bucket`` must never decrease along ``order``."""
    b = df.withColumn("_bk", bucket)
    for name, (expr, _) in values.items():
        b = b.withColumn(f"_v_{name}", expr)
    totals = b.groupBy(*partition, "_bk").agg(
        *[_AGG[how](f"_v_{name}").alias(f"_t_{name}") for name, (_, how) in values.items()]
    )
    before = Window.partitionBy(*partition).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *partition,
        "_bk",
        *[_AGG[how](f"_t_{name}").over(before).alias(f"_c_{name}") for name, (_, how) in values.items()],
    )
    joined = join_null_safe(b, carried, [*partition, "_bk"])
    within = Window.partitionBy(*partition, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined
    for name, (_, how) in values.items():
        inner = _AGG[how](f"_v_{name}").over(within)
        carry = F.col(f"_c_{name}")
        if how == "sum":
            combined = F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
        else:
            combined = F.greatest(carry, inner)
        out = out.withColumn(name, combined)
    drop = ["_bk"] + [f"_v_{n}" for n in values] + [f"_c_{n}" for n in values]
    return out.drop(*drop)


def row_number_within(
    df: DataFrame, partition: Sequence[str], bucket: Column, order: Sequence[str | Column], name: str = "rn"
) -> DataFrame:
    """``row_number()`` over ``partition`` in ``order``, computed in buckets as above."""
    return running(df, partition, bucket, order, {name: (F.lit(1).cast("long"), "sum")})


def number_rows(df: DataFrame, order: Sequence[str], name: str = "rn") -> DataFrame:
    """``row_number()`` over the whole table in ``order``. Rows are dealt to ranges of about equal size
    whatever the gaps between their values, and each range is numbered after the rows before it. The
    ranges are written once, so that their sizes and their rows agree."""
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    return row_number_within(ranges, [], F.col("_range"), order, name).drop("_range")
