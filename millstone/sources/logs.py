"""Append-only tables that a rerun never fills twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.sources.workspace import materialize, path_has_data

#: The partition column of a log: the UTC day of a row's time.
DAY = "log_day"


def append_new(df: DataFrame, path: str, keys: Sequence[str], time: str) -> DataFrame:
    """Appends the rows of ``df`` whose ``keys`` are not yet in the log at ``path`` and returns all rows of
    ``df``. Rerunning with the same input appends nothing.

    The log is partitioned by the day of the column ``time``, which is one of the keys. Known keys are
    read only from days that the new rows touch, and there only from files whose times reach into theirs."""
    spark = df.sparkSession
    rows = materialize(df.withColumn(DAY, F.to_date(time)))
    fresh = rows
    if path_has_data(spark, path):
        touched = rows.groupBy(DAY).agg(F.min(time).alias("lo"), F.max(time).alias("hi")).collect()
        dated = [day for day in touched if day[DAY] is not None]
        near = F.lit(False)
        if dated:
            between = F.col(time).between(min(day["lo"] for day in dated), max(day["hi"] for day in dated))
            near = F.col(DAY).isin([day[DAY] for day in dated]) & between
        if len(dated) < len(touched):
            near = near | F.col(DAY).isNull()
        known = spark.read.schema(rows.schema).parquet(path).where(near).select(*keys)
        fresh = rows.join(known, [rows[k].eqNullSafe(known[k]) for k in keys], "left_anti")
    fresh.write.mode("append").partitionBy(DAY).parquet(path)
    return rows.drop(DAY)
