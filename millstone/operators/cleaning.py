"""Row cleaning and small row selections over a labelled table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstone.functions.columns import all_present, seeded_hash


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all present: not NULL and, for floating columns, not NaN.
    A map-only filter that Catalyst pushes into the scan where it can."""
    return df.filter(all_present(df, cols))


def drop_duplicates(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Keep one row of each group of rows equal in ``cols`` (NULL equals NULL, NaN equals
    NaN): the one with the smallest ``key``, with its values unchanged.

    One shuffle on ``cols``; ``min_by`` aggregates partially before the shuffle, so a group
    holding a large share of the table collapses on the map side."""
    winner = F.min_by(F.struct(*[F.col(c) for c in df.columns]), F.col(key)).alias("row")
    return df.groupBy(*cols).agg(winner).select("row.*")


def first_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` rows first in ``order_by`` order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def sample_rows(df: DataFrame, key: str, n: int = 5, seed: int = 0) -> DataFrame:
    """Exactly ``n`` distinct rows without replacement, fixed by ``seed`` and the key alone,
    so any partitioning of the same input gives the same rows."""
    order = seeded_hash(seed, key)
    return df.withColumn("_order", order).orderBy("_order", key).limit(n).drop("_order")


def with_reasons(df: DataFrame, features: Sequence[str], label: str, key: str, impossible: Column) -> DataFrame:
    """Adds ``reasons`` not to train on a row, in alphabetical order: ``conflict`` (another row has the
    same features and another label), ``impossible`` (the given condition), ``missing`` (a value is
    NULL or NaN) and ``repeat`` (a row with a smaller key is equal). Only complete rows can repeat or
    contradict others.

    Equal rows are counted first, and only groups of two or more meet the table again."""
    complete = all_present(df, [*features, label])
    labelled = df.where(complete).groupBy(*features, label).agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n"))
    groups = (
        labelled.groupBy(*features)
        .agg(F.sum("_n").alias("_n"), F.map_from_entries(F.collect_list(F.struct(label, "_first"))).alias("_firsts"))
        .where("_n > 1")
        .drop("_n")
    )
    tests = {
        "conflict": complete & (F.size("_firsts") > 1),
        "impossible": impossible,
        "missing": ~complete,
        "repeat": complete & (F.col(key) > F.try_element_at("_firsts", F.col(label))),
    }
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    return df.join(groups, list(features), "left").select(*df.columns, reasons.alias("reasons"))
