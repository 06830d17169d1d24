"""Exact stratified splits and folds with a seeded order.

Rows are ordered inside their class by ``md5('<seed>:<key>')``. The rank of a row in that
order is computed in two levels so that no task ever holds a whole class:

1. each row gets a bucket from the leading hex digits of its hash;
2. rows are counted per (class, bucket) and the running count before each bucket is the
   offset of that bucket (a table of ``classes x buckets`` rows, not of data rows);
3. a row's rank is its bucket's offset plus its ``row_number`` inside (class, bucket).

The number of hex digits grows with the largest class, so buckets hold about
``ROWS_PER_BUCKET`` rows at any scale. The result equals a plain ``row_number`` over the
class, and does not depend on partitioning or file order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstone.functions.columns import seeded_hash

ROWS_PER_BUCKET = 200_000
BROADCAST_OFFSET_ROWS = 1 << 16


def class_counts(df: DataFrame, label: str) -> dict[str, int]:
    """Rows per class, collected to the driver: one row per class."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def hash_digits(largest_class: int) -> int:
    """Hex digits of the bucket so that a bucket holds about ROWS_PER_BUCKET rows."""
    if largest_class <= ROWS_PER_BUCKET:
        return 1
    return min(8, max(1, math.ceil(math.log(largest_class / ROWS_PER_BUCKET, 16))))


def seeded_class_rank(df: DataFrame, label: str, key: str, seed, counts: dict[str, int]) -> DataFrame:
    """Adds ``_rank``: 1-based position of the row inside its class in seeded order.
    ``counts`` are the rows per class, which size the buckets."""
    digits = hash_digits(max(counts.values()))
    hashed = df.withColumn("_h", seeded_hash(seed, key)).withColumn(
        "_b", F.conv(F.substring("_h", 1, digits), 16, 10).cast("int")
    )
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        hashed.groupBy(label, "_b")
        .count()
        .withColumn("_off", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    if (16**digits) * len(counts) <= BROADCAST_OFFSET_ROWS:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (
        hashed.join(offsets, [label, "_b"])
        .withColumn("_rank", F.col("_off") + F.row_number().over(within))
        .drop("_h", "_b", "_off")
    )


def split_quotas(counts: dict[str, int], test_size: float) -> dict[str, int]:
    """Train rows per class: ``n_test = ceil(test_size * n)`` and the ``n - n_test`` train rows
    are shared among classes by largest remainder, ties to the earlier label."""
    n = sum(counts.values())
    n_test = math.ceil(Fraction(str(test_size)) * n)
    n_train = n - n_test
    labels = sorted(counts)
    base = {c: counts[c] * n_train // n for c in labels}
    remainder = {c: counts[c] * n_train % n for c in labels}
    left = n_train - sum(base.values())
    for c in sorted(labels, key=lambda c: (-remainder[c], labels.index(c)))[:left]:
        base[c] += 1
    return base


def _lookup(mapping: dict, col: str) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), F.col(col))


def stratified_split(
    df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 10
) -> DataFrame:
    """Adds ``split`` ('train' or 'test') with exact per-class quotas; ``df`` must have no
    NULL label. Which rows go to test is fixed by ``seed`` and the keys."""
    counts = class_counts(df, label)
    if not counts:
        return df.withColumn("split", F.lit(None).cast("string"))
    quotas = split_quotas(counts, test_size)
    ranked = seeded_class_rank(df, label, key, seed, counts)
    split = F.when(F.col("_rank") <= _lookup(quotas, label), "train").otherwise("test")
    return ranked.withColumn("split", split).drop("_rank")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 10) -> DataFrame:
    """Adds ``fold`` in 0..k-1. Inside each class fold sizes differ by at most one; the
    classes start at staggered folds so overall fold sizes stay even too."""
    counts = class_counts(df, label)
    if not counts:
        return df.withColumn("fold", F.lit(None).cast("int"))
    start, offsets = 0, {}
    for c in sorted(counts):
        offsets[c] = start % k
        start += counts[c]
    ranked = seeded_class_rank(df, label, key, f"fold-{seed}", counts)
    fold = F.pmod(F.col("_rank") - 1 + _lookup(offsets, label), F.lit(k)).cast("int")
    return ranked.withColumn("fold", fold).drop("_rank")
