"""Label dictionaries, feature vectors and standardisation.

Fitted state here is small and fixed in size (one entry per class or per feature), so it is
collected once and applied as literals inside a single projection: no join, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, IntegerType

# A label dictionary larger than this is not a class list; refuse to inline it.
MAX_CLASSES = 10_000


def sorted_labels(df: DataFrame, label: str) -> list[str]:
    """Distinct non-NULL labels in ascending code-point order."""
    labels = [r[0] for r in df.select(label).where(F.col(label).isNotNull()).distinct().limit(MAX_CLASSES + 1).collect()]
    if len(labels) > MAX_CLASSES:
        raise ValueError(f"column {label} has more than {MAX_CLASSES} distinct values")
    # Python orders str by code point, which is the order of the dictionary.
    return sorted(labels)


def fit_label_index(df: DataFrame, label: str) -> DataFrame:
    """The label dictionary ``(label, label_index)``, indices 0.. in sorted label order."""
    spark = df.sparkSession
    labels = sorted_labels(df, label)
    schema = StructType([StructField("label", StringType()), StructField("label_index", IntegerType())])
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], schema)


def _dictionary(index: DataFrame) -> list[tuple[str, int]]:
    rows = index.select("label", "label_index").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError("label dictionary too large to inline")
    return [(r[0], r[1]) for r in rows]


def _map(pairs) -> Column:
    items = []
    for k, v in pairs:
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def encode_labels(df: DataFrame, label: str, index: DataFrame, out: str = "label_index") -> DataFrame:
    """Adds the label's index; labels missing from the dictionary get NULL."""
    pairs = _dictionary(index)
    return df.withColumn(out, F.try_element_at(_map(pairs), F.col(label)).cast("int"))


def decode_labels(df: DataFrame, index_col: str, index: DataFrame, out: str = "label") -> DataFrame:
    """Adds the label for an index; indices outside the dictionary give NULL."""
    pairs = [(i, lab) for lab, i in _dictionary(index)]
    return df.withColumn(out, F.try_element_at(_map(pairs), F.col(index_col).cast("int")))


def positive_label(df: DataFrame, label: str) -> str:
    """The positive class of a binary task: the second label in sorted order."""
    labels = sorted_labels(df, label)
    if len(labels) < 2:
        raise ValueError(f"column {label} needs two classes, found {labels}")
    return labels[1]


def binarize_label(df: DataFrame, label: str, positive: str, out: str = "is_positive") -> DataFrame:
    """1 when the label equals ``positive``, 0 for any other label, NULL for a NULL label."""
    return df.withColumn(out, (F.col(label) == F.lit(positive)).cast("int"))


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Packs the ordered ``cols`` into one ``array<double>`` column."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


SCALER_SCHEMA = StructType(
    [
        StructField("feature", StringType()),
        StructField("n", LongType()),
        StructField("mean", DoubleType()),
        StructField("scale", DoubleType()),
    ]
)


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per feature: rows used, mean and population standard deviation (scale 1 when it is 0).
    One aggregation pass over all features."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols):
        sd = row[f"s{i}"]
        scale = 1.0 if sd is None or sd == 0.0 else float(sd)
        out.append((c, int(row[f"n{i}"]), row[f"m{i}"], scale))
    return train.sparkSession.createDataFrame(out, SCALER_SCHEMA)


def scaler_values(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted statistics as values: one entry per feature."""
    rows = stats.select("feature", "mean", "scale").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError("scaler statistics too large to inline")
    return {r[0]: (r[1], r[2]) for r in rows}


def apply_scaler(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Replaces each fitted feature by ``(x - mean) / scale`` as a double."""
    values = scaler_values(stats)
    cols = []
    for c in df.columns:
        if c in values:
            mean, scale = values[c]
            mean = 0.0 if mean is None else mean
            cols.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
