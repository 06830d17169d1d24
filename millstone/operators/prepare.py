"""The preparation pipeline: clean, split, fit the scaler on train, scale both splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from millstone.operators.cleaning import drop_duplicates, drop_missing
from millstone.operators.features import apply_scaler, fit_label_index, fit_scaler
from millstone.operators.splitting import stratified_split
from millstone.sources.workspace import materialize


@dataclass
class Prepared:
    rows: DataFrame  # key, split, scaled features, label
    scaler: DataFrame  # feature, n, mean, scale
    labels: DataFrame  # label, label_index


def validate_schema(df: DataFrame, features: Sequence[str], label: str) -> None:
    """Numeric features, a string label, and the label as the last column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in [*features, label] if c not in types]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    not_numeric = [c for c in features if not isinstance(types[c], NumericType)]
    if not_numeric:
        raise ValueError(f"features must be numeric: {not_numeric}")
    if not isinstance(types[label], StringType):
        raise ValueError(f"label {label} must be a string column")
    if df.columns[-1] != label:
        raise ValueError(f"label {label} must be the last column")


def clean(df: DataFrame, features: Sequence[str], label: str, key: str) -> DataFrame:
    """Rows with every feature and the label present; of rows equal in all of them, the one
    with the smallest key."""
    cols = [*features, label]
    return drop_duplicates(drop_missing(df, cols), cols, key)


def prepare(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    test_size: float = 0.2,
    seed: int = 10,
) -> Prepared:
    """Clean, split per class with exact quotas, and standardise on train statistics.

    The cleaned rows are checkpointed to the shared checkpoint folder: the split counts them
    and then ranks them, and both must see the same rows without redoing the dedupe. The
    split rows are checkpointed too, since the scaler fit and the output both read them."""
    validate_schema(df, features, label)
    cleaned = materialize(clean(df, features, label, key))
    # The split rows feed both the train statistics and the output; write them once so the
    # ranking shuffles run once.
    split = materialize(stratified_split(cleaned, label, key, test_size, seed))
    scaler = fit_scaler(split.where(F.col("split") == "train"), features)
    rows = apply_scaler(split, scaler).select(key, "split", *features, label)
    return Prepared(rows=rows, scaler=scaler, labels=fit_label_index(cleaned, label))
