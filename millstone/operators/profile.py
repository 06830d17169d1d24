"""Profiles of a raw labelled table: the tables behind the usual EDA figures.

NaN counts as missing everywhere, like NULL. Every profile is one aggregation pass over the
table (plus one small pass where it needs fitted bounds): features are unpivoted into
``(feature, value)`` rows and aggregated with partial (map-side) aggregation, so the shuffle
carries aggregation buffers, not rows.

Exact quartiles come from ``millstone.operators.quantiles`` (distributed order statistics);
``approx_quartiles`` gives fixed-size sketches in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from millstone.functions.columns import present_value
from millstone.operators.cleaning import drop_duplicates, drop_missing
from millstone.operators.features import sorted_labels
from millstone.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``(feature, value)``: one row per input row and feature, value as
    a double with NaN turned into NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    wide = df.select(*keep, *[present_value(c, types[c]).alias(c) for c in cols])
    return wide.unpivot(list(keep), list(cols), "feature", "value")


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position (1-based), SQL type name, present values; and the row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        present = c.isNotNull() & ~F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNotNull()
        aggs.append(F.count_if(present).alias(f"c{i}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
            F.col("_n").alias("n_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _moments(value: Column) -> list[Column]:
    return [
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def _quartiles(long: DataFrame, groups: Sequence[str]) -> DataFrame:
    return exact_quantiles(long, groups, "value", QUARTILES, ["q1", "median", "q3"]).drop("m")


def numeric_columns(df: DataFrame) -> DataFrame:
    """The columns declared with a numeric type, in table order."""
    return df.drop(*[f.name for f in df.schema if not isinstance(f.dataType, NumericType)])


def describe(df: DataFrame, cols: Sequence[str], quartiles: DataFrame | None = None) -> DataFrame:
    """Per feature over its present values: count, mean, sample std, min, quartiles (linear
    interpolation), max; and the table's row count ``n_rows``. Statistics are NULL for a
    feature without present values. ``quartiles`` takes a ``quartile_table`` that is known already."""
    long = long_values(df, cols)
    quartiles = quartiles or _quartiles(long, ["feature"])
    stats = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n_rows"), *_moments(F.col("value")))
    return stats.join(quartiles, "feature", "left").select(
        "feature", "n_rows", F.col("count").alias("non_null"), "count", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def class_describe(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """``describe`` inside each class; rows without a label are left out."""
    long = long_values(df.where(F.col(label).isNotNull()), cols, [label])
    stats = long.groupBy(label, "feature").agg(*_moments(F.col("value")))
    return stats.join(_quartiles(long, [label, "feature"]), [label, "feature"], "left").select(
        label, "feature", "count", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles within a rank error of ``m / accuracy`` from fixed-size sketches, with the
    exact count of present values."""
    long = long_values(df, cols)
    q = F.col("_q")
    return (
        long.groupBy("feature")
        .agg(F.count("value").alias("count"), F.percentile_approx("value", QUARTILES, accuracy).alias("_q"))
        .select("feature", "count", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"))
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per label (NULL as its own label) and their share of the table."""
    # The grouped counts hold one row per label, so a window over all of them is small.
    total = F.sum("rows").over(Window.partitionBy())
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / total)


def feature_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Min and max of each feature's present values (one aggregation, one row to the driver);
    a constant feature is widened by 0.5 each way. Features with no value are left out."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        v = present_value(c, types[c])
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    bounds = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        bounds[c] = (float(lo), float(hi))
    return bounds


def _bin_expr(value: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin of ``value`` over [lo, hi], the maximum in the last bin; NULL for a
    missing value (``least`` would otherwise skip the NULL and give the last bin)."""
    width = (hi - lo) / bins
    raw = F.least(F.lit(bins - 1), F.floor((value - F.lit(lo)) / F.lit(width))).cast("int")
    return F.when(value.isNotNull(), raw)


def _bin_of(feature: Column, value: Column, bounds: dict[str, tuple[float, float]], bins: int) -> Column:
    expr = None
    for c, (lo, hi) in bounds.items():
        b = _bin_expr(value, lo, hi, bins)
        expr = F.when(feature == F.lit(c), b) if expr is None else expr.when(feature == F.lit(c), b)
    return expr


def _bin_grid(spark, bounds: dict[str, tuple[float, float]], bins: int, groups: list | None, label: str | None) -> DataFrame:
    rows = []
    for c, (lo, hi) in bounds.items():
        width = (hi - lo) / bins
        for b in range(bins):
            lower, upper = lo + b * width, lo + (b + 1) * width
            for g in groups if groups is not None else [None]:
                rows.append((c, g, b, lower, upper))
    schema = f"feature string, {label or '_g'} string, bin int, lower double, upper double"
    return spark.createDataFrame(rows, schema)


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 30, label: str | None = None) -> DataFrame:
    """Equal-width histograms of each feature over its own [min, max], the maximum in the
    last bin, empty bins kept. With ``label``: per class on edges shared by all classes, rows
    without a label left out."""
    base = df.where(F.col(label).isNotNull()) if label else df
    bounds = feature_bounds(base, cols)
    keep = [label] if label else []
    long = long_values(base, cols, keep).where(F.col("value").isNotNull())
    long = long.where(F.col("feature").isin(list(bounds)))
    counts = long.groupBy(*keep, "feature", _bin_of(F.col("feature"), F.col("value"), bounds, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    groups = None
    if label:
        groups = sorted_labels(base, label)
    grid = _bin_grid(df.sparkSession, bounds, bins, groups, label)
    on = ["feature", "bin"] + keep
    out = grid.join(counts, on, "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    if label:
        return out.select("feature", label, "bin", "lower", "upper", "count")
    return out.select("feature", "bin", "lower", "upper", "count")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of features over rows where both are present, in one
    aggregation pass; NULL with fewer than two such rows or when either column is constant on
    them (the running-moment variances are exactly 0 for a constant)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    wide = df.select(*[present_value(c, types[c]).alias(c) for c in cols])
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = F.col(cols[i]), F.col(cols[j])
        both = a.isNotNull() & b.isNotNull()
        aggs += [
            F.count_if(both).alias(f"n_{i}_{j}"),
            F.covar_pop(a, b).alias(f"c_{i}_{j}"),
            F.var_pop(F.when(both, a)).alias(f"va_{i}_{j}"),
            F.var_pop(F.when(both, b)).alias(f"vb_{i}_{j}"),
        ]
    row = wide.agg(*aggs)
    entries = []
    for i in range(len(cols)):
        for j in range(len(cols)):
            lo, hi = min(i, j), max(i, j)
            n, va, vb = F.col(f"n_{lo}_{hi}"), F.col(f"va_{lo}_{hi}"), F.col(f"vb_{lo}_{hi}")
            defined = (n >= 2) & (va > 0) & (vb > 0)
            if i == j:
                # A feature against itself is exactly 1 whenever r is defined.
                r = F.when(defined, F.lit(1.0))
            else:
                raw = F.col(f"c_{lo}_{hi}") / F.sqrt(va * vb)
                r = F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw)))
            entries.append(
                F.struct(
                    F.lit(cols[i]).alias("feature_a"),
                    F.lit(cols[j]).alias("feature_b"),
                    n.cast("long").alias("n"),
                    r.alias("r"),
                )
            )
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def quartile_table(df: DataFrame, cols: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Per feature: q1, median, q3, iqr and the two fences."""
    long = long_values(df, cols)
    return (
        _quartiles(long, ["feature"])
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower_fence", F.col("q1") - F.lit(whis) * F.col("iqr"))
        .withColumn("upper_fence", F.col("q3") + F.lit(whis) * F.col("iqr"))
    )


def box_stats(df: DataFrame, cols: Sequence[str], whis: float = 1.5, quartiles: DataFrame | None = None) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values inside the fences, and outlier counts.
    The quartile table (one row per feature) is broadcast into the second pass. A feature without
    values keeps its row, with no outliers and NULL for the rest."""
    fences = quartiles or quartile_table(df, cols, whis)
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    long = long_values(df, cols).where(F.col("value").isNotNull())
    inside = F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))
    agg = long.join(F.broadcast(fences.select("feature", "lower_fence", "upper_fence")), "feature").groupBy("feature").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return every.join(fences, "feature", "left").join(agg, "feature", "left").select(
        "feature", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.coalesce("n_outliers", F.lit(0)).alias("n_outliers"),
    )


def outlier_values(df: DataFrame, cols: Sequence[str], key: str, whis: float = 1.5) -> DataFrame:
    """Each present value strictly outside its feature's fences, with both fences."""
    fences = quartile_table(df, cols, whis).select("feature", "lower_fence", "upper_fence")
    long = long_values(df, cols, [key]).where(F.col("value").isNotNull())
    outside = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    return long.join(F.broadcast(fences), "feature").where(outside).select(
        key, "feature", "value", "lower_fence", "upper_fence"
    )


def pair_density(df: DataFrame, cols: Sequence[str], label: str, bins: int = 10) -> DataFrame:
    """Per class, the joint 2-D histogram of each feature pair a < b over rows where both are
    present; only non-empty cells. Every row emits one entry per pair, which the partial
    aggregation folds right away."""
    labelled = df.where(F.col(label).isNotNull())
    bounds = feature_bounds(labelled, cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    binned = labelled.select(
        label,
        *[
            (_bin_expr(present_value(c, types[c]), *bounds[c], bins) if c in bounds else F.lit(None).cast("int")).alias(c)
            for c in cols
        ],
    )
    pairs = [
        F.struct(F.lit(cols[i]).alias("feature_a"), F.lit(cols[j]).alias("feature_b"), F.col(cols[i]).alias("bin_a"), F.col(cols[j]).alias("bin_b"))
        for i in range(len(cols))
        for j in range(i + 1, len(cols))
    ]
    exploded = binned.select(label, F.explode(F.array(*pairs)).alias("p")).select(label, "p.*")
    return (
        exploded.where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
        .groupBy("feature_a", "feature_b", label, "bin_a", "bin_b")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def cleaning_report(raw: DataFrame, cols: Sequence[str], label: str, key: str, prepared: DataFrame) -> DataFrame:
    """Rows and rows per class at each stage: loaded, complete, deduplicated, train, test.
    One column per class, named by the lower-cased label."""
    complete = drop_missing(raw, [*cols, label])
    dedup = drop_duplicates(complete, [*cols, label], key)
    stages = (
        raw.select(F.lit("loaded").alias("stage"), label)
        .unionByName(complete.select(F.lit("complete").alias("stage"), label))
        .unionByName(dedup.select(F.lit("deduplicated").alias("stage"), label))
        .unionByName(prepared.select(F.col("split").alias("stage"), label))
    )
    labels = sorted_labels(raw, label)
    per_class = [F.count_if(F.col(label) == F.lit(c)).alias(c.lower()) for c in labels]
    return stages.groupBy("stage").agg(F.count(F.lit(1)).alias("rows"), *per_class)
