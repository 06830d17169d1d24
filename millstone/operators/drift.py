"""Distribution shift between training rows and the rows a model is asked to score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Share given to an empty bin so that the index stays finite.
EMPTY_SHARE = 1e-4


def decile_edges(reference: DataFrame, cols: Sequence[str], bins: int = 10, accuracy: int = 10_000) -> dict[str, list[float]]:
    """Inner bin edges per feature at the reference quantiles 1/bins .. (bins-1)/bins, from
    fixed-size sketches in one pass (``bins - 1`` numbers per feature reach the driver)."""
    probs = [i / bins for i in range(1, bins)]
    row = reference.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in cols]).first()
    return {c: sorted(set(row[c] or [])) for c in cols}


def _bin(value: Column, edges: list[float]) -> Column:
    """Index of the bin holding ``value``: the number of edges at or below it."""
    expr = F.lit(0)
    for e in edges:
        expr = expr + F.when(value >= F.lit(e), 1).otherwise(0)
    return expr


def binned_long(df: DataFrame, cols: Sequence[str], edges: dict[str, list[float]], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus (feature, bin) for every present feature value."""
    entries = [F.struct(F.lit(c).alias("feature"), _bin(F.col(c).cast("double"), edges[c]).alias("bin"), F.col(c).alias("_v")) for c in cols]
    return (
        df.select(*keep, F.explode(F.array(*entries)).alias("e"))
        .select(*keep, "e.feature", "e.bin", "e._v")
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .drop("_v")
    )


def population_stability(
    reference: DataFrame, current: DataFrame, cols: Sequence[str], by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Per ``by`` group and feature: the population stability index
    ``sum((c - r) * ln(c / r))`` over decile bins of the reference, with the current rows'
    count. The reference distribution is a table of ``features x bins`` rows, broadcast. A group's
    few bin counts are kept together, so the current rows are read and binned once."""
    edges = decile_edges(reference, cols, bins)
    ref = binned_long(reference, cols, edges, []).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("_rn"))
    ref = ref.withColumn("ref_share", F.col("_rn") / F.sum("_rn").over(Window.partitionBy("feature")))
    grid = ref.select("feature", "bin", "ref_share")
    cur = binned_long(current, cols, edges, by).groupBy(*by, "feature", "bin").agg(F.count(F.lit(1)).alias("_cn"))
    counts = F.map_from_entries(F.collect_list(F.struct("bin", "_cn")))
    groups = cur.groupBy(*by, "feature").agg(F.sum("_cn").alias("n"), counts.alias("_counts"))
    # Every (group, feature) against every reference bin of that feature, empty bins included.
    full = groups.join(F.broadcast(grid), "feature")
    c = F.greatest(F.coalesce(F.try_element_at("_counts", F.col("bin")), F.lit(0)) / F.col("n"), F.lit(EMPTY_SHARE))
    r = F.greatest(F.col("ref_share"), F.lit(EMPTY_SHARE))
    return full.groupBy(*by, "feature", "n").agg(F.sum((c - r) * F.log(c / r)).alias("psi"))

