"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)`` that has another node to link to; the
    component is its smallest node.

    Rounds of two steps hang all neighbours of a node on the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars are left. Links never grow in number, and no
    node's neighbours meet in one task: minima are partial sums, and the joins can be split.
    """
    links = materialize(_downward(links))
    state = None
    while state != (state := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.filter("b > a").join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(_downward(larger))
        least = links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
        smaller = links.join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(_downward(smaller.union(least)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
