"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed shuffled order, repeated up to
``max_epochs`` times. A document's virtual finish time is the number of words its source has
sent when it ends, divided by the source's target. Taking documents in order of finish time
until the total budget is used up serves every source in proportion to its target.

No task holds a whole source: positions come from running sums over ranges of the shuffled
order, and the cut-off from totals over ranges of finish time, of which only the range that
crosses the budget is sorted.

Defined results: a null text counts no words; documents without words take nothing; null is a
source of its own, ordered last; equal rows (same id, source and size) are taken or left together;
an empty table gives an empty result. Other columns of the input are not looked at.
The number of sources is taken to be a matter of configuration (one task ranks them).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.functions.windows import join_null_safe, running
from millstone.llm.text import table, word_count
from millstone.sources.workspace import materialize


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """``source, source_size, target``: the total of all sizes shared by weight. A target stops at
    ``max_epochs`` times its source's size; what is left over is shared again by weight.

    Sources are ranked by the share per weight at which they stop. Walking up that order, a source
    stops if the rest of the budget, shared over the rest of the weights, would exceed its limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    totals = sizes.groupBy("source").agg(F.sum("total").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)
    )
    limit = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = totals.withColumn(
        "share",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    ).withColumn("stops", limit <= F.col("share") * F.col("weight"))
    share = F.first(F.when(~F.col("stops"), F.col("share")), ignorenulls=True).over(everything)
    return shared.select(
        "source", "source_size", F.when(F.col("stops"), limit).otherwise(share * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 20,
) -> DataFrame:
    """One row per distinct ``doc_id, source, size`` of ``docs`` with ``rows`` (how many equal rows
    there are), ``source_size``, ``target`` and ``times``: how often the mix takes the document."""
    sizes = materialize(
        docs.select("doc_id", "source", size.cast("long").alias("size"))
        .groupBy("doc_id", "source", "size")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("total", F.col("size") * F.col("rows"))
    )
    n = sizes.count()
    ranges = max(1, math.isqrt(n))
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    queued = running(
        sizes.withColumn("draw", draw),
        ["source"],
        F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * ranges),
        ["draw", "doc_id"],
        {"sent": (F.col("total"), "sum")},
    )
    queued = materialize(join_null_safe(queued, source_targets(sizes, weights, max_epochs), ["source"]))

    def finish(epoch: Column) -> Column:
        time = (epoch * F.col("source_size") + F.col("sent")) / F.nullif("target", F.lit(0.0))
        return F.struct(F.coalesce(time, F.lit(0.0)).alias("time"), "draw", "doc_id", F.col("source").isNull(), "source")

    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    copies = queued.select("total", F.explode(F.transform(epochs, finish)).alias("finish")).withColumn(
        "range", F.floor(F.col("finish.time") * ranges)
    )
    budget = sizes.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (
        copies.groupBy("range")
        .agg(F.sum("total").alias("total"))
        .withColumn("upto", F.sum("total").over(upto))
        .filter(F.col("upto") > budget)
        .orderBy("range")
        .first()
    )
    if crossing is None:
        taken = F.lit(max_epochs)
    else:
        # The first copy that no longer fits into the budget ends the mix.
        inside = Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, 0)
        end = (
            copies.filter(F.col("range") == crossing["range"])
            .withColumn("upto", F.sum("total").over(inside) + (crossing["upto"] - crossing["total"]))
            .filter(F.col("upto") > budget)
            .agg(F.min("finish").alias("end"))
        )
        queued = queued.withColumn("end", end.scalar())
        taken = F.size(F.filter(F.transform(epochs, finish), lambda f: f < F.col("end")))
    times = F.when(F.col("size") > 0, taken).otherwise(0)
    return queued.select("doc_id", "source", "size", "rows", "source_size", "target", times.alias("times"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it was taken."""
    size = word_count(F.col("text"))
    times = mix_sources(docs, size, **options).filter("times > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "times"
    )
    keyed = docs.withColumn("_n", size)
    return keyed.join(
        times,
        keyed["doc_id"].eqNullSafe(times["_id"])
        & keyed["source"].eqNullSafe(times["_source"])
        & (keyed["_n"] == times["_size"]),
    ).select(F.explode(F.array_repeat(F.struct(*[docs[c] for c in docs.columns]), F.col("times"))).alias("doc")).select("doc.*")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    mix = mix_sources(table(spark, source, "documents"), word_count(F.col("text")))
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("times")).alias("taken"),
        F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))).alias("copy"),
    ).drop("copy")
