"""Join documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

Finding all documents that share enough n-grams with a given one is a search for T occurrences in
the inverted lists of its n-grams. ``matching_groups`` answers it by DivideSkip: short lists are merged
with a heap, and what occurs often enough there is looked up in the long lists by binary search.

The index is split so that no task needs all of it:

1. Equal sets are one class, searched for once.
2. In any fixed order of n-grams, a set's first ones, a fifth of it and one in ``EXTRA`` more, hold
   at least one in ``EXTRA`` that a similar set has among its first ones too. So each document can
   leave out almost that many, the commonest, and those that share fewer drop out. The order puts n-grams that many documents hold last,
   so common passages don't bring documents together.
3. Documents that share an early n-gram meet in the group of the smallest id among them. Large
   groups are cut into blocks, and every two blocks meet. Each group is searched as above.
4. Matches are reported as links to one document per connected set, never as all pairs.

Defined results: letters A-Z count as small; a text with fewer words than an n-gram has all of them as
its only n-gram; null texts and texts without words link with nothing. Rows that share a ``doc_id``
share a component; rows without one stay alone. Extra columns are ignored; an empty table gives an
empty result. Sets hold 64-bit hashes of n-grams, and equal sets are told by 128 bits.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.llm.components import connected_components
from millstone.llm.text import table
from millstone.sources.workspace import materialize

WORDS = 5
PERCENT = 80
#: Documents in a block of a large group.
BLOCK = 400
#: N-grams held by more than one in so many documents come last in the order.
COMMON = 1024
EXTRA = 25
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


class WordHashes(dict):
    """A hash of every word seen, forgotten when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The distinct hashes of all runs of ``WORDS`` words, in ascending order."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(codes) - WORDS + 1)
    mixed = np.full(n, min(len(codes), WORDS), np.uint64)
    for i, factor in enumerate(FACTORS[: len(codes)]):
        mixed += codes[i : i + n] * factor
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed * FACTORS[0]).view(np.int64))


def _common_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams held by several documents of a batch, with their number."""
    hashes = WordHashes()
    for batch in batches:
        sets = [shingle_set(text, hashes) for text in batch.column(0).to_pylist()]
        values, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.int64)]), return_counts=True)
        often = counts > max(2, len(sets) // (2 * COMMON))
        yield pa.RecordBatch.from_arrays([pa.array(values[often]), pa.array(counts[often])], ["shingle", "documents"])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """N-grams that more than one in ``COMMON`` documents hold. As a document has so many n-grams on
    average, there are at most ``COMMON`` times that many, whatever the number of documents."""
    least = max(3, docs.count() // COMMON)
    counted = docs.select("text").mapInArrow(_common_shingles, "shingle long, documents long")
    rows = counted.groupBy("shingle").agg(F.sum("documents").alias("n")).filter(F.col("n") >= least).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64))


def _first_shingles(batches: Iterable[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size, digest and first n-grams of every document's set."""
    hashes = WordHashes()
    for batch in batches:
        sizes, digests, first = [], [], []
        for text in batch.column(1).to_pylist():
            values = shingle_set(text, hashes)
            sizes.append(len(values))
            digests.append(hashlib.blake2b(values, digest_size=16).digest() if len(values) else None)
            if len(common) and len(values):
                last = common[np.minimum(np.searchsorted(common, values), len(common) - 1)] == values
                values = np.concatenate([values[~last], values[last]])
            first.append(values[: len(values) - -(-PERCENT * len(values) // 100) + 1 + len(values) // EXTRA])
        ends = np.cumsum([0, *map(len, first)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*first, np.zeros(0, np.int64)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists],
            ["doc_id", "copy", "n_shingles", "digest", "first"],
        )


def matching_groups(sets: list[np.ndarray]) -> list[int]:
    """For each set, the smallest position in its connected group of similar sets.

    Sets are taken by size, smallest first, and look for partners among the larger ones. Sets that
    are known to be connected are not compared again."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = [len(sets[i]) for i in order]
    values = np.concatenate([sets[i] for i in order])
    holders = np.repeat(np.arange(len(order)), sizes)
    by_value = np.argsort(values, kind="stable")
    values, holders = values[by_value], holders[by_value]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    lengths = np.diff(np.append(starts, len(values)))
    keys = values[starts]
    for q, i in enumerate(order[:-1]):
        places = np.searchsorted(keys, sets[i])
        places = places[lengths[places] > 1]
        needed = -(-2 * PERCENT * sizes[q] // (100 + PERCENT))
        if len(places) < needed:
            continue
        places = places[np.argsort(lengths[places], kind="stable")]
        lists = [holders[starts[p] : starts[p] + lengths[p]].tolist() for p in places]
        n_long = min(needed - 1, int(needed / (0.01 * math.log(len(lists[-1])) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        for other, run in groupby(heapq.merge(*short)):
            if other <= q or root(order[other]) == root(i):
                continue
            shared = sum(1 for _ in run)
            if shared < needed - n_long:
                continue
            for entries in long:
                at = bisect_left(entries, other)
                shared += at < len(entries) and entries[at] == other
            if 100 * shared >= PERCENT * (sizes[q] + sizes[other] - shared):
                a, b = sorted((root(i), root(order[other])))
                parent[b] = a
    return [root(i) for i in range(len(sets))]


def _links(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between similar documents of each group; the rows of a group follow each other."""
    hashes = WordHashes()
    rows = (row for part in parts for row in zip(part["group"], part["doc_id"], part["text"]))
    for _, group in groupby(rows, key=lambda row: row[0]):
        members = sorted(((doc_id, shingle_set(text, hashes)) for _, doc_id, text in group), key=lambda row: row[0])
        ids, sets = zip(*members)
        if len(ids) > 1:
            groups = matching_groups(list(sets))
            found = [(ids[i], ids[g]) for i, g in enumerate(groups) if i != g]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])


def similar_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect similar documents; ``classes`` has one document of each class."""
    same = Window.partitionBy("shingle")
    holders = F.count(F.lit(1)).over(same)
    shared = materialize(
        classes.select("doc_id", "n_shingles", F.explode("first").alias("shingle"))
        .withColumn("holders", holders)
        .filter("holders > 1")
    )
    # Similar sets share more than ``spare`` of these n-grams; the smaller one has at least PERCENT of
    # the larger one's size. They still meet at the rarest when each leaves out its ``spare`` commonest.
    spare = F.floor(F.col("n_shingles") * PERCENT / (100 * EXTRA))
    commonest = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    met = materialize(
        shared.withColumn("place", F.row_number().over(commonest))
        .filter(F.col("place") > spare)
        .select("doc_id", F.min("doc_id").over(same).alias("meets"), holders.alias("holders"))
        .filter("holders > 1")
        .select("meets", "doc_id")
        .distinct()
    )
    blocks = met.groupBy("meets").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).filter("blocks > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != own)
    pairs = F.transform(others, lambda other: F.struct("meets", F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    alone = F.array(F.struct("meets", F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y")))
    groups = (
        met.join(blocks, "meets", "left")
        .select("doc_id", F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(alone)).alias("group"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.xxhash64("group")).alias("groups"))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    members = docs.select("doc_id", "text").join(groups.hint("merge"), "doc_id").select(F.explode("groups").alias("group"), "doc_id", "text")
    return members.repartition("group").sortWithinPartitions("group").mapInPandas(_links, f"a {kind}, b {kind}")


def _judged(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, n_shingles, digest, least, component_id`` of every document: ``copy`` is a hash of its
    text, and ``least`` the smallest id with an equal set."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    common = common_shingles(texts)
    found = materialize(
        texts.withColumn("copy", F.xxhash64("text")).mapInArrow(
            lambda batches: _first_shingles(batches, common),
            f"doc_id {kind}, copy long, n_shingles long, digest binary, first array<long>",
        )
    )
    least = found.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("least"))
    least = materialize(least)
    classes = found.join(least.select("digest", F.col("least").alias("doc_id")), ["digest", "doc_id"])
    linked = connected_components(similar_links(texts, classes))
    return (
        found.select("doc_id", "copy", "n_shingles", "digest")
        .join(least, "digest", "left")
        .join(linked, F.col("least") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "least", "doc_id"))
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document."""
    return _judged(docs).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that resemble one with a smaller id, directly or over others.

    Rows without an id all stay. Of rows that share an id, those with equal sets are one document. Where
    their sets differ, links don't tell which of them is meant, so only sets that a smaller id has too go."""
    same_id, same_set = Window.partitionBy("doc_id"), Window.partitionBy("doc_id", "digest")
    digest = F.coalesce("digest", F.lit(b""))
    repeated = (
        _judged(docs.filter("doc_id is not null"))
        .withColumn("several", F.min(digest).over(same_id) != F.max(digest).over(same_id))
        .withColumn("kept", F.min("copy").over(same_set))
        .filter("copy <> kept or least < doc_id or (not several and component_id <> doc_id)")
        .select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"))
        .distinct()
    )
    named = docs.filter("doc_id is not null").withColumn("_text", F.xxhash64("text"))
    left = named.join(repeated, (F.col("doc_id") == F.col("_id")) & (F.col("_text") == F.col("_copy")), "left_anti")
    return left.dropDuplicates(["doc_id", "_text"]).drop("_text").unionByName(docs.filter("doc_id is null"))


def document_components(spark: SparkSession, source: str) -> DataFrame:
    """Which documents are near copies of one another, over links of similar pairs."""
    return similar_documents(table(spark, source, "documents"))
