"""Show how document filters interact: what each removes alone, after others, and on average.

One pass over the bytes of all texts gives what the filters ask for. A transducer with two states,
outside and inside a word, says for each byte whether a word begins or ends there and whether the
byte starts a code point or is a capital or a symbol. The state after a byte depends on that byte
alone, so two table lookups run it over a whole block at once. The words it finds go into a hash
table, which compares the bytes of words that meet there, so distinct words are counted exactly.

A text's failed filters are a short string of letters. Texts are counted by that string and their
part, and only these few counts go through all orders of the filters.

Filters, by letter: A fails texts of under 200 words, B those with less than half as many distinct
words as words, C those with over 2% capitals A-Z, D those with a character of ``SYMBOLS``, and E
those that a document with a smaller id has too.

Defined results: a null text is empty; a null part is the empty string; rows that share the smallest
id of a text all pass E; a row without an id fails E if any row with an id has its text; several
labels of one document count as one that is good, or toxic, if any is. Extra columns are ignored; an
empty table gives an empty result. Texts are read in slices that end between words, so memory grows
only with the longest word and the number of distinct words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.llm.text import table
from millstone.sources.workspace import materialize

SYMBOLS = "#$%&*|"
SPACES = b" \t\n\v\f\r"
SPACE = re.compile(rb"[ \t-\r]")
#: Follows each text. No text holds this byte, as UTF-8 has no use for it.
BREAK = b"\xff"
INSIDE, BEGINS, ENDS, POINT, CAPITAL, SYMBOL = (1 << i for i in range(6))
BLOCK_BYTES = 1 << 20
COUNTS = ("n_words", "n_distinct", "n_points", "n_capitals", "n_symbols")
FILTERS = "ABCDE"
#: Keeps the first n of 8 bytes that were read as a little-endian number.
KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def transducer() -> np.ndarray:
    """What happens at each byte, outside a word (first 256 entries) and inside one (the others)."""
    outside, inside = np.zeros((2, 256), np.uint8)
    for byte in range(BREAK[0]):
        seen = POINT * (byte & 0xC0 != 0x80) | CAPITAL * (65 <= byte <= 90) | SYMBOL * (chr(byte) in SYMBOLS)
        in_word = byte not in SPACES
        outside[byte] = seen | in_word * (INSIDE | BEGINS)
        inside[byte] = seen | (INSIDE if in_word else ENDS)
    inside[BREAK[0]] = ENDS
    return np.concatenate([outside, inside])


EVENTS = transducer()


def first_occurrences(raw: bytes, owner: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """True for each word that is the first of its kind to enter the hash table. Words are the same
    if their owner and all their bytes are.

    The first, middle and last eight bytes make the hash, and settle the comparison of words of up to
    24 bytes. All words take a step at once: a free slot goes to one of those that want it, the others
    compare themselves with it and move on if they differ."""
    eights = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    beyond, keep = np.maximum(lengths - 8, 0), KEEP[np.minimum(lengths, 8)]
    pieces = [eights[begins + shift] & keep for shift in (0, beyond // 2, beyond)]
    code = owner.astype(np.uint64) * MIX + lengths.astype(np.uint64)
    for piece in pieces:
        code = (code ^ piece) * MIX
        code ^= code >> np.uint64(29)
    last = (1 << int(2 * len(begins)).bit_length()) - 1
    slot, table = (code & np.uint64(last)).astype(np.int64), np.full(last + 1, -1)
    first, left = np.zeros(len(begins), bool), np.arange(len(begins))
    while len(left):
        wanted = slot[left]
        free = table[wanted] < 0
        table[wanted[free]] = left[free]
        holder = table[wanted]
        first[holder[free]] = True
        same = (code[left] == code[holder]) & (owner[left] == owner[holder]) & (lengths[left] == lengths[holder])
        for piece in pieces:
            same &= piece[left] == piece[holder]
        for i in np.flatnonzero(same & (lengths[left] > 24) & (left != holder)):
            (a, b), n = begins[[left[i], holder[i]]].tolist(), int(lengths[left[i]])
            same[i] = raw[a : a + n] == raw[b : b + n]
        left = left[~same]
        slot[left] = (slot[left] + 1) & last
    return first


def scan(texts: list[bytes]) -> tuple[np.ndarray, Callable[[], list[bytes]]]:
    """``COUNTS`` of every text, a row each, and a function that lists all their distinct words."""
    raw = BREAK.join(texts) + BREAK * 8
    flat = np.frombuffer(raw, np.uint8)
    state = np.zeros(len(flat), np.uint16)
    state[1:] = EVENTS[flat[:-1]] & INSIDE
    events = EVENTS[(state << 8) | flat]
    starts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    total = lambda event: np.add.reduceat(events & event > 0, starts, dtype=np.int64)
    n_words = total(BEGINS)
    begins, owner = np.flatnonzero(events & BEGINS), np.repeat(np.arange(len(texts)), n_words)
    ends = np.flatnonzero(events & ENDS)
    first = first_occurrences(raw, owner, begins, ends - begins)
    distinct = np.bincount(owner[first], minlength=len(texts))
    counts = np.stack([n_words, distinct, total(POINT), total(CAPITAL), total(SYMBOL)], 1)
    return counts, lambda: [raw[a:b] for a, b in zip(begins[first].tolist(), ends[first].tolist())]


def scan_long(text: bytes) -> np.ndarray:
    """``COUNTS`` of one text, read in slices that end between words."""
    counts, words, start = np.zeros(len(COUNTS), np.int64), set(), 0
    while start < len(text):
        gap = SPACE.search(text, start + BLOCK_BYTES)
        end = gap.end() if gap else len(text)
        found, distinct = scan([text[start:end]])
        counts += found[0]
        words.update(distinct())
        start = end
    counts[COUNTS.index("n_distinct")] = len(words)
    return counts


def count_texts(texts: list[bytes]) -> np.ndarray:
    """``COUNTS`` of every text, a row each."""
    rows, block, size = [np.zeros((0, len(COUNTS)), np.int64)], [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_BYTES:
            rows.append(scan(block)[0])
            block, size = [], 0
        if len(text) > BLOCK_BYTES:
            rows.append(scan_long(text)[None])
        else:
            block.append(text)
            size += len(text)
    if block:
        rows.append(scan(block)[0])
    return np.concatenate(rows)


def text_facts(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``COUNTS`` and a 128-bit digest of every text."""
    for part in parts:
        texts = [text.encode() for text in part.to_pylist()]
        digests = pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary())
        yield pa.StructArray.from_arrays([*map(pa.array, count_texts(texts).T.copy()), digests], [*COUNTS, "digest"])


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id, part, failed`` of every document; ``failed`` lists the letters of the filters it fails."""
    facts = F.arrow_udf(text_facts, ", ".join(f"{name} long" for name in COUNTS) + ", digest binary")
    found = docs.select(
        "doc_id", F.coalesce(part, F.lit("")).alias("part"), facts(F.coalesce("text", F.lit(""))).alias("facts")
    ).select("doc_id", "part", "facts.*")
    alone = F.concat(
        F.when(F.col("n_words") < 200, "A").otherwise(""),
        F.when(100 * F.col("n_distinct") < 50 * F.col("n_words"), "B").otherwise(""),
        F.when(100 * F.col("n_capitals") > 2 * F.col("n_points"), "C").otherwise(""),
        F.when(F.col("n_symbols") > 0, "D").otherwise(""),
    )
    found = materialize(found.select("doc_id", "part", alone.alias("failed"), "digest"))
    # The id is part of the join's key, so that the copies of one text spread over all tasks.
    first = found.groupBy("digest").agg(F.min("doc_id").alias("_id")).withColumnRenamed("digest", "_digest")
    later = F.when(F.col("_digest").isNull(), "E").otherwise("")
    return found.join(
        first, (found["digest"] == first["_digest"]) & found["doc_id"].eqNullSafe(first["_id"]), "left"
    ).select("doc_id", "part", F.concat("failed", later).alias("failed"))


def filter_interactions(failures: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with the documents that the step's filter removes
    or finds removed. ``failures`` has ``doc_id, part, failed``; ``labels`` has ``doc_id, quality, toxic``."""
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kinds = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    orders = F.split(F.lit(" ".join(map("".join, permutations(filters)))), " ")
    steps = (
        kinds.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
        .withColumn("filter", F.substr("filter_order", "step", F.lit(1)))
        .withColumn("earlier", F.substr("filter_order", F.lit(1), F.col("step") - 1))
    )
    fails = F.col("failed").contains(F.col("filter"))
    gone = F.expr("translate(earlier, failed, '') <> earlier")
    total = lambda which, n="n": F.coalesce(F.sum(F.when(which, F.col(n))), F.lit(0))
    return (
        steps.groupBy("part", "filter_order", "step", "filter")
        .agg(
            total(~fails & ~gone).alias("kept"),
            total(fails & ~gone).alias("removed"),
            total(fails & gone).alias("redundant"),
            total(F.col("failed") == F.col("filter")).alias("unique_fails"),
            total(fails & ~gone, "good").alias("good_lost"),
            total(fails & ~gone, "toxic").alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
        .drop("filter")
    )


def filter_audit(spark: SparkSession, source: str) -> DataFrame:
    """How five common filters share the removal of documents, for every source and order."""
    failures = failed_filters(table(spark, source, "documents"))
    return filter_interactions(failures, table(spark, source, "labels"))
