"""Pack documents into windows of fixed length, related documents together.

Long words are rare, and documents that share many of them are related. So documents are dealt to
tasks, and sorted there, by the smallest hash of their long words, which two documents have in common as
often as they share such words. Wherever they come from, related documents then mostly lie side
by side. A hash that many documents have, as all copies of a text do, is split over several tasks.

Each task cuts its documents into shards and indexes a shard's tokens with BM25 weights. A seed
document opens a window; the unused documents most like it then fill the window one after the
other. The one that no longer fits is cut, and what is left of it becomes the next seed, so that
only the last window of a task needs padding. Memory is bounded by a shard and a batch of rows.

Word by word, texts repeat themselves. Every distinct word is therefore encoded once and its ids are
looked up after that. Cutting before a space is safe unless white space surrounds it; texts where it
does are encoded whole.

Defined results: a document is its ids and then ``END``, so a null or empty text is one token;
repeated rows are packed once each; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.text import table

END = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's makers cut a text before merging bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's own mark for the end of a text, and its id. Where a text holds it, it is cut there.
MARK, MARK_ID = "<|endoftext|>", struct.pack("<I", 50256)
SPACE_IN_SPACE = re.compile(r"\s (?:\s|\Z)")
K1, B = 1.2, 0.75
#: Letters of a word that is long enough to be rare.
LONG = 8

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordEncoder(dict):
    """Ids of each word with the space before it, as little-endian 32-bit integers."""

    def __init__(self, ranks: bytes, max_words: int = 700_000):
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=PRE_TOKENS, mergeable_ranks=merges, special_tokens={})
        self.spaced = np.zeros(max(merges.values()) + 1, bool)
        self.spaced[[rank for token, rank in merges.items() if token.startswith(b" ")]] = True
        self.max_words = max_words

    def whole(self, text: str) -> bytes:
        return struct.pack(f"<{len(ids := self.encoding.encode_ordinary(text))}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.whole(" " + word)
        return ids

    def learn(self, words: list[str]) -> None:
        """Encodes all words not seen before in one go. The only id of a word that begins with a space is
        its first, which tells where it starts."""
        new = [word for word in set(words) if word not in self and word and not (word[0].isspace() or word[-1].isspace())]
        if len(self) + len(new) > self.max_words:
            self.clear()
        if new:
            ids = np.array(self.encoding.encode_ordinary(" " + " ".join(new)), "<u4")
            starts = (4 * np.flatnonzero(self.spaced[ids])).tolist()
            raw = ids.tobytes()
            self.update(zip(new, map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)]))))

    def encode(self, text: str) -> bytes:
        if MARK in text:
            return MARK_ID.join(self.encode(part) if part else b"" for part in text.split(MARK))
        if SPACE_IN_SPACE.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        self.learn(words)
        return self.whole(first) + b"".join(map(self.__getitem__, words))


class Neighbours:
    """A BM25 index over the tokens of a shard's documents, which are also its queries."""

    def __init__(self, documents: list[np.ndarray]):
        lengths = np.array([len(ids) for ids in documents])
        owner = np.repeat(np.arange(len(documents)), lengths)
        keys, counts = np.unique(np.concatenate(documents).astype(np.int64) * len(documents) + owner, return_counts=True)
        terms, self.owner = np.divmod(keys, len(documents))
        _, first, term, spread = np.unique(terms, return_index=True, return_inverse=True, return_counts=True)
        rarity = np.log1p((len(documents) - spread + 0.5) / (spread + 0.5))
        damping = K1 * (1 - B + B * lengths / lengths.mean())
        self.weight = rarity[term] * counts * (K1 + 1) / (counts + damping[self.owner])
        self.postings = [slice(a, a + n) for a, n in zip(first, spread)]
        by_owner = np.argsort(self.owner, kind="stable")
        self.terms = np.split(term[by_owner], np.cumsum(np.bincount(self.owner, minlength=len(documents)))[:-1])

    def of(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents, most similar first, ties in the shard's order."""
        lists = [self.postings[t] for t in self.terms[seed]]
        score = np.bincount(
            np.concatenate([self.owner[x] for x in lists]),
            np.concatenate([self.weight[x] for x in lists]),
            len(unused),
        )
        left = np.flatnonzero(unused)
        return left[np.argsort(-score[left], kind="stable")]


def _shards(batches: Iterable[pa.RecordBatch], encoder: WordEncoder, tokens: int) -> Iterator[list[tuple]]:
    """Documents as ``(doc_id, ids)``, in lists of about so many tokens."""
    shard, size = [], 0
    end = np.array([END], "<u4").tobytes()
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids = np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")
            shard.append((doc_id, ids))
            size += len(ids)
            if size >= tokens:
                yield shard
                shard, size = [], 0
    if shard:
        yield shard


def _reading_order(ids: list[np.ndarray], free: int, window: int) -> Iterator[int]:
    """The shard's documents in the order in which they are laid into windows; ``free`` is the space
    left in the window that is open."""
    index, unused, seed = Neighbours(ids), np.ones(len(ids), bool), 0
    while True:
        unused[seed] = False
        yield seed
        free = (free - len(ids[seed])) % window
        if not unused.any():
            return
        similar = iter(index.of(seed, unused))
        for seed in similar:
            if len(ids[seed]) >= free:
                break
            unused[seed] = False
            yield seed
            free -= len(ids[seed])
        else:
            return


def _pack(batches: Iterable[pa.RecordBatch], ranks: bytes, window: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    place = TaskContext.get().partitionId() << 33
    sequence, used = place, 0
    for shard in _shards(batches, WordEncoder(ranks), shard_tokens):
        rows = []
        for n in _reading_order([ids for _, ids in shard], window - used, window):
            doc_id, ids = shard[n]
            start = 0
            while start < len(ids):
                piece = ids[start : start + window - used]
                rows.append((doc_id, start, len(piece), len(ids), sequence, used, piece.tobytes()))
                start, used = start + len(piece), used + len(piece)
                if used == window:
                    sequence, used = sequence + 1, 0
        columns = list(zip(*rows))
        kinds = [shard[0][0].type, *[pa.int64()] * 5, pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.as_py() for x in columns[0]], kinds[0]), *map(pa.array, columns[1:], kinds[1:])],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )


def related_together(docs: DataFrame) -> DataFrame:
    """``docs`` dealt and sorted by the smallest hash of the long words in ``text``; texts without any last."""
    last = F.lit((1 << 63) - 1)
    hashes = F.transform(F.split("text", " "), lambda word: F.when(F.length(word) >= LONG, F.xxhash64(word)).otherwise(last))
    keyed = docs.withColumn("_key", F.coalesce(F.array_min(hashes), last))
    return keyed.hint("rebalance", "_key").sortWithinPartitions("_key").drop("_key")


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 1024, shard_tokens: int = 1 << 18) -> DataFrame:
    """One row per piece of a document: where it starts in the document, and its place in a sequence
    of at most ``window`` tokens. ``ids`` holds its tokens as little-endian 32-bit integers.
    ``vocabulary`` is a file of byte-pair ranks, read once here and sent along with the tasks."""
    ranks = Path(vocabulary).read_bytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return related_together(docs.select("doc_id", "text")).mapInArrow(
        lambda batches: _pack(batches, ranks, window, shard_tokens), f"doc_id {kind}, {PIECES}"
    )


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(table(spark, source, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
