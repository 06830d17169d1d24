"""Score texts by masked pseudo-likelihood: how well every word is predicted from both its sides.

A small network sees the two words before and the two after a place and gives the probability of the
word there. A text's score is the sum of the logarithms over all its words, none left out.

Words are symbols: those that the corpus holds often enough have their own (see ``often_enough``), so the
vocabulary and the network grow with the corpus. The others share a symbol with words that begin alike; to
its probability comes that of the word among all words of the symbol, by their counts in the whole corpus.
The network's probabilities come in three steps, through groups of symbols of similar frequency
to a single one, which costs far less than one step over all symbols.

All documents take part in everything. Words are counted over the whole corpus. Training goes over it
in ``ROUNDS`` parts, and the network learns to predict every word of a part from those beside it.
Each task trains on its own rows, starting from the same network, and the average of all is where
the next part begins. Networks are averaged in slices and in two steps, so no task holds many whole
ones and the driver gets a single one.

Defined results: null texts and texts without words score 0 over 0 words and have no mean; repeated
rows score alike; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.llm.text import table
from millstone.sources.workspace import materialize

#: Words with fewer places in the corpus have no symbol of their own, but for the commonest ``LEAST``.
OFTEN = 100
LEAST = 1791
#: Symbols that rare words share. They come after 0, which stands between documents.
SHARED = 256
#: Marks the code of a rare word: a hash of the word whose last byte is its shared symbol.
RARE = 1 << 63
SIDE = 2
SIZE = 12
ROUNDS = 3
BATCH = 32768
#: Rows of a matrix product: few enough to stay in the cache, and on one core.
STEP = 512
#: No weight is much larger, so that no sum of powers overflows.
LIMIT = 5.0
STRETCH = 1 << 17
#: Partitions that train one network where there are more than cores; each network is sent once a part.
TOGETHER = 2
#: Weights that are averaged together.
SLICE = 1 << 20


class Codes(dict):
    """The code of every word seen: its own symbol, or the hash of a rare word. Rare ones are
    forgotten when there are too many."""

    def __init__(self, common: list[bytes]):
        super().__init__(zip(common, range(SHARED + 1, SHARED + 1 + len(common))))
        self.common = common

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000 + len(self.common):
            self.clear()
            self.__init__(self.common)
        shared = xxhash.xxh3_64_intdigest(word[:3]) % SHARED
        value = self[word] = RARE | xxhash.xxh3_64_intdigest(word) & ~(SHARED - 1) | shared
        return value


def level_widths(symbols: int) -> tuple[int, int, int]:
    """How many ways each step from all ``symbols`` to one of them has. The last has the most, as its many
    groups cost more than their members."""
    width = 1
    while 3 * width**3 < symbols:
        width += 1
    return width, width, 3 * width


class Network:
    """``around`` has a vector for each symbol and place beside the masked one. ``levels`` turn their sum
    into log-probabilities, first of a group of symbols, then of a group within it, then of a symbol. Each
    has a matrix for every group of the level above."""

    def __init__(self, values: np.ndarray | None = None, symbols: int = SHARED + 1 + LEAST):
        self.widths = widths = level_widths(symbols)
        shapes = [(math.prod(widths), 2 * SIDE * SIZE)] + [(math.prod(widths[:i]), SIZE + 1, w) for i, w in enumerate(widths)]
        sizes = [math.prod(shape) for shape in shapes]
        if values is None:
            values = np.random.default_rng(11).normal(0, 0.1, sum(sizes)).astype(np.float32)
        self.values = values
        self.around, *self.levels = (part.reshape(shape) for part, shape in zip(np.split(values, np.cumsum(sizes)[:-1]), shapes))

    def hidden(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """What the network makes of the surroundings of ``places``, with a constant 1 at the end."""
        out = np.ones((len(places), SIZE + 1), np.float32)
        rows = self.around.reshape(-1, SIZE)
        beside = [rows.take(symbols[places + shift] * (2 * SIDE) + i, axis=0) for i, (shift, _) in enumerate(_beside())]
        np.tanh(sum(beside[1:], beside[0]), out=out[:, :SIZE])
        return out


def _beside() -> Iterator[tuple[int, slice]]:
    shifts = [*range(-SIDE, 0), *range(1, SIDE + 1)]
    return ((shift, slice(i * SIZE, (i + 1) * SIZE)) for i, shift in enumerate(shifts))


def _in_order(symbols: np.ndarray, places: np.ndarray, net: Network) -> tuple[np.ndarray, np.ndarray]:
    """``places`` so that words of a group follow each other at every level, and the words."""
    order = places[np.argsort((symbols[places] // net.widths[-1]).astype(np.uint16), kind="stable")]
    return order, symbols[order].astype(np.int32)


def _groups(words: np.ndarray, net: Network) -> Iterator[tuple[int, int, slice, np.ndarray]]:
    """For each level and group with words: up to ``STEP`` rows, and which way each word goes from there."""
    below = math.prod(net.widths)
    for level, width in enumerate(net.widths):
        group, below = words // below, below // width
        ways = words // below % width
        new = np.append(True, group[1:] != group[:-1])[: len(words)]
        new[::STEP] = True
        starts = np.flatnonzero(new)
        for a, b in zip(starts, [*starts[1:], len(words)]):
            yield level, group[a], slice(a, b), ways[a:b]


def _powers(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(logits.shape[1], logits.dtype)


def _chosen(logits: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The log-probability of one column in each row."""
    own = logits[np.arange(len(logits)), columns]
    return own - np.log(_powers(logits)[1])


def log_probabilities(net: Network, symbols: np.ndarray) -> np.ndarray:
    """For each place the log-probability of its word; 0 between documents. ``symbols`` begins and ends
    with a gap."""
    order, words = _in_order(symbols, np.flatnonzero(symbols), net)
    hidden, found = net.hidden(symbols, order), np.zeros(len(order), np.float32)
    for level, group, rows, ways in _groups(words, net):
        found[rows] += _chosen(hidden[rows] @ net.levels[level][group], ways)
    out = np.zeros(len(symbols))
    out[order] = found
    return out


def _errors(logits: np.ndarray, columns: np.ndarray) -> np.ndarray:
    powers, sums = _powers(logits)
    powers /= sums[:, None]
    powers[np.arange(len(powers)), columns] -= 1
    return powers


def gradient(net: Network, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Of the mean negative log-probability of the words at ``places``."""
    order, words = _in_order(symbols, places, net)
    out, hidden = Network(np.zeros_like(net.values), math.prod(net.widths)), net.hidden(symbols, order)
    back, turned = np.zeros_like(hidden), [np.ascontiguousarray(level.transpose(0, 2, 1)) for level in net.levels]
    for level, group, rows, ways in _groups(words, net):
        error = _errors(hidden[rows] @ net.levels[level][group], ways)
        out.levels[level][group] += hidden[rows].T @ error
        back[rows] += error @ turned[level][group]
    back = back[:, :SIZE] * (1 - hidden[:, :SIZE] ** 2)
    for shift, columns in _beside():
        beside = symbols[order + shift]
        # Small numbers are sorted much faster.
        by_symbol = np.argsort(beside.astype(np.uint16) if len(out.around) <= 1 << 16 else beside, kind="stable")
        beside = beside[by_symbol]
        starts = np.flatnonzero(np.append(True, beside[1:] != beside[:-1]))
        out.around[beside[starts], columns] = np.add.reduceat(back.take(by_symbol, axis=0), starts)
    out.values /= len(order)
    return out.values


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update((text or "").encode().split())
        if len(counts) > 500_000:
            yield counted()
            counts.clear()
    yield counted()


def often_enough(words: int) -> int:
    """How many of all ``words`` a word must be to have its own symbol: ``OFTEN``, or their cube root where that
    is more. So there are never more symbols than the cube root's square, and what holds the network
    grows more slowly than the corpus."""
    return max(OFTEN, math.ceil(words ** (1 / 3)))


def common_words(docs: DataFrame) -> list[bytes]:
    """The words with symbols of their own, commonest first."""
    counts = docs.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    least = often_enough(counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    often = counts.filter(F.col("n") >= least).collect()
    if len(often) < LEAST:
        often = counts.orderBy(F.desc("n"), "word").limit(LEAST).collect()
    return [bytes(row["word"]) for row in sorted(often, key=lambda row: (-row["n"], row["word"]))]


def _as_symbols(batches: Iterable[pa.RecordBatch], common: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Every row with a number of its own, the symbols of its words and the codes of the rare ones."""
    codes, row = Codes(common), TaskContext.get().partitionId() << 40
    for batch in batches:
        symbols, rare = [], []
        for text in batch.column(1).to_pylist():
            words = (text or "").encode().split()
            coded = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
            seldom = coded >= RARE
            rare.append(coded[seldom].view(np.int64))
            symbols.append(np.where(seldom, (coded & (SHARED - 1)) + 1, coded).astype("<u4").tobytes())
        ends = np.cumsum([0, *map(len, rare)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rare, np.zeros(0, np.int64)])))
        rows = pa.array(np.arange(row, row + len(symbols)))
        row += len(symbols)
        yield pa.RecordBatch.from_arrays([rows, batch.column(0), pa.array(symbols, pa.binary()), lists], ["row", "doc_id", "symbols", "rare"])


def rare_word_shares(coded: DataFrame) -> DataFrame:
    """``row, within``: the sum, over a row's rare words, of the log-probability of the word among all words
    that share its symbol."""
    words = coded.select("row", F.explode("rare").alias("word")).withColumn("symbol", F.col("word").bitwiseAND(F.lit(SHARED - 1)))
    symbols = words.groupBy("symbol").agg(F.count(F.lit(1)).alias("total"))
    same = F.count(F.lit(1)).over(Window.partitionBy("word"))
    return (
        words.withColumn("n", same)
        .join(F.broadcast(symbols), "symbol")
        .groupBy("row")
        .agg(F.sum(F.log(F.col("n") / F.col("total"))).alias("within"))
    )


def _joined(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stretches of texts with a gap before and after each, and where each text begins."""
    gap = bytes(4 * SIDE)
    parts, starts, size = [gap], [], SIDE
    for text in texts:
        starts.append(size)
        parts += [text, gap]
        size += len(text) // 4 + SIDE
        if size >= STRETCH:
            yield np.frombuffer(b"".join(parts), "<u4"), np.array(starts)
            parts, starts, size = [gap], [], SIDE
    if starts:
        yield np.frombuffer(b"".join(parts), "<u4"), np.array(starts)


def _train(batches: Iterable[pa.RecordBatch], start: np.ndarray, size: int, turn: int, rate: float) -> Iterator[pa.RecordBatch]:
    """Trains on the task's rows, on one part of each stretch a turn, and gives the weights in slices."""
    net, squares, words = Network(start.copy(), size), np.full_like(start, 1e-8), 0
    step = np.empty_like(start)
    for symbols, _ in _joined(text for batch in batches for text in batch.column(0).to_pylist()):
        places = np.array_split(np.flatnonzero(symbols), ROUNDS)[turn]
        for some in np.array_split(places, -(-len(places) // BATCH)) if len(places) else ():
            slope = gradient(net, symbols, some)
            squares += np.multiply(slope, slope, out=step)
            np.divide(slope, np.sqrt(squares, out=step), out=step)
            net.values -= np.multiply(step, rate, out=step)
            words += len(some)
        np.clip(net.values, -LIMIT, LIMIT, out=net.values)
    if words:
        for i, part in enumerate(np.split(net.values, range(SLICE, len(net.values), SLICE))):
            row = {"slice": [i], "task": [TaskContext.get().partitionId()], "words": [int(words)], "weights": [part.tobytes()]}
            yield pa.RecordBatch.from_pydict(row)


def _average(slices: pd.DataFrame) -> pd.DataFrame:
    words = slices["words"].sum()
    total = sum(np.frombuffer(w, np.float32) * (n / words) for w, n in zip(slices["weights"], slices["words"]))
    return pd.DataFrame({"slice": slices["slice"][:1], "words": [words], "weights": [total.astype(np.float32).tobytes()]})


def fit_network(coded: DataFrame, size: int) -> np.ndarray:
    """Trains a network for ``size`` symbols on the column ``symbols`` of all rows."""
    weights = Network(symbols=size).values
    parts = coded.rdd.getNumPartitions()
    tasks = max(-(-parts // TOGETHER), min(parts, coded.sparkSession.sparkContext.defaultParallelism))
    groups = max(1, math.isqrt(tasks))
    kinds = "slice long, words long, weights binary"
    for turn in range(ROUNDS):
        trained = coded.select("symbols").coalesce(max(1, tasks)).mapInArrow(
            lambda batches, start=weights, turn=turn: _train(batches, start, size, turn, 0.1 / (1 + turn)),
            "slice long, task long, words long, weights binary",
        )
        some = trained.groupBy("slice", (F.col("task") % groups).alias("group")).applyInPandas(_average, kinds)
        slices = some.groupBy("slice").applyInPandas(_average, kinds).orderBy("slice").toPandas()
        if len(slices):
            weights = np.frombuffer(b"".join(slices["weights"]), np.float32)
    return weights


def _score(batches: Iterable[pa.RecordBatch], weights: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    net = Network(weights, size)
    for batch in batches:
        texts = batch.column(2).to_pylist()
        scores = [np.add.reduceat(log_probabilities(net, symbols), starts) for symbols, starts in _joined(texts)]
        sizes = pa.array([len(text) // 4 for text in texts], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), sizes, pa.array(np.concatenate([*scores, np.zeros(0)]))],
            ["row", "doc_id", "n_words", "log_likelihood"],
        )


def score_likelihood(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_likelihood`` and its mean for each word, ``mean_log_likelihood``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    common = common_words(docs)
    size = SHARED + 1 + len(common)
    coded = materialize(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _as_symbols(batches, common), f"row long, doc_id {kind}, symbols binary, rare array<long>"
        )
    )
    weights = fit_network(coded, size)
    scored = coded.select("row", "doc_id", "symbols").mapInArrow(
        lambda batches: _score(batches, weights, size), f"row long, doc_id {kind}, n_words long, log_likelihood double"
    )
    total = F.col("log_likelihood") + F.coalesce("within", F.lit(0.0))
    return (
        scored.join(rare_word_shares(coded), "row", "left")
        .select("doc_id", "n_words", total.alias("log_likelihood"))
        .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
    )


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return score_likelihood(table(spark, source, "documents"))
