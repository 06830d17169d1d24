"""Random forests whose trees all grow together.

Each pass over the rows counts the open nodes of every tree at once, and the counts are summed and turned into splits
by tree on the executors. A node that holds at most ``NODE_ROWS`` rows leaves these passes: its rows are shuffled to
one task, which grows the rest of that branch, and of other trees' branches over the same rows. So the number of passes depends on how often the rows must be halved until
branches are small, not on the depth of the trees, and no task holds more than a block or a branch.

The method is that of MLlib's ``RandomForestClassifier``: 32 quantile bins per feature, rows drawn with Poisson
weights, the square root of the features tried at each node, splits by Gini impurity, class shares averaged over the trees.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched
from math import ceil, exp, factorial, log2, sqrt

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.operators.boosting import BINS, _uniform

BLOCK_ROWS = 10_000
NODE_ROWS = 100_000
# So many trees with a branch over the same rows get these together.
ALIKE = 3
# Rows times trees that a task finishes: about a second of work.
TASK_ROWS = 1_000_000
# Chances of drawing a row at most 0, 1, 2, ... times.
DRAWS = np.array(list(accumulate(exp(-1) / factorial(k) for k in range(12))))


def _values(bins: np.ndarray, feature: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Each row's bin of its own ``feature``; a plain take costs a third of an index in two dimensions."""
    return bins.ravel().take(feature.astype(np.int64) * bins.shape[1] + row)


@dataclass
class Tree:
    """Nodes, the root first. ``left`` is the first of a node's two neighbouring children, 0 at leaves; ``share`` holds
    class shares, ``gains`` the impurity that each feature removed."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray
    gains: np.ndarray

    @classmethod
    def root(cls, features: int, classes: int) -> Tree:
        return cls(np.zeros(1, np.int8), np.zeros(1, np.int8), np.zeros(1, np.int32), np.full((1, classes), 1 / classes), np.zeros(features))

    def step(self, bins: np.ndarray, row: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The child that each row goes to from an inner ``node``."""
        return self.left.take(node) + (_values(bins, self.feature.take(node), row) > self.threshold.take(node))

    def levels(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """The node that each row has reached at the root and after each further level, in one array that is updated."""
        node = np.zeros(bins.shape[1], np.int32)
        row = np.arange(len(node)) if self.left[0] else np.zeros(0, np.int64)
        yield node
        while len(row):
            node[row] = reached = self.step(bins, row, node[row])
            row = row[self.left.take(reached) > 0]
            yield node

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches."""
        for node in self.levels(bins):
            pass
        return node

    def split(self, opened: np.ndarray, found: Splits) -> tuple[np.ndarray, np.ndarray]:
        """Splits the ``opened`` nodes as ``found``; returns the new nodes and their class counts."""
        self.share[opened] = found.counts / found.counts.sum(1, keepdims=True)
        done = found.gain > 1e-9
        parents, first = opened[done], len(self.left) + 2 * np.arange(done.sum(), dtype=np.int32)
        self.feature[parents], self.threshold[parents], self.left[parents] = found.feature[done], found.threshold[done], first
        np.add.at(self.gains, found.feature[done], found.gain[done])
        counts = np.stack([found.below[done], found.counts[done] - found.below[done]], 1).reshape(-1, self.share.shape[1])
        none = np.zeros(len(counts), np.int8)
        self.feature, self.threshold = np.append(self.feature, none), np.append(self.threshold, none)
        self.left = np.append(self.left, none.astype(np.int32))
        self.share = np.vstack([self.share, counts / counts.sum(1, keepdims=True)])
        return np.arange(len(self.left) - len(counts), len(self.left)), counts

    def graft(self, node: int, branch: Tree) -> None:
        """Puts ``branch`` in the place of a leaf."""
        shift = len(self.left) - 1
        left = np.where(branch.left > 0, branch.left + shift, 0).astype(np.int32)
        for name, values in (("feature", branch.feature), ("threshold", branch.threshold), ("left", left), ("share", branch.share)):
            own = getattr(self, name)
            own[node] = values[0]
            setattr(self, name, np.concatenate([own, values[1:]]))
        self.gains = self.gains + branch.gains


@dataclass
class Splits:
    """The best split of each node: its class counts, those below the split, and the impurity removed (0: none)."""

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    counts: np.ndarray
    below: np.ndarray


@dataclass
class Forest:
    trees: list[Tree]
    edges: list[np.ndarray]

    def shares(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Class shares of each row, averaged over the trees."""
        bins = self._bins(columns)
        return sum(tree.share[tree.nodes(bins)] for tree in self.trees) / len(self.trees)

    def cut_shares(self, columns: Sequence[np.ndarray], cuts: Sequence[tuple[int, int]]) -> np.ndarray:
        """Class shares of each row by smaller forests: for each cut, so many of the first trees down to a depth.

        Draws and splits depend on neither number, so these are the forests that would be grown with them."""
        bins = self._bins(columns)
        sums = np.zeros((len(cuts), bins.shape[1], self.trees[0].share.shape[1]))
        for t, tree in enumerate(self.trees):
            waiting = {i: depth for i, (trees, depth) in enumerate(cuts) if t < trees}
            for level, node in enumerate(tree.levels(bins)):
                for i in [i for i, depth in waiting.items() if depth == level]:
                    sums[i] += tree.share[node]
                    del waiting[i]
            if waiting:
                sums[list(waiting)] += tree.share[node]
        return sums / np.array([trees for trees, _ in cuts])[:, None, None]

    def _bins(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, columns)]).astype(np.int8)

    def transform(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Adds ``probabilities``, in class order."""
        forest = rows.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("array<double>")
        def probabilities(*columns: pd.Series) -> pd.Series:
            return pd.Series(list(forest.value.shares([c.to_numpy(float) for c in columns])))

        return rows.withColumn("probabilities", probabilities(*[F.col(c).cast("double") for c in features]))

    def cut_accuracies(self, rows: DataFrame, features: Sequence[str], label: str, cuts: Sequence[tuple[int, int]]) -> list[float]:
        """The share of ``rows`` whose ``label`` (0 or 1) each smaller forest gets right (see ``cut_shares``); NaN without rows."""
        context = rows.sparkSession.sparkContext
        forest = context.broadcast(self)

        def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                shares = forest.value.cut_shares([batch[c].to_numpy(float) for c in features], cuts)
                right = (shares[..., 1] > shares[..., 0]) == (batch[label].to_numpy() > 0)
                yield pd.DataFrame({"cut": range(len(cuts)), "n": len(batch), "hits": right.sum(1)})

        spread = rows.select(label, *features).repartition(context.defaultParallelism)
        counted = spread.mapInPandas(hits, "cut int, n long, hits long").groupBy("cut").agg(F.sum("hits") / F.sum("n"))
        found = dict(counted.collect())
        forest.unpersist()
        return [found.get(i, float("nan")) for i in range(len(cuts))]

    def importances(self) -> list[float]:
        """Impurity removed by each feature, every tree counting the same."""
        return sum(tree.gains / (tree.gains.sum() or 1.0) for tree in self.trees).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per tree, and the bins' edges with each."""
        edges = [e.tolist() for e in self.edges]
        rows = [
            (i, t.feature.tolist(), t.threshold.tolist(), t.left.tolist(), t.share.tolist(), t.gains.tolist(), edges)
            for i, t in enumerate(self.trees)
        ]
        schema = (
            "tree int, feature array<int>, threshold array<int>, left array<int>, share array<array<double>>, "
            "gains array<double>, edges array<array<double>>"
        )
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        trees = [
            Tree(np.array(r.feature, np.int8), np.array(r.threshold, np.int8), np.array(r.left, np.int32), np.array(r.share), np.array(r.gains))
            for r in rows
        ]
        return cls(trees, [np.array(e, float) for e in rows[0].edges])


@dataclass
class Growth:
    """What a tree needs to grow: classes, features tried at a node, least rows of a node, depth and seed."""

    classes: int
    tried: int
    leaf: int
    depth: int
    seed: int

    def choices(self, place: tuple[int, ...], nodes: int, features: int) -> np.ndarray:
        """The features tried at each of some nodes; ``place`` tells these nodes from others."""
        order = np.random.default_rng((self.seed, *place)).random((nodes, features)).argsort(1)
        return order[:, : self.tried]

    def open(self, counts: np.ndarray, level: int) -> np.ndarray:
        """Whether nodes with these class counts can be split further."""
        n = counts.sum(1)
        return (counts.max(1) < n) & (n >= 2 * self.leaf) & (level < self.depth)


def _histogram(bins, labels, weights, row, slot, choices: np.ndarray, classes: int) -> np.ndarray:
    """Drawn rows by class, node (numbered by ``slot``), tried feature and bin."""
    size = len(choices) * BINS
    start, weight, values = labels.take(row) * size + slot * BINS, weights.take(row).astype(float), bins.ravel()
    firsts = (choices * bins.shape[1]).T.copy()
    parts = [np.bincount(start + values.take(first.take(slot) + row), weight, classes * size) for first in firsts]
    return np.stack([part.reshape(classes, -1, BINS) for part in parts], 2)


def _best_splits(histogram: np.ndarray, choices: np.ndarray, leaf: int) -> Splits:
    below = histogram.cumsum(3)
    counts, below = below[:, :, 0, -1], below[..., :-1]
    above = counts[:, :, None, None] - below
    n_below, n_above = below.sum(0), above.sum(0)
    allowed = (n_below >= leaf) & (n_above >= leaf)
    kept = np.einsum("c...,c...", below, below) / np.maximum(n_below, 1, out=n_below)
    kept += np.einsum("c...,c...", above, above) / np.maximum(n_above, 1, out=n_above)
    kept = (kept * allowed).reshape(len(choices), -1)
    best, each = kept.argmax(1), np.arange(len(choices))
    tried, threshold = np.divmod(best, BINS - 1)
    gain = kept[each, best] - (counts**2).sum(0) / np.maximum(counts.sum(0), 1)
    return Splits(choices[each, tried], threshold, np.maximum(gain, 0), counts.T, below[:, each, tried, threshold].T)


def _blocks(rows: Iterator, edges: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The keys, labels and binned features of a partition."""
    if part := list(rows):
        keys, labels, *columns = zip(*part)
        bins = np.stack([np.searchsorted(e, np.array(c, float)) for e, c in zip(edges, columns)])
        yield np.array(keys, np.int64).astype(np.uint64), np.array(labels, np.int64), bins.astype(np.int8)


def _draws(keys: np.ndarray, seed: int) -> np.ndarray:
    """How often each row is drawn. Comparing with every chance takes a fraction of the time of a search for each row."""
    chance = _uniform(keys, np.array([seed], np.uint64))[:, 0]
    return sum((chance > at).view(np.int8) for at in DRAWS)


def _placed(block, trees: dict[int, tuple], seed: int) -> Iterator[tuple]:
    """For each tree, how often it draws each row, and the drawn rows in the nodes looked for with these nodes' numbers."""
    keys, _, bins = block
    for t, (tree, nodes, *_) in trees.items():
        slots = np.full(len(tree.left), -1)
        slots[nodes] = np.arange(len(nodes))
        weights = _draws(keys, seed * 1_000_003 + t)
        slot = slots[tree.nodes(bins)]
        row = np.flatnonzero((slot >= 0) & (weights > 0))
        yield t, weights, row, slot[row]


def _branch(rows: np.ndarray, growth: Growth, place: tuple[int, int], level: int) -> Tree:
    """The tree over the rows of one node, given as weights, labels and bins."""
    weights, labels, *bins = rows
    bins, labels = np.stack(bins), labels.astype(np.int64)
    tree, row, slot, opened = Tree.root(len(bins), growth.classes), np.arange(len(labels)), np.zeros(len(labels), np.int64), np.zeros(1, int)
    while len(opened):
        choices = growth.choices((*place, level), len(opened), len(bins))
        found = _best_splits(_histogram(bins, labels, weights, row, slot, choices, growth.classes), choices, growth.leaf)
        made, counts = tree.split(opened, found)
        level += 1
        grow = growth.open(counts, level)
        # Where the rows of each opened node go: the numbers of its two children, -1 for those that are done.
        children = np.full((len(opened), 2), -1)
        children[tree.left[opened] > 0] = np.where(grow, grow.cumsum() - 1, -1).reshape(-1, 2)
        value = bins.ravel().take((found.feature * bins.shape[1]).take(slot) + row)
        slot = children.ravel().take(2 * slot + (value > found.threshold.take(slot)))
        kept = np.flatnonzero(slot >= 0)
        row, slot, opened = row.take(kept), slot.take(kept), made[grow]
    return tree


def tried_features(rule: str, features: int) -> int:
    """How many features are tried at each node."""
    return ceil({"sqrt": sqrt, "log2": log2}[rule](features)) or 1


def fit_forest(
    rows: DataFrame, features: Sequence[str], label: str, classes: int, trees: int, depth: int, leaf: int = 1,
    max_features: str = "sqrt", seed: int = 42, node_rows: int = NODE_ROWS,
) -> Forest:
    """A forest on ``rows``, whose ``label`` is a class number. Rows are told apart by all their columns, so the same rows
    give the same forest however they are partitioned."""
    n = rows.count()
    if not n:
        raise ValueError("a forest needs training rows")
    growth = Growth(classes, tried_features(max_features, len(features)), leaf, depth, seed)
    edges = [np.unique(q) for q in rows.approxQuantile(list(features), [i / BINS for i in range(1, BINS)], 0.001)]
    columns = [F.col(c).cast("double") for c in features]
    context = rows.sparkSession.sparkContext
    cores = context.defaultParallelism
    # As many blocks for every core, so that none waits for the last ones.
    table = rows.select(F.xxhash64(*rows.columns), F.col(label).cast("int"), *columns).repartition(cores * ceil(n / BLOCK_ROWS / cores))
    blocks = table.rdd.mapPartitions(lambda part: _blocks(part, edges)).persist(StorageLevel.MEMORY_AND_DISK)
    tasks = max(cores, ceil(n * trees / TASK_ROWS))

    grown = [Tree.root(len(edges), classes) for _ in range(trees)]
    small = {t: [(0, 0, n)] if n <= node_rows else [] for t in range(trees)}
    opened = {} if n <= node_rows else {t: np.zeros(1, int) for t in range(trees)}
    # The lowest and highest bin of each feature in each node that the passes make.
    regions = [{0: ((0, BINS - 1),) * len(edges)} for _ in range(trees)]
    level = 0
    while opened:
        state = {t: (grown[t], nodes, growth.choices((t, 0, level), len(nodes), len(edges))) for t, nodes in opened.items()}
        shared = context.broadcast(state)

        def count(block, shared=shared):
            for t, weights, row, slot in _placed(block, shared.value, seed):
                yield t, _histogram(block[2], block[1], weights, row, slot, shared.value[t][2], classes)

        counted = blocks.flatMap(count).reduceByKey(operator.add, tasks)
        splits = counted.map(lambda x, shared=shared: (x[0], _best_splits(x[1], shared.value[x[0]][2], leaf))).collect()
        level, before, opened = level + 1, opened, {}
        for t, found in splits:
            made, counts = grown[t].split(before[t], found)
            for node in before[t][grown[t].left[before[t]] > 0].tolist():
                feature, threshold, child = (int(part[node]) for part in (grown[t].feature, grown[t].threshold, grown[t].left))
                region = regions[t][node]
                for side, limits in enumerate([(region[feature][0], threshold), (threshold + 1, region[feature][1])]):
                    regions[t][child + side] = (*region[:feature], limits, *region[feature + 1 :])
            size = counts.sum(1)
            grow, large = growth.open(counts, level), size > node_rows
            small[t] += [(int(node), level, k) for node, k in zip(made[grow & ~large], size[grow & ~large])]
            if (grow & large).any():
                opened[t] = made[grow & large]
        shared.unpersist()

    # Branches of several trees that cover the same part of the feature space get its rows once, and draw from them in the task.
    # Where fewer than ``ALIKE`` trees have such a branch, sending each one's drawn rows takes less.
    alike: dict[tuple, list] = {}
    for t, found in small.items():
        for node, at, size in found:
            alike.setdefault(regions[t][node], []).append((t, node, at, size))
    total = sum(size for found in alike.values() for *_, size in found)
    most = min(TASK_ROWS, total / (4 * cores))
    shares = []
    for region, found in alike.items():
        for share in batched(found, max(1, round(most / found[0][3]))):
            shares += [(region, share)] if len(share) >= ALIKE else [(None, (branch,)) for branch in share]
    # Tasks take shares in turn, the largest first, so that all get about as many rows.
    shares.sort(key=lambda share: -sum(size for *_, size in share[1]))
    together: dict[tuple, list[int]] = {}
    alone: dict[int, list[tuple[int, int]]] = {}
    for number, (region, share) in enumerate(shares):
        if region:
            together.setdefault(region, []).append(number)
        else:
            alone.setdefault(share[0][0], []).append((share[0][1], number))
    shared = context.broadcast((together, {t: (grown[t], *np.array(found).T) for t, found in alone.items()}))

    def deal(block):
        keys, labels, bins = block
        together, alone = shared.value
        known = np.vstack([labels, bins]).astype(np.int8)
        packed = np.vstack([keys.view(np.int8).reshape(-1, 8).T, known])
        for region, numbers in together.items():
            low, high = np.array(region, np.int8).T[..., None]
            part = packed[:, ((bins >= low) & (bins <= high)).all(0)]
            for number in numbers:
                yield number, part
        for t, weights, row, slot in _placed(block, alone, seed):
            order = slot.argsort(kind="stable")
            found, starts = np.unique(slot[order], return_index=True)
            drawn = np.vstack([weights, known])[:, row[order]]
            for s, part in zip(found, np.split(drawn, starts[1:], 1)):
                yield int(alone[t][2][s]), part

    def finish(group):
        region, share = shares[group[0]]
        rows = np.concatenate(list(group[1]), 1)
        keys = np.ascontiguousarray(rows[:8].T).view(np.uint64)[:, 0] if region else None
        for t, node, at, _ in share:
            if region:
                weights = _draws(keys, seed * 1_000_003 + t)
                drawn = np.vstack([weights, rows[8:]])[:, weights > 0]
            yield t, node, _branch(drawn if region else rows, growth, (t, node), at)

    for t, node, branch in sorted(blocks.flatMap(deal).groupByKey(tasks, int).flatMap(finish).collect(), key=lambda x: x[:2]):
        grown[t].graft(node, branch)
    blocks.unpersist()
    return Forest(grown, edges)
