"""Cross-validated accuracy of many boosted-tree settings, grown in shared passes over the rows.

Fitting each setting and fold by itself costs a Spark job per tree level, which adds up to tens of thousands
of jobs for a search. Here the trees of all settings and folds grow together: one job counts the rows of
every open node of every tree. A node that holds at most ``NODE_ROWS`` rows leaves these passes: its rows are shuffled to
one task, which grows the rest of that branch. A round therefore takes one job for each time that the rows must be halved
until branches are small, and one more for the branches, however deep the trees are. What a job returns depends on
the number of fits and on their depth, never on the number of rows. Where all rows fit in one block, passes have
nothing to share: each fit then becomes a task of its own over that block. Both ways grow the same trees.

The method is that of MLlib's ``GBTClassifier`` with logistic loss: 32 quantile bins per feature, splits by
variance, leaves that hold the mean residual, a first tree of full weight. Bins are shared by all folds.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched
from math import ceil, prod

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
BLOCK_ROWS = 20_000
NODE_ROWS = 100_000
# Rows that a task gets to finish branches, of about 15 bytes each.
TASK_ROWS = 4_000_000
# From so many rows a node on, counting features in pairs is faster.
PAIR_ROWS = 1_000
# The driver adds up the sums of so many blocks itself, which saves a stage of each pass.
FEW_BLOCKS = 32
# Rounds between writes of the running scores to the checkpoint folder: a lost executor repeats at most these.
CHECKPOINT_ROUNDS = 20


@dataclass
class Fit:
    """One setting, to be fitted on every fold but ``fold``."""

    fold: int
    rounds: int
    rate: float
    depth: int
    subsample: float
    seed: int = 42


@dataclass
class Block:
    """Some rows: their keys, bins by feature, labels (-1 or 1), folds, their scores so far by fit, and the hits of fits that have ended."""

    keys: np.ndarray
    bins: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    scores: np.ndarray
    hits: np.ndarray = field(default_factory=lambda: np.zeros((2, 0), np.int64))


@dataclass
class Trees:
    """One tree per fit, with the children of node i at 2i + 1 and 2i + 2; ``feature`` is -1 at leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def stumps(cls, fits: int, depth: int) -> Trees:
        shape = (fits, 2 ** (depth + 1) - 1)
        return cls(np.full(shape, -1, np.int8), np.zeros(shape, np.int8), np.zeros(shape))

    def graft(self, tree: int, node: int, branch: Trees) -> None:
        """Puts the one tree of ``branch`` in the place of a leaf."""
        each = np.arange(branch.feature.shape[1])
        place = each + node * 2 ** (np.frexp(each + 1)[1] - 1)
        for name in ("feature", "threshold", "value"):
            getattr(self, name)[tree, place] = getattr(branch, name)[0]

    def reached(self, tree: int, bins: np.ndarray, row: np.ndarray, levels: int, node: np.ndarray | None = None) -> np.ndarray:
        """The node that each ``row`` reaches in a tree after ``levels`` steps from ``node``, else from the root."""
        inner, each = self.feature[tree] >= 0, np.arange(self.feature.shape[1])
        values, start = bins.ravel(), np.where(inner, self.feature[tree], 0) * np.intp(bins.shape[1])
        first, threshold = np.where(inner, 2 * each + 1, each), np.where(inner, self.threshold[tree], BINS)
        node = np.zeros(len(row), np.intp) if node is None else node
        for _ in range(levels):
            node = first[node] + (values.take(start[node] + row) > threshold[node])
        return node


def _blocks(rows: Iterator, edges: list[np.ndarray], block_rows: int) -> Iterator[Block]:
    for batch in batched(rows, block_rows):
        keys, labels, folds, *columns = zip(*batch)
        bins = np.stack([np.searchsorted(e, np.array(c, float)) for e, c in zip(edges, columns)])
        yield Block(
            np.array(keys, np.int64).astype(np.uint64), bins.astype(np.int8), np.where(np.array(labels) > 0, 1.0, -1.0),
            np.array(folds), np.zeros((0, len(keys))),
        )


def _uniform(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each key and seed, the same wherever the row lies."""
    x = keys[:, None] * np.uint64(0x9E3779B97F4A7C15) + seeds * np.uint64(0xD1B54A32D192ED03)
    for shift in (30, 27):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(11)) / 2.0**53


def _residuals(labels: np.ndarray, scores: np.ndarray, round_: int) -> np.ndarray:
    return 4 * labels / (1 + np.exp(np.minimum(2 * labels * scores, 500))) if round_ else labels


def _drawn(block: Block, fits: list[Fit], round_: int) -> Iterator[np.ndarray]:
    """The rows that each fit learns from in a round."""
    seeds = {fit.seed for fit in fits if fit.subsample < 1}
    chances = {seed: _uniform(block.keys, np.array([seed + 1_000_003 * round_], np.uint64))[:, 0] for seed in seeds}
    for fit in fits:
        learned = block.folds != fit.fold
        yield np.flatnonzero(learned & (chances[fit.seed] < fit.subsample) if fit.subsample < 1 else learned)


def _sums(bins: np.ndarray, row: np.ndarray, slot: np.ndarray, residual: np.ndarray, nodes: int) -> np.ndarray:
    """Count and residual sum of some rows by feature, node (numbered by ``slot``) and bin."""
    out = np.empty((2, len(bins), nodes, BINS))
    # Where nodes hold many rows, two features are counted together and then summed over either.
    width = 2 if len(row) > PAIR_ROWS * nodes else 1
    for f in range(0, len(bins), width):
        pair = bins[f : f + width]
        values = pair[0] if len(pair) == 1 else pair[0] * np.int16(BINS) + pair[1]
        shape = nodes, *[BINS] * len(pair)
        cell = slot * np.intp(BINS ** len(pair)) + values.take(row)
        for kind, weights in enumerate((None, residual)):
            found = np.bincount(cell, weights, prod(shape)).reshape(shape)
            out[kind, f] = found if len(pair) == 1 else found.sum(2)
            if len(pair) == 2:
                out[kind, f + 1] = found.sum(1)
    return out


def _histogram(block: Block, fits: list[Fit], trees: Trees, slots: np.ndarray, level: int, round_: int) -> np.ndarray:
    """Count and residual sum by feature, node (numbered in ``slots``, those of a tree in a row) and bin."""
    out = np.zeros((2, len(block.bins), slots.max() + 1, BINS))
    for i, row in enumerate(_drawn(block, fits, round_)):
        numbers = slots[i][slots[i] >= 0]
        if not len(numbers):
            continue
        low, nodes = numbers.min(), len(numbers)
        slot = slots[i][trees.reached(i, block.bins, row, level)]
        used = np.flatnonzero(slot >= 0)
        row, slot = row[used], slot[used]
        residual = _residuals(block.labels[row], block.scores[i][row], round_)
        out[:, :, low : low + nodes] = _sums(block.bins, row, slot - low, residual, nodes)
    return out


def _split(trees: Trees, opened: tuple[np.ndarray, np.ndarray], histogram: np.ndarray, depths: np.ndarray, level: int):
    """Splits each open node where it lowers the variance most; returns the nodes to open next, by tree, and their rows."""
    tree, node = opened
    count, total = histogram.transpose(0, 2, 1, 3)
    n, s = count[:, 0].sum(1), total[:, 0].sum(1)
    if level == 0:
        trees.value[tree, node] = s / np.maximum(n, 1)
    left_n, left_s = count.cumsum(2)[..., :-1], total.cumsum(2)[..., :-1]
    right_n, right_s = n[:, None, None] - left_n, s[:, None, None] - left_s
    gain = left_s**2 / np.maximum(left_n, 1) + right_s**2 / np.maximum(right_n, 1)
    # Rounded, so that the order in which blocks are summed does not decide between equal splits.
    gain = np.where((left_n > 0) & (right_n > 0), gain.round(9), -np.inf).reshape(len(n), -1)
    best, each = gain.argmax(1), np.arange(len(n))
    split = gain[each, best] > s**2 / np.maximum(n, 1) + 1e-9
    tree, node, best, each = tree[split], node[split], best[split], each[split]
    feature, threshold = np.divmod(best, BINS - 1)
    trees.feature[tree, node], trees.threshold[tree, node] = feature, threshold
    children = []
    for side, (part_n, part_s) in enumerate([(left_n, left_s), (right_n, right_s)], 1):
        size = part_n[each, feature, threshold]
        trees.value[tree, 2 * node + side] = part_s[each, feature, threshold] / size
        grow = (size > 1) & (depths[tree] > level + 1)
        children.append((tree[grow], 2 * node[grow] + side, size[grow]))
    tree, node, size = (np.concatenate(part) for part in zip(*children))
    order = np.lexsort((node, tree))
    return (tree[order], node[order]), size[order]


def _grow(depths: np.ndarray, count: Callable[[Trees, np.ndarray, int], np.ndarray], node_rows: int = 0) -> tuple[Trees, np.ndarray]:
    """A tree for each depth; ``count`` gives the histogram of the nodes that are numbered, at a level.

    Of two open siblings only the one with fewer rows is counted: the other has the rest of their parent's histogram.
    Nodes below the root with at most ``node_rows`` rows are left as they are and returned too: tree, node, level and rows of each."""
    trees = Trees.stumps(len(depths), int(depths.max()))
    opened, size = (np.arange(len(depths)), np.zeros(len(depths), np.int64)), np.zeros(len(depths))
    places = histogram = None
    left = [np.zeros((4, 0), np.int64)]
    for level in range(int(depths.max())):
        if not len(size):
            break
        tree, node = opened
        above, parents = places, histogram
        places = np.full(trees.feature.shape, -1, np.int32)
        places[opened] = np.arange(len(size))
        sibling = places[tree, np.where(node % 2, node + 1, node - 1)] if level else np.full(len(size), -1)
        counted = (sibling < 0) | (size < size[sibling]) | ((size == size[sibling]) & (node % 2 == 1))
        slots = np.full(trees.feature.shape, -1, np.int32)
        slots[tree[counted], node[counted]] = np.arange(counted.sum())
        found = count(trees, slots, level)
        histogram = np.empty((*found.shape[:2], len(size), BINS))
        histogram[:, :, counted] = found
        rest = ~counted
        if rest.any():
            histogram[:, :, rest] = parents[:, :, above[tree[rest], (node[rest] - 1) // 2]] - histogram[:, :, sibling[rest]]
        (tree, node), size = _split(trees, opened, histogram, depths, level)
        small = size <= node_rows
        left.append(np.stack([tree, node, np.full(len(size), level + 1), size]).astype(np.int64)[:, small])
        opened, size = (tree[~small], node[~small]), size[~small]
    return trees, np.hstack(left)


def _branch(bins: np.ndarray, residual: np.ndarray, depth: int) -> Trees:
    """A tree over rows that are all at hand."""
    row, node = np.arange(len(residual)), np.zeros(len(residual), np.intp)

    def count(trees: Trees, slots: np.ndarray, level: int) -> np.ndarray:
        nonlocal node
        node = trees.reached(0, bins, row, min(level, 1), node)
        slot = slots[0][node]
        used = np.flatnonzero(slot >= 0)
        return _sums(bins, used, slot[used], residual[used], slots.max() + 1)

    return _grow(np.array([depth]), count)[0]


def _finish(blocks: RDD, fits: list[Fit], trees: Trees, left: np.ndarray, round_: int) -> None:
    """Grows the branches that are ``left`` (see ``_grow``), each in one task that gets its rows."""
    depth = np.array([f.depth for f in fits])[left[0]] - left[2]
    # The largest first, as tasks take branches in turn.
    order = np.argsort(-left[3] * depth, kind="stable")
    left, depth = left[:, order], depth[order]
    numbers = np.full(trees.feature.shape, -1, np.int32)
    numbers[left[0], left[1]] = np.arange(len(depth))
    levels = int(left[2].max())

    def deal(block: Block) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        for i, row in enumerate(_drawn(block, fits, round_)):
            number = numbers[i][trees.reached(i, block.bins, row, levels)]
            residual = _residuals(block.labels[row], block.scores[i][row], round_)
            for k in np.flatnonzero(left[0] == i):
                part = np.flatnonzero(number == k)
                yield int(k), (block.bins.take(row[part], 1), residual[part])

    def finish(group: tuple) -> tuple[int, Trees]:
        bins, residual = zip(*group[1])
        return group[0], _branch(np.hstack(bins), np.concatenate(residual), int(depth[group[0]]))

    tasks = max(blocks.context.defaultParallelism, ceil(left[3].sum() / TASK_ROWS))
    for k, branch in blocks.flatMap(deal).groupByKey(tasks, int).map(finish).collect():
        trees.graft(left[0, k], left[1, k], branch)


def _add_trees(block: Block, fits: list[Fit], trees: Trees, round_: int) -> Block:
    scores, row = block.scores.copy(), np.arange(len(block.keys))
    for i, fit in enumerate(fits):
        scores[i] += (fit.rate if round_ else 1.0) * trees.value[i][trees.reached(i, block.bins, row, fit.depth)]
    return replace(block, scores=scores)


def _unscored(block: Block, fits: int) -> Block:
    return replace(block, scores=np.zeros((fits, len(block.keys))))


def _hits(block: Block, fits: list[Fit]) -> np.ndarray:
    """Rows held out from each fit, and those of them that it gets right."""
    held_out = block.folds == np.array([f.fold for f in fits])[:, None]
    right = (block.scores > 0) == (block.labels > 0)
    return np.array([held_out.sum(1), (held_out & right).sum(1)])


def _settled(block: Block, fits: list[Fit], active: int) -> Block:
    """Only the first ``active`` fits go on: of the others, their hits take the place of their scores."""
    ended = fits[active : len(block.scores)]
    if not ended:
        return block
    hits = _hits(replace(block, scores=block.scores[active:]), ended)
    return replace(block, scores=block.scores[:active], hits=np.hstack([hits, block.hits]))


def _fit_block(block: Block, fit: Fit) -> np.ndarray:
    """The hits of one fit over a block that holds all rows."""
    block = _unscored(block, 1)
    for round_ in range(fit.rounds):
        row = next(_drawn(block, [fit], round_))
        residual = _residuals(block.labels[row], block.scores[0][row], round_)
        block = _add_trees(block, [fit], _branch(block.bins.take(row, 1), residual, fit.depth), round_)
    return _hits(block, [fit])


def _fit_each(blocks: RDD, fits: list[Fit]) -> np.ndarray:
    """The hits of all fits over a single block, a task for each fit."""
    pairs = blocks.flatMap(lambda block: [(i, block) for i in range(len(fits))]).partitionBy(len(fits), int)
    hits = pairs.map(lambda pair: (pair[0], _fit_block(pair[1], fits[pair[0]]))).collectAsMap()
    return np.hstack([hits[i] for i in range(len(fits))])


def _fit_together(blocks: RDD, fits: list[Fit]) -> np.ndarray:
    """The hits of all fits, sorted by falling rounds, with passes over all blocks until branches are small."""
    state, before = blocks.map(lambda block: _unscored(block, len(fits))), blocks
    steps = 1 if blocks.getNumPartitions() <= FEW_BLOCKS else 2
    state.persist(StorageLevel.MEMORY_AND_DISK)
    for round_ in range(fits[0].rounds):
        active = [f for f in fits if f.rounds > round_]

        def count(trees: Trees, slots: np.ndarray, level: int) -> np.ndarray:
            return state.map(lambda b: _histogram(b, active, trees, slots, level, round_)).treeReduce(operator.add, steps)

        trees, left = _grow(np.array([f.depth for f in active]), count, NODE_ROWS)
        if left.size:
            _finish(state, active, trees, left, round_)
        # Broadcast, as every job up to the next checkpoint carries this step in its lineage.
        grown = blocks.context.broadcast(trees)
        before.unpersist()
        before = state
        state = before.map(lambda b, a=active, t=grown, r=round_: _add_trees(_settled(b, fits, len(a)), a, t.value, r))
        state.persist(StorageLevel.MEMORY_AND_DISK)
        if round_ % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            state.checkpoint()
    hits = state.map(lambda b: _settled(b, fits, 0).hits).treeReduce(operator.add)
    before.unpersist()
    state.unpersist()
    return hits


def boosted_accuracies(
    rows: DataFrame, key: str, features: Sequence[str], label: str, fits: Sequence[Fit], block_rows: int = BLOCK_ROWS
) -> list[float]:
    """Accuracy of each fit on the fold that it leaves out (NaN where that fold is empty).

    ``rows`` carry an integer ``key``, complete features, ``label`` (0 or 1) and ``fold``."""
    order = sorted(range(len(fits)), key=lambda i: -fits[i].rounds)
    ranked = [fits[i] for i in order]
    quantiles = rows.approxQuantile(list(features), [i / BINS for i in range(1, BINS)], 0.001)
    edges = [np.unique(q) for q in quantiles]
    columns = [F.col(c).cast("double") for c in features]
    table = rows.select(F.col(key).cast("long"), F.col(label).cast("int"), F.col("fold").cast("int"), *columns)
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    if n > block_rows:
        # As many blocks for every core: a training set may lie in a single partition.
        table = table.repartition(cores * ceil(n / block_rows / cores))
    blocks = table.rdd.mapPartitions(lambda part: _blocks(part, edges, block_rows))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    n, right = (_fit_each if blocks.count() == 1 else _fit_together)(blocks, ranked)
    blocks.unpersist()
    accuracy = dict(zip(order, np.where(n > 0, right / np.maximum(n, 1), np.nan)))
    return [float(accuracy[i]) for i in range(len(fits))]
