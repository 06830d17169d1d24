"""Exact search for the vectors with the largest inner products, over cover trees.

Queries and data are cut into blocks, and every block of queries meets every block of data in one
task. There both are indexed by cover trees: a node's children lie within its covering radius, and
their own radii shrink by ``SHRINK`` a level. Two nodes' centres and radii bound the inner product of
anything below them, so a pair of nodes is dropped once that bound is below the worst kth score of
its queries. The best pairs come first. Each task returns k rows a query, and a window over these
picks the final ones.

Defined results: vectors that are null or hold a null, infinite or undefined component take no part;
shorter vectors count as filled up with zeros; rows that share an id count once, and a query never
finds its own id; ties go to the smaller id; with fewer than k candidates all are returned. Scores are
exact while they stay below 2**53.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstone.llm.text import table

SHRINK = 0.7
LEAF = 64
QUERY_BLOCK, DATA_BLOCK = 1024, 8192


@dataclass
class Node:
    """The points ``members``, all within ``radius`` of ``centre``."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray, members: np.ndarray | None = None, first: int = 0) -> Node:
    """Splits ``members`` until a node holds ``LEAF`` points or equal ones. The centres of a node's
    children are more than the children's radius apart, and the node's own centre is among them.
    Points too far from one another to share children stay together: that many nodes would cost more
    to compare than the points do."""
    members = np.arange(len(points)) if members is None else members
    centre = points[first]
    distances = np.linalg.norm(points[members] - centre, axis=1)
    node = Node(members, centre, float(distances.max()), [])
    if len(members) <= LEAF or node.radius == 0:
        return node
    reach, left, groups = node.radius * SHRINK, members, []
    while len(left):
        near = distances <= reach
        groups.append((left[near], first))
        if len(groups) * LEAF > 2 * len(members):
            return node
        left = left[~near]
        if len(left):
            first = int(left[0])
            distances = np.linalg.norm(points[left] - points[first], axis=1)
    node.children = [cover_tree(points, group, own) for group, own in groups]
    return node


def bound(a: Node, b: Node) -> float:
    """No inner product between points of ``a`` and ``b`` is larger, rounding included."""
    size_a, size_b = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
    most = a.centre @ b.centre + size_a * b.radius + size_b * a.radius + a.radius * b.radius
    return most + 1e-9 * (size_a + a.radius) * (size_b + b.radius)


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's ``k`` best, best first; missing ones score minus infinity."""
    ids, scores = np.full((len(queries), k), np.iinfo(np.int64).max), np.full((len(queries), k), -np.inf)
    order = count()
    start = cover_tree(queries), cover_tree(data)
    pairs = [(-bound(*start), next(order), *start)]
    while pairs:
        most, _, group, node = heapq.heappop(pairs)
        if -most < scores[group.members, -1].min():
            continue
        if group.children and (group.radius >= node.radius or not node.children):
            below = [(child, node) for child in group.children]
        elif node.children:
            below = [(group, child) for child in node.children]
        else:
            found = queries[group.members] @ data[node.members].T
            found[query_ids[group.members][:, None] == data_ids[node.members]] = -np.inf
            all_scores = np.hstack([scores[group.members], found])
            all_ids = np.hstack([ids[group.members], np.broadcast_to(data_ids[node.members], found.shape)])
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[group.members] = np.take_along_axis(all_scores, best, 1)
            ids[group.members] = np.take_along_axis(all_ids, best, 1)
            continue
        for pair in below:
            heapq.heappush(pairs, (-bound(*pair), next(order), *pair))
    return ids, scores


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def _search_block(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    columns = ["query_id", "vec_id", "score"]
    queries, data = (part.sort_values("vec_id").drop_duplicates("vec_id") for part in (queries, data))
    if queries.empty or data.empty:
        return pd.DataFrame(columns=columns)
    width = max(part["vector"].map(len).max() for part in (queries, data))
    query_ids, data_ids = queries["vec_id"].to_numpy(), data["vec_id"].to_numpy()
    ids, scores = best_matches(_matrix(queries["vector"], width), query_ids, _matrix(data["vector"], width), data_ids, k)
    query, place = np.nonzero(scores > -np.inf)
    return pd.DataFrame(dict(zip(columns, (query_ids[query], ids[query, place], scores[query, place].astype(np.int64)))))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows of ``vectors (vec_id, vector)`` chosen by
    ``is_query``, against all other rows."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).filter(
        finite & F.col("vec_id").isNotNull()
    )
    queries = usable.filter(is_query)
    n, n_queries = usable.select(F.count(F.lit(1)), F.count_if(is_query)).first()
    query_blocks, data_blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n // DATA_BLOCK) or 1

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    asked = queries.select("*", own(query_blocks).alias("query_block"), every(data_blocks).alias("data_block"))
    given = usable.select("*", own(data_blocks).alias("data_block"), every(query_blocks).alias("query_block"))
    block = ["query_block", "data_block"]

    def search(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return _search_block(some, others, k)

    found = asked.groupBy(*block).cogroup(given.groupBy(*block)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, by inner product in steps of 1/1024."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = table(spark, source, "embeddings").filter(finite).select("vec_id", steps.alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 100 == 0)
