"""Cluster vectors around centroids, with exact integer distances found from coarse to fine.

Components become integers, and vectors and centroids are put through a Walsh-Hadamard transform.
It keeps distances up to a known factor and gathers what a vector looks like at large into its first
coefficients, those that change sign least. Each vector is compared with all centroids on these.
The closest one's full distance is a limit: a centroid whose sum of squared differences has passed
it is strictly worse and is dropped, and only the rest are compared on the next coefficients, up to
the last. So the nearest centroid is exact, as is a tie.

The transform is linear. Tasks add up the coefficients of each cluster, and the inverse transform of
these sums gives the new centroids: the driver handles one row of sums per cluster and nothing else.

Defined results: vectors that are null, have another number of components than asked for, or hold a
null, infinite or undefined one take no part. Components beyond ``LARGEST`` steps count as that. With
fewer vectors than clusters each starts a cluster; vectors without an id never do if others are
left. Rows that share an id are vectors of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.text import table
from millstone.sources.workspace import materialize

#: With components up to this, sums of squared differences of 64 coefficients fit into 64 bits.
LARGEST = 1 << 24
#: Coefficients are compared in bands that end here and at every doubling after it.
COARSE = 8
ROWS = 4096


def butterflies(values: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two. Done twice, it
    multiplies a row by its length."""
    n, width = values.shape
    span = 1
    while span < width:
        pairs = values.reshape(n, width // (2 * span), 2, span)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        span *= 2
    return values


@cache
def coarse_first(width: int) -> np.ndarray:
    """The order of the coefficients by how often their pattern of signs changes."""
    patterns = butterflies(np.eye(width, dtype=np.int64))
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(1), kind="stable")


def to_coefficients(values: np.ndarray) -> np.ndarray:
    return butterflies(values)[:, coarse_first(values.shape[1])]


def from_coefficients(coefficients: np.ndarray) -> np.ndarray:
    width = coefficients.shape[1]
    values = np.empty_like(coefficients)
    values[:, coarse_first(width)] = coefficients
    return butterflies(values) // width


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid and squared distance to it for every point, all in coefficients, and
    how many differences of coefficients that took."""
    width = points.shape[1]
    bands = [slice(COARSE, 2 * COARSE)]
    while bands[-1].stop < width:
        bands.append(slice(bands[-1].stop, 2 * bands[-1].stop))
    sums = ((points[:, None, :COARSE] - centroids[None, :, :COARSE]) ** 2).sum(2)
    every, closest = np.arange(len(points)), sums.argmin(1)
    limit = sums[every, closest] + ((points[:, COARSE:] - centroids[closest, COARSE:]) ** 2).sum(1)
    compared = len(points) * (len(centroids) * min(COARSE, width) + max(width - COARSE, 0))
    row, number = np.nonzero(sums <= limit[:, None])
    for band in bands:
        sums[row, number] += ((points[row, band] - centroids[number, band]) ** 2).sum(1)
        compared += len(row) * len(range(*band.indices(width)))
        left = sums[row, number] <= limit[row]
        row, number = row[left], number[left]
    found = np.full(sums.shape, np.iinfo(np.int64).max)
    found[row, number] = sums[row, number]
    best = found.argmin(1)
    return best, found[every, best] // width, compared


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, ROWS) for batch in batches for start in range(0, len(batch), ROWS))


def _transform(batches: Iterable[pa.RecordBatch], width: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in _blocks(batches):
        steps = np.floor(_matrix(batch.column(1), width).astype(np.float64) * scale)
        values = to_coefficients(np.clip(steps, -LARGEST, LARGEST).astype(np.int64)).astype(np.int32)
        ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * width)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1)))], ["vec_id", "coefficients"]
        )


def _sums(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each cluster the sum of every coefficient, and at place -1 the number of vectors."""
    k, width = centroids.shape
    sums, sizes = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
    for batch in _blocks(batches):
        points = _matrix(batch.column(0), width).astype(np.int64)
        cluster, _, _ = nearest(points, centroids)
        np.add.at(sums, cluster, points)
        sizes += np.bincount(cluster, minlength=k)
    rows = np.column_stack([sizes, sums])[sizes > 0]
    clusters, places = np.repeat(np.flatnonzero(sizes), width + 1), np.tile(np.arange(-1, width), len(rows))
    yield pa.RecordBatch.from_arrays([pa.array(clusters), pa.array(places), pa.array(rows.reshape(-1))], ["cluster", "place", "total"])


def _assign(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in _blocks(batches):
        cluster, distance, _ = nearest(_matrix(batch.column(1), centroids.shape[1]).astype(np.int64), centroids)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
        )


def cluster_vectors(
    vectors: DataFrame, first: Column, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` for every usable row of ``vectors (vec_id, vector)``, and the centroids.

    ``width`` is a power of two, and components are counted in steps of 1 / ``scale``, rounded down. The
    ``k`` vectors with the smallest values of ``first`` start the clusters. Each round moves a centroid
    to the mean of its vectors, rounded down; a cluster without vectors keeps its own."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    usable = (F.size("vector") == width) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    points = materialize(
        vectors.filter(usable)
        .select("vec_id", F.col("vector").cast("array<double>"))
        .mapInArrow(lambda batches: _transform(batches, width, scale), f"vec_id {kind}, coefficients array<int>")
    )
    starts = points.orderBy(first.asc_nulls_last(), "coefficients").limit(k).collect()
    centroids = from_coefficients(np.array([row["coefficients"] for row in starts], np.int64).reshape(-1, width))
    for _ in range(rounds if starts else 0):
        sums = points.select("coefficients").mapInArrow(
            lambda batches, now=to_coefficients(centroids): _sums(batches, now), "cluster long, place long, total long"
        )
        totals = np.zeros((len(centroids), width + 1), object)
        for row in sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect():
            totals[row["cluster"], row["place"] + 1] = int(row["total"])
        filled = np.flatnonzero(totals[:, 0])
        moved = centroids.copy()
        moved[filled] = from_coefficients(totals[filled, 1:]) // totals[filled, :1]
        if (moved == centroids).all():
            break
        centroids = moved
    final = to_coefficients(centroids)
    found = points.mapInArrow(lambda batches: _assign(batches, final), f"vec_id {kind}, cluster int, distance long")
    return found, centroids


def embedding_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Eight clusters of the embeddings, with the spread of each and a digest of its centroid."""
    vectors = table(spark, source, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    by_hash = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(vectors, by_hash)
    found = materialize(found)
    spread = {row["cluster"]: row["spread"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    about = [(i, spread.get(i, 0), sum(spread.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
