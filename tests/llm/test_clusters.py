"""Exact clustering against a plain version."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from millstone.llm import clusters


def plain_clusters(points, starts, rounds):
    centroids = starts.copy()
    for turn in range(rounds + 1):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
        nearest = distances.argmin(1)
        if turn < rounds:
            for c in set(nearest.tolist()):
                own = points[nearest == c]
                centroids[c] = own.sum(0) // len(own)
    return nearest, distances.min(1), centroids


def test_transform_keeps_distances_and_can_be_undone():
    values = np.random.default_rng(0).integers(-5000, 5000, (50, 64))
    changed = clusters.to_coefficients(values)
    assert (clusters.from_coefficients(changed) == values).all()
    assert ((changed[0] - changed[1]) ** 2).sum() == 64 * ((values[0] - values[1]) ** 2).sum()


def test_far_centroids_are_dropped_early():
    draw = np.random.default_rng(1)
    centres = draw.integers(-9000, 9000, (8, 1)) + draw.integers(-99, 99, (8, 64))
    points = centres[draw.integers(0, 8, 400)] + draw.integers(-99, 99, (400, 64))
    found, distance, compared = clusters.nearest(clusters.to_coefficients(points), clusters.to_coefficients(centres))
    distances = ((points[:, None] - centres[None]) ** 2).sum(2)
    assert (found == distances.argmin(1)).all() and (distance == distances.min(1)).all()
    assert compared < 0.4 * points.size * len(centres)


def test_clusters_equal_plain_version(spark):
    draw = np.random.default_rng(2)
    values = np.concatenate([draw.normal(0, 1, (300, 64)), draw.normal(0, 1, (10, 64)).repeat(9, 0), np.zeros((5, 64))])
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(values)]
    odd = [(900, None), (901, [1.0]), (902, [1.0] * 63 + [None]), (903, [float("nan")] * 64), (904, [float("inf")] * 64)]
    table = spark.createDataFrame(rows + [(*row, "x") for row in odd], "vec_id long, vector array<double>, cluster string")
    by_hash = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, centroids = clusters.cluster_vectors(table.repartition(5), by_hash, rounds=4)
    points = np.floor(values * 1024).astype(np.int64)
    order = sorted(range(len(points)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    cluster, distance, expected = plain_clusters(points, points[order[:8]], 4)
    assert (centroids == expected).all()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == {
        i: (c, d) for i, (c, d) in enumerate(zip(cluster.tolist(), distance.tolist()))
    }


def test_few_equal_and_huge_vectors(spark):
    schema = "vec_id long, vector array<float>"
    few = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [1e30] * 64), (2, [-1e30] * 64)], schema)
    found = clusters.cluster_vectors(few, F.col("vec_id"))[0].collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in found) == [(0, 3, 0), (1, 0, 0), (1, 0, 0), (2, 2, 0)]
    assert clusters.cluster_vectors(few.limit(0), F.col("vec_id"))[0].count() == 0


def test_embeddings_of_the_test_data(spark, sf0001):
    rows = clusters.embedding_clusters(spark, sf0001).collect()
    assert sum(r["distance"] for r in rows) == rows[0]["inertia"]
    assert sum({r["cluster"]: r["cluster_inertia"] for r in rows}.values()) == rows[0]["inertia"]
