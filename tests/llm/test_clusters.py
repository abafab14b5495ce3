"""Clustering against a plain version in whole numbers, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from contrail.llm.clusters import Simplex, cluster_vectors, nearest


def plain_clusters(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> tuple[list[list[int]], dict[int, tuple[int, int]]]:
    points = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: min((square(p, c), k) for k, c in enumerate(centroids)) for i, p in points.items()}
    for _ in range(rounds):
        of = assign()
        for k in range(len(centroids)):
            mine = [points[i] for i, (_, c) in of.items() if c == k]
            if mine:
                centroids[k] = [sum(x) // len(mine) for x in zip(*mine)]
    return centroids, {i: (k, d) for i, (d, k) in assign().items()}


@pytest.mark.parametrize("spread", [0.2, 1e-4, 500.0])
def test_clusters_match_plain_version(spark, spread):
    draw = np.random.RandomState(5)
    rows = [(k, (draw.randn(64) * spread + (k % 5) * spread).tolist()) for k in range(300)]
    rows += [(1000 + k, rows[k % 3][1]) for k in range(40)]  # copies, some of them among the first centroids
    odd = [(5000, None), (5001, [0.5] * 63), (5002, [float("nan")] + [0.0] * 63), (5003, [float("inf")] + [0.0] * 63), (5004, [None] * 64),
           (5005, [1e9] * 64), (5006, [])]
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int, point int")
    found = cluster_vectors(frame.repartition(3), rounds=6)
    centroids, members = plain_clusters(rows, 8, 6)
    assert found.centroids.tolist() == centroids
    assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == members


def test_bounds_rule_out_centroids_but_never_the_nearest():
    draw = np.random.RandomState(1)
    points = draw.randint(-1000, 1000, (2000, 64)) + 3000 * draw.randint(0, 3, (2000, 1))
    centroids = points[:8].copy()
    simplex = Simplex(points[8:16])
    assert len(simplex.pivots) > 2
    cluster, square = nearest(points, simplex.apexes(points), centroids, simplex.apexes(centroids))
    every = ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (square == every.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(7, [1.0, 2.0]), (8, [1.0, 2.0]), (9, [5.0, 5.0])], "vec_id long, embedding array<float>")
    found = cluster_vectors(frame, width=2)
    assert len(found.centroids) == 3 and {r.distance for r in found.members.collect()} == {0}
    assert len({r.cluster for r in found.members.collect()}) == 2  # equal vectors share the smaller number
    none = cluster_vectors(frame.where("false"), width=2)
    assert none.members.count() == 0 and len(none.centroids) == 0
