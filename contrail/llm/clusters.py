"""Exact k-means over integer vectors, with centroids filtered by N-simplex projection.

Some pivot vectors span a simplex. The distances of a vector to the pivots, worked out once, make it
the apex of a simplex over them (Connor, Vadicamo, Cardillo and Rabitti, 2017). For two apexes,
the Euclidean distance is at most the real one, and the distance to the apex mirrored in the base
is at least the real one. Centroids whose lower bound exceeds another one's upper bound can't be
the nearest; the few left are compared in whole numbers, so rounding never decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

CLUSTERS = 8
ROUNDS = 10
WIDTH = 64
SCALE = 1024
SEED = 3
# Vectors longer than this after scaling have squared distances that may not fit 64 bits.
LONGEST = 1 << 30
# Share of the largest squared distance that the bounds may be off by rounding.
SLACK = 1e-4


@dataclass
class Clustering:
    """Final centroids (one row each) and ``id_col, cluster, distance`` of every vector."""

    centroids: np.ndarray
    members: DataFrame


class Simplex:
    """The base simplex of some pivots. Pivots that lie (nearly) in the span of earlier ones are left out."""

    def __init__(self, candidates: np.ndarray):
        self.pivots, self.inverse = candidates[:1], np.zeros((0, 0))
        for row in candidates[1:]:
            apex = self.apexes(row[None, :])[0]
            if apex[-1] > 0.1 * np.sqrt((apex * apex).sum()):
                corners = np.zeros((len(apex), len(apex)))
                corners[:-1, :-1] = np.linalg.inv(self.inverse) if len(self.inverse) else self.inverse
                corners[-1] = apex
                self.pivots, self.inverse = np.vstack([self.pivots, row]), np.linalg.inv(corners)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Apex coordinates of each point, from its distances to the pivots; the last one is its height over the base."""
        squares = np.stack([((points - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(np.float64)
        sides = ((self.pivots[1:] - self.pivots[0]) ** 2).sum(axis=1).astype(np.float64)
        base = (squares[:, :1] + sides - squares[:, 1:]) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(squares[:, 0] - (base * base).sum(axis=1), 0))
        return np.column_stack([base, height])


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point (the first, on a tie) and its squared distance. ``tips`` are the centroids' apexes."""
    base = ((apexes[:, None, :-1] - tips[None, :, :-1]) ** 2).sum(axis=2)
    low = base + (apexes[:, None, -1] - tips[None, :, -1]) ** 2
    high = base + (apexes[:, None, -1] + tips[None, :, -1]) ** 2
    slack = SLACK * ((apexes * apexes).sum(axis=1) + (tips * tips).sum(axis=1).max())
    possible = low <= (high.min(axis=1) + slack)[:, None]
    cluster, least = np.zeros(len(points), np.int32), np.full(len(points), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        square = ((points[rows] - centroid) ** 2).sum(axis=1)
        closer = square < least[rows]
        cluster[rows[closer]], least[rows[closer]] = k, square[closer]
    return cluster, least


def _matrix(column: pa.Array, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _with_apexes(simplex: Simplex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch["point"], np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apexes), pa.list_(pa.float64()))], ["id", "point", "apex"])
    return run


def _sums(centroids: np.ndarray, tips: np.ndarray):
    """Per task: how many points each centroid is nearest to, and the sum of each of their components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch["point"], np.int64)
                cluster, _ = nearest(points, _matrix(batch["apex"], np.float64), centroids, tips)
                n += np.bincount(cluster, minlength=len(n))
                for k in np.unique(cluster):
                    total[k] += points[cluster == k].sum(axis=0)
        cluster, component = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.ravel()) for x in (cluster, component, np.repeat(n, total.shape[1]), total)], ["cluster", "component", "n", "total"])
    return run


def _members(centroids: np.ndarray, tips: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, square = nearest(_matrix(batch["point"], np.int64), _matrix(batch["apex"], np.float64), centroids, tips)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster), pa.array(square)], ["id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, scale: int = SCALE,
                    seed: int = SEED, id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Cluster vectors of ``width`` components around ``clusters`` centroids.

    Components become ``floor(scale * x)``. The vectors whose ``sha256("<seed>:<id>")`` sorts first are the first
    centroids. In each round every vector goes to the nearest centroid (squared Euclidean distance; the smaller number, on a
    tie), and every centroid that has vectors moves to their mean, rounded down. ``distance`` is the squared
    distance to the final centroid.

    Vectors that are null, of another width, hold null or non-finite components or are longer than
    2^30 after scaling take no part. Repeated rows count as often as they occur. With fewer vectors
    than ``clusters`` each is a centroid; without any there are no centroids and no members. Other columns are ignored.

    Only centroids and their sums (``clusters * width`` numbers a round) reach Spark's driver; the vectors stay in
    a checkpoint that every round reads.
    """
    checkpoint_root(vectors.sparkSession)
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("x")).where(
        (F.size("x") == width) & F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    point = F.transform("x", lambda x: F.floor(x * scale))
    length = F.aggregate("x", F.lit(0.0), lambda sum_, x: sum_ + x * scale * x * scale)
    rows = rows.where(length < float(LONGEST) ** 2).select("id", point.alias("point"))
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "id", "point").limit(clusters).collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(len(first), width)
    if not first:
        return Clustering(centroids, rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")))
    simplex = Simplex(centroids)
    rows = rows.mapInArrow(_with_apexes(simplex), "id long, point array<long>, apex array<double>").checkpoint()
    for _ in range(rounds):
        sums = rows.mapInArrow(_sums(centroids, simplex.apexes(centroids)), "cluster long, component long, n long, total long").groupBy(
            "cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).where("n > 0").collect()
        moved = centroids.copy()
        for r in sums:
            moved[r.cluster, r.component] = int(r.total) // r.n
        if (moved == centroids).all():
            break  # Every further round would repeat this one.
        centroids = moved
    members = rows.mapInArrow(_members(centroids, simplex.apexes(centroids)), "id long, cluster int, distance long").checkpoint()
    return Clustering(centroids, members.withColumnRenamed("id", id_col))
