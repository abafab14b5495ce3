"""Approximate nearest neighbours by cosine, over learned partitions.

On a bounded sample of vectors, the graph of nearest neighbours is cut into parts of
equal size with few cut edges, and a linear softmax classifier learns which parts the
neighbours of a vector lie in. The classifier deals every vector to one part and sends
every query to its most probable parts, as many as the sample needs to find the wanted
share of true neighbours. Candidates are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 4096
MOST_PARTS = 16
ROWS_PER_PART = 256
GRAPH_DEGREE = 10
RECALL = 0.97
BLOCK_ROWS = 20_000


@dataclass
class Router:
    """Linear scores of parts for a unit vector, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def rank(self, unit: np.ndarray) -> np.ndarray:
        """Parts by falling probability, for each row."""
        return np.argsort(-(unit @ self.weights + self.bias), axis=1, kind="stable")


def _units(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _nearest(unit: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    out = np.zeros((len(unit), k), np.int64)
    for at in range(0, len(unit), 512):
        near = unit[at:at + 512] @ unit.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        out[at:at + 512] = np.argsort(-near, axis=1, kind="stable")[:, :k]
    return out


def _balanced_parts(unit: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Equal parts of the neighbour graph: nodes move, strongest wish first, to the part that holds
    most of their neighbours and still has room."""
    n = len(unit)
    room = -(-n // parts)
    part = np.zeros(n, np.int64)
    # Start by halving along the widest direction again and again.
    groups = [np.arange(n)]
    while len(groups) < parts:
        groups.sort(key=len)
        rows = groups.pop()
        centred = unit[rows] - unit[rows].mean(axis=0)
        order = rows[np.argsort(centred @ np.linalg.svd(centred, full_matrices=False)[2][0], kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for k, rows in enumerate(groups):
        part[rows] = k
    sources = np.repeat(np.arange(n), near.shape[1])
    for _ in range(rounds):
        ties = np.zeros((n, parts))
        np.add.at(ties, (sources, part[near.ravel()]), 1)
        np.add.at(ties, (near.ravel(), part[sources]), 1)
        ties[np.arange(n), part] += 0.5
        free = np.full(parts, room)
        for node in np.argsort(-ties.max(axis=1), kind="stable"):
            wish = ties[node].copy()
            wish[free == 0] = -1
            part[node] = wish.argmax()
            free[part[node]] -= 1
    return part


def fit_router(vectors: np.ndarray, neighbours: int, recall: float = RECALL) -> Router:
    """Learn parts and router from a sample of vectors."""
    n, width = vectors.shape if len(vectors) else (0, 1)
    parts = max(1, min(MOST_PARTS, n // ROWS_PER_PART))
    if parts == 1:
        return Router(np.zeros((width, 1)), np.zeros(1), 1)
    unit = _units(vectors)
    near = _nearest(unit, GRAPH_DEGREE)
    part = _balanced_parts(unit, near, parts)
    aim = np.zeros((n, parts))
    np.add.at(aim, (np.repeat(np.arange(n), GRAPH_DEGREE), part[near.ravel()]), 1 / GRAPH_DEGREE)
    aim = (aim + np.eye(parts)[part]) / 2
    weights, bias, speed, pull = np.zeros((width, parts)), np.zeros(parts), np.zeros((width + 1, parts)), 0.9
    for _ in range(300):
        score = unit @ weights + bias
        share = np.exp(score - score.max(axis=1, keepdims=True))
        slope = (aim - share / share.sum(axis=1, keepdims=True)) / n
        speed = pull * speed + np.vstack([unit.T @ slope - 1e-5 * weights, slope.sum(axis=0)])
        weights, bias = weights + 20 * speed[:-1], bias + speed[-1]
    router = Router(weights, bias, parts)
    order = router.rank(unit)
    place = np.argsort(order, axis=1)
    needed = place[np.arange(n)[:, None], order[near[:, :neighbours], 0]]
    router.visits = int(np.quantile(needed, recall, method="higher")) + 1
    return router


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(k: int):
    """One block of vectors against one block of queries: the best ``k`` of each query."""
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        query_ids, ids, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if rows.num_rows and queries.num_rows:
            vectors, wanted = _matrix(rows["vector"]), _matrix(queries["vector"])
            row_id, query_id = rows["id"].to_numpy(), queries["id"].to_numpy()
            unit = _units(vectors)
            for at in range(0, len(wanted), 256):
                block, own = wanted[at:at + 256], query_id[at:at + 256]
                near = _units(block) @ unit.T
                near[own[:, None] == row_id[None, :]] = -np.inf
                if len(row_id) > k:
                    least = np.partition(near, len(row_id) - k, axis=1)[:, len(row_id) - k]
                else:
                    least = np.full(len(own), -2.0)
                # Matrix products round by position; near ties are settled by the exact score below.
                q, r = np.nonzero(near >= np.maximum(least, -2.0)[:, None] - 1e-9)
                exact = cosine(block[q], vectors[r])
                order = np.lexsort((row_id[r], -exact, q))
                q, r, exact = q[order], r[order], exact[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                best = rank < k
                query_ids.append(own[q[best]])
                ids.append(row_id[r[best]])
                scores.append(exact[best])
        return pa.table({"query_id": np.concatenate(query_ids), "id": np.concatenate(ids), "score": np.concatenate(scores)})
    return run


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision."""
    a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` nearest vectors found for each query row, by cosine.

    A row is never its own neighbour; ties go to the smaller id; with fewer than ``k`` candidates,
    all are returned. Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those whose length is not the most frequent one. Other columns are ignored.
    The router learns from at most ``sample_rows`` vectors; every vector is indexed. Of equal
    vectors only the ``k + 1`` smallest ids can be results, so copies beyond them are not searched.
    """
    def clean(df: DataFrame) -> DataFrame:
        row = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return row.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    spark = vectors.sparkSession
    vectors, queries = clean(vectors), clean(queries)
    width = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    same = F.size("vector") == (width.width if width else 0)
    copies = Window.partitionBy("vector").orderBy("id")
    vectors = vectors.where(same).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    queries = queries.where(same)

    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    router = fit_router(_matrix(sample["vector"]) if sample.num_rows else np.zeros((0, 1)), k, recall)
    shared = spark.sparkContext.broadcast(vars(router))

    def route(most: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            router = Router(**shared.value)
            for batch in batches:
                if batch.num_rows:
                    parts = router.rank(_units(_matrix(batch["vector"])))[:, :most]
                    lists = pa.array(parts.tolist(), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "parts"])
        return run

    schema = "id long, vector array<double>, parts array<int>"
    dealt = vectors.mapInArrow(route(1), schema).select("id", "vector", F.col("parts")[0].alias("part"))
    asked = queries.mapInArrow(route(router.visits), schema).select("id", "vector", F.explode("parts").alias("part"))

    # A part is cut into blocks of rows and of queries, and each pair of blocks is one task's work.
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))

    grid = F.broadcast(blocks(dealt, "row_blocks").join(blocks(asked, "query_blocks"), "part").limit(MOST_PARTS))
    rows = dealt.join(grid, "part").select(
        "id", "vector", "part", F.pmod(F.xxhash64("id"), "row_blocks").alias("row_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1)).alias("query_block"))
    asked = asked.join(grid, "part").select(
        "id", "vector", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("row_blocks") - 1)).alias("row_block"),
        F.pmod(F.xxhash64("id"), "query_blocks").alias("query_block"))
    keys = ["part", "row_block", "query_block"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search(k), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
