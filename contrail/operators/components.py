"""Connected components of an undirected graph held in a DataFrame.

Alternating large-star and small-star steps (Kiveris et al., 2014) rewire every
edge towards the least node seen so far. The number of rounds grows with the
logarithm of the longest chain, not with its length, and no task ever holds the
neighbours of a node: each step is a minimum per node (partially aggregated
before its shuffle) and an equi-join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def _to_least(edges: DataFrame, with_self: bool) -> DataFrame:
    """Edges ``src -> dst`` plus ``least``, the least node among ``src``'s neighbours (and itself)."""
    least = F.least(F.min("dst"), F.min("src")) if with_self else F.min("dst")
    per_node = edges.groupBy(F.col("src").alias("hub")).agg(least.alias("least"))
    return edges.join(per_node, F.col("src") == F.col("hub")).select("src", "dst", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return _to_least(both, True).where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    moved = F.explode(F.array(F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")),
                              F.struct("src", F.col("least").alias("dst"))))
    return _to_least(edges, False).select(moved.alias("edge")).select("edge.src", "edge.dst").where(F.col("src") > F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node that has an edge ``src``/``dst`` to another node.

    A component is named by its least node. Nodes are of any type that can be ordered; a struct
    such as (poll, aircraft) keeps the graphs of many groups apart. Edges with a null end, self-loops and
    repeated edges are ignored. Each round is checkpointed, so a lost executor
    costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        (F.col("src") > F.col("dst"))).distinct().checkpoint()
    seen = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    # Converged: every edge now joins a node to the least node of its component.
    roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
