"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
never increases the edge count, and converges in few iterations even on long chains.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.frames import join_skewed_groups, stage
from bidlens.sources.workspace import stage_scope


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` is an edge list with two non-null node columns. A node's neighbours are never
    collected into a single task.
    """
    edges = pairs.select(F.greatest(*pairs.columns), F.least(*pairs.columns)).toDF(
        "high", "low"
    )
    with stage_scope() as retain:
        edges = stage(edges.filter("high != low").distinct())
        while not _is_star_forest(node_stats := stage(_compute_node_stats(edges))):
            edges = stage(_small_star(stage(_large_star(edges, node_stats))))
        return retain(edges.toDF("node", "root"))


def spanning_edges(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Reduce ``edges`` by union-find to one per non-root node, to its component's smallest node."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for left, right in edges:
        if (left := find_root(left)) != (right := find_root(right)):
            parents[max(left, right)] = min(left, right)
    return ((node, find_root(node)) for node in parents)


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and ``lowest``, the minimum of itself and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), F.count("*").alias("degree")
    )


def _is_star_forest(node_stats: DataFrame) -> bool:
    return node_stats.filter("lowest < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed_groups(
        edges, node_stats.withColumnRenamed("node", "low"), ["low"], "degree", ["high"]
    )
    return joined.select("high", F.col("lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_stats = edges.groupBy("high").agg(
        F.min("low").alias("lowest"), F.count("*").alias("degree")
    )
    joined = join_skewed_groups(edges, node_stats, ["high"], "degree", ["low"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
