"""Connected components of a graph.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the longest path length,
and the edge count never increases. Before each iteration, every task also contracts the edges in its
own partition, so a graph that fits in a single partition needs no iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from lotwatch.cluster import written
from lotwatch.operators import kernels


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    oriented_edges = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = _collapse_edges(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = _collapse_edges(_small_star(_large_star(edges)))
    return edges


def _collapse_edges(edges: DataFrame) -> DataFrame:
    # Rebalancing bounds the partition size, even when edges are skewed towards one root.
    return written(
        edges.hint("rebalance", "root").mapInArrow(kernels.collapse_edges, edges.schema)
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points_down) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
