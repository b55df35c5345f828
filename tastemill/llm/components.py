"""Distributed connected components for graphs of any size and topology.

Alternates large-star and small-star steps until each component is a star rooted at its smallest
node. See Kiveris et al., "Connected components in MapReduce and beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.cluster import materialize
from tastemill.operators.skew import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. Each step is materialized to shared storage, so losing an
    executor does not force earlier steps to be recomputed.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = materialize(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while n_nodes := _count_unconverged_nodes(edges):
        # Large-star: link each node's larger neighbours to the minimum of its neighbourhood.
        min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
        edges = lookup_join(edges, min_neighbours, "root", "left", n_nodes)
        edges = materialize(edges.selectExpr("node", "coalesce(lowest, root) AS root"))
        # Small-star: link each node and its smaller neighbours to the smallest of them.
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        edges = lookup_join(edges, min_neighbours, "node", size=n_nodes)
        edges = edges.selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges = materialize(edges.distinct())
    return edges


def _count_unconverged_nodes(edges: DataFrame) -> int:
    """Return the total node count, or 0 once every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_larger) AND count(*) > 1 AS unsettled")
    )
    return nodes.selectExpr("if(bool_or(unsettled), count(*), 0)").first()[0]
