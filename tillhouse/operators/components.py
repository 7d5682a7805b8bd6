"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import with_group_aggregates
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum node of its ``component``.

    The minimum nodes themselves are omitted from the result.
    """
    oriented = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    current_edges = materialize(oriented.filter("node != neighbour").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.withColumnRenamed("neighbour", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("any(points_down) AND count(*) > 1 AS is_inner")
    )
    return degrees.filter("is_inner").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    bidirectional = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    edges_with_min = _with_least_neighbour(bidirectional).filter("neighbour > node")
    return edges_with_min.selectExpr(
        "neighbour AS node", "least(node, lowest) AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    edges_with_min = _with_least_neighbour(edges)
    return edges_with_min.selectExpr(
        "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    ).distinct()


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], {"lowest": (F.min, "neighbour")})
