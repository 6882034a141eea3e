"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each iteration at least halves the length of a chain, and a node's neighbours are aggregated to
their minimum rather than collected, so this scales to both long chains and high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join
from martwright.session import write_through


def component_roots(
    input_edges: DataFrame,
    materialise: Callable[[DataFrame], DataFrame] = write_through,
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable via edges (``a``, ``b``).

    Root nodes have no row of their own. ``materialise`` writes each iteration's edges to shared
    storage.
    """
    edges = input_edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)).distinct())
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return summarise(edges, ["high"], parent="min(low)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, parents, "low").selectExpr(
        "high", "coalesce(parent, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return lookup_join(edges, _min_neighbours(edges), "high").selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = summarise(
        endpoints, ["node"], tangled="bool_or(points_down) AND count(*) > 1"
    )
    return nodes.where("tangled").isEmpty()
