"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never increases.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.joins import join_lookup
from botsieve.workspace import new_folder_path, write_and_reload


def _with_smallest_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``smallest``: the minimum neighbour less than the node in ``node_col``, or null.

    Most edges of a large component share its central node, so the join must handle skew.
    """
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )
    return join_lookup(edges, min_neighbours, [node_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_smallest_neighbour(edges, "low")
    return edges_with_min.selectExpr("coalesce(smallest, low) AS low", "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_smallest_neighbour(edges, "high")
        .selectExpr("smallest AS low", "if(low = smallest, high, low) AS high")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges with its ``root``, the smallest node in its component.

    Edges must satisfy ``low`` < ``high``. They are read several times, so materialize them first.
    """
    checkpoint_dir = new_folder_path(edges.sparkSession, "components")
    stars = edges.select("low", "high")
    for iteration in count():
        stars = write_and_reload(
            _small_star(_large_star(stars)), f"{checkpoint_dir}/{iteration}"
        )
        if _is_star_forest(stars):
            break
    return stars.selectExpr(
        "explode(array(low, high)) AS node", "low AS root"
    ).distinct()
