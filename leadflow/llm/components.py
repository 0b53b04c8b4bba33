"""Connected components using the alternating large-star/small-star algorithm.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min aggregation with a
map-side combine, followed by a join whose skewed partitions AQE splits, so no task has to hold all neighbours of a
node. Every pass is materialized to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.documents import Materializer
from leadflow.operators.joins import lookup_join


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Nodes may be of any orderable Spark type.
    """
    edges = (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        neighbourhoods = materialize(_summarise_neighbourhoods(edges))
        if neighbourhoods.where("degree > 1").isEmpty():
            return edges
        edges = materialize(
            _small_star(materialize(_large_star(edges, neighbourhoods)))
        )


def merge_components(
    components: DataFrame, new_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Update a ``find_connected_components`` result with new edges between its roots, iterating only on those edges."""
    root_mapping = find_connected_components(new_edges, materialize)
    joined = lookup_join(components, root_mapping.toDF("root", "least"), "root")
    return materialize(
        joined.selectExpr("node", "coalesce(least, root) AS root").union(root_mapping)
    )


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``least``) and ``degree`` of each ``node`` that has a smaller neighbour.

    The degree is 1 for all such nodes once a component has converged to a star.
    """
    endpoints = edges.selectExpr("stack(2, node, root, root, root) AS (node, least)")
    return (
        endpoints.groupBy("node")
        .agg(F.min("least").alias("least"), F.count("*").alias("degree"))
        .where("least < node")
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = lookup_join(
        edges, neighbourhoods.selectExpr("node AS root", "least"), "root"
    )
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum, and deduplicate the edges."""
    joined = lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
