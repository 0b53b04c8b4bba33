"""Graph traversal to any depth in a logarithmic number of join iterations.

Each iteration is written to shared storage, so plans stay small and executor loss recomputes only one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.frames import union_all
from leadflow.operators.joins import lookup_join
from leadflow.storage import RunFolder, pinned, materialize_to_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for the edges between ``a`` and ``b``, ignoring self-loops.

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020): every node merges into the neighbour
    with the smallest hash, and the contracted graph shrinks by a constant factor per iteration, for
    both long chains and large stars. No step collects a node's neighbours or a component in one task.
    """
    folder = RunFolder(edges_df.sparkSession, "components")
    mapping_dfs = []
    for iteration in count():
        edges_df = (
            edges_df.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges_df = materialize_to_parquet(edges_df, folder / f"pass-{iteration}")
        if mapping_dfs and edges_df.isEmpty():
            break
        mapping_df = (
            edges_df.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
            .groupBy("node")
            .agg(
                F.expr(
                    f"min_by(neighbour, (xxhash64({iteration}, neighbour), neighbour)) AS component"
                )
            )
        )
        mapping_dfs.append(mapping_df)
        for endpoint in ("a", "b"):
            edges_df = (
                lookup_join(edges_df, mapping_df.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )

    # Compose the mappings in reverse, smallest graph first, so each join is only as large as its own iteration.
    components_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        final_labels_df = components_df.toDF("component", "final")
        components_df = lookup_join(
            mapping_df, final_labels_df, "component"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return _checkpoint_and_release(components_df, folder)


def resolve_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Follow the edge from each ``node`` to its single ``target`` until reaching a node with no outgoing edge.

    Returns each ``node`` with its terminal ``target``, the number of ``hops`` and an ``ended`` flag,
    which is false if the path enters a cycle. Each iteration doubles the distance covered (pointer jumping).
    Any unresolved path that terminates has a suffix that resolves in the current iteration, so once
    an iteration resolves nothing, all remaining paths lead to cycles.
    """
    folder = RunFolder(edges_df.sparkSession, "paths")
    initial_paths_df = edges_df.selectExpr(
        "node", "target", "1 AS hops", "false AS ended"
    )
    unresolved_df = materialize_to_parquet(initial_paths_df, folder / "pass-0")
    resolved_dfs = []
    for iteration in count(1):
        successors_df = union_all([unresolved_df, *resolved_dfs]).selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        paths_df = lookup_join(unresolved_df, successors_df, "target").selectExpr(
            "node",
            "if(onward IS NULL, target, onward.target) AS target",
            "try_add(hops, coalesce(onward.hops, 0)) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        paths_df = materialize_to_parquet(paths_df, folder / f"pass-{iteration}")
        unresolved_df = paths_df.where("NOT ended")
        resolved_dfs.append(paths_df.where("ended"))
        if not paths_df.selectExpr("any(ended) AND NOT every(ended)").first()[0]:
            break
    return _checkpoint_and_release(union_all([unresolved_df, *resolved_dfs]), folder)


def _checkpoint_and_release(result_df: DataFrame, folder: RunFolder) -> DataFrame:
    """Checkpoint the result to truncate its lineage, then discard the intermediate files."""
    result_df = pinned(result_df)
    folder.discard()
    return result_df
