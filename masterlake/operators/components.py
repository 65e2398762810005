"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hashed node among itself and its neighbours. The hash is reseeded
on every iteration, so a constant fraction of the nodes is expected to be eliminated, even in a long chain of
ascending ids. Only the remaining edges are processed, so a few long chains do not force all other nodes through
every iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.operators.skew import find_hot_keys, skew_aware_join, salted_join
from masterlake.storage.scratch import StagingArea, materialize

# Caps the number of tasks per iteration by edge count. The final iterations have few edges and so need no shuffle.
_EDGES_PER_TASK = 5_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list with columns ``node`` and ``other``.

    Returns each ``node`` with its ``component`` (the smallest node id in it) and the component's ``size``.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    ).distinct()
    with StagingArea(edges.sparkSession) as staging:
        staged_edges, edge_count = staging.store_and_count(symmetric_edges)
        node_roots = materialize(_find_roots(staged_edges, edge_count, staging, seed=0))
    components = node_roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_aware_join(
        node_roots, components, ["root"], row_count=edge_count
    ).select("node", "component", "size")


def _find_roots(
    edges: DataFrame, edge_count: int, staging: StagingArea, seed: int
) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component. ``edges`` must contain both directions of every edge."""
    edges = edges.coalesce(1 + edge_count // _EDGES_PER_TASK)
    # The first iteration ranks by id, so a component whose nodes are all adjacent to its smallest contracts in one step.
    rank = (lambda endpoint: F.xxhash64(F.lit(seed), endpoint)) if seed else F.col
    endpoints = [
        F.struct(rank(name).alias("rank"), F.col(name).alias("id"))
        for name in ("node", "other")
    ]
    roots = edges.groupBy("node").agg(F.min(F.least(*endpoints))["id"].alias("root"))

    is_hot = find_hot_keys(edges, ["node"], edge_count)
    half_contracted = salted_join(edges, roots, ["node"], is_hot, "inner").selectExpr(
        "other AS node", "root AS other"
    )
    contracted = salted_join(
        half_contracted, roots, ["node"], is_hot, "inner"
    ).selectExpr("root AS node", "other")
    remaining_edges, remaining_count = staging.store_and_count(
        contracted.where("node != other").distinct()
    )
    if not remaining_count:
        return roots

    # A root with many merged nodes had a high degree, so the same hot keys apply to this join.
    final_roots = _find_roots(remaining_edges, remaining_count, staging, seed + 1)
    resolved = salted_join(
        roots.selectExpr("node AS member", "root AS node"),
        final_roots,
        ["node"],
        is_hot,
    )
    return resolved.selectExpr("member AS node", "coalesce(root, node) AS root")
