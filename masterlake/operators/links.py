"""Traverse parent or successor links to any depth, with cycle detection.

Each node has at most one outgoing link. Every iteration doubles the distance traversed (pointer jumping), so a
chain of n links takes about log2(n) joins, and the state never holds more than one row per node.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.operators.frames import union_all
from masterlake.operators.skew import skew_aware_join
from masterlake.storage.scratch import IterationCheckpoint, StagingArea


def traverse_links(links: DataFrame, *, with_path: bool = False) -> DataFrame:
    """Resolve each node to the end of its chain. ``links`` has one row per ``node``, with a nullable ``target``.

    Returns each ``node`` and ``target`` with:
        looped: Whether the path enters a cycle. If so, the columns below are null.
        last: The terminal node of the path.
        dangling: The terminal node's target, which does not exist as a node; null if it has no target.
        length: The number of nodes on the path, including both endpoints.
        path: The nodes from ``last`` back to this one. Only present if ``with_path`` is set.
    """
    staging = StagingArea(links.sparkSession)
    initial_state = links.select(
        "node",
        "target",
        F.col("target").alias("ahead"),
        F.col("node").alias("last"),
        F.lit(1).cast("long").alias("length"),
        (F.array("node") if with_path else F.lit(None).cast("array<string>")).alias(
            "path"
        ),
        F.isnotnull("target").alias("open"),
    )
    state, active_count = staging.store_and_count(initial_state, F.col("open"))
    # Each iteration writes only the paths that were active. While any acyclic path remains, the one closest to its
    # terminal node completes, so an iteration that completes none leaves only paths that enter a cycle.
    completed, prev_active_count = [], None
    while active_count not in (0, prev_active_count):
        advanced = _advance_paths_by_doubling(
            state.where("open"), union_all([*completed, state]), active_count
        )
        completed = [*completed, state.where("NOT open")]
        prev_active_count = active_count
        state, active_count = staging.store_and_count(advanced, F.col("open"))

    paths = union_all([*completed, state])
    column_map = {"last": "last", "dangling": "ahead", "length": "length"} | (
        {"path": "path"} if with_path else {}
    )
    result_cols = [
        F.when(~F.col("open"), F.col(source)).alias(name)
        for name, source in column_map.items()
    ]
    return paths.select("node", "target", F.col("open").alias("looped"), *result_cols)


def subtree_totals(links: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the integer ``measures`` over each ``node`` and its descendants (nodes that reach it via ``target``).

    Each node is counted once, so all nodes in a cycle have the same totals. Dangling targets are ignored.
    A node's own values are returned as ``own_<measure>``.

    The transitive closure is never materialized: each iteration propagates a node's sums to the node 2^k links up.
    """
    checkpoint = IterationCheckpoint(links.sparkSession)
    metrics = {
        "reached": F.count_if("reached"),
        "relabelled": F.count_if(F.col("reached") & F.col("relabelled")),
    }
    initial_state = links.select(
        "node",
        "target",
        F.col("node").alias("label"),
        F.lit(True).alias("relabelled"),
        F.lit(True).alias("reached"),
        *measures,
        *[F.col(name).alias(f"own_{name}") for name in measures],
    )
    state, counts = checkpoint.advance(initial_state, **metrics)
    # The number of nodes that are 2^k links above another node shrinks with each iteration. Once it converges, only
    # cycle nodes remain, and once their labels converge, each is labelled with the smallest node in its cycle.
    prev_reached_count = None
    node_count = counts["reached"]
    while counts["reached"] not in (0, prev_reached_count) or counts["relabelled"]:
        prev_reached_count = counts["reached"]
        state, counts = checkpoint.advance(
            _propagate_sums_by_doubling(state, measures, node_count), **metrics
        )

    if counts["reached"]:
        state = state.where(~F.col("reached")).unionByName(
            _compute_cycle_totals(state, measures, node_count)
        )
    return state.select("node", *measures, *[f"own_{name}" for name in measures])


def _join_next_node(
    state: DataFrame, next_node: Column, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Add a ``next`` struct with the given columns of ``next_node``.

    Rows without a next node use their own id as the join key, to avoid skew on null.
    """
    keyed = state.withColumn("hop", F.coalesce(next_node, "node"))
    node_lookup = state.select(
        F.col("node").alias("hop"), F.struct(*columns).alias("next")
    )
    joined = skew_aware_join(keyed, node_lookup, ["hop"], row_count=row_count)
    return joined.withColumn("next", F.when(next_node.isNotNull(), F.col("next")))


def _advance_paths_by_doubling(
    active_paths: DataFrame, all_paths: DataFrame, active_count: int
) -> DataFrame:
    next_paths = all_paths.selectExpr(
        "node AS hop", "(ahead, last, length, path, open) AS next"
    )
    return skew_aware_join(
        active_paths.withColumn("hop", F.col("ahead")),
        next_paths,
        ["hop"],
        row_count=active_count,
    ).selectExpr(
        "node",
        "target",
        "if(next IS NULL, ahead, next.ahead) AS ahead",
        "coalesce(next.last, last) AS last",
        "length + coalesce(next.length, 0) AS length",
        "if(next IS NULL, path, concat(next.path, path)) AS path",
        "coalesce(next.open, false) AS open",
    )


def _propagate_sums_by_doubling(
    state: DataFrame, measures: Sequence[str], node_count: int
) -> DataFrame:
    """Add each node's sums to its target, then advance the targets by one pointer jump.

    Sums within a cycle may overflow to null. They never propagate outside the cycle and are not used.
    """
    incoming_sums = (
        state.where("target IS NOT NULL")
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.struct(*[F.try_sum(name).alias(name) for name in measures]).alias(
                "received"
            )
        )
    )
    with_next = _join_next_node(state, F.col("target"), ["target", "label"], node_count)
    return with_next.join(incoming_sums, "node", "left").selectExpr(
        "node",
        "next.target AS target",
        "least(label, next.label) AS label",
        "coalesce(next.label < label, false) AS relabelled",
        "received IS NOT NULL AS reached",
        *[
            f"if(received IS NULL, {name}, try_add({name}, received.{name})) AS {name}"
            for name in measures
        ],
        *[f"own_{name}" for name in measures],
    )


def _compute_cycle_totals(
    state: DataFrame, measures: Sequence[str], node_count: int
) -> DataFrame:
    """Compute the totals for nodes in cycles.

    After convergence, every node leading into a cycle targets a node in it, which identifies the total to add it to.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    cycle_nodes = state.where("reached").drop(*measures)
    contributions = state.selectExpr(
        "target AS node", *[f"own_{name} AS {name}" for name in measures]
    )
    totals = (
        contributions.groupBy("node")
        .agg(*sums)
        .join(cycle_nodes, "node")
        .groupBy("label")
        .agg(*sums)
    )
    return skew_aware_join(cycle_nodes, totals, ["label"], row_count=node_count)
