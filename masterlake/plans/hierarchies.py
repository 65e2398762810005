"""Resolve parent-child hierarchies and successor chains in master data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.functions.text import blank_to_null, all_populated
from masterlake.operators.cleaning import standardize
from masterlake.operators.dedup import first_per_key
from masterlake.operators.links import traverse_links, subtree_totals
from masterlake.operators.skew import skew_aware_join


def flatten_product_groups(groups: DataFrame) -> DataFrame:
    """Return each cleaned product group's root, depth and path, derived from parent links rather than its code.

    The status is ``ROOTED`` if traversal ends at a group with no parent, ``ORPHANED`` if it ends at an unknown
    parent, and ``LOOPED`` if the group is part of a cycle or descends from one.
    """
    edges = groups.select(
        "PRODUCT_GROUP_HIERARCHY", blank_to_null("PARENT_HIERARCHY")
    ).toDF("node", "target")
    return traverse_links(edges, with_path=True).selectExpr(
        "node AS product_group_hierarchy",
        "CASE WHEN looped THEN 'LOOPED' WHEN dangling IS NULL THEN 'ROOTED' ELSE 'ORPHANED' END AS status",
        "last AS top_group",
        "CAST(length AS INT) AS depth",
        "array_join(path, '/') AS path",
    )


def roll_up_profit_centers(centers: DataFrame, materials: DataFrame) -> DataFrame:
    """Count each profit center's subtree centers, direct materials and subtree materials. Expects cleaned inputs."""
    edges = centers.join(
        materials.groupBy("PROFIT_CENTER_CD").count(), "PROFIT_CENTER_CD", "left"
    ).select(
        F.col("PROFIT_CENTER_CD").alias("node"),
        blank_to_null("PARENT_CENTER_CD").alias("target"),
        F.expr("1L AS centers"),
        F.expr("coalesce(count, 0) AS materials"),
    )
    return subtree_totals(edges, ["centers", "materials"]).selectExpr(
        "node AS profit_center_cd",
        "centers AS subtree_centers",
        "own_materials",
        "materials AS total_materials",
    )


def resolve_successors(materials: DataFrame) -> DataFrame:
    """Return each superseded material's final successor and the number of hops to reach it.

    A material's direct successor is its latest non-blank ``SUCCESSOR_ID``. The status is ``RESOLVED`` if the chain
    ends at a known material, ``DANGLING`` if it ends at an unknown ID, and ``LOOPED`` if it enters a cycle.
    """
    known_materials = standardize(materials).where(all_populated("MATERIAL_ID"))
    superseded = known_materials.where(all_populated("SUCCESSOR_ID"))
    edges = superseded.selectExpr(
        "MATERIAL_ID AS node", "SUCCESSOR_ID AS target", "_ingestion_time"
    )
    # Only superseded materials are nodes, so every acyclic chain ends at a dangling target.
    chains = traverse_links(first_per_key(edges, ["node"], latest=["_ingestion_time"]))
    known_ids = known_materials.selectExpr(
        "MATERIAL_ID AS dangling", "true AS known"
    ).distinct()
    return skew_aware_join(chains, known_ids, ["dangling"]).selectExpr(
        "node AS material_id",
        "target AS successor_id",
        "CASE WHEN looped THEN 'LOOPED' WHEN known THEN 'RESOLVED' ELSE 'DANGLING' END AS status",
        "dangling AS final_id",
        "CAST(length AS INT) AS hops",
    )
