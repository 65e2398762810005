"""Entity resolution: find material IDs that refer to the same product, which key-based deduplication misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.functions.text import all_populated, normalize_key, word_set
from masterlake.operators.cleaning import standardize
from masterlake.operators.components import connected_components
from masterlake.operators.dedup import first_per_key
from masterlake.operators.similarity import find_similar_pairs
from masterlake.operators.skew import key_hash, skew_aware_join
from masterlake.storage.scratch import materialize

# Thirteen digits. All zeros is the placeholder for a missing barcode.
_BARCODE_PATTERN = r"\A(?!0{13})\d{13}\z"


def identity_clusters(materials: DataFrame) -> DataFrame:
    """Return each material's cluster ID (the smallest material ID in the cluster) and cluster size.

    IDs are linked if they ever shared a barcode, or differ only in case and leading zeros. Each ID is linked to the
    smallest ID with the same match key, so a match key shared by n IDs produces n - 1 edges.
    """
    rows = (
        standardize(materials)
        .where(all_populated("MATERIAL_ID"))
        .selectExpr("MATERIAL_ID AS id", "BARCODE")
        .distinct()
    )
    barcode_key = F.when(
        F.col("BARCODE").rlike(_BARCODE_PATTERN), F.concat(F.lit("barcode "), "BARCODE")
    )
    id_key = F.concat(F.lit("id "), normalize_key(F.col("id")))
    match_keys = materialize(
        rows.select(
            "id", F.explode(F.array(barcode_key, id_key)).alias("mark")
        ).dropna()
    )

    edges = _build_leader_edges(
        match_keys, _get_group_leaders(match_keys, "mark"), "mark"
    ).toDF("node", "other")
    nodes = match_keys.select(F.col("id").alias("node")).distinct()
    return nodes.join(connected_components(edges), "node", "left").selectExpr(
        "node AS material_id",
        "coalesce(component, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def similar_descriptions(materials: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return material pairs whose earliest descriptions have a word-level Jaccard similarity of at least ``threshold``.

    Materials with identical word sets form a group. The group's smallest ID is paired with every other member and is
    the only one compared with other groups, so n copies of a description produce n - 1 pairs.
    """
    with_description = standardize(materials).where(
        all_populated("MATERIAL_ID", "MATERIAL_DESC")
    )
    descriptions = with_description.selectExpr(
        "MATERIAL_ID AS id", "MATERIAL_DESC", "_ingestion_time"
    )
    earliest_descriptions = first_per_key(
        descriptions, ["id"], earliest=["_ingestion_time"]
    )
    word_sets = materialize(
        earliest_descriptions.select(
            "id", word_set(F.col("MATERIAL_DESC")).alias("words")
        )
    )

    groups = materialize(_get_group_leaders(word_sets, "words"))
    exact_matches = _build_leader_edges(word_sets, groups, "words").withColumn(
        "similarity", F.lit(1.0)
    )
    fuzzy_matches = find_similar_pairs(
        groups.selectExpr("leader AS id", "words"), threshold
    )
    return exact_matches.union(fuzzy_matches).toDF(
        "material_a", "material_b", "similarity"
    )


def _get_group_leaders(members: DataFrame, group_key: str) -> DataFrame:
    """Return the smallest ``id`` per ``group_key`` as ``leader``, and whether the key is ``shared`` by multiple IDs."""
    groups = members.groupBy(key_hash([group_key]), group_key).agg(
        F.min("id").alias("leader"), F.max("id").alias("largest")
    )
    return groups.selectExpr(group_key, "leader", "leader != largest AS shared")


def _build_leader_edges(
    members: DataFrame, groups: DataFrame, group_key: str
) -> DataFrame:
    members_with_leader = skew_aware_join(
        members, groups.where("shared"), [group_key], "inner"
    )
    return members_with_leader.where("id != leader").select("leader", "id")
