"""Jobs that maintain the material dimension and its related tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterlake.functions.text import all_populated
from masterlake.models.material_types import train_type_model
from masterlake.plans import current, gold, hierarchies, matching
from masterlake.plans.backfill import backfill_partitions
from masterlake.plans.bronze import load_bronze
from masterlake.plans.history import merge_history, read_history
from masterlake.plans.postings import publish_posting_facts
from masterlake.plans.stewardship import repair_material_types
from masterlake.plans.surrogate_keys import assign_surrogate_keys
from masterlake.queries.trial import (
    CUTOFF_DATE,
    get_clean_rows,
    get_next_run_lake,
    trial_lake,
)
from masterlake.rules import DIMENSIONS
from masterlake.sources.datasets import read_table, table_path
from masterlake.storage.scratch import materialize


def material_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pre-cutoff loads, then the rest, replay the second batch, and return the current materials."""
    lake = trial_lake(spark, data_dir)
    batches = _split_at_cutoff(spark, data_dir)
    for batch_id in (1, 2, 2):
        current.merge_materials(lake, batches[batch_id], batch_id)
    return current.current_materials(lake)


def material_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history from the pre-cutoff loads, merge in the rest, and return it."""
    lake = trial_lake(spark, data_dir)
    batches = _split_at_cutoff(spark, data_dir)
    for batch_id in (1, 2):
        merge_history(lake, batches[batch_id], batch_id)
    return read_history(lake)


def snapshot_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materials inserted, updated or deleted on or after the cutoff date."""
    return current.get_changes_since(
        _read_materials(spark, data_dir), DIMENSIONS["z_material"], CUTOFF_DATE
    )


def load_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition materials by load date, backfill February 2024 with the type also required, and summarize each date."""
    id_only_rules = {
        "z_material": replace(DIMENSIONS["z_material"], required="MATERIAL_ID")
    }
    lake = trial_lake(
        spark, data_dir, "z_material", rules=id_only_rules, run_id="initial"
    )
    backfill_partitions(lake, "z_material")
    backfilled_df = backfill_partitions(
        get_next_run_lake(lake, "backfill", DIMENSIONS),
        "z_material",
        date(2024, 2, 1),
        date(2024, 2, 29),
    )
    return backfilled_df.groupBy(
        F.expr("_load_date AS load_date"), F.expr("_silver_pipeline_run_id AS run_id")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("MATERIAL_ID").alias("material_count"),
        F.count_if(~all_populated("MATERIAL_TYPE")).alias("untyped_rows"),
    )


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing material types from earlier valid rows and return each invalid row's repair outcome."""
    return repair_material_types(trial_lake(spark, data_dir, "z_material")).selectExpr(
        "MATERIAL_ID AS material_id",
        "_source_file",
        "_ingestion_time",
        "_repair_outcome AS outcome",
        "if(_repair_outcome = 'REPAIRED', MATERIAL_TYPE, NULL) AS repaired_type",
        "_donor_time AS donor_time",
    )


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each material's duplicates into the most complete golden record."""
    return gold.golden_records(_read_materials(spark, data_dir))


def gold_material_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalized material dimension with product group, profit center and channel names."""
    silver_dfs = {
        name: get_clean_rows(spark, data_dir, name, up_to=columns[-1])
        for name, columns in gold.LOOKUPS.items()
    }
    silver_dfs["z_material"] = materialize(
        get_clean_rows(spark, data_dir, "z_material", up_to="DISTRIBUTION_CHANNEL_CD")
    )
    return gold.publish_material_dimension(trial_lake(spark, data_dir), silver_dfs)


def gold_posting_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ledger postings into bronze and publish them with point-in-time material attributes."""
    lake = trial_lake(
        spark,
        data_dir,
        landing_path=table_path(data_dir, "ledger_files"),
        folders="z_posting",
    )
    load_bronze(lake)
    return publish_posting_facts(
        lake, lake.read("bronze", "z_posting"), _read_materials(spark, data_dir)
    )


def material_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to materials loaded before the cutoff, then to new materials loaded since."""
    lake = trial_lake(spark, data_dir)
    batches = _split_at_cutoff(spark, data_dir)
    assign_surrogate_keys(lake, "z_material", batches[1])
    return assign_surrogate_keys(lake, "z_material", batches[2])


def product_group_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product group's root, depth and path in the hierarchy."""
    return hierarchies.flatten_product_groups(
        get_clean_rows(spark, data_dir, "z_prodgrp", up_to="PARENT_HIERARCHY")
    )


def profit_center_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up material counts through the profit center hierarchy."""
    centers_df = get_clean_rows(spark, data_dir, "z_prfcent", up_to="PARENT_CENTER_CD")
    materials_df = get_clean_rows(
        spark, data_dir, "z_material", up_to="PROFIT_CENTER_CD"
    )
    return hierarchies.roll_up_profit_centers(centers_df, materials_df)


def material_successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each superseded material to its final successor."""
    return hierarchies.resolve_successors(_read_materials(spark, data_dir))


def material_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster material IDs that refer to the same product."""
    return matching.identity_clusters(_read_materials(spark, data_dir))


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of materials whose descriptions share at least 80% of their words."""
    return matching.similar_descriptions(
        _read_materials(spark, data_dir), threshold=0.8
    )


def material_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every material's type with a model trained on materials first loaded before the cutoff."""
    return train_type_model(
        trial_lake(spark, data_dir), _read_materials(spark, data_dir), CUTOFF_DATE
    )


def _read_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "z_material")


def _split_at_cutoff(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    materials_df = _read_materials(spark, data_dir)
    is_before_cutoff = F.expr(f"_load_date < DATE '{CUTOFF_DATE}'")
    return {
        1: materials_df.where(is_before_cutoff),
        2: materials_df.where(~is_before_cutoff),
    }
