"""Queries for the silver layer and its individual cleaning steps."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterlake.concurrency import run_concurrently
from masterlake.functions import text
from masterlake.functions.casts import DAY_FIRST_RULE
from masterlake.operators.cleaning import (
    DUPLICATE,
    classify,
    clean,
    data_columns,
    unique_rows,
)
from masterlake.plans import rollback, silver
from masterlake.queries.trial import trial_lake
from masterlake.rules import DIMENSIONS, TableRules
from masterlake.sources.datasets import read_dimensions, read_table


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five silver tables and the quarantine table, and return reconciled row counts per table."""
    lake = trial_lake(spark, data_dir, *DIMENSIONS)
    silver.build_silver(lake)
    return silver.reconcile(lake)


def silver_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver calendar table: one row per date key, with a typed date, year, month and day."""
    return _build_silver_table(spark, data_dir, "z_date")


def silver_distribution_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver distribution channel table, with each channel's code, description and type."""
    return _build_silver_table(spark, data_dir, "z_distch")


def silver_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver material table, keeping the earliest row with a material type for each ID."""
    return _build_silver_table(spark, data_dir, "z_material")


def silver_profit_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver profit center table, with one row per code."""
    return _build_silver_table(spark, data_dir, "z_prfcent")


def silver_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver product group table, with one row per hierarchy code."""
    return _build_silver_table(spark, data_dir, "z_prodgrp")


def central_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid and duplicate rows of all five dimensions in one wide table, with reason and source."""
    return silver.build_quarantine(trial_lake(spark, data_dir, *DIMENSIONS)).drop(
        "_quarantine_time"
    )


def cast_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric and date material columns. The ``GROSS_WEIGHT`` rule has no matching column."""
    casts = {
        "PLANT_CD": "int",
        "BARCODE": "bigint",
        "STANDARD_PRICE": "decimal(13,2)",
        "NET_WEIGHT": "double",
        "GROSS_WEIGHT": "decimal(9,3)",
        "CREATED_ON": DAY_FIRST_RULE,
    }
    rules = TableRules(casts=casts)
    typed_df = clean(read_table(spark, data_dir, "z_material"), rules)
    return typed_df.select(
        "MATERIAL_ID", *[name for name in typed_df.columns if name in casts]
    )


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and silver, roll back rows loaded without a run ID, and report the impact on their keys."""
    lake = trial_lake(spark, data_dir, run_id="rollback")
    tables = read_dimensions(spark, data_dir)
    run_concurrently(
        spark,
        [
            partial(lake.table("bronze", name).replace, df)
            for name, df in tables.items()
        ],
    )
    silver.build_silver(lake)
    remaining_rows = rollback.rollback_run(lake, "unknown")
    return rollback.get_rollback_impact(lake, "unknown", remaining_rows)


def dedup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate materials by ID and plant, and count the quarantined duplicates for each key."""
    composite_key_rules = replace(DIMENSIONS["z_material"], key="MATERIAL_ID, PLANT_CD")
    lake = trial_lake(
        spark,
        data_dir,
        "z_material",
        rules={"z_material": composite_key_rules},
        folders="z_material",
    )
    silver.build_silver(lake)
    join_key = F.struct(*composite_key_rules.key).alias("_key")
    duplicate_counts_df = (
        lake.read("silver", silver.QUARANTINE)
        .where(F.col("_quarantine_type") == DUPLICATE)
        .groupBy(join_key)
        .count()
    )
    deduplicated_df = lake.read("silver", "z_material")
    joined_df = deduplicated_df.select("*", join_key).join(
        duplicate_counts_df, "_key", "left"
    )
    return joined_df.select(
        *data_columns(deduplicated_df), F.expr("coalesce(count, 0) AS duplicate_rows")
    )


def dedup_whole_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate materials without table rules, returning each distinct trimmed row and its occurrence count."""
    return unique_rows(
        read_table(spark, data_dir, "z_material"), TableRules(), copies=F.count("*")
    )


def dedup_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each profit center row as unique or duplicate using a nullable business key."""
    classified_df = classify(
        read_table(spark, data_dir, "z_prfcent"), TableRules(key="PROFIT_CENTER_CD")
    )
    return classified_df.drop("_missing_required_cols").withColumnRenamed(
        "_row_class", "row_class"
    )


def record_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each raw material row's data columns for uniqueness tracking and change detection."""
    row_hash = text.record_hash(DIMENSIONS["z_material"].columns)
    return read_table(spark, data_dir, "z_material").select(
        "material_id", "_source_file", row_hash.alias("_record_hash")
    )


def _build_silver_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return silver.build_silver_table(trial_lake(spark, data_dir, table), table).drop(
        "_silver_process_time"
    )
