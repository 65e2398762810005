"""Material tables for reporting."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.concurrency import run_concurrently
from masterlake.functions.text import all_populated
from masterlake.lake import Lake
from masterlake.operators.cleaning import standardize
from masterlake.operators.dedup import descending_time_key
from masterlake.operators.frames import lowercase_column_names
from masterlake.operators.skew import find_hot_keys, key_hash, salted_join

# Dimensions referenced by a material: the join key (same name on both sides), followed by the attributes to add.
LOOKUPS = {
    "z_prodgrp": ("PRODUCT_GROUP_HIERARCHY", "PRODUCT_GROUP_DESC"),
    "z_prfcent": ("PROFIT_CENTER_CD", "PROFIT_CENTER_DESC", "COMPANY_CD"),
    "z_distch": (
        "DISTRIBUTION_CHANNEL_CD",
        "DISTRIBUTION_CHANNEL_DESC",
        "DISTRIBUTION_CHANNEL_TYPE",
    ),
}
SOURCES = ("z_material", *LOOKUPS)

GOLDEN_COLUMNS = (
    "material_type",
    "material_desc",
    "base_unit",
    "product_group_hierarchy",
    "profit_center_cd",
    "distribution_channel_cd",
    "barcode",
    "standard_price",
    "net_weight",
)


def publish_material_dimension(
    lake: Lake, silver_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite and return the gold table ``material``, enriched with product group, profit center and channel.

    ``silver_tables`` maps table names to cleaned dimensions. Materials with an unmatched join key are kept, with
    null attributes for that dimension and ``fully_matched`` set to false.
    """
    enriched = silver_tables["z_material"]
    hot_key_filters = run_concurrently(
        lake.spark,
        [
            partial(find_hot_keys, enriched, [join_key])
            for join_key, *_ in LOOKUPS.values()
        ],
    )
    for (name, columns), is_hot_key in zip(
        LOOKUPS.items(), hot_key_filters, strict=True
    ):
        enriched = salted_join(
            enriched,
            silver_tables[name].selectExpr(*columns, f"true AS in_{name}"),
            columns[:1],
            is_hot_key,
        )

    lookup_columns = [column for columns in LOOKUPS.values() for column in columns]
    all_matched = " AND ".join(f"in_{name} IS NOT NULL" for name in LOOKUPS)
    rows = enriched.selectExpr(
        "MATERIAL_ID",
        "MATERIAL_TYPE",
        "MATERIAL_DESC",
        *lookup_columns,
        f"{all_matched} AS fully_matched",
    )
    table = lake.table(
        "gold",
        "material",
        "Materials with their product group, profit center and channel",
    )
    table.replace(lowercase_column_names(rows))
    return table.read()


def golden_records(materials: DataFrame) -> DataFrame:
    """Build one golden record per material from each column's latest non-blank value, using the smallest on ties."""
    rows = (
        standardize(materials)
        .where(all_populated("MATERIAL_ID"))
        .withColumn("age", descending_time_key("_ingestion_time"))
    )
    latest_values = [
        F.expr(f"min(if({name} != '', (age, {name} AS value), NULL)).value AS {name}")
        for name in GOLDEN_COLUMNS
    ]
    records = rows.groupBy(key_hash(["MATERIAL_ID"]), "MATERIAL_ID").agg(
        *latest_values, F.count("*").alias("source_rows")
    )
    return records.selectExpr(
        "MATERIAL_ID AS material_id", *GOLDEN_COLUMNS, "source_rows"
    )
