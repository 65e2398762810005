"""Audits for suspicious changes between record versions that are individually valid."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterlake.functions.casts import cast_text
from masterlake.functions.text import all_populated
from masterlake.operators.cleaning import standardize, get_valid_rows
from masterlake.operators.dedup import first_per_key
from masterlake.operators.frames import (
    union_with_source_name,
    with_columns_evaluated_once,
)
from masterlake.operators.keys import business_key_as_string
from masterlake.operators.ordered import lead_value, lag_value, with_running_aggregates
from masterlake.operators.skew import find_hot_keys
from masterlake.rules import DIMENSIONS, PARENT_COLUMNS, TableRules
from masterlake.storage.scratch import materialize


def price_jumps(materials: DataFrame, factor: int = 5) -> DataFrame:
    """Find changes that multiplied or divided a material's standard price by at least ``factor``.

    A jump is ``reverted`` if the next change returns the price to near its previous value, suggesting a data entry
    error such as a missing decimal point. Only positive prices are used, deduplicated to the latest ingested row
    per material and change timestamp.
    """
    typed = with_columns_evaluated_once(
        standardize(materials).where(all_populated("MATERIAL_ID")),
        changed=cast_text(F.col("CHANGED_AT"), "timestamp_ntz"),
        price=cast_text(F.col("STANDARD_PRICE"), "decimal(13,2)"),
    ).where("changed IS NOT NULL AND price > 0")
    price_updates = typed.selectExpr(
        "MATERIAL_ID AS material_id",
        "changed AS changed_at",
        "price",
        "_ingestion_time",
    )
    prices = first_per_key(
        price_updates, ["material_id", "changed_at"], latest=["_ingestion_time"]
    )
    prices = materialize(prices.drop("_ingestion_time"))

    price_history = with_running_aggregates(
        prices,
        key=["material_id"],
        order=["changed_at"],
        block=F.col("changed_at").cast("date"),
        hot=find_hot_keys(prices, ["material_id"]),
        previous_price=lag_value(F.col("price")),
        next_price=lead_value(F.col("price")),
    )

    def is_jump_from_previous(price_column: str) -> Column:
        return F.greatest(price_column, "previous_price") >= factor * F.least(
            price_column, "previous_price"
        )

    is_reverted = F.isnotnull("next_price") & ~is_jump_from_previous("next_price")
    return price_history.where(is_jump_from_previous("price")).withColumn(
        "reverted", is_reverted
    )


def hierarchy_moves(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = DIMENSIONS
) -> DataFrame:
    """Find loads in which a product group's or profit center's parent differs from its last known parent.

    Silver keeps the first row per key, so hierarchy rollups do not reflect these changes. Rows are first deduplicated
    by key and load date, so each window partition has at most one row per day.
    """

    def extract_parent_links(name: str) -> DataFrame:
        parent_column = PARENT_COLUMNS[name]
        valid_rows = get_valid_rows(tables[name], rules[name]).where(
            all_populated(parent_column)
        )
        return valid_rows.withColumn(
            "business_key", business_key_as_string(rules[name])
        ).selectExpr(
            "business_key",
            "_load_date AS load_date",
            f"string({parent_column}) AS new_parent",
            "_ingestion_time",
        )

    node_key = ["table_name", "business_key"]
    parent_links = union_with_source_name(
        {name: extract_parent_links(name) for name in PARENT_COLUMNS}, "table_name"
    )
    return (
        first_per_key(
            parent_links, [*node_key, "load_date"], latest=["_ingestion_time"]
        )
        .withColumn(
            "old_parent",
            F.lag("new_parent").over(
                Window.partitionBy(*node_key).orderBy("load_date")
            ),
        )
        .where("old_parent != new_parent")
        .select(*node_key, "load_date", "old_parent", "new_parent")
    )
