"""Data stewardship for quarantined rows: aging reports, automated repair and review samples."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.concurrency import run_concurrently
from masterlake.functions.text import all_populated
from masterlake.lake import Lake
from masterlake.operators.cleaning import (
    get_invalid_rows,
    missing_required,
    get_valid_rows,
)
from masterlake.operators.frames import union_merge_schemas
from masterlake.operators.keys import business_key_as_string, extract_business_keys
from masterlake.operators.ordered import as_of_join
from masterlake.operators.sampling import repeatable_sample
from masterlake.operators.skew import find_hot_keys
from masterlake.plans.silver import add_quarantine_columns, get_quarantine_table
from masterlake.rules import DIMENSIONS, TableRules
from masterlake.storage.scratch import materialize

RELEASED = "material_released"
UNREPAIRED = "material_unrepaired"
SAMPLE = "quarantine_sample"


def waiting_keys(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = DIMENSIONS
) -> DataFrame:
    """Return the age and resolution status of each business key that has invalid rows.

    ``RESOLVED`` keys have a valid row on or after their last invalid date, ``OPEN`` keys only before it, and ``NEVER_VALID``
    keys have none. Age is measured from the first invalid row to resolution, or to the table's latest load if unresolved.
    """
    key_columns = ["table_name", "business_key"]
    daily_counts_df = materialize(
        extract_business_keys(tables, rules)
        .groupBy(*key_columns, "load_date", "valid")
        .count()
    )
    invalid_keys_df = (
        daily_counts_df.where(~F.col("valid") & all_populated("business_key"))
        .groupBy(*key_columns)
        .agg(
            F.sum("count").alias("bad_rows"),
            F.min("load_date").alias("first_bad_date"),
            F.max("load_date").alias("last_bad_date"),
        )
    )
    valid_dates_df = daily_counts_df.where("valid").select(*key_columns, "load_date")
    resolution_df = (
        invalid_keys_df.join(valid_dates_df, key_columns, "left")
        .groupBy(*invalid_keys_df.columns)
        .agg(
            F.expr(
                "min(if(load_date >= last_bad_date, load_date, NULL)) AS resolved_date"
            ),
            F.count("load_date").alias("valid_days"),
        )
    )
    latest_loads_df = daily_counts_df.groupBy("table_name").agg(
        F.max("load_date").alias("latest_load")
    )
    return resolution_df.join(F.broadcast(latest_loads_df), "table_name").selectExpr(
        *invalid_keys_df.columns,
        "resolved_date",
        """CASE WHEN resolved_date IS NOT NULL THEN 'RESOLVED'
                WHEN valid_days > 0 THEN 'OPEN' ELSE 'NEVER_VALID' END AS status""",
        "datediff(coalesce(resolved_date, latest_load), first_bad_date) AS age_days",
    )


def repair_material_types(lake: Lake) -> DataFrame:
    """Fill missing types from each material's latest valid row as of the ingestion time, then revalidate.

    Rows that now pass overwrite the silver table ``material_released`` and the rest overwrite ``material_unrepaired``,
    so reruns are idempotent. Returns the union of both, with ``_repair_outcome`` and ``_donor_time``.
    """
    bronze_df = lake.read("bronze", "z_material")
    rules = lake.rules("z_material")
    join_keys = ["MATERIAL_ID"]
    time_column = "_ingestion_time"
    invalid_df = materialize(get_invalid_rows(bronze_df, rules))
    valid_types_df = get_valid_rows(bronze_df, rules).select(
        *join_keys, time_column, "MATERIAL_TYPE"
    )
    hot_keys = find_hot_keys(
        invalid_df.select(*join_keys).union(valid_types_df.select(*join_keys)),
        join_keys,
    )

    outcome = (
        F.when(~all_populated(*join_keys), "NO_KEY")
        .when(F.isnull("state"), "NO_DONOR")
        .otherwise("REPAIRED")
    )
    repaired_df = as_of_join(
        invalid_df, valid_types_df, join_keys, time_column, hot_keys
    ).withColumns(
        {
            "MATERIAL_TYPE": F.expr(
                "coalesce(nullif(MATERIAL_TYPE, ''), state.MATERIAL_TYPE, MATERIAL_TYPE)"
            ),
            "_repair_outcome": outcome,
            "_donor_time": F.col("state")[time_column],
        }
    )
    missing_columns = missing_required(repaired_df, rules)
    revalidated_df = materialize(
        repaired_df.drop("state").withColumn("_missing_required_cols", missing_columns)
    )
    is_valid = F.isnull("_missing_required_cols")
    unrepaired_df = add_quarantine_columns(
        revalidated_df.where(~is_valid),
        "z_material",
        lake.settings.run_id,
        lake.run_time,
    )

    released_table = lake.table(
        "silver",
        RELEASED,
        "Material rows that are valid once their missing type is filled in",
    )
    unrepaired_table = get_quarantine_table(lake, UNREPAIRED)
    writes = {
        released_table: revalidated_df.where(is_valid).drop("_missing_required_cols"),
        unrepaired_table: unrepaired_df,
    }
    run_concurrently(
        lake.spark, [partial(table.replace, df) for table, df in writes.items()]
    )
    return released_table.read().unionByName(
        unrepaired_table.read(), allowMissingColumns=True
    )


def build_review_sample(lake: Lake, size: int = 100, seed: int = 0) -> DataFrame:
    """Overwrite and return the silver table ``quarantine_sample`` with ``size`` random invalid rows per table.

    Keeps all columns and adds ``_business_key``, a 1-based ``_sample_number`` and the table's ``_bad_rows`` count.
    """
    source_column = "_source_bronze_table"

    def read_invalid_rows(name: str) -> DataFrame:
        rules = lake.rules(name)
        invalid_df = get_invalid_rows(lake.read("bronze", name), rules)
        return invalid_df.withColumns(
            {"_business_key": business_key_as_string(rules), source_column: F.lit(name)}
        )

    all_invalid_df = materialize(
        union_merge_schemas(map(read_invalid_rows, lake.settings.tables))
    )
    sample_df = repeatable_sample(all_invalid_df, source_column, size, seed)
    invalid_counts_df = all_invalid_df.groupBy(source_column).agg(
        F.count("*").alias("_bad_rows")
    )
    table = lake.table(
        "silver",
        SAMPLE,
        "A random sample of each table's bad rows",
        quality="quarantine",
    )
    table.replace(sample_df.join(F.broadcast(invalid_counts_df), source_column))
    return table.read()
