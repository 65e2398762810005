"""A temporary lake for trial runs over a directory of Parquet tables."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from masterlake.lake import Lake
from masterlake.operators.cleaning import unique_rows
from masterlake.rules import DIMENSIONS, TableRules
from masterlake.settings import LAYERS, Settings
from masterlake.sources.datasets import SCHEMAS, read_table, table_path
from masterlake.storage.paths import SharedPath
from masterlake.storage.scratch import create_scratch_folder

# Trial runs split the data at this date into two batches, two snapshots, or training and test sets.
CUTOFF_DATE = date(2024, 3, 1)


def trial_lake(
    spark: SparkSession,
    data_dir: str,
    *mounted: str,
    rules: Mapping[str, TableRules] = DIMENSIONS,
    **settings: object,
) -> Lake:
    """Create a lake with new, empty schemas whose files last for the lifetime of the application.

    The ``landing_files`` table in ``data_dir`` is the landing zone. The ``mounted`` tables are registered as
    external tables in the bronze schema, without copying data.
    """
    root = create_scratch_folder(spark).path
    defaults = Settings(
        catalog="spark_catalog",
        landing_path=table_path(data_dir, "landing_files"),
        landing_format="parquet",
        checkpoint_path=(root / "checkpoints").uri,
        schema_path=(root / "schemas").uri,
        warehouse_path=(root / "tables").uri,
        folders=list(DIMENSIONS),
        **{f"{layer}_schema": f"{layer}_{root.name[-12:]}" for layer in LAYERS},
    )
    lake = Lake(spark, replace(defaults, **settings), rules)
    for name in mounted:
        location = SharedPath(spark, table_path(data_dir, name)).qualified().uri
        statement = f"CREATE TABLE {lake.table('bronze', name).name} ({SCHEMAS[name]}) USING parquet LOCATION :location"
        spark.sql(statement, args={"location": location})
    return lake


def get_next_run_lake(
    lake: Lake, run_id: str, rules: Mapping[str, TableRules] = DIMENSIONS
) -> Lake:
    """Return a lake for a subsequent run of the same deployment."""
    return Lake(lake.spark, replace(lake.settings, run_id=run_id), rules)


def get_clean_rows(
    spark: SparkSession, data_dir: str, name: str, *, up_to: str
) -> DataFrame:
    """Return the rows the silver table ``name`` would contain, with its columns up to ``up_to``."""
    return unique_rows(read_table(spark, data_dir, name), DIMENSIONS[name], up_to=up_to)
