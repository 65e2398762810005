"""Jobs that ingest data from the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterlake.audits.bronze import account_for_files, describe_columns
from masterlake.plans import bronze
from masterlake.plans.json_extracts import MATERIAL_JSON_FIELDS, load_json_extracts
from masterlake.plans.nightly import full_refresh, incremental_refresh
from masterlake.plans.silver import build_silver
from masterlake.queries.trial import CUTOFF_DATE, get_next_run_lake, trial_lake

_PLANT_COLUMNS = ("PLANT_CD", "PLANT_NAME", "COMPANY_CD", "REGION_CD", "FLOOR_AREA_M")


def nightly_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from landing zone to silver and quarantine, and return reconciled row counts per table."""
    return full_refresh(trial_lake(spark, data_dir))


def nightly_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental refreshes: the first loads files before the cutoff, the second only adds new files."""
    lake = trial_lake(spark, data_dir)
    incremental_refresh(get_next_run_lake(lake, "night_1"), arrived_before=CUTOFF_DATE)
    return incremental_refresh(get_next_run_lake(lake, "night_2"))


def bronze_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five dimension folders into bronze and report the load outcome of every CSV file."""
    lake = trial_lake(spark, data_dir)
    bronze.load_bronze(lake)
    return account_for_files(lake)


def bronze_material_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the material folder into bronze and return the table without its ingestion time and load date."""
    lake = trial_lake(spark, data_dir, folders="z_material")
    bronze.load_bronze(lake)
    return lake.read("bronze", "z_material").drop("_ingestion_time", "_load_date")


def bronze_inferred_types_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five folders with types inferred per file and widened across files, and describe each column."""
    lake = trial_lake(spark, data_dir, infer_types=True)
    bronze.load_bronze(lake)
    return describe_columns(lake)


def bronze_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append material files in three runs, the first up to the cutoff, and return each file's run ID and row counts."""
    lake = trial_lake(spark, data_dir, folders="z_material")
    bronze.append_new_files(
        get_next_run_lake(lake, "run_1"), arrived_before=CUTOFF_DATE
    )
    bronze.append_new_files(get_next_run_lake(lake, "run_2"))
    bronze.append_new_files(get_next_run_lake(lake, "run_3"))
    return (
        lake.read("bronze", "z_material")
        .groupBy(
            F.col("_source_file").alias("source_file"),
            F.col("_pipeline_run_id").alias("run_id"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.trim("material_id") != "").alias("rows_with_id"),
        )
    )


def json_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the material folder's JSON arrays into a typed table."""
    return load_json_extracts(
        trial_lake(spark, data_dir), "z_material", MATERIAL_JSON_FIELDS
    )


def new_folder_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plant extract, which has no rules and an evolving schema, into silver by configuring only its folder."""
    lake = trial_lake(spark, data_dir, folders="Z-Plant")
    bronze.load_bronze(lake)
    build_silver(lake)
    plants_df = lake.read("silver", "z_plant")
    select_exprs = [
        name if name in plants_df.columns else f"string(NULL) AS {name}"
        for name in _PLANT_COLUMNS
    ]
    return plants_df.selectExpr(*select_exprs, "_source_bronze_table")
