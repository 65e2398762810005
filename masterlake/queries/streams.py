"""Streaming queries that each run until all available input in the data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from masterlake.operators.cleaning import data_columns
from masterlake.queries.trial import trial_lake
from masterlake.rules import DIMENSIONS
from masterlake.sources.datasets import stream_table
from masterlake.streaming import silver, totals
from masterlake.streaming.bronze import ingest_files


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming files into the bronze profit center table and return its records."""
    lake = trial_lake(spark, data_dir, folders="z_prfcent")
    ingest_files(lake)
    return lake.read("bronze", "z_prfcent").drop(
        "_ingestion_time", "_load_date", "_pipeline_run_id"
    )


def stream_silver_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver material table by deduplicating a stream, keeping the first valid row per ID."""
    lake = trial_lake(spark, data_dir)
    silver.deduplicate_stream(
        lake, "z_material", stream_table(spark, data_dir, "z_material")
    )
    return lake.read("silver", "z_material").drop(
        "_silver_process_time", "_silver_pipeline_run_id"
    )


def stream_profit_center_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profit centers from a stream and return the most recently loaded record for each code."""
    lake = trial_lake(spark, data_dir)
    silver.upsert_latest_records(
        lake, "z_prfcent", stream_table(spark, data_dir, "z_prfcent")
    )
    return silver.read_latest_records(lake, "z_prfcent")


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of invalid rows in the five dimension streams, by load date and failing columns."""
    lake = trial_lake(spark, data_dir)
    totals.count_rejections(
        lake, {name: stream_table(spark, data_dir, name) for name in DIMENSIONS}
    )
    return _drop_partition_column(lake.read("gold", totals.REJECTION_COUNTS))


def stream_zone_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of trips into hourly fare totals per pickup zone."""
    lake = trial_lake(spark, data_dir)
    totals.aggregate_hourly_fares(lake, stream_table(spark, data_dir, "taxi_trips"))
    return _drop_partition_column(lake.read("gold", totals.HOURLY_FARES))


def _drop_partition_column(table: DataFrame) -> DataFrame:
    """Return the table without its partition column."""
    return table.select(data_columns(table))
