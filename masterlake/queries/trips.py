"""Jobs for the taxi trips dataset."""

from pyspark.sql import DataFrame, SparkSession

from masterlake.lake import Lake
from masterlake.models.fares import train_fare_model
from masterlake.plans import trips
from masterlake.queries.trial import CUTOFF_DATE, trial_lake
from masterlake.sources.datasets import read_table

_SOURCE_TABLE = "taxi_trips"


def trips_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trips unchanged as a table that downstream jobs read by name."""
    return _publish(trial_lake(spark, data_dir, _SOURCE_TABLE))


def zone_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total fare per pickup zone from the published trips."""
    lake = trial_lake(spark, data_dir, _SOURCE_TABLE)
    _publish(lake)
    return trips.publish_zone_fares(lake)


def trips_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five trips by unqualified table name, then restore the session's current catalog and schema."""
    settings = trial_lake(spark, data_dir, _SOURCE_TABLE).settings
    original_catalog = spark.catalog.currentCatalog()
    original_schema = spark.catalog.currentDatabase()
    try:
        return trips.preview_table(
            spark, settings.catalog, settings.bronze_schema, _SOURCE_TABLE
        )
    finally:
        spark.catalog.setCurrentCatalog(original_catalog)
        spark.catalog.setCurrentDatabase(original_schema)


def zone_fares_by_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and fares by pickup zone and fiscal period."""
    return trips.fares_by_fiscal_period(
        read_table(spark, data_dir, _SOURCE_TABLE),
        read_table(spark, data_dir, "z_date"),
    )


def approx_zone_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare quantiles for each pickup zone."""
    return trips.fare_quantiles(read_table(spark, data_dir, _SOURCE_TABLE))


def fare_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fare for every trip with a model trained on trips before the cutoff date."""
    return train_fare_model(
        trial_lake(spark, data_dir),
        read_table(spark, data_dir, _SOURCE_TABLE),
        CUTOFF_DATE,
    )


def _publish(lake: Lake) -> DataFrame:
    return trips.publish_trips(lake, lake.table("bronze", _SOURCE_TABLE).name)
