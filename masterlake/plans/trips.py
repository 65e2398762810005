"""Gold taxi trip tables and fare reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterlake.functions.casts import is_finite
from masterlake.functions.names import quoted
from masterlake.functions.text import all_populated
from masterlake.lake import Lake
from masterlake.operators.cleaning import get_valid_rows
from masterlake.operators.dedup import first_per_key
from masterlake.rules import DIMENSIONS

TRIPS = "trips"
ZONE_FARES = "zone_fares"


def publish_trips(lake: Lake, source_table: str) -> DataFrame:
    """Overwrite and return the gold table ``trips`` with an exact copy of a catalog table."""
    table = lake.table("gold", TRIPS, "Taxi trips as reported")
    table.replace(lake.spark.read.table(source_table))
    return table.read()


def publish_zone_fares(lake: Lake) -> DataFrame:
    """Overwrite and return the gold table ``zone_fares`` with the published trips' total fare per pickup zone."""
    table = lake.table("gold", ZONE_FARES, "Total fare per pickup zone")
    table.replace(
        lake.read("gold", TRIPS)
        .groupBy("pickup_zip")
        .agg(F.sum("fare_amount").alias("total_fare"))
    )
    return table.read()


def preview_table(
    spark: SparkSession, catalog: str, schema: str, table: str, num_rows: int = 5
) -> DataFrame:
    """Set the session's current catalog and schema, then show and return up to ``num_rows`` rows of ``table``."""
    if not catalog or not schema:
        raise ValueError("a preview needs both a catalog and a schema")
    spark.catalog.setCurrentCatalog(catalog)
    spark.catalog.setCurrentDatabase(quoted(schema))
    preview_df = spark.read.table(table).limit(num_rows)
    preview_df.show(num_rows, truncate=False)
    return preview_df


def fares_by_fiscal_period(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Return trip count and total fare per fiscal period and pickup zone. Unmatched dates get a null period.

    Trips are pre-aggregated by day and zone, so the join input has one row per pair regardless of trip volume.
    """
    periods_df = get_valid_rows(dates, DIMENSIONS["z_date"]).where(
        all_populated("FISCAL_PERIOD")
    )
    periods_df = periods_df.selectExpr(
        "DATE AS day", "FISCAL_PERIOD AS fiscal_period", "_ingestion_time"
    )
    calendar_df = first_per_key(periods_df, ["day"], earliest=["_ingestion_time"])
    daily_totals_df = trips.groupBy(
        F.col("pickup_at").cast("date").alias("day"), "pickup_zip"
    ).agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("fares"))
    return (
        daily_totals_df.join(calendar_df, "day", "left")
        .groupBy("fiscal_period", "pickup_zip")
        .agg(F.sum("trips").alias("trip_count"), F.sum("fares").alias("total_fare"))
    )


def fare_quantiles(trips: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return the count and approximate 50th, 90th and 99th percentiles of finite fares per pickup zone.

    Each estimate is an observed fare with a relative rank error of at most ``rank_error`` within its zone.
    """
    quantiles = F.percentile_approx(
        "fare_amount", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        trips.where(is_finite(F.col("fare_amount")))
        .groupBy("pickup_zip")
        .agg(F.count("*").alias("fare_count"), quantiles.alias("found"))
        .selectExpr(
            "pickup_zip",
            "fare_count",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )
