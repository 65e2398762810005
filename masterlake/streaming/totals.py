"""Running totals over streams. No watermark is used, so late rows always count toward their own day or hour.

The totals are partitioned by ``_month``, so a micro-batch overwrites only the partitions it has rows for.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from masterlake.lake import Lake
from masterlake.operators.cleaning import get_invalid_rows
from masterlake.operators.frames import union_with_source_name
from masterlake.storage.tables import PartitionedTable
from masterlake.streaming.runner import merge_batch, run_stream

REJECTION_COUNTS = "rejection_counts"
HOURLY_FARES = "hourly_zone_fares"
_MONTH_COLUMN = "_month"


def count_rejections(
    lake: Lake, streams: Mapping[str, DataFrame], *, every: str | None = None
) -> StreamingQuery:
    """Maintain the gold table ``rejection_counts``: invalid rows per bronze table, load date and failing column set."""
    rejections_by_table = {
        name: get_invalid_rows(bronze_df, lake.rules(name)).selectExpr(
            _month_partition_expr("_load_date"),
            "_load_date AS load_date",
            "_missing_required_cols AS missing_columns",
            "1L AS bad_rows",
            "_ingestion_time AS last_seen_at",
        )
        for name, bronze_df in streams.items()
    }

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(
            _MONTH_COLUMN, "table_name", "load_date", "missing_columns"
        ).agg(
            F.sum("bad_rows").alias("bad_rows"),
            F.max("last_seen_at").alias("last_seen_at"),
        )

    comment = "Bad rows per table, load date and failing columns"
    return _run_streaming_aggregation(
        lake,
        REJECTION_COUNTS,
        comment,
        union_with_source_name(rejections_by_table, "table_name"),
        aggregate,
        every,
    )


def aggregate_hourly_fares(
    lake: Lake, trips_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the gold table ``hourly_zone_fares``: trip count and total fare per pickup hour and pickup zone."""
    # Build the hour from its fields, because truncation converts through the session time zone and its DST gaps.
    hour_expr = "make_timestamp_ntz(year(pickup_at), month(pickup_at), day(pickup_at), hour(pickup_at), 0, 0)"
    fares_df = trips_df.where("pickup_at IS NOT NULL").selectExpr(
        _month_partition_expr("pickup_at"),
        f"{hour_expr} AS hour_start",
        "pickup_zip",
        "1L AS trip_count",
        "fare_amount AS total_fare",
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(_MONTH_COLUMN, "hour_start", "pickup_zip").agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_fare").alias("total_fare"),
        )

    return _run_streaming_aggregation(
        lake,
        HOURLY_FARES,
        "Trips and total fare per hour and pickup zone",
        fares_df,
        aggregate,
        every,
    )


def _month_partition_expr(time_column: str) -> str:
    return f"year({time_column}) * 100 + month({time_column}) AS {_MONTH_COLUMN}"


def _run_streaming_aggregation(
    lake: Lake,
    name: str,
    comment: str,
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Incrementally aggregate a stream into the gold table ``name``.

    ``aggregate`` must work on both new rows and previously aggregated totals, as sum and max do.
    """
    table = lake.table("gold", name, comment, kind=PartitionedTable)
    return run_stream(
        lake,
        name,
        df,
        partial(merge_batch, table, _MONTH_COLUMN, combine=aggregate),
        every=every,
    )
