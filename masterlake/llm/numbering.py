"""Distributed row numbering for groups too large for one task, even when many rows share a sort key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterlake.llm.columns import unique_column_name
from masterlake.operators.skew import broadcast_or_salted_join, get_shuffle_partitions
from masterlake.storage.scratch import StagingArea


def number_rows_by_range_partition(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a struct column with each row's zero-based ``position`` within its key and the key's row ``count``.

    Rows are evenly range-partitioned and sorted by ``key`` and ``order_by``. Each task numbers its own partition, and
    only the partition counts are aggregated. Tied rows are split across ranges by input partition and get consecutive
    positions in unspecified order. The row ids are materialized before use so that task retries cannot change them.
    Null is treated as a regular key.
    """
    source_partition_column, range_column, row_id_column, totals_column = (
        unique_column_name(df, name)
        for name in ("origin", "stretch", "serial", "totals")
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    staging = StagingArea(df.sparkSession)
    partitioned = df.withColumn(
        source_partition_column, F.spark_partition_id()
    ).repartitionByRange(n_partitions, key, *order_by, source_partition_column)
    temp_columns = {
        range_column: F.struct(
            F.col(key).alias("key"), F.spark_partition_id().alias("range")
        ),
        row_id_column: F.monotonically_increasing_id(),
    }
    staged = staging.store(
        partitioned.sortWithinPartitions(key, *order_by)
        .withColumns(temp_columns)
        .drop(source_partition_column)
    )

    key_window = Window.partitionBy(F.col(range_column)["key"])
    preceding_count = F.sum("rows").over(
        key_window.orderBy(F.col(range_column)["range"])
    ) - F.col("rows")
    totals = F.struct(
        (preceding_count - F.col("first")).alias("shift"),
        F.sum("rows").over(key_window).alias("count"),
    )
    range_stats = staged.groupBy(range_column).agg(
        F.count("*").alias("rows"), F.min(row_id_column).alias("first")
    )
    offsets, range_count = staging.store_and_count(
        range_stats.select(range_column, totals.alias(totals_column))
    )

    numbering = F.struct(
        (F.col(row_id_column) + F.col(totals_column)["shift"]).alias("position"),
        F.col(totals_column)["count"].alias("count"),
    )
    return (
        broadcast_or_salted_join(staged, offsets, [range_column], range_count)
        .withColumn(output_column, numbering)
        .drop(range_column, row_id_column, totals_column)
    )
