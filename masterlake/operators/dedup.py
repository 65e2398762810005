"""Deterministic deduplication: select one row per key using an ordering that depends only on row values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterlake.functions.names import quoted
from masterlake.operators.skew import find_hot_keys, key_hash, get_shuffle_partitions

# Salt buckets (slices) are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 8


def descending_time_key(column: str) -> Column:
    """Return a sort key that reverses the timestamp column's order, so ``min`` selects the latest row."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {quoted(column)}")


def nulls_last(columns: Sequence[str]) -> Column:
    """Return a struct that contains the given columns and sorts by them in order, nulls last."""
    return F.expr(
        f"struct({', '.join(f'{name} IS NULL, {name}' for name in map(quoted, columns))})"
    )


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    *,
    latest: Sequence[str] = (),
    earliest: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row with all of its columns.

    Rows are ordered by the ``latest`` columns descending, then by the ``earliest`` columns ascending, then by all
    other columns in schema order. Nulls always sort last, and a null key is treated like any other key.

    Spark also applies the rank = 1 filter before the shuffle (a partial ``WindowGroupLimit``), so even a hot key
    shuffles only one row per input partition.
    """
    order = [
        *[F.expr(quoted(name)).desc_nulls_last() for name in latest],
        *_ascending_sort_columns(rows, key, earliest),
    ]
    rank = F.row_number().over(Window.partitionBy(key_hash(key), *key).orderBy(*order))
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def first_with_totals(
    rows: DataFrame,
    key: Sequence[str],
    *,
    latest: Sequence[str] = (),
    earliest: Sequence[str] = (),
    **totals: Column,
) -> DataFrame:
    """Deduplicate like ``first_per_key`` and add named aggregates over all rows of each key.

    ``latest`` must name timestamp columns. An aggregate replaces any existing column of the same name. The first
    rows and the aggregates are computed in a single partial aggregation.
    """
    value_cols = [
        name
        for name in dict.fromkeys([*earliest, *rows.columns])
        if name not in (*key, *totals)
    ]
    recency_keys = [
        F.struct(F.isnull(name), descending_time_key(name)) for name in latest
    ]
    agg_df = rows.groupBy(key_hash(key), *key).agg(
        F.min(F.struct(*recency_keys, nulls_last(value_cols).alias("row"))).alias(
            "_first"
        ),
        *[value.alias(name) for name, value in totals.items()],
    )
    names = dict.fromkeys([*rows.columns, *totals])
    return agg_df.selectExpr(
        *[
            quoted("_first", "row", name) if name in value_cols else quoted(name)
            for name in names
        ]
    )


def flag_first(
    rows: DataFrame,
    key: Sequence[str],
    flag_col: str,
    *,
    earliest: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for exactly one row per key: the one ``first_per_key`` would keep.

    Non-skewed keys are ranked in a single window. A hot key is salted into a fixed number of buckets that are
    ranked separately, and only the first row of each bucket goes to a single task for the final ranking. The salt
    includes the input partition id, so even exact duplicates are distributed. Hot key detection is skipped if
    ``row_count`` is given and is below the hot key threshold.
    """
    order = _ascending_sort_columns(rows, key, earliest)

    def is_first(*salt_cols: Column) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(key_hash(key), *key, *salt_cols).orderBy(*order)
            )
            == 1
        )

    is_hot = find_hot_keys(rows, key, row_count)
    if is_hot is None:
        return rows.withColumn(flag_col, is_first())
    num_salts = _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), key_hash(rows.columns)), num_salts)
    salted = (
        rows.where(is_hot)
        .withColumn("_slice", salt)
        .withColumn(flag_col, is_first(F.col("_slice")))
    )
    flagged = salted.withColumn(
        flag_col, F.col(flag_col) & is_first(F.when(~F.col(flag_col), F.col("_slice")))
    )
    return (
        rows.where(~is_hot)
        .withColumn(flag_col, is_first())
        .unionByName(flagged.drop("_slice"))
    )


def _ascending_sort_columns(
    rows: DataFrame, key: Sequence[str], earliest: Sequence[str]
) -> list[Column]:
    names = [
        name for name in dict.fromkeys([*earliest, *rows.columns]) if name not in key
    ] or key
    return [F.expr(quoted(name)).asc_nulls_last() for name in names]
