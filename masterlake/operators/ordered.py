"""Running aggregates over each key's ordered rows, without sorting a hot key in a single task.

A non-skewed key is one window partition. A hot key is split into consecutive blocks, such as days. The window
function is applied within each block and across the per-block aggregates, and the two results are combined.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from masterlake.operators.dedup import first_per_key
from masterlake.operators.skew import key_hash, salted_join


class RunningAggregate(NamedTuple):
    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column) -> RunningAggregate:
    """Build an aggregate for the previous row's value. ``value`` must be non-null; wrap it in a struct if nullable."""
    return RunningAggregate(
        value, lambda column, window: F.lag(column).over(window), F.max_by, F.coalesce
    )


def lead_value(value: Column) -> RunningAggregate:
    """Build an aggregate for the next row's value. ``value`` must be non-null."""
    return RunningAggregate(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over all preceding rows, ignoring nulls."""
    return RunningAggregate(
        value,
        lambda column, window: F.max(column).over(_before(window)),
        lambda column, _: F.max(column),
        F.greatest,
    )


def count_before() -> RunningAggregate:
    """Build a running count of the preceding rows."""
    return sum_before(F.lit(1))


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over all preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        lambda column, window: F.coalesce(
            F.sum(column).over(_before(window)), F.lit(0)
        ),
        lambda column, _: F.sum(column),
        lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    block: Column,
    hot: Column | None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, partitioned by ``key`` and sorted ascending by ``order``.

    Key and order columns must not be null. ``block`` sub-partitions the rows of ``hot`` keys and must be
    non-decreasing in the sort order.
    """
    if hot is None:
        window = Window.partitionBy(key_hash(key), *key).orderBy(*order)
        return df.withColumns(
            {name: agg.scan(agg.value, window) for name, agg in columns.items()}
        )

    block_key = [*key, "_block"]
    blocked_df = df.withColumn("_block", F.struct(F.when(hot, block).alias("start")))
    sort_key = F.struct(*order)
    key_window = Window.partitionBy(*key).orderBy("_block")
    carryover_df = (
        blocked_df.where(hot)
        .groupBy(*block_key)
        .agg(
            *[
                agg.summarize(agg.value, sort_key).alias(name)
                for name, agg in columns.items()
            ]
        )
        .select(
            *block_key,
            *[
                agg.scan(F.col(name), key_window).alias(f"_carried_{name}")
                for name, agg in columns.items()
            ],
        )
    )
    block_window = Window.partitionBy(key_hash(block_key), *block_key).orderBy(*order)
    result_cols = {
        name: agg.combine(agg.scan(agg.value, block_window), F.col(f"_carried_{name}"))
        for name, agg in columns.items()
    }
    return (
        blocked_df.join(carryover_df, block_key, "left")
        .withColumns(result_cols)
        .select(*df.columns, *columns)
    )


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    key: Sequence[str],
    time_col: str,
    hot: Column | None,
) -> DataFrame:
    """Add a ``state`` struct with the time and values of the key's latest state at or before each row's time.

    Ties on time are broken by taking the smallest state. Only the distinct keys and times in ``df`` are sorted
    together with the states of those keys, so a row is never joined to more than one state.
    """
    join_key = [*key, time_col]
    value_cols = [name for name in states.columns if name not in join_key]
    probes = df.select(*join_key).dropna().distinct().withColumn("_asked", F.lit(True))
    deduped_states = first_per_key(
        salted_join(states, df.select(*key).distinct(), key, hot, "semi"), join_key
    )
    history = deduped_states.select(
        *join_key,
        F.lit(False).alias("_asked"),
        F.struct(time_col, *value_cols).alias("_state"),
    )
    timeline = history.unionByName(probes, allowMissingColumns=True)
    day = F.col(time_col).cast("date")
    filled = with_running_aggregates(
        timeline, key, [time_col, "_asked"], day, hot, state=max_before(F.col("_state"))
    )
    state_lookup = filled.where("_asked").select(*join_key, "state")
    return salted_join(df, state_lookup, join_key, hot).select(*df.columns, "state")


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
