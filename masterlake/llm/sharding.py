"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

A key is assigned to the shard with the highest score ``-weight / ln(u)``, where ``u`` is a uniform hash of key and
shard, so shards receive keys in proportion to their weights. Scores are independent across shards: adding a shard or
increasing its weight only moves rows into that shard, and setting its weight to 0 only moves rows out of it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterlake.llm.columns import unique_column_name
from masterlake.llm.numbering import number_rows_by_range_partition
from masterlake.operators.skew import find_hot_keys, get_shuffle_partitions

# Rows are numbered in blocks, several per task. The table of block offsets is broadcast and has at most this
# many rows, so this also bounds the number of shards.
MAX_BLOCKS = 1_000_000
_BLOCKS_PER_TASK = 16


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the index into ``weights`` of the highest-scoring shard for a key.

    Keys are hashed as strings, so widening the key type does not reassign rows. Null is treated like any other key.
    """
    if not (
        all(0 <= weight < math.inf for weight in weights)
        and any(weights)
        and len(weights) <= MAX_BLOCKS
    ):
        raise ValueError(
            f"need up to {MAX_BLOCKS} finite weights, none below 0 and at least one above"
        )
    key_string = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        return F.struct(
            (-weight / F.log(_uniform_hash(key_string, shard))).alias("bid"),
            shard.alias("shard"),
        )

    weights_array = F.expr(
        f"array({', '.join(f'{float(weight)!r}D' for weight in weights)})"
    )
    return F.array_max(F.transform(weights_array, score_shard))["shard"]


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], shuffle_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by a hash of the key and the ``shuffle_by`` columns, giving a reproducible pseudorandom order.
    Rows that tie on all of these get adjacent slots in arbitrary order. Existing ``shard`` and ``slot`` columns are
    replaced, all others are preserved, and empty input returns no rows. Rows are shuffled once, after two passes over
    the hashed columns. Hot keys too large for one task are split across tasks, which also materializes the rows.
    """
    shard, order, block, offset = (
        unique_column_name(df, name) for name in ("winner", "order", "block", "offset")
    )
    shard_expr = shard_for_key(key, weights)
    num_blocks = max(
        1,
        min(MAX_BLOCKS, _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession))
        // len(weights),
    )
    sort_key = _uniform_hash(F.lit("slot"), F.col(key).cast("string"), *shuffle_by)
    sharded = df.withColumns(
        {shard: shard_expr, order: sort_key, block: F.floor(sort_key * num_blocks)}
    )
    if find_hot_keys(df, [key, *shuffle_by]) is not None:
        range_partitioned = number_rows_by_range_partition(
            sharded, shard, [order], offset
        )
        numbered = range_partitioned.withColumns(
            {"shard": F.col(shard), "slot": F.col(offset)["position"]}
        )
        return numbered.drop(shard, order, block, offset)

    preceding_count = F.sum("count").over(
        Window.partitionBy(shard).orderBy(block)
    ) - F.col("count")
    offsets = (
        sharded.groupBy(shard, block)
        .count()
        .select(shard, block, preceding_count.alias(offset))
    )
    slot = (
        F.col(offset)
        + F.row_number().over(Window.partitionBy(shard, block).orderBy(order))
        - 1
    )
    numbered = sharded.join(F.broadcast(offsets), [shard, block]).withColumns(
        {"shard": F.col(shard), "slot": slot}
    )
    return numbered.drop(shard, order, block, offset)


def write_shards(
    df: DataFrame,
    path: str,
    key: str,
    weights: Sequence[float],
    shuffle_by: Sequence[str] = (),
) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Each file is sorted by ``slot``."""
    sharded = assign_shards(df, key, weights, shuffle_by)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _uniform_hash(*values: Column | str) -> Column:
    """Hash the values to a double in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52
