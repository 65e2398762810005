"""Upsert a batch into a stored table that has one row per key.

For a small batch, the key hashes (eight bytes each) are broadcast, so unmatched stored rows are never shuffled.
A large batch affects much of the table anyway, so it is merged with the full table in a regular shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.operators.skew import key_hash

# A batch is small if it has at most this many rows and at most 10% of the table's row count.
_SMALL_BATCH_ROWS = 2_000_000


def split_by_batch(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    *,
    stored_count: int | None = None,
    batch_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split the stored rows into those whose key may be in the batch and those whose key definitely is not.

    Triggers a count job for each side whose row count is not provided.
    """
    stored_count = stored_df.count() if stored_count is None else stored_count
    if not stored_count:
        return stored_df.limit(0), stored_df.limit(0)
    batch_count = batch_df.count() if batch_count is None else batch_count
    if batch_count > min(_SMALL_BATCH_ROWS, stored_count // 10):
        return stored_df, stored_df.limit(0)
    batch_hashes = F.broadcast(
        batch_df.select(key_hash(key).alias("_batch_hash")).distinct()
    )
    in_batch = key_hash(key) == F.col("_batch_hash")
    return stored_df.join(batch_hashes, in_batch, "semi"), stored_df.join(
        batch_hashes, in_batch, "anti"
    )


def merge_by_key(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert the batch into the stored rows and return the result.

    ``combine`` must reduce its input to one row per key and leave keys with a single row unchanged.
    """
    candidate_df, unmatched_df = split_by_batch(stored_df, batch_df, key)
    return unmatched_df.unionByName(combine(candidate_df.unionByName(batch_df)))
