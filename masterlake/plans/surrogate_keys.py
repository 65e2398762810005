"""Integer surrogate keys, so fact tables do not have to store and join on long business keys."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.functions.text import all_populated
from masterlake.lake import Lake
from masterlake.operators.cleaning import get_valid_rows
from masterlake.operators.keys import business_key_as_string
from masterlake.operators.ordered import count_before, with_running_aggregates
from masterlake.storage.scratch import StagingArea

# Length of the hex hash prefix used to bucket new keys for numbering. Gives 4,096 evenly sized buckets.
_BLOCK_DIGITS = 3


def assign_surrogate_keys(lake: Lake, name: str, batch_df: DataFrame) -> DataFrame:
    """Assign surrogate keys to new business keys in a bronze batch and return the gold table ``<name>_keys``.

    Surrogate keys are consecutive from 1 and never change. A batch's new keys are appended atomically, so it is
    safe to retry after a failure.
    """
    rules = lake.rules(name)
    if not rules.key:
        raise ValueError(f"{name} has no business key to number")
    valid_df = (
        get_valid_rows(batch_df, rules)
        .withColumn("business_key", business_key_as_string(rules))
        .where(all_populated("business_key"))
    )
    keys_df = valid_df.groupBy("business_key").agg(
        F.min("_load_date").alias("first_load_date")
    )

    table = lake.table(
        "gold", f"{name}_keys", f"The surrogate key of each business key of {name}"
    )
    existing_count = 0
    if table.exists():
        existing_df = table.read()
        keys_df = keys_df.join(existing_df, "business_key", "anti")
        existing_count = existing_df.count()
    with StagingArea(lake.spark) as staging:
        table.append(
            _assign_sequential_ids(staging.store(keys_df), first=existing_count + 1),
            uuid4().hex,
        )
    return table.read()


def _assign_sequential_ids(keys_df: DataFrame, first: int) -> DataFrame:
    """Assign IDs from ``first`` in hash order, which is deterministic and distributes similar keys evenly."""
    hashed_df = keys_df.withColumns(
        {"first": F.lit(first), "digest": F.md5("business_key")}
    )
    bucket = F.substring("digest", 1, _BLOCK_DIGITS)
    ranked_df = with_running_aggregates(
        hashed_df,
        ["first"],
        ["digest", "business_key"],
        bucket,
        F.lit(True),
        earlier=count_before(),
    )
    return ranked_df.selectExpr("first + earlier AS surrogate_key", *keys_df.columns)
