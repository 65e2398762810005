"""Run streaming queries that write to the lake's tables with exactly-once semantics.

After an interruption, Spark replays the last micro-batch with the same batch ID. Each write has a label derived
from that ID, and tables skip labels that are already committed, so a replay performs only the missing writes.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from masterlake.lake import Lake
from masterlake.operators.frames import empty_dataframe
from masterlake.storage.paths import SharedPath
from masterlake.storage.scratch import StagingArea
from masterlake.storage.tables import PartitionedTable


def run_stream(
    lake: Lake,
    name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its label to ``write_batch``, resuming from the checkpoint called ``name``.

    By default, process all available data and block until finished. If ``every`` is a trigger interval such as
    ``"1 minute"``, return immediately and leave the query running.
    """
    checkpoint = get_checkpoint_folder(lake, name)
    prefix = get_label_prefix(lake, name)
    is_first_run = not (checkpoint / "progress").exists()
    query = (
        df.writeStream.foreachBatch(
            lambda batch, batch_id: write_batch(batch, f"{prefix}-{batch_id}")
        )
        .outputMode("update")
        .option("checkpointLocation", (checkpoint / "progress").uri)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    if not every:
        query.awaitTermination()
        if is_first_run and not (checkpoint / "progress" / "commits").children(
            "[0-9]*"
        ):
            write_batch(empty_dataframe(lake.spark, df.schema), f"{prefix}-empty")
    return query


def get_checkpoint_folder(lake: Lake, name: str) -> SharedPath:
    return SharedPath(lake.spark, lake.settings.checkpoint_path) / name


def get_label_prefix(lake: Lake, name: str) -> str:
    """Return a label prefix unique to the checkpoint, since batch IDs restart with each new checkpoint."""
    return (get_checkpoint_folder(lake, name) / "identity").first_text(uuid4().hex[:12])


def merge_batch(
    table: PartitionedTable,
    partition: str,
    batch: DataFrame,
    label: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a micro-batch into a table with one row per key, unless the batch is already committed.

    ``combine`` reduces rows to one per key. The integer column ``partition`` is derived from the key, so only the
    partitions affected by the batch are read and rewritten. The table is the stream's only state, so keys never
    expire and late data is never dropped.
    """
    if table.has(label):
        table.publish()
    elif not table.exists():
        table.replace_partitions(combine(batch), partition, label)
    else:
        with StagingArea(table.spark) as staging:
            updates_df = staging.store(combine(batch))
            affected_partitions = [
                value for (value,) in updates_df.select(partition).distinct().collect()
            ]
            existing_df = table.read().where(F.col(partition).isin(affected_partitions))
            table.replace_partitions(
                combine(updates_df.unionByName(existing_df)), partition, label
            )
