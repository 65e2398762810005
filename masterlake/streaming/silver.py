"""Streaming bronze-to-silver cleaning, deduplication and upserts."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from masterlake.concurrency import run_concurrently
from masterlake.lake import Lake
from masterlake.operators import cleaning
from masterlake.operators.dedup import first_with_totals
from masterlake.plans.silver import (
    append_to_silver,
    add_quarantine_columns,
    get_quarantine_table,
    get_silver_table,
)
from masterlake.storage.merges import MergeOnReadTable
from masterlake.storage.scratch import StagingArea
from masterlake.storage.writers import open_writers
from masterlake.streaming.runner import get_checkpoint_folder, run_stream

_DELIVERY_METRIC_EXPRS = ("_ingestion_time AS last_loaded_at", "1L AS delivery_count")
_ROW_CLASSES = (cleaning.UNIQUE, cleaning.DUPLICATE, cleaning.BAD_RECORD)


def deduplicate_stream(
    lake: Lake, name: str, bronze_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Append the first valid row per key to the silver table ``name`` and all other rows to ``<name>_quarantine``.

    Previously seen keys are tracked in Spark's state store, so micro-batches do not scan the silver table. A stream
    that starts on an existing table looks keys up in that table instead, because its state does not contain them.
    """
    stream_name = f"silver_{name}"
    rules = lake.rules(name)
    silver_table = get_silver_table(lake, name)
    quarantine_table = get_quarantine_table(lake, f"{name}_quarantine")

    def write_batch(
        batch_df: DataFrame,
        label: str,
        seen_keys_df: DataFrame | None = None,
        **counts: int,
    ) -> None:
        with open_writers(batch_df.sparkSession, len(_ROW_CLASSES)):
            append_to_silver(
                lake,
                name,
                batch_df,
                label,
                quarantine_table,
                lake.now(),
                seen_keys_df,
                split=True,
                **counts,
            )
        for table in (silver_table, quarantine_table):
            table.compact(label, lake.settings.compact_after)

    def write_stateful_batch(batch_df: DataFrame, label: str) -> None:
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            F.count("row").alias("row_count"),
            F.count("known").alias("known_count"),
        )
        with StagingArea(lake.spark) as staging:
            # Rows and keys are written to separate files. Data skipping works on a flag, but not on a null struct.
            staged_df = staging.store(observed_df.withColumn("is_key", F.isnull("row")))
            records_df = staged_df.where("NOT is_key").select("row.*")
            seen_keys_df = staged_df.where("is_key").select("known.*")
            write_batch(records_df, label, seen_keys_df, **observation.get)

    key_lookup_mode = (get_checkpoint_folder(lake, stream_name) / "keys").first_text(
        "table" if silver_table.exists() else "state"
    )
    if key_lookup_mode == "table":
        return run_stream(lake, stream_name, bronze_df, write_batch, every=every)

    # current_timestamp() is constant within a micro-batch, including on replay. Unlike dropDuplicates, this
    # partially aggregates hot keys within each task.
    valid_df = cleaning.get_valid_rows(bronze_df, rules).withColumn(
        "_time", F.current_timestamp()
    )
    grouped_by_key = valid_df.groupBy(
        F.struct(*cleaning.business_key(valid_df, rules)).alias("known")
    )
    seen_keys_df = (
        grouped_by_key.agg(F.expr("min(_time) != max(_time) AS seen_before"))
        .where("seen_before")
        .select("known")
    )
    combined_df = bronze_df.select(F.struct("*").alias("row")).unionByName(
        seen_keys_df, allowMissingColumns=True
    )
    return run_stream(lake, stream_name, combined_df, write_stateful_batch, every=every)


def upsert_latest_records(
    lake: Lake, name: str, bronze_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the most recently ingested valid row per key into the silver table ``<name>_current``.

    Rows may arrive out of order. Each micro-batch appends one row per key, and ``read_latest_records`` merges them
    on read. Invalid rows go to ``<name>_current_quarantine``.
    """
    rules = lake.rules(name)
    current_table = _current(lake, name, cleaning.clean(bronze_df, rules))
    quarantine_table = get_quarantine_table(lake, f"{name}_current_quarantine")

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = cleaning.get_valid_rows(batch_df, rules)
        updates_df = valid_df.selectExpr(
            *cleaning.data_columns(valid_df), *_DELIVERY_METRIC_EXPRS
        )
        quarantine_df = add_quarantine_columns(
            cleaning.get_invalid_rows(batch_df, rules),
            name,
            lake.settings.run_id,
            lake.now(),
        )
        merge_updates = partial(
            current_table.merge, current_table.resolve(updates_df), label
        )
        run_concurrently(
            lake.spark,
            [merge_updates, partial(quarantine_table.append, quarantine_df, label)],
        )
        quarantine_table.compact(label, lake.settings.compact_after)

    return run_stream(lake, f"current_{name}", bronze_df, upsert_batch, every=every)


def read_latest_records(lake: Lake, name: str) -> DataFrame:
    """Return one row per key written by ``upsert_latest_records``, with ``last_loaded_at`` and ``delivery_count``."""
    stored_df = lake.read("silver", f"{name}_current")
    return _current(
        lake, name, stored_df.select(stored_df.columns[: -len(_DELIVERY_METRIC_EXPRS)])
    ).read()


def _current(lake: Lake, name: str, cleaned_df: DataFrame) -> MergeOnReadTable:
    business_key = cleaning.business_key(cleaned_df, lake.rules(name))
    deduplicate = partial(
        first_with_totals,
        key=business_key,
        latest=["last_loaded_at"],
        delivery_count=F.sum("delivery_count"),
    )
    table = lake.table(
        "silver",
        f"{name}_current",
        f"Each batch's last loaded row of each key of {name}",
    )
    return MergeOnReadTable(
        table, business_key, deduplicate, lake.settings.compact_after
    )
