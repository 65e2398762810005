"""Maintain the current state of each material with upserts, and detect changes between two snapshots."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.concurrency import run_concurrently
from masterlake.functions.casts import cast_text
from masterlake.functions.text import differing_fields
from masterlake.lake import Lake
from masterlake.operators.cleaning import (
    get_invalid_rows,
    data_columns,
    loaded_between,
    get_valid_rows,
)
from masterlake.operators.dedup import descending_time_key, first_per_key, nulls_last
from masterlake.operators.frames import with_columns_evaluated_once
from masterlake.operators.skew import key_hash
from masterlake.plans.silver import add_quarantine_columns, get_quarantine_table
from masterlake.rules import TableRules
from masterlake.storage.merges import MergeOnReadTable, IdempotentBatch

LATEST_TABLE = "material_latest"
QUARANTINE_TABLE = "material_latest_quarantine"
_KEY = ["MATERIAL_ID"]
_DELETED_FLAG = "X"


def merge_materials(lake: Lake, batch: DataFrame, batch_number: int) -> None:
    """Upsert bronze material rows into the silver table ``material_latest``, and quarantine invalid rows.

    Rows are deduplicated by latest source change time, then by latest ingestion time. Deletes are kept as tombstones
    so that a late-arriving older row cannot restore the material. A merge atomically appends only the batch's latest
    rows, which ``current_materials`` resolves on read. Replaying a batch is a no-op; reusing a batch number for
    different rows raises ``BatchConflictError``.
    """
    latest_table = _latest(lake)
    idempotent_batch = IdempotentBatch(latest_table.table, batch_number, batch)
    if idempotent_batch.is_finished():
        return
    rules = lake.rules("z_material")
    valid_rows = get_valid_rows(batch, rules)
    changes = valid_rows.selectExpr(
        *data_columns(valid_rows),
        f"{batch_number:d} AS source_batch",
        "_ingestion_time",
    )
    changes = changes.withColumn(
        "_changed_time", cast_text(F.col("CHANGED_AT"), "timestamp_ntz")
    )
    quarantined = add_quarantine_columns(
        get_invalid_rows(batch, rules),
        "z_material",
        lake.settings.run_id,
        lake.run_time,
    )
    merge = partial(
        latest_table.merge, latest_table.resolve(changes), idempotent_batch.label
    )
    run_concurrently(
        lake.spark,
        [
            merge,
            partial(
                get_quarantine_table(lake, QUARANTINE_TABLE).append,
                quarantined,
                idempotent_batch.label,
            ),
        ],
    )
    idempotent_batch.finish()


def current_materials(lake: Lake) -> DataFrame:
    """Return the latest row and source batch of each material, excluding deleted materials."""
    active_materials = (
        _latest(lake).read().where(~F.col("DELETION_FLAG").eqNullSafe(_DELETED_FLAG))
    )
    return active_materials.drop("_changed_time", "_ingestion_time")


def get_changes_since(materials: DataFrame, rules: TableRules, day: date) -> DataFrame:
    """Return the materials inserted, updated or deleted by loads on or after ``day``, with their changed columns.

    A snapshot contains each material's most recently ingested valid row, unless that row is flagged as deleted.
    Changes to ``CHANGED_AT`` alone are ignored. Both snapshots are computed in one aggregation to avoid a join.
    """
    valid_rows = get_valid_rows(materials, rules).withColumn(
        "_age", descending_time_key("_ingestion_time")
    )
    value_columns = [name for name in data_columns(valid_rows) if name not in _KEY]
    sortable_row = nulls_last(["_age", *value_columns])
    is_recent = loaded_between(day, date.max)
    candidates = (
        valid_rows.groupBy(key_hash(_KEY), *_KEY)
        .agg(
            F.min(F.when(~is_recent, sortable_row)).alias("old"),
            F.min(F.when(is_recent, sortable_row)).alias("new"),
        )
        .where("old IS NULL OR new < old")
    )
    was_active = _is_active(F.col("old"))
    is_active = _is_active(F.col("new"))
    changed_fields = differing_fields(
        "old", "new", [name for name in value_columns if name != "CHANGED_AT"]
    )
    change_type = (
        F.when(~was_active, "INSERTED").when(~is_active, "DELETED").otherwise("UPDATED")
    )
    return (
        with_columns_evaluated_once(
            candidates, changed_columns=F.when(was_active & is_active, changed_fields)
        )
        .where((was_active != is_active) | (F.col("changed_columns") != ""))
        .select(
            F.col("MATERIAL_ID").alias("material_id"),
            change_type.alias("change_type"),
            "changed_columns",
        )
    )


def _latest(lake: Lake) -> MergeOnReadTable:
    table = lake.table(
        "silver",
        LATEST_TABLE,
        "Each merged batch's newest row of each material, deletions included",
    )
    deduplicate = partial(
        first_per_key, key=_KEY, latest=["_changed_time", "_ingestion_time"]
    )
    return MergeOnReadTable(table, _KEY, deduplicate, lake.settings.compact_after)


def _is_active(row: Column) -> Column:
    return row.isNotNull() & ~row["DELETION_FLAG"].eqNullSafe(_DELETED_FLAG)
