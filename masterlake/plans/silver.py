"""Silver layer: one cleaned table per bronze table, plus a shared quarantine table for rejected rows."""

from collections.abc import Mapping
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.concurrency import run_concurrently
from masterlake.lake import Lake
from masterlake.operators.cleaning import (
    BAD_RECORD,
    DUPLICATE,
    REASONS,
    classify,
    kept,
    rejected,
    unique_rows,
)
from masterlake.operators.frames import (
    listing,
    empty_dataframe,
    union_all,
    union_merge_schemas,
)
from masterlake.storage.scratch import StagingArea
from masterlake.storage.tables import UNLABELLED, Table

QUARANTINE = "quarantine"


def build_silver(lake: Lake) -> None:
    """Rebuild all silver tables and the quarantine table from the stored bronze tables.

    Each table is classified once and both outputs are derived from that result, so every row goes to exactly one
    of them. Nothing is written unless all tables are classified successfully.
    """
    tables = lake.settings.tables
    if QUARANTINE in tables:
        raise ValueError(f"no folder may feed a table called {QUARANTINE}")
    latest_loads = {
        name: (lake.table("bronze", name).labels() or [UNLABELLED])[-1]
        for name in tables
    }
    with StagingArea(lake.spark) as staging:

        def classify_and_stage(name: str) -> tuple[str, DataFrame]:
            return name, staging.store(
                _classify_bronze_rows(lake, name), partition_by="_row_class"
            )

        classified = dict(
            run_concurrently(
                lake.spark, [partial(classify_and_stage, name) for name in tables]
            )
        )
        writes = [
            partial(_write_silver, lake, name, kept(df), latest_loads[name])
            for name, df in classified.items()
        ]
        run_concurrently(
            lake.spark,
            [
                partial(
                    _write_quarantine,
                    lake,
                    classified,
                    _compute_lineage_label(lake, latest_loads),
                ),
                *writes,
            ],
        )


def extend_silver(lake: Lake) -> None:
    """Incrementally update the silver and quarantine tables with unprocessed bronze loads.

    Deduplication keeps the earliest loaded row per key, so the result matches a full rebuild. Falls back to a full
    rebuild if the stored layer was not built from the current bronze tables and rules.
    """
    pending_loads = _get_pending_loads(lake)
    if pending_loads is None:
        build_silver(lake)
        return
    quarantine = get_quarantine_table(lake)

    def append_pending_loads(name: str) -> None:
        for label in pending_loads[name]:
            append_to_silver(
                lake,
                name,
                lake.table("bronze", name).read_batch(label),
                label,
                quarantine,
                lake.run_time,
            )

    run_concurrently(
        lake.spark, [partial(append_pending_loads, name) for name in pending_loads]
    )


def append_to_silver(
    lake: Lake,
    name: str,
    bronze_df: DataFrame,
    label: str,
    quarantine: Table,
    process_time: Column,
    known_keys_df: DataFrame | None = None,
    *,
    row_count: int | None = None,
    known_count: int | None = None,
    split: bool = False,
) -> None:
    """Append the first valid row of each new key to the silver table, and all other rows to ``quarantine``.

    Pass ``known_keys_df``, the batch's keys that are already in silver, to avoid scanning the silver table.
    ``row_count`` and ``known_count`` are forwarded to ``classify``. The append is idempotent: retrying with the same
    rows and label after a failure completes the remaining writes without duplicating data.

    ``split`` partitions the staged rows by class, so each write reads only the partitions it needs. Outside
    ``open_writers`` this requires a sort.
    """
    silver_table = get_silver_table(lake, name)
    run_id = lake.settings.run_id
    if silver_table.has(label):
        return
    if known_keys_df is None and silver_table.exists():
        known_keys_df = silver_table.read()
    with StagingArea(lake.spark) as staging:
        classified_df = classify(
            bronze_df,
            lake.rules(name),
            known_keys_df,
            row_count=row_count,
            known_count=known_count,
        )
        staged_df = staging.store(
            classified_df, partition_by="_row_class" if split else None
        )
        quarantine_df = add_quarantine_columns(
            rejected(staged_df), name, run_id, process_time
        )
        schema_dfs = [quarantine.read().limit(0)] if quarantine.exists() else []
        # Write silver last: until it commits, a retry sees the same known keys and classifies every row the same way.
        quarantine.append(
            union_merge_schemas([*schema_dfs, quarantine_df]), f"{name}-{label}"
        )
        silver_table.append(
            add_silver_audit_columns(kept(staged_df), name, run_id, process_time), label
        )


def build_silver_table(lake: Lake, name: str) -> DataFrame:
    """Rebuild and return one silver table. Skips the quarantine table, so it shuffles far fewer rows."""
    return _write_silver(
        lake, name, unique_rows(lake.read("bronze", name), lake.rules(name))
    ).read()


def build_quarantine(lake: Lake) -> DataFrame:
    """Rebuild and return only the quarantine table."""
    tables = lake.settings.tables
    classified = run_concurrently(
        lake.spark, [partial(_classify_bronze_rows, lake, name) for name in tables]
    )
    return _write_quarantine(lake, dict(zip(tables, classified, strict=True))).read()


def reconcile(lake: Lake) -> DataFrame:
    """Return bronze, silver and quarantine row counts per table. Bronze should equal the sum of the others."""
    layer_dfs = [
        df.select(F.lit(name).alias("table_name"), F.lit(layer).alias("place"))
        for layer in ("bronze", "silver")
        for name, df in lake.read_all(layer).items()
    ]
    quarantine_df = (
        get_quarantine_table(lake)
        .read()
        .selectExpr("_source_bronze_table AS table_name", "_quarantine_type AS place")
    )
    table_names_df = listing(lake.spark, "table_name", lake.settings.tables).withColumn(
        "place", F.lit("")
    )
    categories = {
        "bronze_rows": "bronze",
        "silver_rows": "silver",
        "bad_rows": BAD_RECORD,
        "duplicate_rows": DUPLICATE,
    }
    counts = [
        F.count_if(F.col("place") == category).alias(column)
        for column, category in categories.items()
    ]
    return (
        union_all([table_names_df, quarantine_df, *layer_dfs])
        .groupBy("table_name")
        .agg(*counts)
    )


def get_current_lineage_label(lake: Lake) -> str:
    """Return the label the quarantine table has when it is in sync with the current silver tables."""
    return _compute_lineage_label(
        lake,
        {
            name: get_silver_table(lake, name).labels()[0]
            for name in lake.settings.tables
        },
    )


def get_silver_table(lake: Lake, name: str) -> Table:
    return lake.table(
        "silver", name, f"Clean rows of the bronze table {name}, one per business key"
    )


def get_quarantine_table(lake: Lake, name: str = QUARANTINE) -> Table:
    return lake.table(
        "silver",
        name,
        "Rejected and duplicate rows, with reason and source",
        quality="quarantine",
    )


def add_silver_audit_columns(
    rows: DataFrame, source_table: str, run_id: str, process_time: Column
) -> DataFrame:
    """Add the silver processing time and lineage columns to accepted rows."""
    return rows.withColumns(
        {
            "_silver_process_time": process_time,
            **_build_lineage_columns(source_table, run_id),
        }
    )


def add_quarantine_columns(
    rows: DataFrame, source_table: str, run_id: str, process_time: Column
) -> DataFrame:
    """Add quarantine metadata. Rows with ``_missing_required_cols`` set are bad records; the rest are duplicates."""
    is_invalid = F.isnotnull("_missing_required_cols")
    audit_columns = {
        "_quarantine_time": process_time,
        "_quarantine_type": F.when(is_invalid, BAD_RECORD).otherwise(DUPLICATE),
        "_quarantine_reason": F.when(is_invalid, REASONS[BAD_RECORD]).otherwise(
            REASONS[DUPLICATE]
        ),
        "_missing_required_cols": F.col("_missing_required_cols"),
        **_build_lineage_columns(source_table, run_id),
    }
    return rows.drop("_row_class").select(
        F.expr("* EXCEPT (_missing_required_cols)"),
        *[value.alias(name) for name, value in audit_columns.items()],
    )


def _build_lineage_columns(source_table: str, run_id: str) -> dict[str, Column]:
    return {
        "_silver_pipeline_run_id": F.lit(run_id),
        "_source_bronze_table": F.lit(source_table),
    }


def _classify_bronze_rows(lake: Lake, name: str) -> DataFrame:
    try:
        return classify(lake.read("bronze", name), lake.rules(name))
    except ValueError as error:
        raise ValueError(f"cannot clean {name}: {error}") from error


def _write_silver(
    lake: Lake, name: str, rows: DataFrame, label: str = UNLABELLED
) -> Table:
    table = get_silver_table(lake, name)
    table.replace(
        add_silver_audit_columns(rows, name, lake.settings.run_id, lake.run_time), label
    )
    return table


def _write_quarantine(
    lake: Lake, classified: Mapping[str, DataFrame], label: str = UNLABELLED
) -> Table:
    rejected_by_table = {name: rejected(df) for name, df in classified.items()}
    rejected_by_table = rejected_by_table or {
        "": empty_dataframe(lake.spark, "_missing_required_cols string")
    }
    quarantine_dfs = [
        add_quarantine_columns(df, name, lake.settings.run_id, lake.run_time)
        for name, df in rejected_by_table.items()
    ]
    table = get_quarantine_table(lake)
    table.replace(union_merge_schemas(quarantine_dfs), label)
    return table


def _compute_lineage_label(lake: Lake, latest_loads: Mapping[str, str]) -> str:
    """Compute the quarantine label by hashing the tables, rules and bronze loads used for a full build."""
    build_inputs = [
        (name, lake.rules(name), label) for name, label in sorted(latest_loads.items())
    ]
    return sha256(repr(build_inputs).encode()).hexdigest()[:16]


def _get_pending_loads(lake: Lake) -> dict[str, list[str]] | None:
    """Return each table's unprocessed bronze loads, oldest first, or ``None`` if a full rebuild is required.

    Every write to a silver table is labeled with the latest bronze load it includes.
    """
    pending_loads, base_loads = {}, {}
    for name in lake.settings.tables:
        bronze_labels = lake.table("bronze", name).labels()
        silver_labels = get_silver_table(lake, name).labels()
        if not silver_labels or silver_labels[-1] not in bronze_labels:
            return None
        pending_loads[name], base_loads[name] = (
            bronze_labels[bronze_labels.index(silver_labels[-1]) + 1 :],
            silver_labels[0],
        )
    return (
        pending_loads
        if get_quarantine_table(lake).labels()[:1]
        == [_compute_lineage_label(lake, base_loads)]
        else None
    )
