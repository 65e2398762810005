"""Slowly changing dimension (SCD Type 2) history of each material's type, product group and profit center.

Versions alone cannot handle late-arriving changes: if A was reported on Monday and Friday, a late B from Wednesday
turns Friday's A into a separate version. Every observation is therefore stored as well, and each merge rebuilds
the versions of the materials in its batch from their observations.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.functions.casts import cast_text
from masterlake.lake import Lake
from masterlake.operators.cleaning import get_valid_rows
from masterlake.operators.dedup import first_per_key
from masterlake.operators.frames import (
    with_columns_evaluated_once,
    lowercase_column_names,
)
from masterlake.operators.ordered import (
    RunningAggregate,
    lead_value,
    lag_value,
    count_before,
    with_running_aggregates,
)
from masterlake.operators.skew import (
    find_hot_keys,
    key_hash,
    skew_aware_join,
    salted_join,
)
from masterlake.rules import TableRules
from masterlake.storage.merges import MergeOnReadTable, IdempotentBatch
from masterlake.storage.scratch import materialize

HISTORY_TABLE = "material_history"
OBSERVATIONS_TABLE = "material_observations"
TRACKED_COLUMNS = ("material_type", "product_group_hierarchy", "profit_center_cd")
_KEY = ["material_id"]


def merge_history(lake: Lake, batch: DataFrame, batch_number: int) -> None:
    """Merge bronze material rows into the silver table ``material_history``, which ``read_history`` resolves on read.

    The result matches a full rebuild over all batches so far, regardless of arrival order. Only versions of the
    batch's materials are written. Replaying a batch, for example after an interruption, is idempotent; reusing a
    batch number for different rows raises ``BatchConflictError``.
    """
    history = _get_history_table(lake)
    idempotent_batch = IdempotentBatch(
        history.table, batch_number, batch, deferred=True
    )
    if idempotent_batch.is_finished():
        return
    log = lake.table(
        "silver",
        OBSERVATIONS_TABLE,
        "Every reported state of a material's tracked columns",
    )
    extract_states = partial(observed_states, rules=lake.rules("z_material"))
    idempotent_batch.append_to(log, extract_states)
    log.compact(idempotent_batch.label, lake.settings.compact_after)

    observations = log.read()
    is_hot_key = find_hot_keys(observations, _KEY)
    if history.table.exists():
        # Reuse the cleaned, projected batch from the log, unless compaction has just merged it with other batches.
        batch_states = (
            log.read_batch(idempotent_batch.label)
            if idempotent_batch.label in log.labels()[1:]
            else extract_states(batch)
        )
        observations = salted_join(
            observations,
            batch_states.select(*_KEY).distinct(),
            _KEY,
            is_hot_key,
            "semi",
        )
    history.merge(
        _build_versions(observations, is_hot_key).withColumn(
            "_merge", F.lit(history.next_number())
        ),
        idempotent_batch.label,
    )
    idempotent_batch.finish()


def read_history(lake: Lake) -> DataFrame:
    """Return each material's versions from the latest merge that included it."""
    return _get_history_table(lake).read().drop("_merge")


def observed_states(materials: DataFrame, rules: TableRules) -> DataFrame:
    """Return the tracked columns of valid bronze rows that have a parseable effective timestamp."""
    valid_rows = lowercase_column_names(get_valid_rows(materials, rules))
    timestamped = with_columns_evaluated_once(
        valid_rows, valid_from=cast_text(F.col("changed_at"), "timestamp_ntz")
    )
    return timestamped.where("valid_from IS NOT NULL").select(
        *_KEY, "valid_from", *TRACKED_COLUMNS, "_ingestion_time"
    )


def _get_history_table(lake: Lake) -> MergeOnReadTable:
    def filter_to_latest_merge(versions: DataFrame) -> DataFrame:
        # The first merge supersedes nothing, so skip it when finding each material's latest merge.
        # Adding the hash to the grouping key keeps the aggregation's memory usage out of the join tasks.
        later_merges = versions.where("_merge > 1").groupBy(key_hash(_KEY), *_KEY)
        latest_merge = later_merges.agg(F.max("_merge").alias("_last")).select(
            *_KEY, "_last"
        )
        return (
            skew_aware_join(versions, latest_merge, _KEY)
            .where("_last IS NULL OR _merge = _last")
            .drop("_last")
        )

    table = lake.table(
        "silver",
        HISTORY_TABLE,
        "Versions of each material's type, product group and profit center, by merge",
    )
    return MergeOnReadTable(
        table,
        _KEY,
        filter_to_latest_merge,
        lake.settings.compact_after,
        numbered_by="_merge",
    )


def _build_versions(observations: DataFrame, is_hot_key: Column | None) -> DataFrame:
    """Build SCD Type 2 versions. Non-skewed keys are shuffled once; only hot keys need a shuffle per step."""
    if is_hot_key is None:
        return _scan_observations(observations.repartition(*_KEY), None)
    return _build_versions(observations.where(~is_hot_key), None).unionByName(
        _scan_observations(observations.where(is_hot_key), is_hot_key)
    )


def _scan_observations(observations: DataFrame, is_hot_key: Column | None) -> DataFrame:
    """Collapse observations into versions. Hot keys are partitioned by day (at most 86,400 distinct timestamps)."""

    def add_window_columns(
        rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        rows = rows if is_hot_key is None else materialize(rows)
        return with_running_aggregates(
            rows,
            _KEY,
            ["valid_from"],
            F.col("valid_from").cast("date"),
            is_hot_key,
            **aggregates
        )

    tracked_values = F.struct(*TRACKED_COLUMNS)
    states = first_per_key(
        observations, [*_KEY, "valid_from"], latest=["_ingestion_time"]
    ).drop("_ingestion_time")
    changes = (
        add_window_columns(states, before=lag_value(tracked_values))
        .where(~tracked_values.eqNullSafe(F.col("before")))
        .drop("before")
    )
    return add_window_columns(
        changes, earlier=count_before(), valid_to=lead_value(F.col("valid_from"))
    ).selectExpr(
        *_KEY,
        "earlier + 1 AS version_number",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current"
    )
