"""Roll back a faulty run from bronze, silver and quarantine, as if it had never been loaded."""

from collections.abc import Mapping
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.concurrency import run_concurrently
from masterlake.functions.names import quoted
from masterlake.functions.text import differing_fields, all_populated
from masterlake.lake import Lake
from masterlake.operators.cleaning import (
    UNIQUE,
    business_key,
    classify,
    clean,
    data_columns,
    is_valid,
    kept,
    rejected,
)
from masterlake.operators.dedup import nulls_last
from masterlake.operators.frames import (
    empty_dataframe,
    union_with_source_name,
    union_merge_schemas,
    with_columns_evaluated_once,
)
from masterlake.operators.keys import business_key_as_string
from masterlake.operators.skew import broadcast_or_salted_join
from masterlake.plans import silver
from masterlake.plans.landing_log import record_withdrawal
from masterlake.storage.scratch import StagingArea, materialize
from masterlake.storage.tables import Table
from masterlake.storage.versions import get_latest_version
from masterlake.storage.writers import open_writers

_IMPACT_SCHEMA = "business_key string, withdrawn_rows long, quarantine_rows long, outcome string, changed_columns string"


def rollback_run(lake: Lake, run_id: str) -> dict[str, DataFrame]:
    """Move a run's rows from each bronze table to ``<table>_withdrawn``, and repair the silver layer.

    Only the affected keys are reclassified, so a duplicate that now ranks first for its key moves from quarantine
    to silver. All other rows are unchanged, including their audit columns. Incremental loads reingest withdrawn
    files only if they have been modified; a full refresh loads everything in the landing zone.

    Safe to rerun, even after an interruption: out-of-sync tables are detected by their labels and rebuilt.

    Returns the affected keys' remaining rows, to pass as ``survivors`` to ``get_rollback_impact``. Tables with an
    earlier rollback of the same run are omitted. The rows stay materialized until the application ends.
    """
    silver.extend_silver(lake)
    label = uuid4().hex
    quarantine = silver.get_quarantine_table(lake)
    with StagingArea(lake.spark) as staging:
        init_tasks = [
            partial(_TableRollback, lake, name, run_id, staging)
            for name in lake.settings.tables
        ]
        affected = {
            rollback.name: rollback
            for rollback in run_concurrently(lake.spark, init_tasks)
            if rollback.key_count
        }
        if not affected:
            return {}
        record_withdrawal(lake, list(affected), run_id, label)
        quarantined = quarantine.read()
        source_table = F.col("_source_bronze_table")
        rollback_tasks = [
            partial(rollback.run, quarantined.where(source_table == name), label)
            for name, rollback in affected.items()
        ]
        with open_writers(lake.spark, 2):
            quarantine_updates = run_concurrently(lake.spark, rollback_tasks)
        quarantine.replace(
            union_merge_schemas(
                [quarantined.where(~source_table.isin(*affected)), *quarantine_updates]
            ),
            silver.get_current_lineage_label(lake),
        )
    return {
        name: rollback.survivors
        for name, rollback in affected.items()
        if rollback.survivors is not None
    }


def get_rollback_impact(
    lake: Lake, run_id: str, survivors: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the withdrawn row count, remaining quarantine row count and outcome for each affected business key.

    The ``outcome`` is ``ABSENT`` if the key was never in silver, ``REMOVED`` if it is no longer in silver,
    ``REPLACED`` (with ``changed_columns``) if its values changed, and ``KEPT`` otherwise.

    Pass the ``survivors`` just returned by ``rollback_run`` to avoid rescanning their bronze tables.
    """
    staging, survivors = StagingArea(lake.spark), survivors or {}
    archived_tables = [
        name
        for name in lake.settings.tables
        if _get_withdrawn_table(lake, name).exists()
    ]
    impact_tasks = [
        partial(_get_table_impact, lake, name, run_id, survivors.get(name), staging)
        for name in archived_tables
    ]
    impact_by_table = dict(
        zip(archived_tables, run_concurrently(lake.spark, impact_tasks), strict=True)
    )
    return union_with_source_name(
        impact_by_table or {"": empty_dataframe(lake.spark, _IMPACT_SCHEMA)},
        "table_name",
    )


class _BusinessKeyHashes:
    """Distinct business key hashes of cleaned rows. Keys are hashed as strings to match the wide quarantine table."""

    def __init__(self, cleaned: DataFrame, key: list[str], staging: StagingArea):
        self._hash = F.xxhash64(
            F.lit(0), *[F.col(quoted(name)).cast("string") for name in key]
        )
        self._stored, self.count = staging.store_and_count(
            cleaned.select(self._hash.alias("_key")).distinct()
        )

    def pick(self, rows: DataFrame, how: str) -> DataFrame:
        """Return the rows that match (``semi``) or do not match (``anti``) one of the keys."""
        return broadcast_or_salted_join(
            rows.withColumn("_key", self._hash), self._stored, ["_key"], self.count, how
        ).drop("_key")

    def flag(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row matches one of the keys."""
        keys = self._stored.withColumn(flag_column, F.lit(True))
        joined = broadcast_or_salted_join(
            rows.withColumn("_key", self._hash), keys, ["_key"], self.count
        )
        return joined.withColumn(flag_column, F.isnotnull(flag_column)).drop("_key")


class _TableRollback:
    """Rollback of a run for a single table."""

    def __init__(self, lake: Lake, name: str, run_id: str, staging: StagingArea):
        self.name = name
        self._lake = lake
        self._run_id = run_id
        self._staging = staging
        self._bronze = lake.table("bronze", name)
        self._rules = lake.rules(name)
        self._rows = self._bronze.read()
        cleaned = clean(self._rows.where(_matches_run_id(run_id)), self._rules)
        self._key = business_key(cleaned, self._rules)
        self._keys = _BusinessKeyHashes(cleaned, self._key, staging)
        self.key_count = self._keys.count
        self.survivors: DataFrame | None = None

    def run(self, quarantined: DataFrame, label: str) -> DataFrame:
        """Overwrite the bronze and silver tables, and return the quarantine rows that replace ``quarantined``."""
        lake = self._lake
        remaining = self._rows.where(~_matches_run_id(self._run_id))
        version = get_latest_version(self._bronze.location)
        idempotency_key = sha256(
            f"{version and version.number} {self._run_id}".encode()
        ).hexdigest()[:16]
        archive = _get_withdrawn_table(lake, self.name)
        previously_withdrawn = (
            archive.exists()
            and not archive.read().where(_matches_run_id(self._run_id)).isEmpty()
        )
        archive.append(self._rows.where(_matches_run_id(self._run_id)), idempotency_key)

        # Split out the affected keys' rows while rewriting the table to avoid a second scan.
        flagged = self._keys.flag(
            clean(remaining, self._rules, keep_raw=True), "_touched"
        )
        affected_rows = self._bronze.replace_split(
            flagged.select("_raw.*", "_touched"), "_touched", label
        )
        staged_rows, row_count = self._staging.store_and_count(affected_rows)
        ranked = materialize(
            classify(staged_rows, self._rules, keep_load_time=True, row_count=row_count)
        )
        # An earlier rollback of the same run ID may have affected other keys, which the impact report must also cover.
        self.survivors = None if previously_withdrawn else self._winners_in_full(ranked)

        classified = ranked.drop("_ingestion_time")
        provenance = (self.name, lake.settings.run_id, lake.run_time)
        table = silver.get_silver_table(lake, self.name)
        table.replace(
            self._with_winners(
                table.read(),
                silver.add_silver_audit_columns(kept(classified), *provenance),
            ),
            label,
        )
        return union_merge_schemas(
            [
                self._keys.pick(quarantined, "anti"),
                silver.add_quarantine_columns(rejected(classified), *provenance),
            ]
        )

    def _winners_in_full(self, ranked: DataFrame) -> DataFrame:
        """Keep each key's first row with its ingestion time. Other rows are only counted, so null all but their key."""
        non_key_columns = [
            name for name in ranked.columns if name not in (*self._key, "_row_class")
        ]
        masked_columns = {
            name: F.when(F.col("_row_class") == UNIQUE, F.col(quoted(name)))
            for name in non_key_columns
        }
        return ranked.withColumns(masked_columns).drop(
            "_row_class", "_missing_required_cols"
        )

    def _with_winners(self, existing: DataFrame, replacements: DataFrame) -> DataFrame:
        """Return the silver rows with the affected keys replaced. Unchanged rows keep their original audit columns."""
        value_columns = data_columns(existing)
        row_struct = F.struct(*value_columns).alias("_row")
        audit_columns = existing.drop(*value_columns).columns
        previous_rows = self._keys.pick(existing, "semi").select(
            row_struct, F.struct(*audit_columns).alias("_audit")
        )
        audit_values = [
            F.coalesce(F.col("_audit")[name], name).alias(name)
            for name in audit_columns
        ]
        updated_rows = (
            replacements.select("*", row_struct)
            .join(previous_rows, "_row", "left")
            .select(*value_columns, *audit_values)
        )
        return self._keys.pick(existing, "anti").unionByName(updated_rows)


def _get_table_impact(
    lake: Lake,
    name: str,
    run_id: str,
    survivors: DataFrame | None,
    staging: StagingArea,
) -> DataFrame:
    rules = lake.rules(name)
    withdrawn = clean(
        _get_withdrawn_table(lake, name).read().where(_matches_run_id(run_id)), rules
    )
    if survivors is None:
        remaining = clean(
            lake.read("bronze", name).where(~_matches_run_id(run_id)), rules
        )
        survivors = _BusinessKeyHashes(
            withdrawn, business_key(withdrawn, rules), staging
        ).pick(remaining, "semi")
    rows = withdrawn.unionByName(survivors, allowMissingColumns=True)

    value_columns = data_columns(rows)
    is_withdrawn = _matches_run_id(run_id)
    candidate = F.when(
        is_valid(rows, rules), nulls_last(["_ingestion_time", *value_columns])
    )
    first_withdrawn = F.min(F.when(is_withdrawn, candidate))
    first_remaining = F.min(F.when(~is_withdrawn, candidate))
    per_key = rows.groupBy(business_key_as_string(rules).alias("business_key")).agg(
        F.count_if(is_withdrawn).alias("withdrawn_rows"),
        F.count_if(~is_withdrawn).alias("remaining_rows"),
        F.least(first_withdrawn, first_remaining).alias("old"),
        first_remaining.alias("new"),
    )
    compared = with_columns_evaluated_once(
        per_key, changed=differing_fields("old", "new", value_columns)
    )
    return compared.where(
        all_populated("business_key") & (F.col("withdrawn_rows") > 0)
    ).selectExpr(
        "business_key",
        "withdrawn_rows",
        "remaining_rows - int(new IS NOT NULL) AS quarantine_rows",
        """CASE WHEN old IS NULL THEN 'ABSENT' WHEN new IS NULL THEN 'REMOVED'
                WHEN changed != '' THEN 'REPLACED' ELSE 'KEPT' END AS outcome""",
        "nullif(changed, '') AS changed_columns",
    )


def _matches_run_id(run_id: str) -> Column:
    return F.col("_pipeline_run_id").eqNullSafe(run_id)


def _get_withdrawn_table(lake: Lake, name: str) -> Table:
    return lake.table(
        "bronze",
        f"{name}_withdrawn",
        f"Rows withdrawn from {name}",
        quality="quarantine",
    )
