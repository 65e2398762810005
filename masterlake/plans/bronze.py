"""Bronze layer ingestion: load each configured landing folder into one raw table, one row per source record.

Every load first validates each file's header and writes the results to the landing log. A file that does not match
its table's schema is rejected entirely, so an upstream error never shifts values into the wrong columns.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.concurrency import run_concurrently
from masterlake.functions.inference import cast_to_inferred_type, narrowest_type
from masterlake.functions.names import quoted, normalize_column_name, table_name
from masterlake.lake import Lake
from masterlake.plans.landing_log import (
    LANDING_LOG,
    get_current_log_entries,
    record_load,
    get_unprocessed_files,
)
from masterlake.sources import csv_files
from masterlake.sources.csv_files import LOADED, REFUSED
from masterlake.sources.landing import Landing, open_landing_csv_files
from masterlake.storage.scratch import StagingArea

logger = logging.getLogger(__name__)

_MAX_REJECTIONS_SHOWN = 10


class RejectedFilesError(ValueError):
    """Raised in strict mode when file headers do not match their table's schema."""


def load_bronze(lake: Lake) -> DataFrame:
    """Overwrite each bronze table with the full contents of its landing folder and return this load's log entries."""
    return _BronzeLoad(
        lake,
        open_landing_csv_files(lake.spark, lake.settings),
        uuid4().hex,
        lake.run_time,
    ).run(append=False)


def append_new_files(lake: Lake, arrived_before: date | None = None) -> None:
    """Append the landing zone files that have not yet been loaded into the bronze tables.

    ``arrived_before``, a date or datetime, defers later files to the next run, as they may still be being written.
    """
    landing = open_landing_csv_files(lake.spark, lake.settings)
    if arrived_before:
        landing = landing.where(
            F.expr(f"modified_at < TIMESTAMP_NTZ '{arrived_before}'")
        )
    append_files(
        lake, landing, uuid4().hex, lake.run_time, get_current_log_entries(lake)
    )


def append_files(
    lake: Lake,
    landing: Landing,
    load_id: str,
    loaded_at: Column,
    log_entries: DataFrame | None,
) -> None:
    """Append the given files, skipping those already processed according to ``log_entries``, if provided.

    Each table is appended to atomically. After an interruption, the next call loads only the missing files.
    """
    if lake.settings.infer_types:
        raise ValueError(
            "types can only be inferred in a full load, as later files may need wider ones"
        )
    if log_entries is None:
        _BronzeLoad(lake, landing, load_id, loaded_at).run(append=True)
        return
    with StagingArea(lake.spark) as staging:
        new_files = staging.store(get_unprocessed_files(landing.files, log_entries))
        [min_modified_at] = new_files.selectExpr(
            "CAST(min(modified_at) AS STRING)"
        ).first()
        if min_modified_at or not all(
            lake.table("bronze", name).exists() for name in lake.settings.tables
        ):
            recent = landing.where(
                F.col("modified_at") >= F.lit(min_modified_at).cast("timestamp_ntz")
            )
            unprocessed = replace(
                recent, files=recent.files.join(new_files, "file_path", "semi")
            )
            _BronzeLoad(lake, unprocessed, load_id, loaded_at).run(append=True)


@dataclass(frozen=True)
class _BronzeLoad:
    """A single load of landing files into the bronze tables. All of its writes are tagged with ``load_id``."""

    lake: Lake
    landing: Landing
    load_id: str
    loaded_at: Column

    def run(self, *, append: bool) -> DataFrame:
        settings = self.lake.settings
        if LANDING_LOG in settings.tables:
            raise ValueError(f"no folder may feed a table called {LANDING_LOG}")

        log_entries = record_load(
            self.lake, self._judged(self.landing.heads()), self.load_id, self.loaded_at
        )
        stats_df = log_entries.groupBy("folder").agg(
            F.count_if(F.col("status") == REFUSED).alias("refused"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
        )
        folder_stats = {row.folder: row for row in stats_df.collect()}
        self._report_refusals(
            log_entries, sum(row.refused for row in folder_stats.values())
        )

        def get_repartition_threshold(*folders: str) -> int | None:
            max_bytes = max(
                (
                    folder_stats[folder].largest_bytes
                    for folder in folders
                    if folder in folder_stats
                ),
                default=0,
            )
            return self.landing.spread_size(
                sum(row.total_bytes for row in folder_stats.values()), max_bytes
            )

        types = (
            self._inferred_types(get_repartition_threshold(*folder_stats))
            if settings.infer_types
            else {}
        )

        def write_table(folder: str) -> None:
            df = self._rows(
                folder,
                self._columns(folder, log_entries),
                types,
                get_repartition_threshold(folder),
            )
            table = self.lake.table(
                "bronze",
                table_name(folder),
                f"Raw records of the landing folder {folder}",
            )
            if not append:
                table.replace(df, self.load_id)
            elif folder in folder_stats or not table.exists():
                table.append(df, self.load_id)

        run_concurrently(
            self.lake.spark,
            [partial(write_table, folder) for folder in settings.folders],
        )
        return log_entries

    def _judged(self, files: DataFrame) -> DataFrame:
        return csv_files.with_schema_validation(
            csv_files.with_headers(files), self.lake.expected_columns()
        )

    def _accepted(self, landing: Landing) -> DataFrame:
        return self._judged(landing.pieces()).where(F.col("status") == LOADED)

    def _report_refusals(self, log_entries: DataFrame, count: int) -> None:
        if not count:
            return
        rejected_files = (
            log_entries.where(F.col("status") == REFUSED)
            .orderBy("file_path")
            .take(_MAX_REJECTIONS_SHOWN)
        )
        message = (
            f"{count} file(s) do not fit their table; the table {LANDING_LOG} lists all of them."
            + "".join(
                f"\n  {f.file_path}: missing {f.missing_columns}, extra {f.extra_columns}, repeated {f.repeated_columns}"
                for f in rejected_files
            )
        )
        if self.lake.settings.strict:
            raise RejectedFilesError(message)
        logger.warning(message)

    def _columns(self, folder: str, log_entries: DataFrame) -> Sequence[str]:
        """Return the table's declared columns, falling back to the union of the columns in its accepted files."""
        rules = self.lake.rules(table_name(folder))
        if rules.columns:
            return rules.columns
        accepted_files = log_entries.where(
            (F.col("folder") == folder) & (F.col("status") == LOADED)
        )
        max_cols = self.lake.settings.most_columns
        header_names = [
            name
            for (name,) in accepted_files.select(F.explode("names"))
            .distinct()
            .take(max_cols + 1)
        ]
        if len(header_names) > max_cols:
            raise ValueError(
                f"the files of {folder} have over {max_cols} columns; declare them, or raise most_columns"
            )
        return sorted(
            name.lower() for name in header_names or {*rules.key, *rules.required}
        )

    def _inferred_types(
        self, repartition_threshold: int | None
    ) -> dict[tuple[str, str], str]:
        """Infer each column's narrowest lossless type across accepted files, keyed by folder and normalized name."""
        file_types = csv_files.infer_column_types(
            self._accepted(self.landing), repartition_threshold, lossless=True
        )
        merged_types = file_types.groupBy("folder", "name").agg(
            narrowest_type(F.bit_and("types"))
        )
        return {
            (folder, name): type_name
            for folder, name, type_name in merged_types.collect()
        }

    def _rows(
        self,
        folder: str,
        columns: Sequence[str],
        types: Mapping[tuple[str, str], str],
        repartition_threshold: int | None,
    ) -> DataFrame:
        files = csv_files.with_positions(
            self._accepted(self.landing.where(F.col("folder") == folder)), columns
        )
        records = csv_files.split_records(
            files, "positions", spread_above=repartition_threshold
        )
        df = csv_files.with_fields(records).select(
            *csv_files.extract_column_values(columns),
            self.loaded_at.alias("_ingestion_time"),
            self.loaded_at.cast("date").alias("_load_date"),
            F.lit(self.lake.settings.run_id).alias("_pipeline_run_id"),
            F.expr("file_path AS _source_file"),
            F.lit(folder).alias("_source_folder"),
            F.expr("delimiter AS _delimiter_used"),
        )
        dtypes = {
            name: types.get((folder, normalize_column_name(name))) for name in columns
        }
        return df.withColumns(
            {
                n: cast_to_inferred_type(F.col(quoted(n)), dtype)
                for n, dtype in dtypes.items()
                if dtype
            }
        )
