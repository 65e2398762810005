"""Streaming ingestion from the landing zone into bronze tables."""

import json
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from masterlake.functions.names import quoted
from masterlake.lake import Lake
from masterlake.plans.bronze import append_files
from masterlake.plans.landing_log import get_current_log_entries
from masterlake.sources.csv_files import has_extension
from masterlake.sources.datasets import bronze_schema
from masterlake.sources.landing import (
    open_landing_batch,
    is_hidden_file,
    open_landing_csv_files,
    stream_files,
)
from masterlake.storage.paths import SharedPath
from masterlake.storage.scratch import materialize
from masterlake.storage.versions import get_latest_version
from masterlake.streaming.runner import get_label_prefix, run_stream

_STREAM_NAME = "bronze"


def ingest_files(
    lake: Lake, *, every: str | None = None, **source_options: object
) -> StreamingQuery:
    """Append each new CSV file in the configured folders to its bronze table, as a batch load would.

    Files with mismatched headers are reported in the landing log, and files already ingested by a batch load are
    skipped. The checkpoint tracks the files processed by the stream, so a micro-batch never reads the log entries of
    earlier micro-batches. In folder-based landing zones, files that Spark's file source skips are loaded each time
    the stream starts. ``source_options``, such as ``maxBytesPerTrigger``, are passed to the file source.
    """
    settings = lake.settings
    for table_name in settings.tables:
        _record_schema(lake, table_name)
    if settings.landing_format == "folders":
        hidden_files = open_landing_csv_files(lake.spark, settings).where(
            is_hidden_file()
        )
        if not hidden_files.files.isEmpty():
            append_files(
                lake,
                hidden_files,
                uuid4().hex,
                lake.now(),
                get_current_log_entries(lake),
            )
    if (log_df := get_current_log_entries(lake)) is not None:
        log_df = materialize(
            log_df.where(
                ~F.col("load_id").startswith(get_label_prefix(lake, _STREAM_NAME))
            )
        )

    def ingest_batch(files_df: DataFrame, label: str) -> None:
        append_files(
            lake, open_landing_batch(files_df, settings), label, lake.now(), log_df
        )

    stream_df = stream_files(lake.spark, settings, **source_options)
    csv_files_df = stream_df.where(
        F.col("folder").isin(*settings.folders) & has_extension("csv")
    )
    return run_stream(lake, _STREAM_NAME, csv_files_df, ingest_batch, every=every)


def read_bronze_stream(lake: Lake, name: str, **source_options: object) -> DataFrame:
    """Read a bronze table's existing rows and future appends as a stream.

    Raises ``ValueError`` if a full load has rewritten the table, since a resumed stream would reprocess every row.
    """
    table = lake.table("bronze", name)
    schema = table.read().schema
    version_path = get_latest_version(table.location).path
    version_marker = (
        SharedPath(lake.spark, lake.settings.checkpoint_path) / "sources" / name
    )
    if version_marker.first_text(version_path.name) != version_path.name:
        raise ValueError(
            f"{table.name} has been replaced; the streams on it need new checkpoints and new tables"
        )
    reader = lake.spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **source_options
    )
    return reader.parquet(version_path.uri)


def _record_schema(lake: Lake, table_name: str) -> None:
    """Persist the declared schema and fail if it has changed on resume, to avoid mixing schemas in one table."""
    columns = lake.rules(table_name).columns
    if not columns:
        return
    schema = StructType.fromDDL(bronze_schema(map(quoted, columns)))
    schema_dir = lake.settings.schema_path or f"{lake.settings.checkpoint_path}/schemas"
    schema_file = SharedPath(lake.spark, schema_dir) / f"{table_name}.json"
    if StructType.fromJson(json.loads(schema_file.first_text(schema.json()))) != schema:
        raise ValueError(
            f"the columns of {table_name} differ from those recorded in {schema_file.uri}"
        )
