"""The landing log: a bronze audit table that records the status of each CSV file in each load.

A load is logged before its rows are written. Its entries are current only while a bronze table contains that load,
which excludes both interrupted loads and loads since replaced by a full refresh.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterlake.functions.names import table_name_of
from masterlake.lake import Lake
from masterlake.sources.csv_files import LOADED
from masterlake.storage.tables import UNLABELLED, Table

LANDING_LOG = "landing_log"
WITHDRAWN = "WITHDRAWN"


def get_landing_log_table(lake: Lake) -> Table:
    return lake.table(
        "bronze", LANDING_LOG, "What each load did with each landed CSV file"
    )


def record_load(
    lake: Lake, headers: DataFrame, load_id: str, loaded_at: Column
) -> DataFrame:
    """Log a load's files with their status from ``with_schema_validation``, and return the stored entries."""
    entries = headers.select(
        *("file_path", "folder", "modified_at", "status", "delimiter", "names"),
        *("missing_columns", "extra_columns", "repeated_columns"),
        table_name_of(F.col("folder")).alias("table_name"),
        "size_bytes",
        F.lit(load_id).alias("load_id"),
        F.lit(lake.settings.run_id).alias("run_id"),
        loaded_at.alias("loaded_at"),
    )
    log = get_landing_log_table(lake)
    if not log.has(load_id):
        log.compact(UNLABELLED, lake.settings.compact_after)
        log.append(entries, load_id)
    return log.read_batch(load_id)


def record_withdrawal(
    lake: Lake, table_names: Sequence[str], run_id: str, load_id: str
) -> None:
    """Copy these tables' log entries to the replacement load, marking the files loaded by ``run_id`` as withdrawn."""
    if (entries := get_current_log_entries(lake)) is not None:
        is_withdrawn = (F.col("run_id") == run_id) & (F.col("status") == LOADED)
        updates = {
            "status": F.when(is_withdrawn, WITHDRAWN).otherwise(F.col("status")),
            "load_id": F.lit(load_id),
        }
        get_landing_log_table(lake).append(
            entries.where(F.col("table_name").isin(*table_names)).withColumns(updates),
            load_id,
        )


def get_unprocessed_files(files: DataFrame, log_entries: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``modified_at`` of files that still need processing.

    Files are identified by path. Rejected, empty or withdrawn files are retried only if they have been modified.
    """
    processed_files = log_entries.selectExpr(
        "file_path AS known_path", "modified_at AS known_at", "status"
    )
    join_condition = (
        f"file_path = known_path AND (status = '{LOADED}' OR modified_at = known_at)"
    )
    return files.select("file_path", "modified_at").join(
        processed_files, F.expr(join_condition), "anti"
    )


def get_latest_file_states(lake: Lake) -> DataFrame:
    """Return the latest log entry for each file across the loads currently in the bronze tables."""
    if (entries := get_current_log_entries(lake)) is None:
        raise FileNotFoundError("nothing has been loaded into this lake")
    latest_first = Window.partitionBy("file_path").orderBy(F.desc("loaded_at"))
    return (
        entries.withColumn("look", F.row_number().over(latest_first))
        .where("look = 1")
        .drop("look")
    )


def get_current_log_entries(lake: Lake) -> DataFrame | None:
    """Return the log entries for loads currently in the bronze tables, or ``None`` before the first load."""
    log = get_landing_log_table(lake)
    if not log.exists():
        return None
    load_keys = [
        f"{name} {load_id}"
        for name in lake.settings.tables
        for load_id in lake.table("bronze", name).labels()
    ]
    current_loads = lake.spark.createDataFrame(
        pa.table({"load": pa.array(load_keys, pa.string())})
    )
    return log.read().join(
        current_loads, F.expr("load = table_name || ' ' || load_id"), "semi"
    )
