"""The nightly job: landing zone to bronze, then bronze to silver and quarantine.

Silver processing starts only after every bronze table is written. Each table is updated atomically, so the job can
be interrupted at any point and rerun. It returns the rejected file count and reconciliation row counts per table.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.lake import Lake
from masterlake.plans.bronze import append_new_files, load_bronze
from masterlake.plans.landing_log import get_latest_file_states
from masterlake.plans.silver import build_silver, extend_silver, reconcile
from masterlake.sources.csv_files import REFUSED


def full_refresh(lake: Lake) -> DataFrame:
    """Rebuild bronze and silver from all files in the landing zone.

    All rows get the same ingestion time, so silver keeps the row that sorts first for each key, whereas incremental
    loads keep the earliest ingested row. Both modes produce the same keys and counts, but may keep different rows.
    """
    files = load_bronze(lake)
    build_silver(lake)
    return _build_refresh_summary(lake, files)


def incremental_refresh(lake: Lake, arrived_before: date | None = None) -> DataFrame:
    """Load new files into bronze and silver. The only existing data read is the silver tables' keys."""
    append_new_files(lake, arrived_before)
    extend_silver(lake)
    return _build_refresh_summary(lake, get_latest_file_states(lake))


def _build_refresh_summary(lake: Lake, files: DataFrame) -> DataFrame:
    rejected_file_counts = (
        files.where(F.col("status") == REFUSED).groupBy("table_name").count()
    )
    row_counts = reconcile(lake)
    return row_counts.join(rejected_file_counts, "table_name", "left").select(
        "table_name",
        F.coalesce("count", F.lit(0)).alias("refused_files"),
        *row_counts.columns[1:]
    )
