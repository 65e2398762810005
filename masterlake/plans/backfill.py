"""Store valid rows partitioned by load date, so a corrected rule can be backfilled over a specific date range."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.lake import Lake
from masterlake.operators.cleaning import loaded_between, get_valid_rows
from masterlake.storage.tables import PartitionedTable


def backfill_partitions(
    lake: Lake, name: str, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Rebuild the silver table ``<name>_by_day`` for an inclusive range of load dates and return the full table.

    Only those dates are read from the bronze table. Rows are validated against the lake's current rules and are
    not deduplicated. Existing partitions in the range that no longer have valid rows are cleared.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    valid_df = get_valid_rows(
        lake.read("bronze", name).where(loaded_between(start_date, end_date)),
        lake.rules(name),
    )
    silver_df = valid_df.withColumn(
        "_silver_pipeline_run_id", F.lit(lake.settings.run_id)
    )
    table = lake.table(
        "silver",
        f"{name}_by_day",
        f"Valid rows of {name} by load date",
        kind=PartitionedTable,
    )
    existing_partitions = [
        day
        for day in table.partitions()
        if start_date <= date.fromisoformat(day) <= end_date
    ]
    table.replace_partitions(silver_df, "_load_date", cleared=existing_partitions)
    return table.read()
