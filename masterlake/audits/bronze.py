"""Post-load audits of the bronze tables, computed from the stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.functions.delimited import count_records
from masterlake.functions.names import quoted, normalize_column_name
from masterlake.lake import Lake
from masterlake.operators.cleaning import BRONZE_AUDIT_COLUMNS
from masterlake.operators.frames import (
    empty_dataframe,
    union_all,
    union_with_source_name,
)
from masterlake.plans.landing_log import get_latest_file_states
from masterlake.sources import csv_files
from masterlake.sources.landing import open_landing_zone


def account_for_files(lake: Lake) -> DataFrame:
    """Report each source file's status and delimiter, with its row, non-null value and character counts in bronze."""

    def compute_row_metrics(df: DataFrame) -> DataFrame:
        columns = [
            quoted(name) for name in df.columns if name not in BRONZE_AUDIT_COLUMNS
        ]
        field_count_sql = " + ".join(
            ["0", *(f"int({name} IS NOT NULL)" for name in columns)]
        )
        char_count_sql = " + ".join(
            ["0L", *(f"coalesce(length({name}), 0)" for name in columns)]
        )
        return df.selectExpr(
            "_source_file AS source_file",
            f"{field_count_sql} AS fields",
            f"{char_count_sql} AS chars",
        )

    by_file = union_all(
        map(compute_row_metrics, lake.read_all("bronze").values())
    ).groupBy("source_file")
    totals = by_file.agg(
        F.count("*").alias("row_count"),
        F.sum("fields").alias("filled_fields"),
        F.sum("chars").alias("total_chars"),
    )
    files = get_latest_file_states(lake).selectExpr(
        "file_path AS source_file", "table_name", "status", "delimiter"
    )
    return files.join(totals, "source_file", "left").fillna(0)


def reconcile_landing(lake: Lake) -> DataFrame:
    """Reconcile source record counts with bronze row counts for every file directly under a configured folder.

    Neither count uses the landing log, so files that no load discovered are included. The ``status`` is ``IGNORED``
    for non-CSV files, ``EMPTY`` or ``REFUSED`` as a load would report, and otherwise ``MATCHED`` or ``MISSING``.
    """
    zone = open_landing_zone(lake.spark, lake.settings, list(lake.settings.folders))
    chunks = csv_files.with_schema_validation(
        csv_files.with_headers(zone.pieces()), lake.expected_columns()
    )
    source_counts = chunks.groupBy("file_path", "status").agg(
        F.sum(count_records(F.col("content"))).alias("file_records")
    )
    tables = [lake.table("bronze", name) for name in lake.settings.tables]
    source_paths = [
        table.read().selectExpr("_source_file AS file_path")
        for table in tables
        if table.exists()
    ]
    bronze_counts = (
        union_all([empty_dataframe(lake.spark, "file_path string"), *source_paths])
        .groupBy("file_path")
        .count()
    )
    joined = (
        zone.listing()
        .join(source_counts, "file_path", "left")
        .join(bronze_counts, "file_path", "left")
        .fillna(0)
    )
    status_sql = f"""CASE WHEN status IS NULL THEN 'IGNORED' WHEN status != '{csv_files.LOADED}' THEN status
                      WHEN file_records = count THEN 'MATCHED' ELSE 'MISSING' END AS status"""
    return joined.selectExpr(
        "file_path",
        "folder",
        "size_bytes",
        "file_records",
        "count AS bronze_rows",
        status_sql,
    )


def describe_columns(lake: Lake) -> DataFrame:
    """Report each bronze data column's type, row and non-null counts, and minimum and maximum as strings."""

    def describe_table(df: DataFrame) -> DataFrame:
        summary_exprs = [
            f"""('{normalize_column_name(name)}' AS column_name, '{dtype}' AS data_type, count(*) AS row_count,
                count({quoted(name)}) AS filled_values,
                string(min({quoted(name)})) AS min_value, string(max({quoted(name)})) AS max_value)"""
            for name, dtype in df.dtypes
            if name not in BRONZE_AUDIT_COLUMNS
        ]
        return df.selectExpr(
            f"array({', '.join(summary_exprs)}) AS summaries"
        ).selectExpr("inline(summaries)")

    tables = {
        name: df
        for name, df in lake.read_all("bronze").items()
        if set(df.columns) - set(BRONZE_AUDIT_COLUMNS)
    }
    return union_with_source_name(
        {name: describe_table(df) for name, df in tables.items()}, "table_name"
    )
