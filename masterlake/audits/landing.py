"""Inventory and data quality reports for the landing zone. Each report reads only as much of a file as it needs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.functions import delimited
from masterlake.functions.inference import narrowest_type
from masterlake.functions.names import table_name_of
from masterlake.operators.dedup import first_with_totals
from masterlake.operators.frames import listing
from masterlake.operators.skew import skew_aware_join
from masterlake.sources import csv_files
from masterlake.sources.landing import Landing
from masterlake.storage.scratch import materialize


def summarize_landing_folders(
    zone: Landing, configured_folders: Sequence[str]
) -> DataFrame:
    """Report the target table and the CSV and non-CSV file statistics for each non-empty or configured folder."""
    is_csv = csv_files.has_extension("csv")
    files = zone.listing()
    folders = files.unionByName(
        listing(files.sparkSession, "folder", configured_folders),
        allowMissingColumns=True,
    )
    return folders.groupBy("folder").agg(
        table_name_of(F.col("folder")).alias("table_name"),
        F.col("folder").isin(*configured_folders).alias("configured"),
        F.count_if(is_csv).alias("csv_files"),
        F.count_if(~is_csv).alias("other_files"),
        F.sum(F.when(is_csv, F.col("size_bytes")).otherwise(0)).alias("csv_bytes"),
        F.max(F.when(is_csv, F.col("modified_at"))).alias("newest_csv_at"),
    )


def compare_detected_delimiters(zone: Landing) -> DataFrame:
    """Compare the delimiter detected from each CSV file's first 4096 bytes with the one detected from its header.

    Loads use the header, because decimal commas or punctuation in text fields can outnumber the actual delimiter.
    """
    samples = zone.heads(delimited.SAMPLE_BYTES)
    delimiter_counts = csv_files.with_delimiter(samples).withColumns(
        delimited.count_delimiters(F.col("content"))
    )
    sample_delimiter = delimited.most_frequent_delimiter(
        {name: F.col(name) for name in delimited.DELIMITERS}
    )
    return delimiter_counts.withColumn("sample_delimiter", sample_delimiter).selectExpr(
        "file_path",
        *delimited.DELIMITERS,
        "sample_delimiter",
        "delimiter AS header_delimiter",
        "sample_delimiter = delimiter AS agree",
    )


def summarize_header_variants(zone: Landing) -> DataFrame:
    """Report the normalized name, file count and number of files with a name collision per folder and raw column name."""
    variants_sql = """inline(array_distinct(zip_with(raw_names, names, (raw, name) -> struct(
        raw AS raw_name, name AS standard_name, size(array_remove(names, name)) < size(names) - 1 AS collides))))"""
    return (
        csv_files.with_headers(zone.heads())
        .selectExpr("folder", variants_sql)
        .groupBy("folder", "raw_name", "standard_name")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if("collides").alias("collision_files"),
        )
    )


def find_schema_drift(
    zone: Landing, expected_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find files a load would reject, with their record counts, given each folder's expected normalized column names."""
    chunks = csv_files.with_schema_validation(
        csv_files.with_headers(
            zone.where(F.col("folder").isin(*expected_columns)).pieces()
        ),
        expected_columns,
    )
    return (
        chunks.where(F.col("status") == csv_files.REFUSED)
        .groupBy(
            "file_path",
            "folder",
            "missing_columns",
            "extra_columns",
            "repeated_columns",
        )
        .agg(F.sum(delimited.count_records(F.col("content"))).alias("record_count"))
    )


def ragged_records(zone: Landing) -> DataFrame:
    """Find records whose field count differs from their file's header. Loads silently truncate or pad these records."""
    chunks = csv_files.with_headers(zone.pieces(numbered=True)).withColumn(
        "expected_fields", F.size("names")
    )
    lines = csv_files.split_records(
        chunks, "expected_fields", "line_offset", spread_above=zone.spread_above
    )
    return (
        csv_files.with_fields(
            lines.withColumn("line_number", F.expr("line_number + line_offset"))
        )
        .selectExpr(
            "file_path",
            "line_number",
            "expected_fields",
            "size(fields) AS found_fields",
            "line AS raw_line",
        )
        .where("found_fields != expected_fields")
    )


def find_duplicate_files(zone: Landing) -> DataFrame:
    """Find CSV files that duplicate an earlier file in the same folder, along with the original's path.

    Files are compared by size and the SHA-256 digests of their chunks to avoid shuffling file content.
    """
    dedup_keys = ["folder", "size_bytes", "digest"]
    digests = materialize(
        zone.pieces()
        .where("size_bytes > 0")
        .selectExpr("* EXCEPT (content)", "sha2(content, 256) AS digest")
        .groupBy("file_path", "folder", "modified_at", "size_bytes")
        .agg(
            F.expr(
                "sha2(array_join(sort_array(collect_list((start, digest))).digest, ''), 256) AS digest"
            )
        )
    )
    earliest_files = first_with_totals(
        digests, dedup_keys, earliest=["modified_at"], copies=F.count("*")
    )
    originals = earliest_files.where("copies > 1").selectExpr(
        *dedup_keys, "file_path AS original_path"
    )
    duplicates = skew_aware_join(digests, originals, dedup_keys, "inner").where(
        "file_path != original_path"
    )
    return duplicates.select(
        "file_path", "folder", "modified_at", "original_path", "size_bytes"
    )


def infer_field_types(zone: Landing) -> DataFrame:
    """Infer the narrowest type of each CSV column, both per file and across the file's folder."""
    file_types = materialize(
        csv_files.infer_column_types(
            csv_files.with_headers(zone.pieces()), zone.spread_above
        )
    )
    join_keys = ["folder", "name"]
    folder_types = file_types.groupBy(*join_keys).agg(
        narrowest_type(F.bit_and("types")).alias("folder_type")
    )
    return skew_aware_join(file_types, folder_types, join_keys).select(
        "file_path",
        F.expr("position + 1 AS column_number"),
        F.expr("name AS column_name"),
        narrowest_type(F.col("types")).alias("file_type"),
        "folder_type",
    )
