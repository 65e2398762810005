"""Batch and streaming readers for a directory of Parquet tables, each a file or folder named ``<table>.parquet``.

Schemas are explicit, so opening a table triggers no Spark job and a stream can start on an empty table.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from masterlake.operators.cleaning import BRONZE_AUDIT_COLUMNS
from masterlake.rules import DIMENSIONS


def bronze_schema(columns: Iterable[str]) -> str:
    return ", ".join(
        f"{name} {dtype}"
        for name, dtype in (
            dict.fromkeys(columns, "string") | BRONZE_AUDIT_COLUMNS
        ).items()
    )


SCHEMAS = {
    **{name: bronze_schema(rules.columns) for name, rules in DIMENSIONS.items()},
    **dict.fromkeys(
        ["landing_files", "ledger_files"],
        "file_path string, folder string, modified_at timestamp_ntz, content string",
    ),
    "taxi_trips": """pickup_at timestamp_ntz, dropoff_at timestamp_ntz, trip_distance double, fare_amount double,
        pickup_zip bigint, dropoff_zip bigint""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five bronze dimension tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in DIMENSIONS}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], **options)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Stream a Parquet file or folder. Uses a glob because the file source rejects a direct path to a single file."""
    parent, _, name = escape_glob_chars(path.rstrip("/")).rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent}/{{{name}}}")
    )


def escape_glob_chars(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
