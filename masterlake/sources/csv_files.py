"""Parse headers and records from landing CSV files, each with its own delimiter and column order.

The input is a DataFrame of files or file splits with ``file_path``, ``folder`` and ``content``. All per-file
properties are stored in columns, so the query plan does not grow with the number of files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterlake.functions import delimited
from masterlake.functions.inference import compatible_type_mask
from masterlake.functions.names import quoted, normalize_column_name, standard_name_of
from masterlake.operators.frames import with_columns_evaluated_once
from masterlake.operators.skew import get_shuffle_partitions

# Load statuses for a CSV file.
LOADED = "LOADED"
EMPTY = "EMPTY"
REFUSED = "REFUSED"

# Files above this size may be repartitioned in fixed-size chunks of lines before parsing.
LARGE_FILE_BYTES = 4 * 2**20
_LINES_PER_CHUNK = 1000


def has_extension(extension: str) -> Column:
    return F.col("file_path").rlike(rf"(?i)\.{extension}\z")


def with_delimiter(files_df: DataFrame) -> DataFrame:
    """Filter to CSV files and add ``header`` (empty if there is none) and its detected ``delimiter``."""
    files_df = with_columns_evaluated_once(
        files_df.where(has_extension("csv")),
        header=delimited.extract_header(F.col("content")),
    )
    counts = delimited.count_delimiters(F.col("header"))
    return with_columns_evaluated_once(
        files_df, delimiter=delimited.most_frequent_delimiter(counts)
    )


def with_headers(files_df: DataFrame) -> DataFrame:
    """Apply ``with_delimiter`` and add the header fields as original ``raw_names`` and normalized ``names``."""
    header = F.col("header")
    fields = F.when(
        header != "", delimited.split_raw_fields(header, F.col("delimiter"))
    ).otherwise(F.array())
    unquoted = F.expr(
        f"transform(raw_names, raw -> coalesce({delimited.unquote_field_sql('raw')}, ''))"
    )
    files_df = (
        with_delimiter(files_df)
        .withColumn("raw_names", fields)
        .withColumn("raw_names", unquoted)
    )
    return with_columns_evaluated_once(
        files_df, names=F.transform("raw_names", standard_name_of)
    )


def with_schema_validation(
    headers_df: DataFrame, expected_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Filter to the folders in ``expected_columns`` and validate each header against its folder's normalized names.

    Adds the sorted arrays ``missing_columns``, ``extra_columns`` and ``repeated_columns``, and a ``status``. A
    folder with no expected columns accepts any header whose names are distinct and non-empty.
    """
    headers_df = headers_df.where(F.col("folder").isin(*expected_columns))
    folder_cases = [
        F.when(F.col("folder") == folder, ",".join(names))
        for folder, names in expected_columns.items()
        if names
    ]
    expected_names = F.coalesce(
        F.split(F.coalesce(*folder_cases, F.lit(None)), ","),
        F.array_remove("names", ""),
    )
    diff_df = headers_df.withColumn("wanted", expected_names).selectExpr(
        "* EXCEPT (wanted)",
        "array_sort(array_except(wanted, names)) AS missing_columns",
        "array_sort(array_except(names, wanted)) AS extra_columns",
        "array_sort(array_distinct(filter(names, (name, i) -> array_position(names, name) <= i))) AS repeated_columns",
    )
    is_valid = F.expr(
        "size(concat(missing_columns, extra_columns, repeated_columns)) = 0"
    )
    return diff_df.withColumn(
        "status",
        F.when(F.col("header") == "", EMPTY).when(is_valid, LOADED).otherwise(REFUSED),
    )


def spread_size(
    spark: SparkSession, total_bytes: int, largest_bytes: int
) -> int | None:
    """Return the size above which a file would skew the load, or ``None`` if no file exceeds it.

    A large file that is no bigger than the average input per task is best parsed without repartitioning.
    """
    threshold = max(LARGE_FILE_BYTES, total_bytes // get_shuffle_partitions(spark))
    return threshold if largest_bytes > threshold else None


def split_records(
    headers_df: DataFrame,
    *passthrough_cols: str,
    spread_above: int | None,
    with_header: bool = False,
) -> DataFrame:
    """Return one row per record: ``file_path``, ``delimiter``, ``passthrough_cols``, ``line_number`` and ``line``.

    Files are split without a shuffle. Only lines from files larger than ``spread_above`` bytes are repartitioned
    across the cluster, which requires a second scan; pass ``None`` to skip it. ``with_header`` also includes
    the header row, flagged by ``is_header``.
    """
    if spread_above is None:
        return _explode_lines(headers_df, passthrough_cols, with_header)
    is_large = F.octet_length("content") > spread_above
    # Set the partition count explicitly: lines compress so well that Spark would otherwise coalesce the partitions.
    num_partitions = get_shuffle_partitions(headers_df.sparkSession)
    chunk_id = F.expr(f"line_number DIV {_LINES_PER_CHUNK}")
    repartitioned_df = _explode_lines(
        headers_df.where(is_large), passthrough_cols, with_header
    ).repartition(num_partitions, "file_path", chunk_id)
    return _explode_lines(
        headers_df.where(~is_large), passthrough_cols, with_header
    ).unionByName(repartitioned_df)


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``fields``, an array of each record's raw fields."""
    return with_columns_evaluated_once(
        lines_df, fields=delimited.split_raw_fields(F.col("line"), F.col("delimiter"))
    )


def with_positions(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``positions``: the zero-based index of each table column in the file, or -1 if it is missing."""
    positions_sql = ", ".join(
        f"CAST(array_position(names, '{normalize_column_name(name)}') AS INT) - 1"
        for name in columns
    )
    return headers_df.withColumn("positions", F.expr(f"array({positions_sql})"))


def extract_column_values(columns: Sequence[str]) -> list[Column]:
    """Extract table columns from ``fields`` using ``positions``. Missing fields are null; extra fields are ignored."""
    return [
        F.expr(
            f"{delimited.unquote_field_sql(f'get(fields, positions[{index}])')} AS {quoted(name)}"
        )
        for index, name in enumerate(columns)
    ]


def explode_fields(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record field: ``passthrough_cols``, zero-based ``position`` and trimmed ``value``."""
    fields = F.posexplode(
        delimited.split_raw_fields(F.col("line"), F.col("delimiter"))
    ).alias("position", "raw")
    value_sql = f"trim({delimited.unquote_field_sql('raw')}) AS value"
    return lines_df.select(*passthrough_cols, fields).selectExpr(
        *passthrough_cols, "position", value_sql
    )


def explode_header_fields(headers_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per header field: ``file_path``, ``folder``, ``passthrough_cols``, ``position`` and ``name``."""
    return headers_df.select(
        "file_path",
        "folder",
        *passthrough_cols,
        F.posexplode("names").alias("position", "name"),
    )


def infer_column_types(
    headers_df: DataFrame, spread_above: int | None, *, lossless: bool = False
) -> DataFrame:
    """Return the rows of ``explode_header_fields`` plus ``types``, a bitmask of the types that fit all column values.

    Runs in a single pass. Each header is treated as a blank record, so columns without values are also included.
    """
    lines_df = split_records(
        headers_df, "folder", "names", spread_above=spread_above, with_header=True
    )
    raw_fields = F.when(
        F.col("is_header"), F.array_repeat(F.lit(""), F.size("names"))
    ).otherwise(F.col("fields"))
    group_cols = ["file_path", "folder", "position"]
    header_name = F.expr("if(is_header, names[position], NULL) AS name")
    return (
        with_fields(lines_df)
        .select("*", F.posexplode(raw_fields).alias("position", "raw"))
        .select(
            *group_cols,
            header_name,
            F.expr(f"trim({delimited.unquote_field_sql('raw')}) AS value"),
        )
        .groupBy(*group_cols, "name")
        .agg(
            F.bit_and(compatible_type_mask(F.col("value"), lossless=lossless)).alias(
                "types"
            )
        )
        .groupBy(*group_cols)
        .agg(F.max("name").alias("name"), F.bit_and("types").alias("types"))
        .where("name IS NOT NULL")
    )


def _explode_lines(
    headers_df: DataFrame, passthrough_cols: Sequence[str], with_header: bool
) -> DataFrame:
    content = F.col("content")
    columns = ["file_path", "delimiter", *passthrough_cols]
    return (
        headers_df.withColumn(
            "header_index", delimited.count_lines_before_header(content)
        )
        .select(
            *columns,
            "header_index",
            F.posexplode(delimited.split_lines(content)).alias("index", "line"),
        )
        .where(
            F.expr(f"index >= header_index + {0 if with_header else 1}")
            & delimited.has_text(F.col("line"))
        )
        .selectExpr(
            *columns,
            "index + 1L AS line_number",
            "line",
            "index = header_index AS is_header",
        )
    )
