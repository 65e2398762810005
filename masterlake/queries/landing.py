"""Reports on the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from masterlake.audits import landing
from masterlake.models.column_matching import propose_columns
from masterlake.rules import DIMENSIONS
from masterlake.sources.datasets import read_table
from masterlake.sources.landing import Landing

_EXPECTED_COLUMNS = {
    folder: rules.standard_columns for folder, rules in DIMENSIONS.items()
}


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each landing folder's contents, its target table and whether it is configured."""
    return landing.summarize_landing_folders(
        _read_landing_files(spark, data_dir), list(DIMENSIONS)
    )


def delimiter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delimiters detected from each CSV file's first 4096 bytes and from its header."""
    return landing.compare_detected_delimiters(_read_landing_files(spark, data_dir))


def header_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header variant to its standardized column name and count name collisions."""
    return landing.summarize_header_variants(_read_landing_files(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files whose columns differ from the expected schema, and the records blocked as a result."""
    return landing.find_schema_drift(
        _read_landing_files(spark, data_dir), _EXPECTED_COLUMNS
    )


def ragged_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records with too few or too many fields, by file and line."""
    return landing.ragged_records(_read_landing_files(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under a different name."""
    return landing.find_duplicate_files(_read_landing_files(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per file, along with its widened type across the folder."""
    return landing.infer_field_types(_read_landing_files(spark, data_dir))


def drifted_column_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unexpected header field to a missing column by value similarity."""
    return propose_columns(_read_landing_files(spark, data_dir), _EXPECTED_COLUMNS)


def _read_landing_files(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(read_table(spark, data_dir, "landing_files"))
