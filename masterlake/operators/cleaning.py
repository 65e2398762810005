"""Data cleaning: column name standardization, trimming, casts, required-column validation and deduplication."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from masterlake.functions.casts import cast_value
from masterlake.functions.names import quoted, normalize_column_names
from masterlake.functions.text import all_populated, concat_matching_names
from masterlake.operators.dedup import first_per_key, first_with_totals, flag_first
from masterlake.operators.merge import split_by_batch
from masterlake.rules import TableRules

# The audit columns of every bronze table, with their types.
BRONZE_AUDIT_COLUMNS = {
    "_ingestion_time": "timestamp_ntz",
    "_load_date": "date",
    "_pipeline_run_id": "string",
    "_source_file": "string",
    "_source_folder": "string",
    "_delimiter_used": "string",
}

# Row classes, and the quarantine reason for each rejected class.
UNIQUE = "UNIQUE"
DUPLICATE = "DUPLICATE"
BAD_RECORD = "BAD_RECORD"
REASONS = {
    BAD_RECORD: "MANDATORY_COLUMNS_MISSING_OR_BLANK",
    DUPLICATE: "DUPLICATE_RECORD_FOUND",
}


def data_columns(df: DataFrame) -> list[str]:
    """Return the data columns of a cleaned DataFrame. Standardized names never start with an underscore."""
    return [name for name in df.columns if not name.startswith("_")]


def loaded_between(start_date: date, end_date: date) -> Column:
    """Check whether a row's load date is in the inclusive range. Uses SQL literals to support ``date.min``."""
    return F.expr(f"_load_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'")


def standardize(bronze: DataFrame, *, keep_raw: bool = False) -> DataFrame:
    """Standardize data column names and trim spaces from string values. Audit columns are unchanged.

    ``keep_raw`` adds the original row as the struct ``_raw``.
    """
    data_fields = [
        field for field in bronze.schema if field.name not in BRONZE_AUDIT_COLUMNS
    ]
    name_mapping = normalize_column_names(field.name for field in data_fields)
    expressions = {
        f.name: (
            f"trim({quoted(f.name)})"
            if isinstance(f.dataType, StringType)
            else quoted(f.name)
        )
        for f in data_fields
    }
    audit_columns = [name for name in bronze.columns if name in BRONZE_AUDIT_COLUMNS]
    raw_struct = ["struct(*) AS _raw"] if keep_raw else []
    return bronze.selectExpr(
        *[
            f"{expressions[raw]} AS {quoted(name)}"
            for raw, name in name_mapping.items()
        ],
        *audit_columns,
        *raw_struct,
    )


def clean(bronze: DataFrame, rules: TableRules, *, keep_raw: bool = False) -> DataFrame:
    """Standardize the rows and apply the rules' casts. No rows are dropped."""
    return apply_casts(standardize(bronze, keep_raw=keep_raw), rules)


def apply_casts(df: DataFrame, rules: TableRules) -> DataFrame:
    """Cast the standardized columns that have a cast rule. Invalid values become null."""
    casts = {
        field.name: cast_value(
            F.col(field.name), field.dataType, rules.casts[field.name]
        )
        for field in df.schema
        if field.name in rules.casts
    }
    return df.withColumns(casts) if casts else df


def is_valid(cleaned_df: DataFrame, rules: TableRules) -> Column:
    """Check whether a cleaned row has all required values. The result is never null."""
    required = _resolve_required_columns(cleaned_df, rules)
    return (
        all_populated(*required)
        if set(required) <= set(cleaned_df.columns)
        else F.lit(False)
    )


def missing_required(cleaned_df: DataFrame, rules: TableRules) -> Column:
    """Return a cleaned row's missing required columns, comma-separated in table order, or null if it is valid."""
    required = _resolve_required_columns(cleaned_df, rules)
    failures = {
        name: ~all_populated(name) if name in cleaned_df.columns else F.lit(True)
        for name in required
    }
    return F.when(~is_valid(cleaned_df, rules), concat_matching_names(failures))


def get_valid_rows(bronze: DataFrame, rules: TableRules) -> DataFrame:
    """Return cleaned rows with all required values. Nulls are filtered before trimming to allow predicate pushdown."""
    name_mapping = normalize_column_names(
        name for name in bronze.columns if name not in BRONZE_AUDIT_COLUMNS
    )
    not_null_filters = [
        f"{quoted(raw)} IS NOT NULL"
        for raw, name in name_mapping.items()
        if name in rules.required
    ]
    cleaned_df = clean(bronze.where(" AND ".join(not_null_filters) or "true"), rules)
    return cleaned_df.where(is_valid(cleaned_df, rules))


def get_valid_rows_as_text(bronze: DataFrame, rules: TableRules) -> DataFrame:
    """Return the rows that are valid after casting, keeping their values as trimmed text."""
    cleaned_df = apply_casts(
        standardize(bronze).withColumn("_text", F.struct("*")), rules
    )
    return cleaned_df.where(is_valid(cleaned_df, rules)).select("_text.*")


def get_invalid_rows(bronze: DataFrame, rules: TableRules) -> DataFrame:
    """Return the cleaned rows that fail validation, with their audit columns and ``_missing_required_cols``."""
    cleaned_df = clean(bronze, rules)
    invalid_df = cleaned_df.where(~is_valid(cleaned_df, rules))
    return invalid_df.withColumn(
        "_missing_required_cols", missing_required(cleaned_df, rules)
    )


def unique_rows(
    bronze: DataFrame, rules: TableRules, *, up_to: str | None = None, **totals: Column
) -> DataFrame:
    """Return the data columns of the first valid row per key, ordered by ingestion time and then by value.

    These are the rows that ``classify`` marks as unique, computed without shuffling the other rows.
    ``up_to`` drops the non-key columns after the named one, which does not affect the remaining values.
    ``totals`` are aggregates over all valid rows for each key.
    """
    valid_df = get_valid_rows(bronze, rules)
    columns, key_columns = data_columns(valid_df), business_key(valid_df, rules)
    if not rules.key:
        aggregates = [value.alias(name) for name, value in totals.items()]
        return (
            valid_df.groupBy(*key_columns).agg(*aggregates)
            if aggregates
            else valid_df.select(*key_columns).distinct()
        )
    if up_to:
        columns = [
            name
            for name in columns
            if name in key_columns or columns.index(name) <= columns.index(up_to)
        ]
    order_columns = _load_order_columns(valid_df)
    deduplicate = first_with_totals if totals else first_per_key
    return deduplicate(
        valid_df.selectExpr(*map(quoted, columns), *order_columns),
        key_columns,
        earliest=order_columns,
        **totals,
    ).drop(*order_columns)


def classify(
    bronze: DataFrame,
    rules: TableRules,
    known: DataFrame | None = None,
    *,
    keep_load_time: bool = False,
    row_count: int | None = None,
    known_count: int | None = None,
) -> DataFrame:
    """Return every row's cleaned data columns with its ``_row_class`` and ``_missing_required_cols``.

    A row missing a required value is a bad record and never displaces a valid one. Among valid rows, the first per
    key is unique and the rest are duplicates. ``known`` holds previously accepted clean rows. Their keys are
    included in the ranking and always rank first, which avoids a join.

    ``keep_load_time`` retains ``_ingestion_time``. If ``bronze`` or ``known`` has already been counted, pass
    ``row_count`` or ``known_count`` to avoid extra scans.
    """
    cleaned_df = clean(bronze, rules)
    key_columns = business_key(cleaned_df, rules)
    order_columns = _load_order_columns(cleaned_df)
    validated_df = cleaned_df.drop(
        *[name for name in BRONZE_AUDIT_COLUMNS if name not in order_columns]
    ).withColumns(
        {
            "_missing_required_cols": missing_required(cleaned_df, rules),
            "_new": F.lit(True),
        }
    )
    if known is not None and key_columns:
        known_keys_df = (
            validated_df.limit(0)
            .unionByName(known, allowMissingColumns=True)
            .selectExpr(*map(quoted, key_columns))
        )
        matching_keys_df, _ = split_by_batch(
            known_keys_df,
            cleaned_df,
            key_columns,
            stored_count=known_count,
            batch_count=row_count,
        )
        validated_df = validated_df.unionByName(
            matching_keys_df.withColumn("_new", F.lit(False)), allowMissingColumns=True
        )
    group_columns = [*key_columns, "_missing_required_cols"]
    flagged_df = flag_first(
        validated_df,
        group_columns,
        "_first",
        earliest=["_new", *order_columns],
        row_count=row_count,
    ).where("_new")
    row_class = F.when(F.isnotnull("_missing_required_cols"), BAD_RECORD).when(
        F.col("_first"), UNIQUE
    )
    classified_df = flagged_df.withColumn(
        "_row_class", row_class.otherwise(DUPLICATE)
    ).drop("_first", "_new")
    return classified_df if keep_load_time else classified_df.drop(*order_columns)


def kept(classified_df: DataFrame) -> DataFrame:
    """Return the data columns of the rows classified as unique."""
    return classified_df.where(F.col("_row_class") == UNIQUE).drop(
        "_row_class", "_missing_required_cols"
    )


def rejected(classified_df: DataFrame) -> DataFrame:
    return classified_df.where(F.col("_row_class") != UNIQUE)


def business_key(cleaned_df: DataFrame, rules: TableRules) -> list[str]:
    """Return the configured key columns, or all data columns if the table has no key."""
    if missing := [name for name in rules.key if name not in cleaned_df.columns]:
        raise ValueError(
            f"key columns {missing} are not among {data_columns(cleaned_df)}"
        )
    return list(rules.key) or data_columns(cleaned_df)


def _resolve_required_columns(cleaned_df: DataFrame, rules: TableRules) -> list[str]:
    present = [name for name in cleaned_df.columns if name in rules.required]
    missing = [name for name in rules.required if name not in present]
    if missing and rules.on_absent == "fail":
        raise ValueError(
            f"required columns {missing} are not among {data_columns(cleaned_df)}"
        )
    return present if rules.on_absent == "ignore" else present + missing


def _load_order_columns(df: DataFrame) -> list[str]:
    return ["_ingestion_time"] if "_ingestion_time" in df.columns else []
