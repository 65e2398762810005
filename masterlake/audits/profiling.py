"""Raw column profiling to help choose required columns, keys and casts.

Each profile first unpivots the columns and counts each distinct value, so a table is scanned once and even a
heavily skewed value is shuffled only once per task.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.functions.casts import cast_text
from masterlake.functions.names import quoted, normalize_column_name
from masterlake.operators.cleaning import (
    BRONZE_AUDIT_COLUMNS,
    data_columns,
    standardize,
)
from masterlake.operators.frames import union_all

# Material columns that tend to be skewed by catch-all values.
MATERIAL_CODES = (
    "material_id",
    "plant_cd",
    "product_group_hierarchy",
    "profit_center_cd",
)
# Partial sketches are first merged into this many groups, so no single task merges one sketch per input partition.
_SKETCH_GROUPS = 512


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each data column, counting its null, empty and space-padded values.

    The distinct count, length range and mode are computed over trimmed, non-empty values.
    """
    columns = [
        (table, name)
        for table, df in tables.items()
        for name in df.columns
        if name not in BRONZE_AUDIT_COLUMNS
    ]
    value_counts = (
        _unpivot_columns(tables, columns)
        .groupBy("item", F.trim("value").alias("trimmed"))
        .agg(
            F.count("*").alias("rows"),
            F.expr("count_if(value != trim(value)) AS padded"),
        )
        .selectExpr("*", "nullif(trimmed, '') AS value")
    )
    profile = value_counts.groupBy("item").agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(if(trimmed IS NULL, rows, 0)) AS null_count"),
        F.expr("sum(if(trimmed = '', rows, 0)) AS empty_count"),
        F.expr("sum(if(trimmed != '', padded, 0)) AS padded_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("min(length(value)) AS min_length"),
        F.expr("max(length(value)) AS max_length"),
        *_mode_aggregates("top_value", "top_count"),
    )
    count_columns = [
        "row_count",
        "null_count",
        "empty_count",
        "padded_count",
        "distinct_count",
    ]
    return _attach_labels(profile, columns, "table_name", "column_name").fillna(
        0, count_columns
    )


def count_cast_failures(
    tables: Mapping[str, DataFrame], casts: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the populated values that each cast would convert to null, and report the most frequent one.

    ``casts`` maps each table to its cast rules, keyed by normalized column name as in ``TableRules``.
    """
    columns = [
        (table, name)
        for table, rules in casts.items()
        for name in tables[table].columns
        if normalize_column_name(name) in rules
    ]
    if not columns:
        raise ValueError("none of the casts names a column of these tables")
    indices_by_rule = defaultdict(list)
    for index, (table, name) in enumerate(columns):
        indices_by_rule[casts[table][normalize_column_name(name)]].append(index)
    value = F.col("value")
    failure_flags = [
        F.when(F.col("item").isin(indices), cast_text(value, rule).isNull())
        for rule, indices in indices_by_rule.items()
    ]
    populated_values = (
        _unpivot_columns(tables, columns)
        .withColumn("value", F.trim(value))
        .where(value != "")
    )
    by_failed_value = populated_values.groupBy(
        "item", F.when(F.coalesce(*failure_flags), value).alias("value")
    )
    report = (
        by_failed_value.agg(F.count("*").alias("rows"))
        .groupBy("item")
        .agg(
            F.expr("sum(rows) AS filled_values"),
            F.expr("sum(if(value IS NULL, 0, rows)) AS failed_values"),
            F.expr("count(value) AS distinct_failures"),
            *_mode_aggregates("top_failure", "top_failure_count"),
        )
    )
    return _attach_labels(report, columns, "table_name", "column_name").fillna(0)


def profile_candidate_keys(bronze: DataFrame) -> DataFrame:
    """Evaluate each data column and column pair as a candidate key for the table's distinct trimmed records."""
    standardized = standardize(bronze)
    column_names = data_columns(standardized)
    candidates = [*combinations(column_names, 1), *combinations(column_names, 2)]
    # Pad single-column candidates with a non-blank constant, which affects neither uniqueness nor blank counts.
    pairs = [(*map(quoted, columns), "'-'")[:2] for columns in candidates]
    structs_sql = ", ".join(
        f"({index}, string({first}), string({second}))"
        for index, (first, second) in enumerate(pairs)
    )
    distinct_records = standardized.selectExpr(*map(quoted, column_names)).distinct()
    by_key_value = distinct_records.selectExpr(
        f"inline(array({structs_sql})) AS (item, first, second)"
    ).groupBy("item", "first", "second")
    report = (
        by_key_value.agg(F.count("*").alias("records"))
        .groupBy("item")
        .agg(
            F.expr("sum(records) AS record_count"),
            F.expr("count(*) AS distinct_keys"),
            F.expr("max(records) AS largest_group"),
            F.expr(
                "sum(if(first != '' AND second != '', 0, records)) AS blank_records"
            ),
        )
    )
    labelled = _attach_labels(
        report, [(",".join(columns),) for columns in candidates], "key_columns"
    ).fillna(0)
    return labelled.withColumn(
        "is_key", F.expr("distinct_keys = record_count AND blank_records = 0")
    )


def frequent_codes(
    bronze: DataFrame, columns: Sequence[str] = MATERIAL_CODES, share: float = 0.0075
) -> DataFrame:
    """Find each column's heavy hitters: trimmed values with an estimated relative frequency of at least ``share``.

    A single scan builds a fixed-size frequent-items sketch per column, and only the sketches are shuffled. The
    error in the estimated frequencies is less than a tenth of ``share``.
    """
    top_k = math.ceil(1 / share) + 1
    max_items_tracked = 40 * top_k
    quoted_names = list(map(quoted, columns))
    sketch_exprs = [
        f"approx_top_k_accumulate(coalesce(trim({name}), ''), {max_items_tracked}) AS {name}"
        for name in quoted_names
    ]
    estimate_exprs = [
        f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k}) AS {name}"
        for name in quoted_names
    ]
    return (
        bronze.select(
            *quoted_names, (F.spark_partition_id() % _SKETCH_GROUPS).alias("_group")
        )
        .groupBy("_group")
        .agg(F.count("*").alias("_rows"), *map(F.expr, sketch_exprs))
        # Spark cannot merge zero sketches. Group by a constant so that empty input yields no groups to merge.
        .groupBy(F.lit("all"))
        .agg(F.sum("_rows").alias("total_rows"), *map(F.expr, estimate_exprs))
        .unpivot("total_rows", quoted_names, "column_name", "top")
        .selectExpr(
            "column_name", "inline(top) AS (code, estimated_rows)", "total_rows"
        )
        .where(
            (F.col("code") != "")
            & (F.col("estimated_rows") >= share * F.col("total_rows"))
        )
    )


def _unpivot_columns(
    tables: Mapping[str, DataFrame], columns: list[tuple[str, str]]
) -> DataFrame:
    """Unpivot the given (table, column) pairs into one row per ``value``, with the pair's index as ``item``."""
    unpivoted_dfs = []
    for table, df in tables.items():
        struct_exprs = [
            f"({index}, string({quoted(name)}))"
            for index, (source_table, name) in enumerate(columns)
            if source_table == table
        ]
        if struct_exprs:
            unpivoted_dfs.append(
                df.selectExpr(
                    f"inline(array({', '.join(struct_exprs)})) AS (item, value)"
                )
            )
    return union_all(unpivoted_dfs)


def _mode_aggregates(value_alias: str, count_alias: str) -> list[Column]:
    """Build aggregates for the non-null ``value`` with the most ``rows`` and its count. Ties go to the smallest value."""
    mode = F.expr("min(if(value IS NULL, NULL, (-rows AS rank, value)))")
    return [mode["value"].alias(value_alias), (-mode["rank"]).alias(count_alias)]


def _attach_labels(
    report: DataFrame, labels: list[tuple[str, ...]], *column_names: str
) -> DataFrame:
    """Replace the ``item`` index with its label columns. Every label gets a row, even if it is absent from the report."""
    label_array = F.from_json(F.lit(json.dumps(labels)), "array<array<string>>")
    label_lookup = report.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(label_array).alias("item", "label")
    )
    label_columns = [
        F.col("label")[index].alias(name) for index, name in enumerate(column_names)
    ]
    return label_lookup.join(report, "item", "left").select(
        *label_columns, *report.columns[1:]
    )
