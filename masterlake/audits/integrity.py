"""Checks for issues the silver rules miss: conflicting duplicates, key variants, broken references, calendar errors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterlake.functions.names import quoted
from masterlake.functions.text import (
    all_populated,
    normalize_key,
    concat_matching_names,
    remove_whitespace,
)
from masterlake.operators.cleaning import (
    data_columns,
    get_valid_rows,
    get_valid_rows_as_text,
)
from masterlake.operators.frames import union_all, union_with_source_name
from masterlake.operators.keys import business_key_as_string, extract_business_keys
from masterlake.operators.skew import key_hash, skew_aware_join
from masterlake.rules import DIMENSIONS, MATERIAL_REFERENCES, PARENT_COLUMNS, TableRules
from masterlake.storage.scratch import materialize

_LOOKUPS = {
    column: target
    for column, target in MATERIAL_REFERENCES.items()
    if target != "z_material"
}


def conflicting_keys(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = DIMENSIONS
) -> DataFrame:
    """Report the keys and columns where valid rows differ after trimming, so deduplication would lose data."""
    return union_with_source_name(
        {
            name: _find_key_conflicts(bronze, rules[name])
            for name, bronze in tables.items()
        },
        "table_name",
    )


def respelled_keys(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = DIMENSIONS
) -> DataFrame:
    """Find keys that differ only in leading zeros, case or whitespace, along with their most frequent variant."""
    by_variant = extract_business_keys(tables, rules).groupBy(
        "table_name", F.col("business_key").alias("spelling")
    )
    variant_counts = by_variant.agg(F.count("*").alias("row_count"))
    normalized = materialize(
        variant_counts.withColumn(
            "loose_key", normalize_key(remove_whitespace(F.col("spelling")))
        )
    )
    join_keys = ["table_name", "loose_key"]
    top_variants = (
        normalized.where(all_populated("loose_key"))
        .groupBy(key_hash(join_keys), *join_keys)
        .agg(
            F.count("*").alias("spellings"),
            F.expr("min((-row_count, spelling)).spelling AS usual_spelling"),
        )
        .where("spellings > 1")
    )
    key_variants = skew_aware_join(normalized, top_variants, join_keys, "inner")
    return key_variants.select(
        "table_name", "spelling", "loose_key", "row_count", "usual_spelling"
    )


def orphan_codes(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = DIMENSIONS
) -> DataFrame:
    """Find foreign keys in valid material rows that match no valid row in the referenced table.

    The cause is ``QUARANTINED`` if the key exists only in invalid rows, otherwise ``UNKNOWN``. Both sides are
    aggregated to one row per code before the join, so catch-all codes cannot cause skew.
    """
    reference_counts = (
        _explode_reference_codes(
            get_valid_rows(tables["z_material"], rules["z_material"]),
            MATERIAL_REFERENCES,
        )
        .groupBy("table_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("MATERIAL_ID").alias("material_count"),
        )
    )
    target_keys = extract_business_keys(
        {name: tables[name] for name in MATERIAL_REFERENCES.values()}, rules
    )
    key_validity = target_keys.groupBy(
        "table_name", F.col("business_key").alias("code")
    ).agg(F.max("valid").alias("valid"))
    when_clauses = " ".join(
        f"WHEN '{target}' THEN '{column}'"
        for column, target in MATERIAL_REFERENCES.items()
    )
    return (
        reference_counts.join(key_validity, ["table_name", "code"], "left")
        .where("valid IS NOT TRUE")
        .selectExpr(
            f"CASE table_name {when_clauses} END AS column_name",
            *("code", "row_count", "material_count"),
            "if(valid IS NULL, 'UNKNOWN', 'QUARANTINED') AS cause",
        )
    )


def unused_keys(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = DIMENSIONS
) -> DataFrame:
    """Find unreferenced product groups, profit centers and channels, with their first and last load dates.

    These are candidates for archiving: each has a valid row, but no valid material row or child row in its own table
    references it. Keys and references are unioned and aggregated, avoiding a join that catch-all codes could skew.
    """
    foreign_keys = {"z_material": _LOOKUPS} | {
        table: {column: table} for table, column in PARENT_COLUMNS.items()
    }
    referenced_keys = union_all(
        _explode_reference_codes(
            get_valid_rows(tables[name], rules[name]), references
        ).selectExpr("table_name", "code AS business_key")
        for name, references in foreign_keys.items()
    )
    valid_keys = extract_business_keys(
        {name: tables[name] for name in _LOOKUPS.values()}, rules
    ).where("valid")
    return (
        valid_keys.unionByName(
            referenced_keys.withColumn("used", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("table_name", "business_key")
        .agg(
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
            F.count("used").alias("uses"),
        )
        .where("uses = 0")
        .drop("uses")
    )


def late_keys(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = DIMENSIONS
) -> DataFrame:
    """Find product groups, profit centers and channels whose first valid row arrived after materials referenced them.

    These late-arriving dimension keys now resolve, but interim reports lacked their names for ``waiting_rows``
    material rows. References are counted per code and day before the join, so catch-all codes cannot cause skew.
    """
    join_keys = ["table_name", "code"]
    references = _explode_reference_codes(
        get_valid_rows(tables["z_material"], rules["z_material"]), _LOOKUPS
    )
    valid_keys = extract_business_keys(
        {name: tables[name] for name in _LOOKUPS.values()}, rules
    ).where("valid")
    by_code = valid_keys.withColumnRenamed("business_key", "code").groupBy(*join_keys)
    return (
        references.groupBy(*join_keys, "_load_date")
        .count()
        .join(by_code.agg(F.min("load_date").alias("delivered_date")), join_keys)
        .where("_load_date < delivered_date")
        .groupBy(*join_keys, "delivered_date")
        .agg(
            F.min("_load_date").alias("first_used_date"),
            F.sum("count").alias("waiting_rows"),
        )
        .withColumn("days_late", F.datediff("delivered_date", "first_used_date"))
    )


def check_calendar(calendar: DataFrame) -> DataFrame:
    """Check each cleaned calendar row's key and fields against its date, and report duplicate dates and gaps."""
    # The unpartitioned window has one row per distinct date: at most 366 per year, regardless of table size.
    gap = F.datediff("DATE", F.lag("DATE").over(Window.orderBy("DATE"))) - 1
    date_stats = (
        calendar.groupBy("DATE")
        .agg(F.count("*").alias("keys_on_date"))
        .withColumn("gap", gap)
    )
    return calendar.join(date_stats, "DATE").selectExpr(
        "ID_DATE AS id_date",
        "`DATE` AS calendar_date",
        "ID_DATE = replace(CAST(`DATE` AS STRING), '-') AS id_matches",
        "`YEAR` <=> year(`DATE`) AND `MONTH` <=> month(`DATE`) AND `DAY` <=> day(`DATE`) AS fields_match",
        "keys_on_date",
        "coalesce(gap, 0) AS missing_days_before",
    )


def _explode_reference_codes(df: DataFrame, references: Mapping[str, str]) -> DataFrame:
    """Explode each row into one row per populated foreign key ``code``, with the referenced ``table_name``."""
    structs_sql = ", ".join(
        f"('{target}', string({column}))" for column, target in references.items()
    )
    return df.selectExpr(
        "*", f"inline(array({structs_sql})) AS (table_name, code)"
    ).where(all_populated("code"))


def _find_key_conflicts(bronze: DataFrame, rules: TableRules) -> DataFrame:
    """Find keys with conflicting rows. Casts determine validity, but rows are compared as text (``07`` != ``7``)."""
    text_rows = get_valid_rows_as_text(bronze, rules)
    columns = data_columns(text_rows)
    variants = text_rows.groupBy(*map(quoted, columns)).count()
    # Min and max over 64-bit hashes can use hash aggregation, whereas strings would require a sort.
    conflict_flags = {
        name: F.expr(f"min(xxhash64({quoted(name)})) != max(xxhash64({quoted(name)}))")
        for name in columns
    }
    key_stats = variants.groupBy(
        business_key_as_string(rules).alias("business_key")
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("variant_count"),
        concat_matching_names(conflict_flags).alias("conflicting_columns"),
    )
    return key_stats.where("variant_count > 1")
