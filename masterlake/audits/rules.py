"""Impact analysis of rule changes against bronze data before deployment."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.functions.text import differing_fields
from masterlake.operators.cleaning import business_key, clean, data_columns, is_valid
from masterlake.operators.dedup import nulls_last
from masterlake.operators.frames import with_columns_evaluated_once
from masterlake.operators.skew import key_hash
from masterlake.rules import TableRules


def assess_required_columns_impact(
    bronze: DataFrame, rules: TableRules, required_columns: str | Sequence[str]
) -> DataFrame:
    """Report how silver would change if ``required_columns`` replaced the table's current required columns.

    Returns one row per affected key, with ``rows_affected`` counting rows whose validity would change. The key's silver
    row would be ``ADDED``, ``REMOVED``, ``UNCHANGED``, or ``REPLACED`` by one that differs in ``changed_columns``.
    A single aggregation selects the surviving row under both the current and the proposed rules.
    """
    cleaned = clean(bronze, rules)
    key_columns = business_key(cleaned, rules)
    value_columns = [name for name in data_columns(cleaned) if name not in key_columns]
    sort_key = nulls_last(["_ingestion_time", *value_columns])
    is_valid_current = is_valid(cleaned, rules)
    is_valid_proposed = is_valid(cleaned, replace(rules, required=required_columns))
    surviving_rows = (
        cleaned.where(is_valid_current | is_valid_proposed)
        .groupBy(key_hash(key_columns), *key_columns)
        .agg(
            F.count_if(is_valid_current != is_valid_proposed).alias("_affected"),
            F.min(F.when(is_valid_current, sort_key)).alias("_now"),
            F.min(F.when(is_valid_proposed, sort_key)).alias("_then"),
        )
    )
    effect_sql = """CASE WHEN _now IS NULL THEN 'ADDED' WHEN _then IS NULL THEN 'REMOVED'
                     WHEN _changed = '' THEN 'UNCHANGED' ELSE 'REPLACED' END"""
    diffs = with_columns_evaluated_once(
        surviving_rows.where("_affected > 0"),
        _changed=differing_fields("_now", "_then", value_columns),
    )
    return diffs.select(
        *key_columns,
        F.expr("_affected AS rows_affected"),
        F.expr(f"{effect_sql} AS effect"),
        F.expr("nullif(_changed, '') AS changed_columns"),
    )
