"""Extract business keys from bronze tables into one narrow DataFrame, so reports cover them in one query plan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.functions.text import all_populated
from masterlake.operators.cleaning import clean, is_valid
from masterlake.operators.frames import union_with_source_name
from masterlake.rules import TableRules


def business_key_as_string(rules: TableRules) -> Column:
    """Return a cleaned row's business key as a string.

    A composite key is encoded as a JSON array, or is null if any of its columns is blank.
    """
    key_cols = [F.col(name).cast("string") for name in rules.key]
    if len(key_cols) == 1:
        return key_cols[0]
    return (
        F.when(all_populated(*rules.key), F.to_json(F.array(*key_cols)))
        if key_cols
        else F.lit(None).cast("string")
    )


def extract_business_keys(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules]
) -> DataFrame:
    """Return ``table_name``, ``business_key``, ``load_date`` and a ``valid`` flag for every row in ``tables``."""

    def extract_keys(bronze_df: DataFrame, table_rules: TableRules) -> DataFrame:
        cleaned_df = clean(bronze_df, table_rules)
        return cleaned_df.select(
            business_key_as_string(table_rules).alias("business_key"),
            F.expr("_load_date AS load_date"),
            is_valid(cleaned_df, table_rules).alias("valid"),
        )

    key_dfs = {
        name: extract_keys(bronze_df, rules.get(name, TableRules()))
        for name, bronze_df in tables.items()
    }
    return union_with_source_name(key_dfs, "table_name")
