"""Column expressions and naming helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all regex matches in the text, or an empty array if the text is null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per element when used inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any input column of the same name."""
    temp_column = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_column, struct)
    field_names = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that sorts by id and uses a text hash to disambiguate null or duplicate ids."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )
