"""String predicates and normalization. Comparisons are exact, and only spaces count as padding."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from masterlake.functions.names import quoted


def all_populated(*columns: str) -> Column:
    """Return whether all the already trimmed columns are non-null and non-empty. Never null, so safe to negate."""
    predicates = [
        f"{name} IS NOT NULL AND CAST({name} AS STRING) != ''"
        for name in map(quoted, columns)
    ]
    return F.expr(" AND ".join(predicates) or "true")


def blank_to_null(column: str) -> Column:
    return F.expr(f"nullif({quoted(column)}, '')")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in input order, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def differing_fields(
    old_column: str, new_column: str, field_names: Sequence[str]
) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns.

    Fields are compared with null-safe equality. The result is null if either struct is null.
    """
    differs = {
        name: F.expr(f"NOT {quoted(old_column, name)} <=> {quoted(new_column, name)}")
        for name in field_names
    }
    return F.when(
        F.isnotnull(old_column) & F.isnotnull(new_column),
        concat_matching_names(differs),
    )


def record_hash(columns: Sequence[str], *, mark_nulls: bool = False) -> Column:
    """Return the SHA-256 hex digest of the column values joined by ``||``.

    Nulls are skipped, so ``('a', null)`` and ``(null, 'a')`` collide. Set ``mark_nulls`` to hash the values as a
    JSON array instead, which encodes each row unambiguously.
    """
    values = [F.expr(f"CAST({quoted(name)} AS STRING)") for name in columns]
    return F.sha2(
        F.to_json(F.array(*values)) if mark_nulls else F.concat_ws("||", *values), 256
    )


def remove_whitespace(text: Column) -> Column:
    """Remove all spaces, tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"[ \t\xA0]", "")


def normalize_key(key: Column) -> Column:
    """Uppercase ASCII letters and strip leading zeros. An all-zero key becomes ``0``."""
    upper = F.when(
        key.rlike("[a-z]"), F.translate(key, ascii_lowercase, ascii_uppercase)
    ).otherwise(key)
    return F.regexp_replace(upper, r"(?s)\A0+(?=.)", "")


def word_set(text: Column) -> Column:
    """Lowercase ASCII letters, split on spaces and return the sorted, distinct words."""
    words = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), " ")
    return F.sort_array(F.array_distinct(F.array_remove(words, "")))
