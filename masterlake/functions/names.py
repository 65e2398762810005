"""Naming rules for tables and columns, each as a Python function and as a column expression."""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each sequence of these characters is replaced with a single underscore.
_TABLE_SEPARATORS = "[^A-Za-z0-9]+"
_COLUMN_SEPARATORS = "[^A-Z0-9]+"


def quoted(*parts: str) -> str:
    """Build a backtick-quoted, optionally qualified SQL identifier, escaping any backticks in its parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def parse_name_list(names: str | Iterable[str]) -> tuple[str, ...]:
    """Parse one or more comma-separated strings into trimmed names, dropping blanks and duplicates."""
    text = names if isinstance(names, str) else ",".join(names)
    return tuple(dict.fromkeys(filter(None, map(str.strip, text.split(",")))))


def table_name(folder: str) -> str:
    """Return the target table name for a landing folder: ``Z-Plant`` maps to ``z_plant``."""
    return re.sub(_TABLE_SEPARATORS, "_", folder).lower()


def table_name_of(folder: Column) -> Column:
    return F.lower(F.regexp_replace(folder, _TABLE_SEPARATORS, "_"))


def normalize_column_name(name: str) -> str:
    """Normalize a column name: ``Id Date``, ``id-date`` and ``id_date_`` all become ``ID_DATE``."""
    return re.sub(_COLUMN_SEPARATORS, "_", name.upper()).strip("_")


def standard_name_of(name: Column) -> Column:
    return F.btrim(F.regexp_replace(F.upper(name), _COLUMN_SEPARATORS, "_"), F.lit("_"))


def normalize_column_names(columns: Iterable[str]) -> dict[str, str]:
    """Map each column to its normalized name. Raises ``ValueError`` if a normalized name is empty or duplicated."""
    pairs = [(column, normalize_column_name(column)) for column in columns]
    name_counts = Counter(name for _, name in pairs)
    invalid_mappings = [
        f"{column!r} -> {name!r}"
        for column, name in pairs
        if not name or name_counts[name] > 1
    ]
    if invalid_mappings:
        raise ValueError(
            f"columns need distinct, non-empty standard names: {', '.join(invalid_mappings)}"
        )
    return dict(pairs)
