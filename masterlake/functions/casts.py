"""Strict casts from strings. Invalid values become null, whether or not ANSI mode is enabled.

Spark's built-in casts accept ``2024-1-5`` as a date, ``1d`` as a double and a number followed by a tab as an integer.
These casts validate the format first, which also avoids the cost of an exception for every malformed value.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

# Accepted formats. Year 0000 is invalid.
INTEGER_PATTERN = r"\A[+-]?+\d++\z"
NUMBER_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
BOOLEAN = r"(?i)\A(?:true|false)\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
DAY_FIRST_DATE_PATTERN = r"\A\d\d\.\d\d\.(?!0000)\d{4}\z"
TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# Cast rules are Spark's scalar type names plus two custom rules: one for dd.MM.yyyy dates, and one for doubles that
# are validated by format only and may overflow to infinity.
DAY_FIRST_RULE = "date_ddmmyyyy"
NUMBER_RULE = "number"
_INTEGER_TYPES = (
    "tinyint",
    "byte",
    "smallint",
    "short",
    "int",
    "integer",
    "bigint",
    "long",
)
_FLOAT_TYPES = ("float", "real", "double")
_TIMESTAMP_TYPES = ("timestamp", "timestamp_ntz", "timestamp_ltz")
_DECIMAL_TYPE_PATTERN = re.compile(r"(?:decimal|numeric)\( *(\d+) *, *(\d+) *\)")
_TEXT_TYPE_PATTERN = re.compile(r"string|binary|(?:var)?char\(\d+\)")
_PATTERNS_BY_RULE = {
    **dict.fromkeys(_INTEGER_TYPES, INTEGER_PATTERN),
    **dict.fromkeys([*_FLOAT_TYPES, NUMBER_RULE], NUMBER_PATTERN),
    **dict.fromkeys(_TIMESTAMP_TYPES, TIMESTAMP),
    "date": ISO_DATE_PATTERN,
    DAY_FIRST_RULE: DAY_FIRST_DATE_PATTERN,
    "boolean": BOOLEAN,
}


def validate_cast_rule(rule: str) -> str:
    """Return the rule trimmed and lowercased. Raises ``ValueError`` unless it names a supported target type."""
    name = str(rule).strip().lower()
    if name in _PATTERNS_BY_RULE or _TEXT_TYPE_PATTERN.fullmatch(name):
        return name
    if decimal_match := _DECIMAL_TYPE_PATTERN.fullmatch(name):
        precision, scale = map(int, decimal_match.groups())
        if 1 <= precision <= 38 and scale <= precision:
            return name
    raise ValueError(
        f"malformed cast rule {rule!r}: use string, decimal(p,s) or one of {', '.join(_PATTERNS_BY_RULE)}"
    )


def is_finite(number: Column) -> Column:
    """Return whether the number is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < float("inf")


def cast_text(text: Column, rule: str) -> Column:
    """Cast already trimmed text to the rule's type. Malformed or out-of-range values become null."""
    rule = validate_cast_rule(rule)
    if _TEXT_TYPE_PATTERN.fullmatch(rule):
        return text.cast(rule)
    if _DECIMAL_TYPE_PATTERN.fullmatch(rule):
        return F.when(
            text.rlike(NUMBER_PATTERN), _normalize_extreme_exponent(text).try_cast(rule)
        )
    if rule == DAY_FIRST_RULE:
        value = F.concat_ws(
            "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
        ).try_cast("date")
    else:
        value = text.try_cast("double" if rule == NUMBER_RULE else rule)
    matches_format = text.rlike(_PATTERNS_BY_RULE[rule])
    return F.when(
        matches_format & is_finite(value) if rule in _FLOAT_TYPES else matches_format,
        value,
    )


def cast_value(value: Column, source_type: DataType, rule: str) -> Column:
    """Like ``cast_text`` for any source type. Casts between numeric or between datetime types skip string parsing."""
    if isinstance(source_type, NumericType) and (
        rule in _INTEGER_TYPES + _FLOAT_TYPES or _DECIMAL_TYPE_PATTERN.fullmatch(rule)
    ):
        return (
            F.when(value % 1 == 0, value.try_cast(rule))
            if rule in _INTEGER_TYPES
            else value.try_cast(rule)
        )
    if isinstance(
        source_type, DateType | TimestampType | TimestampNTZType
    ) and rule in ("date", DAY_FIRST_RULE, *_TIMESTAMP_TYPES):
        return value.cast("date" if rule == DAY_FIRST_RULE else rule)
    return cast_text(value.cast("string"), rule)


def _normalize_extreme_exponent(number: Column) -> Column:
    """Map values in scientific notation to zero if too small for any decimal type, or to null if too large.

    Rounding a value such as ``1e-99999999`` digit by digit would stall the task.
    """
    magnitude = F.abs(number.try_cast("double"))
    has_no_exponent = ~number.contains("e") & ~number.contains("E")
    return (
        F.when(has_no_exponent, number)
        .when(magnitude < 1e-39, "0")
        .when(magnitude < 1e39, number)
    )
