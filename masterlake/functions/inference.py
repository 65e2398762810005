"""Type inference as an aggregation.

Each value is mapped to a bitmask of its compatible types. The bitwise AND of the masks gives the types compatible
with every value in a set, so types can be inferred per file or per folder with an ordinary group-by.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from masterlake.functions.casts import BOOLEAN, NUMBER_PATTERN, cast_text

# Candidate types, narrowest first. Text that fits none of them falls back to string.
_LONG_WHOLE = "decimal(38,0)"
_LONG_FRACTION = "decimal(38,10)"
TYPES = (
    "int",
    "bigint",
    "double",
    _LONG_WHOLE,
    _LONG_FRACTION,
    "date",
    "timestamp",
    "boolean",
)
# Numbers that each type can store without precision loss. A double has 15 significant digits and a limited exponent.
_FITS_LONG_WHOLE = r"\A[+-]?+0*+\d{0,38}+\z"
_FITS_LONG_FRACTION = r"\A[+-]?+0*+\d{0,28}+(?:\.\d{0,10}+0*+)?+\z"
_DIGITS_FIT_DOUBLE = (
    r"\A[+-]?+0{0,100}+\d{0,15}+0{0,100}+(?:[eE][+-]?+0*+[01]?\d?\d?)?\z"
)


def _type_mask(*types: str) -> int:
    return sum(1 << TYPES.index(name) for name in types)


def compatible_type_mask(text: Column, *, lossless: bool = False) -> Column:
    """Return the bitmask of types compatible with the trimmed text. Blanks give null and do not affect inference.

    Any number is compatible with double unless ``lossless`` is set. In that case, numbers that would lose precision
    fall back to a decimal or string, so that long IDs stay distinct.
    """
    starts_with_letter = text >= "A"
    bigint_value = cast_text(text, "bigint")
    numeric_mask = (
        F.when(bigint_value.isNull(), _type_mask())
        .when(bigint_value.between(-(2**31), 2**31 - 1), _type_mask("int", "bigint"))
        .otherwise(_type_mask("bigint"))
    ) + (_lossless_type_mask(text) if lossless else _type_mask("double"))
    return (
        F.when(
            starts_with_letter,
            F.when(text.rlike(BOOLEAN), _type_mask("boolean")).otherwise(_type_mask()),
        )
        .when(text.rlike(NUMBER_PATTERN), numeric_mask)
        .when(cast_text(text, "date").isNotNull(), _type_mask("date", "timestamp"))
        .when(cast_text(text, "timestamp_ntz").isNotNull(), _type_mask("timestamp"))
        .when(text != "", _type_mask())
    )


def _lossless_type_mask(number: Column) -> Column:
    conditions_by_type = {
        "double": F.replace(number, F.lit(".")).rlike(_DIGITS_FIT_DOUBLE),
        _LONG_WHOLE: number.rlike(_FITS_LONG_WHOLE),
        _LONG_FRACTION: number.rlike(_FITS_LONG_FRACTION),
    }
    return sum(
        F.when(condition, _type_mask(name)).otherwise(0)
        for name, condition in conditions_by_type.items()
    )


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type in the mask, or ``string`` for an empty or null mask."""
    return F.coalesce(
        *[F.when(mask.bitwiseAND(_type_mask(name)) != 0, name) for name in TYPES],
        F.lit("string")
    )


def cast_to_inferred_type(text: Column, type_name: str) -> Column:
    """Cast raw text to its column's inferred type. String columns are returned unchanged."""
    if type_name == "string":
        return text
    trimmed = F.trim(text)
    return F.when(
        trimmed != "",
        trimmed.try_cast("timestamp_ntz" if type_name == "timestamp" else type_name),
    )
