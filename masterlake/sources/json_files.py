"""Parse landing JSON files, each containing a single array of objects."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.functions.casts import cast_text
from masterlake.functions.names import quoted
from masterlake.operators.frames import with_columns_evaluated_once
from masterlake.sources.csv_files import has_extension

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def with_parsed_objects(files_df: DataFrame, members: Mapping[str, str]) -> DataFrame:
    """Filter to JSON files and parse each into ``objects``, which is null unless the file is one array of objects.

    Spark's parser accepts a single object as an array and ignores anything after the first value. Wrapping the
    content in an envelope that must be fully parsed rejects both cases. Fields are read as strings, so a type
    mismatch invalidates only that value rather than the whole file.
    """
    schema = f"lists array<{_build_raw_json_schema(members)}>, read_to_end boolean, broken string"
    envelope = F.concat(
        F.lit('{"lists":['), _content_without_bom(), F.lit('],"read_to_end":true}')
    )
    parsed_df = with_columns_evaluated_once(
        files_df.where(has_extension("json")),
        parsed=F.from_json(envelope, schema, _STRICT_JSON_OPTIONS),
    )
    objects = F.get("parsed.lists", 0)
    is_single_array = F.expr(
        "parsed.read_to_end AND parsed.broken IS NULL AND size(parsed.lists) = 1"
    )
    valid_objects = F.when(
        is_single_array & F.forall(objects, lambda element: element.isNotNull()),
        objects,
    )
    return parsed_df.withColumn(
        "objects",
        valid_objects.cast(_build_raw_json_schema(_deduplicate_column_names(members))),
    ).drop("parsed", "content")


def infer_field_types(files_df: DataFrame) -> DataFrame:
    """Return the ``name`` of every field in the JSON files and the cast ``rule`` inferred from its values.

    Quoted values remain strings, preserving leading zeros. Fields with mixed or nested types also remain strings.
    """
    objects = F.try_variant_get(
        F.try_parse_json(_content_without_bom()), "$", "array<map<string, variant>>"
    )
    fields_df = (
        files_df.where(has_extension("json"))
        .select(F.explode(objects).alias("object"))
        .select(F.explode("object"))
    )
    rule_sql = """CASE WHEN type IN ('BIGINT', 'BOOLEAN') THEN lower(type)
                   WHEN type = 'DOUBLE' OR type LIKE 'DECIMAL%' THEN 'double' ELSE 'string' END"""
    types_df = fields_df.groupBy("key").agg(
        F.schema_of_variant_agg("value").alias("type")
    )
    return types_df.selectExpr("key AS name", f"{rule_sql} AS rule")


def explode_objects(parsed_df: DataFrame, members: Mapping[str, str]) -> DataFrame:
    """Return one row per object with ``source_file`` and the fields in ``members``, each cast by its rule."""
    objects_df = parsed_df.select(
        F.col("file_path").alias("source_file"), F.explode("objects").alias("object")
    )
    column_rules = zip(
        _deduplicate_column_names(members), members.values(), strict=True
    )
    return objects_df.select(
        "source_file",
        *[
            _cast_json_value(F.col("object")[name], rule).alias(name)
            for name, rule in column_rules
        ],
    )


def _deduplicate_column_names(members: Iterable[str]) -> list[str]:
    """Append underscores to colliding names, since JSON keys are case-sensitive but column names are not."""
    names = {"source_file": "source_file"}
    for name in members:
        while name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return list(names.values())[1:]


def _build_raw_json_schema(names: Iterable[str]) -> str:
    return f"array<struct<{', '.join(f'{quoted(name)}: string' for name in names)}>>"


def _content_without_bom() -> Column:
    return F.regexp_replace("content", r"\A\x{FEFF}", "")


def _cast_json_value(text: Column, rule: str) -> Column:
    """Cast a value by ``rule``. JSON has a single number type, so ``12.0`` and ``1.2e1`` are valid integers."""
    if rule not in ("int", "bigint"):
        return cast_text(text, rule)
    number = cast_text(text, "decimal(38,18)")
    return F.coalesce(
        cast_text(text, rule), F.when(number % 1 == 0, number.try_cast(rule))
    )
