"""Value-level tests for the column expressions."""

import random
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from masterlake.functions import delimited, names, text
from masterlake.functions.casts import cast_text, validate_cast_rule
from masterlake.functions.inference import compatible_type_mask, narrowest_type
from masterlake.sources import csv_files
from tests.helpers import create_df

# Cast rule -> (valid inputs with their expected values, invalid inputs that cast to null).
CAST_CASES = {
    "int": (
        {"0010": 10, "+7": 7, "-2147483648": -(2**31)},
        ["2147483648", "12.5", "1e3", "7\t", "٣", "x"],
    ),
    "bigint": ({"2147483648": 2**31}, ["9223372036854775808"]),
    "decimal(5, 2)": (
        {
            "1.235": Decimal("1.24"),
            "-1.235": Decimal("-1.24"),
            "1.20E2": Decimal(120),
            "1e-99999999": Decimal(0),
        },
        ["12345.678", "999.995", "1e99999999", "12,50", "12.50-", "."],
    ),
    "double": (
        {".5": 0.5, "5.": 5.0, "-1E-2": -0.01},
        ["NaN", "Infinity", "1e999", "1d", "0x10", "1.2 kg"],
    ),
    "date": (
        {"2024-02-29": date(2024, 2, 29)},
        ["2023-02-29", "2024-1-5", "2024-01-05 10:00:00", "0000-01-01"],
    ),
    "date_ddmmyyyy": (
        {"05.01.2024": date(2024, 1, 5)},
        ["5.1.2024", "30.02.2024", "00.00.0000", "2024-01-05"],
    ),
    "timestamp_ntz": (
        {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
        ["2024-03-10 24:00:00", "2024-03-10"],
    ),
    "BOOLEAN": ({"TRUE": True, "false": False}, ["yes", "1"]),
}


def evaluate_expression(spark, expression, values):
    df = create_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", expression(F.col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CAST_CASES)
def test_casts_are_strict_and_return_null_for_invalid_input(spark, rule, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    valid_cases, invalid_inputs = CAST_CASES[rule]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    assert (
        evaluate_expression(session, lambda value: cast_text(value, rule), expected)
        == expected
    )


@pytest.mark.parametrize(
    "rule", ["decimal", "decimal(2,3)", "decimal(39,0)", "intt", "array<int>", "", None]
)
def test_malformed_cast_rules_are_rejected(rule):
    with pytest.raises(ValueError, match="malformed cast rule"):
        validate_cast_rule(rule)


def test_column_name_normalization_matches_in_python_and_spark(spark):
    expected = {
        " Id  Date ": "ID_DATE",
        "date_": "DATE",
        "floor area m²": "FLOOR_AREA_M",
        "Maß": "MASS",
        "#": "",
    }
    assert {name: names.normalize_column_name(name) for name in expected} == expected
    assert evaluate_expression(spark, names.standard_name_of, expected) == expected


def test_table_name_normalization_matches_in_python_and_spark(spark):
    expected = {
        "Z-Plant": "z_plant",
        "Z__Cost  Center (old)": "z_cost_center_old_",
        "a/b": "a_b",
    }
    assert {folder: names.table_name(folder) for folder in expected} == expected
    assert evaluate_expression(spark, names.table_name_of, expected) == expected


@pytest.mark.parametrize("columns", [["col a", "col_a"], ["id", "#"]])
def test_colliding_or_empty_normalized_name_error_includes_source_column(columns):
    with pytest.raises(ValueError, match=repr(columns[1])):
        names.normalize_column_names(columns)


def test_detects_most_frequent_delimiter_in_header(spark):
    expected = {
        "a;b|c|d": "|",
        "a;b,c": ",",
        "a\tb|c": "|",
        "a": ",",
        "": ",",
        "\n \t\r\na;b\n1,5,5;2,5": ";",
    }

    def detect_delimiter(content):
        return delimited.most_frequent_delimiter(
            delimited.count_delimiters(delimited.extract_header(content))
        )

    assert evaluate_expression(spark, detect_delimiter, expected) == expected


def test_csv_fields_round_trip(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        delimiter = rng.choice(",;|\t")
        tokens = [",", ";", "|", "\t", '"', " ", "a", "\\n", "é", "\N{WRENCH}"]
        values = ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(4)]
        quote_flags = [
            delimiter in value or value.startswith('"') or rng.random() < 0.2
            for value in values
        ]
        fields = [
            '"' + v.replace('"', '\\"') + '"' if q else v
            for v, q in zip(values, quote_flags, strict=True)
        ]
        rows.append(
            (
                delimiter.join(fields),
                delimiter,
                [3, 0, 1, 2, -1],
                [value or None for value in values],
            )
        )
    lines_df = create_df(
        spark,
        "line string, delimiter string, positions array<int>, values array<string>",
        rows,
    )
    for values, *parsed in (
        csv_files.with_fields(lines_df)
        .select("values", *csv_files.extract_column_values("dabce"))
        .collect()
    ):
        assert parsed == [values[3], *values[:3], None]


def test_infers_narrowest_type_compatible_with_all_values(spark):
    expected = {
        "007|-1|": "int",
        "1|2147483648": "bigint",
        "1|9223372036854775808": "double",
        "1|1.5e3": "double",
        "2024-02-29": "date",
        "2024-02-29|2024-02-29 10:00:00": "timestamp",
        "TRUE|false": "boolean",
        "1|true": "string",
        "2023-02-29": "string",
        "|": "string",
    }
    values_df = create_df(
        spark, "column string", [(column,) for column in expected]
    ).selectExpr("column", "explode(split(column, '[|]')) AS value")
    inferred_df = values_df.groupBy("column").agg(
        narrowest_type(F.bit_and(compatible_type_mask(F.col("value"))))
    )
    assert dict(inferred_df.collect()) == expected


def test_record_hash_skips_nulls_unless_mark_nulls_is_set(spark):
    df = create_df(spark, "a string, b string", [("é", None), (None, "é"), ("é", "")])
    hashes = df.select(
        text.record_hash("ab"), text.record_hash("ab", mark_nulls=True)
    ).collect()
    assert [default_hash for default_hash, _ in hashes] == [
        sha256(joined.encode()).hexdigest() for joined in ("é", "é", "é||")
    ]
    assert len({null_aware_hash for _, null_aware_hash in hashes}) == 3
