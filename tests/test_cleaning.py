"""Tests for classifying raw rows as unique, duplicate or bad records."""

from collections import Counter
from datetime import date

import pytest

from masterlake import TableRules
from masterlake.operators import cleaning
from masterlake.operators.cleaning import BAD_RECORD, DUPLICATE, UNIQUE
from masterlake.operators.frames import union_merge_schemas
from masterlake.queries import cleaning as queries
from masterlake.rules import DIMENSIONS
from masterlake.storage.scratch import materialize
from tests.helpers import assert_same_rows, create_df
from tests.odd_tables import LOAD_TIMES, bronze_row, generate_edge_case_tables


def test_casts_precede_validation_and_bad_records_are_excluded_from_deduplication(
    spark,
):
    rows = [
        bronze_row(
            "z_date", LOAD_TIMES[0], id_date="1", date_="2024-13-01", year_="2024"
        ),
        bronze_row(
            "z_date", LOAD_TIMES[1], id_date=" 1 ", date_=" 2024-01-02 ", year_="10"
        ),
        bronze_row("z_date", LOAD_TIMES[1], id_date="1", date_="2024-01-02", year_="9"),
        bronze_row("z_date", LOAD_TIMES[1], id_date="1", date_="2024-01-02", year_="x"),
        bronze_row("z_date", LOAD_TIMES[2], id_date="1", date_="2024-01-01"),
        bronze_row("z_date", LOAD_TIMES[0], id_date="\t", date_="2024-01-01"),
        bronze_row("z_date", LOAD_TIMES[0], id_date="  "),
    ]
    classified_df = cleaning.classify(
        create_df(spark, "z_date", rows), DIMENSIONS["z_date"]
    )
    assert_same_rows(
        classified_df.select(
            "ID_DATE", "DATE", "YEAR", "_row_class", "_missing_required_cols"
        ),
        [
            ("1", None, 2024, BAD_RECORD, "DATE"),
            ("1", date(2024, 1, 2), 10, DUPLICATE, None),
            ("1", date(2024, 1, 2), 9, UNIQUE, None),
            ("1", date(2024, 1, 2), None, DUPLICATE, None),
            ("1", date(2024, 1, 1), None, DUPLICATE, None),
            ("\t", date(2024, 1, 1), None, UNIQUE, None),
            ("", None, None, BAD_RECORD, "ID_DATE,DATE"),
        ],
    )


@pytest.mark.parametrize(
    "rules",
    [DIMENSIONS["z_material"], TableRules(key="MATERIAL_ID, PLANT_CD"), TableRules()],
)
def test_classification_is_independent_of_row_order_partitioning_and_skew(
    spark, strained, rules
):
    rows = generate_edge_case_tables(seed=2)["z_material"]
    baseline_df = cleaning.classify(create_df(spark, "z_material", rows), rules)
    shuffled_df = create_df(strained, "z_material", rows[::-1]).repartition(7)
    assert_same_rows(cleaning.classify(shuffled_df, rules), baseline_df)
    assert_same_rows(
        cleaning.unique_rows(shuffled_df, rules), cleaning.kept(baseline_df)
    )
    assert baseline_df.count() == len(rows)


def test_rows_matching_existing_keys_are_duplicates_including_null_keys(either_session):
    existing_df = create_df(
        either_session,
        "K string, V string",
        [(None, "old"), *((str(n), "old") for n in range(200))],
    )
    batch_df = create_df(
        either_session,
        "k string, v string",
        [(None, "a"), ("new", "b"), ("new", "a"), *[("7", "a")] * 9],
    )
    assert_same_rows(
        cleaning.classify(batch_df, TableRules(key="K"), existing_df).select(
            "K", "V", "_row_class"
        ),
        [
            (None, "a", DUPLICATE),
            ("new", "b", DUPLICATE),
            ("new", "a", UNIQUE),
            *[("7", "a", DUPLICATE)] * 9,
        ],
    )


def test_missing_required_column_follows_on_absent_policy(spark):
    def classify_with_policy(on_absent):
        rules = TableRules(required="A, B", on_absent=on_absent)
        return cleaning.classify(
            create_df(spark, "a string", [("1",)]), rules
        ).collect()

    assert classify_with_policy("quarantine") == [("1", "B", BAD_RECORD)]
    assert classify_with_policy("ignore") == [("1", None, UNIQUE)]
    with pytest.raises(ValueError, match=r"required columns \['B'\]"):
        classify_with_policy("fail")


def test_typed_bronze_columns_are_cast_by_value(spark):
    bronze_df = create_df(
        spark,
        "n double, d date, s int",
        [(12.0, date(2024, 1, 5), 7), (12.5, None, None)],
    )
    rules = TableRules(
        required="D", casts={"N": "int", "D": "date_ddmmyyyy", "S": "string"}
    )
    assert cleaning.get_valid_rows(bronze_df, rules).collect() == [
        (12, date(2024, 1, 5), "7")
    ]
    assert cleaning.get_invalid_rows(bronze_df, rules).collect() == [
        (None, None, None, "D")
    ]


def test_classifies_wide_table(spark):
    columns = [f"string(id % 3) AS `field {n}`" for n in range(250)]
    rules = TableRules(key="FIELD_0", required=[f"FIELD_{n}" for n in range(40)])
    classified_df = cleaning.classify(
        materialize(spark.range(9).selectExpr(*columns)), rules
    )
    assert len(cleaning.kept(classified_df).collect()) == 3


def test_union_casts_conflicting_column_types_to_string(spark):
    dates_df = create_df(spark, "a date, b int", [(date(2024, 1, 5), 3)])
    union_df = union_merge_schemas(
        [create_df(spark, "_at int, a int", [(1, 2)]), dates_df]
    )
    assert union_df.dtypes == [("a", "string"), ("b", "int"), ("_at", "int")]
    assert union_df.collect() == [("2", None, 1), ("2024-01-05", 3, None)]


def test_composite_key_duplicates_are_quarantined(spark, odd_dir, monkeypatch):
    lakes, trial_lake = [], queries.trial_lake

    def spy_trial_lake(*args, **kwargs):
        lakes.append(trial_lake(*args, **kwargs))
        return lakes[-1]

    monkeypatch.setattr(queries, "trial_lake", spy_trial_lake)
    deduplicated_df = queries.dedup_composite_key(spark, odd_dir)
    columns = deduplicated_df.columns[:-1]
    duplicates_df = (
        lakes[0]
        .read("silver", "quarantine")
        .where(f"_quarantine_type = '{DUPLICATE}'")
        .select(columns)
    )
    valid_df = cleaning.get_valid_rows(
        lakes[0].read("bronze", "z_material"), DIMENSIONS["z_material"]
    )
    assert_same_rows(
        deduplicated_df.select(columns).union(duplicates_df), valid_df.select(columns)
    )
    duplicate_counts = {
        (row.MATERIAL_ID, row.PLANT_CD): row.duplicate_rows
        for row in deduplicated_df.collect()
        if row.duplicate_rows
    }
    assert duplicate_counts and duplicate_counts == Counter(
        (row.MATERIAL_ID, row.PLANT_CD) for row in duplicates_df.collect()
    )
