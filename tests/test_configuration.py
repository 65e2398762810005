"""Tests that settings and rules are validated before any data is read."""

import pytest

from masterlake import Settings, TableRules
from masterlake.rules import parse_rules

REQUIRED_SETTINGS = {
    "catalog": "main",
    "landing_path": "/landing",
    "checkpoint_path": "/checkpoints",
}


@pytest.mark.parametrize("name", REQUIRED_SETTINGS)
def test_blank_required_setting_is_rejected(name):
    with pytest.raises(ValueError, match=f"missing settings: {name}"):
        Settings(**REQUIRED_SETTINGS | {name: " "})


def test_settings_load_from_session_conf_unless_overridden(spark):
    session = spark.newSession()
    for name, value in (
        REQUIRED_SETTINGS | {"folders": " z_date,, Z-Plant ,", "strict": "TRUE"}
    ).items():
        session.conf.set(f"spark.masterlake.{name}", value)
    settings = Settings.from_session(session, catalog="other")
    assert (settings.catalog, settings.strict, settings.run_id) == (
        "other",
        True,
        "unknown",
    )
    assert (settings.folders, settings.tables) == (
        ("z_date", "Z-Plant"),
        ["z_date", "z_plant"],
    )
    assert [settings.schema(layer) for layer in ("bronze", "silver", "gold")] == [
        "bronze",
        "silver",
        "gold",
    ]
    with pytest.raises(ValueError, match="layer"):
        settings.schema("platinum")


@pytest.mark.parametrize(
    "wrong",
    [
        {"folders": "Z-Plant, z_plant"},
        {"silver_schema": "BRONZE"},
        {"landing_format": "zip"},
        {"strict": "maybe"},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**REQUIRED_SETTINGS | wrong)


def test_comma_separated_names_are_split_within_list_items():
    assert TableRules(required=["ID_DATE,DATE", " YEAR"]).required == (
        "ID_DATE",
        "DATE",
        "YEAR",
    )


def test_json_rules_are_keyed_by_normalized_table_name():
    parsed = parse_rules(
        '{"Z-Plant": {"key": ["PLANT_CD", "COMPANY_CD"], "casts": {"AREA": "Decimal(9,1)"}}}'
    )
    assert parsed == {
        "z_plant": TableRules(
            key="PLANT_CD, COMPANY_CD", casts={"AREA": "decimal(9,1)"}
        )
    }


@pytest.mark.parametrize(
    "rules",
    [
        '{"key": "plant cd"}',
        '{"keys": "PLANT_CD"}',
        '{"columns": "a, b", "key": "C"}',
        '{"casts": {"A": "decimal"}}',
        '{"casts": ["A"]}',
        '{"on_absent": "drop"}',
    ],
)
def test_malformed_rules_error_includes_table_name(rules):
    with pytest.raises(ValueError, match="malformed rules for plants"):
        parse_rules(f'{{"plants": {rules}}}')
