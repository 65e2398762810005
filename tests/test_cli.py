"""Tests for the CLI commands, run sequentially against a shared deployment."""

from uuid import uuid4

import pytest

from masterlake import Lake, Settings
from masterlake.cli import main
from masterlake.reports import REPORTS
from masterlake.rules import DIMENSIONS
from masterlake.settings import LAYERS
from masterlake.sources.datasets import read_table, table_path


@pytest.fixture(scope="module")
def deployment(odd_dir, tmp_path_factory):
    return {
        "catalog": "spark_catalog",
        "landing_path": table_path(odd_dir, "landing_files"),
        "landing_format": "parquet",
        "checkpoint_path": str(tmp_path_factory.mktemp("checkpoints")),
        "folders": ",".join(DIMENSIONS),
        **{f"{layer}_schema": f"{layer}_{uuid4().hex[:8]}" for layer in LAYERS},
    }


@pytest.fixture(scope="module")
def run(spark, deployment):
    options = [
        f"--{name.replace('_', '-')}={value}" for name, value in deployment.items()
    ]
    return lambda command, *args: main([command, *options, *args])


@pytest.fixture(scope="module")
def lake(spark, deployment, run, odd_dir):
    """Return the deployment's lake after the initial nightly and trips runs."""
    read_table(spark, odd_dir, "taxi_trips").write.saveAsTable("reported_trips")
    run("nightly")
    run("trips", "reported_trips")
    return Lake(spark, Settings(**deployment))


@pytest.mark.parametrize(
    ("command", "layer", "table"),
    [
        ("nightly --incremental", "silver", "quarantine"),
        ("gold", "gold", "material"),
        ("json z_material", "bronze", "z_material_json"),
        ("backfill z_prodgrp --first 2024-01-01", "silver", "z_prodgrp_by_day"),
        ("merge 1", "silver", "material_history"),
        ("keys z_prfcent", "gold", "z_prfcent_keys"),
        ("changes 2024-03-01", "gold", "report_material_changes"),
        ("require z_material MATERIAL_ID,BARCODE", "gold", "report_rule_change_impact"),
        ("repair", "silver", "material_unrepaired"),
        ("sample --size 2", "silver", "quarantine_sample"),
        ("train fare 2024-03-01", "gold", "fare_model"),
        ("report missed_deliveries", "gold", "report_missed_deliveries"),
        ("stream current z_prfcent", "silver", "z_prfcent_current"),
        ("stream fares reported_trips", "gold", "hourly_zone_fares"),
    ],
)
def test_command_populates_target_table(spark, lake, run, command, layer, table):
    run(*command.split())
    assert not spark.read.table(lake.table(layer, table).name).isEmpty()


def test_all_reports_build_on_deployment(lake, run):
    run("train", "material_type", "9999-01-01")
    for name, report in REPORTS.items():
        assert report(lake).columns, name


def test_run_fails_on_reconciliation_mismatch(spark, new_run, land):
    land("parts/a.csv", "id\n1")
    lake = new_run(folders="parts")
    names = (
        "catalog",
        "landing_path",
        "checkpoint_path",
        "warehouse_path",
        "bronze_schema",
        "silver_schema",
    )
    options = [
        "--folders=parts",
        *(
            f"--{name.replace('_', '-')}={getattr(lake.settings, name)}"
            for name in names
        ),
    ]
    main(["nightly", *options])
    silver_table = lake.table("silver", "parts")
    silver_table.replace(silver_table.read().limit(0), silver_table.labels()[0])
    with pytest.raises(SystemExit, match="do not reconcile"):
        main(["silver", "--incremental", *options])


def test_preview_treats_namespace_as_identifier(spark, lake, capsys):
    # The schema name is a synthetic SQL injection payload.
    with pytest.raises(Exception, match="SCHEMA_NOT_FOUND"):
        main(
            [
                "preview",
                "--catalog=spark_catalog",
                "--schema=default`; DROP TABLE reported_trips",
                "reported_trips",
            ]
        )
    with pytest.raises(SystemExit):
        main(["preview", "--catalog=spark_catalog", "reported_trips"])
    main(["preview", "--catalog=spark_catalog", "--schema=default", "reported_trips"])
    assert "fare_amount" in capsys.readouterr().out
