"""Check that files on disk, with any name and read in tiny splits, match the same files stored as table rows."""

import os

import pytest
from pyspark.sql import functions as F

from masterlake import TableRules
from masterlake.audits.bronze import reconcile_landing
from masterlake.plans.bronze import append_new_files, load_bronze
from masterlake.plans.landing_log import get_latest_file_states
from masterlake.reports import REPORTS
from masterlake.rules import DIMENSIONS
from masterlake.sources import landing
from masterlake.sources.datasets import table_path
from masterlake.streaming.bronze import ingest_files
from tests.helpers import assert_same_rows
from tests.odd_tables import generate_edge_case_tables

RULES = {"parts": TableRules(columns="id")}
# The file contents are synthetic test data.
FILES = {"a.csv": "id\n1", "_b.csv": "id\n2", ".c.csv": "id\n3", "empty.csv": ""}
FILES["long é%.csv"] = "id\r\n" + "4\r\n" * 1335


@pytest.fixture(scope="module")
def cutting(spark):
    session = spark.newSession()
    session.conf.set(landing.SPLIT_BYTES_CONF, "97")
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "97")
    return session


@pytest.mark.parametrize(
    "report",
    """landing_inventory delimiter_audit header_name_mapping schema_drift drifted_column_matching ragged_records
    redelivered_files csv_type_inference landing_reconciliation""".split(),
)
def test_report_is_independent_of_landing_format(
    cutting, new_run, land, odd_dir, report
):
    for path, _, arrival_time, content in generate_edge_case_tables(seed=1)[
        "landing_files"
    ]:
        epoch_seconds = (
            arrival_time - arrival_time.replace(1970, 1, 1, 0, 0, 0, 0)
        ).total_seconds()
        os.utime(
            land(path.removeprefix("landing/"), content), (epoch_seconds, epoch_seconds)
        )
    parquet_settings = {
        "landing_format": "parquet",
        "landing_path": table_path(odd_dir, "landing_files"),
    }
    parquet_lake = new_run(folders=list(DIMENSIONS), **parquet_settings)
    report_df = REPORTS[report](new_run(cutting, folders=list(DIMENSIONS)))
    relative_paths = {
        name: F.regexp_replace(name, ".*/(?=landing/)", "")
        for name in report_df.columns
        if name.endswith("_path")
    }
    assert_same_rows(
        report_df.withColumns(relative_paths), REPORTS[report](parquet_lake)
    )


@pytest.mark.parametrize("load", [load_bronze, append_new_files, ingest_files])
def test_files_are_ingested_regardless_of_name_or_size(cutting, new_run, land, load):
    for name, content in FILES.items():
        land(f"parts/{name}", content)
    lake = new_run(cutting, RULES, folders="parts", strict=True)
    for _ in range(2):
        load(lake)
    assert dict(lake.read("bronze", "parts").groupBy("id").count().collect()) == {
        "1": 1,
        "2": 1,
        "3": 1,
        "4": 1335,
    }
    log_df = get_latest_file_states(lake).selectExpr(
        "substring_index(file_path, '/', -1)", "size_bytes", "status"
    )
    assert_same_rows(
        log_df,
        [
            (name, len(content), "LOADED" if content else "EMPTY")
            for name, content in FILES.items()
        ],
    )


def test_inventory_does_not_read_file_contents(new_run, land, monkeypatch):
    land("parts/a.csv", "id\n1")
    monkeypatch.delattr(landing, "read_ranges")
    assert REPORTS["landing_inventory"](new_run(folders="parts")).first().csv_bytes == 4


def test_reconciliation_detects_records_missing_from_bronze(cutting, new_run, land):
    for name, content in (
        FILES | {"_SUCCESS": "", "wrong.csv": "code\n1", "archive/old.csv": "id\n9"}
    ).items():
        land(f"parts/{name}", content)
    lake = new_run(cutting, RULES, folders="parts")
    load_bronze(lake)
    land("parts/_late.csv", "id\n5\n5")
    land("parts/a.csv", "id\n1\n6")
    result_df = reconcile_landing(lake).selectExpr(
        "substring_index(file_path, '/', -1)", "* EXCEPT (file_path, folder)"
    )
    assert_same_rows(
        result_df,
        [
            ("a.csv", 6, 2, 1, "MISSING"),
            ("_late.csv", 6, 2, 0, "MISSING"),
            ("_b.csv", 4, 1, 1, "MATCHED"),
            (".c.csv", 4, 1, 1, "MATCHED"),
            ("long é%.csv", 4009, 1335, 1335, "MATCHED"),
            ("empty.csv", 0, 0, 0, "EMPTY"),
            ("wrong.csv", 6, 1, 0, "REFUSED"),
            ("_SUCCESS", 0, 0, 0, "IGNORED"),
        ],
    )
