"""Tests for ingesting on-disk files from a landing folder into bronze. File contents are synthetic."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from masterlake import TableRules
from masterlake.audits.bronze import account_for_files
from masterlake.audits.landing import summarize_landing_folders, ragged_records
from masterlake.plans.bronze import RejectedFilesError, append_new_files, load_bronze
from masterlake.plans.json_extracts import load_json_extracts
from masterlake.plans.nightly import full_refresh
from masterlake.queries.loading import bronze_inferred_types_load
from masterlake.queries.statements import load_sql_statements
from masterlake.sources import csv_files
from masterlake.sources.landing import SPLIT_BYTES_CONF, Landing, open_landing_zone
from tests.helpers import (
    assert_same_rows,
    description,
    connect_duckdb,
    create_df,
    stopped_before_commit,
)
from tests.odd_tables import BYTE_ORDER_MARK

RULES = dict.fromkeys(
    ["parts", "tools"], TableRules(columns="part_id, name", key="PART_ID")
)


def read_bronze_columns(lake, *columns, table="parts"):
    return lake.read("bronze", table).select(*columns)


def test_detects_delimiter_and_column_order_per_file(new_run, land):
    land(
        "Parts/a.csv",
        f'{BYTE_ORDER_MARK}Part Id;Name\r\n007;"a;b,c,d,e"\r\n\r\n 8 \r\n9;x;surplus',
    )
    land("Parts/b 1+1%.CSV", '\nNAME\tpart-id\r""\t007\r')
    land("Parts/header only.csv", "name|part_id")
    for ignored_file in ("_SUCCESS", "c.csv.tmp", "archive/d.csv"):
        land(f"Parts/{ignored_file}", "part_id,name\n1,ignored")
    lake = new_run(rules=RULES, folders="Parts, tools", run_id="night 1")
    for _ in range(2):
        load_bronze(lake)

    parts_df = lake.read("bronze", "parts")
    assert_same_rows(
        parts_df.selectExpr(
            "part_id",
            "name",
            "substring_index(_source_file, '/', -1)",
            "_delimiter_used",
        ),
        [
            ("007", "a;b,c,d,e", "a.csv", ";"),
            (" 8 ", None, "a.csv", ";"),
            ("9", "x", "a.csv", ";"),
            ("007", None, "b 1+1%.CSV", "\t"),
        ],
    )
    [audit_row] = (
        parts_df.select(
            "_ingestion_time", "_load_date", "_pipeline_run_id", "_source_folder"
        )
        .distinct()
        .collect()
    )
    assert audit_row[1:] == (audit_row[0].date(), "night 1", "Parts")
    assert (
        description(lake, "bronze", "parts").items()
        >= {"quality": "bronze", "layer": "bronze"}.items()
    )
    missing_folder_df = lake.read("bronze", "tools")
    assert missing_folder_df.columns == parts_df.columns and missing_folder_df.isEmpty()


def test_schema_mismatch_rejects_entire_file(new_run, land, caplog):
    land("parts/good.csv", "part_id,name\n1,a")
    land("parts/renamed.csv", "part_id,title,Title\n2,b,c")
    with pytest.raises(
        RejectedFilesError,
        match=r"renamed.csv: missing \['NAME'\], extra \['TITLE'\], repeated \['TIT",
    ):
        load_bronze(new_run(rules=RULES, folders="parts", strict=True))
    lake = new_run(rules=RULES, folders="parts")
    assert not lake.table("bronze", "parts").exists()

    load_bronze(lake)
    assert "renamed.csv" in caplog.text
    assert_same_rows(
        account_for_files(lake).select("status", "row_count"),
        [("LOADED", 1), ("REFUSED", 0)],
    )


def test_missing_landing_zone_raises_instead_of_truncating_tables(new_run, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_bronze(new_run(folders="parts", landing_path=str(tmp_path / "unmounted")))


def test_large_files_are_read_in_splits(spark, new_run, land):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_CONF, "100000")
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    records = [(str(n), f"é|{n}" * 600) for n in range(2000)] + [("part_id", "name")]
    lines = "".join(f'"{name}"|{part_id}\r\n' for part_id, name in records)
    land("parts/long.csv", f'{BYTE_ORDER_MARK} \r\n\r\n"name"|part_id\r\n{lines}')
    land("parts/short.csv", "part_id,name\n1,short")
    lake = new_run(session, RULES, folders="parts")
    load_bronze(lake)
    assert_same_rows(
        read_bronze_columns(lake, "part_id", "name"), [*records, ("1", "short")]
    )
    assert len(lake.read("bronze", "parts").inputFiles()) >= min(
        6, spark.sparkContext.defaultParallelism
    )


def test_repartitioning_large_file_preserves_line_numbers(spark, new_run, land):
    record = "1," + "2" * (csv_files.LARGE_FILE_BYTES // 2500)
    files = {
        "parts/large.csv": "a,b\n" + f"{record}\n" * 2500 + "\n3\n",
        "parts/small.csv": "a,b\n1,2,",
    }
    files_df = create_df(
        spark,
        "landing_files",
        [(str(land(*file)), "parts", None, file[1]) for file in files.items()],
    )
    lake = new_run(folders="parts")
    for ragged_df in map(
        ragged_records, (open_landing_zone(spark, lake.settings), Landing(files_df))
    ):
        assert_same_rows(
            ragged_df.select("line_number", "found_fields", "raw_line"),
            [(2503, 1, "3"), (2, 3, "1,2,")],
        )
    load_bronze(lake)
    assert dict(lake.read("bronze", "parts").groupBy("a").count().collect()) == {
        "1": 2501,
        "3": 1,
    }


def test_incremental_load_ingests_files_exactly_once_across_restarts(new_run, land):
    def run_incremental_load(run_id, **options):
        lake = new_run(rules=RULES, folders="parts, tools", run_id=run_id)
        append_new_files(lake, **options)
        return lake

    os.utime(land("parts/early.csv", "part_id,name\n1,a"), (0, 0))
    os.utime(land("parts/wrong.csv", "part_id,title\n3,c"), (0, 0))
    land("parts/late.csv", "part_id,name\n2,b")
    land("tools/late.csv", "part_id,name\n9,z")
    run_incremental_load("first", arrived_before=datetime(2000, 1, 1))
    with stopped_before_commit("parts"):
        run_incremental_load("stopped")
    land("parts/wrong.csv", "part_id,name\n3,c")
    land("parts/early.csv", "part_id,name\n1,rewritten")
    run_incremental_load("restarted")
    lake = run_incremental_load("idle")

    columns = ("name", "_pipeline_run_id")
    assert_same_rows(
        read_bronze_columns(lake, *columns),
        [("a", "first"), ("b", "restarted"), ("c", "restarted")],
    )
    assert_same_rows(
        read_bronze_columns(lake, *columns, table="tools"), [("z", "stopped")]
    )
    assert_same_rows(
        account_for_files(lake).select("status", "row_count"), [("LOADED", 1)] * 4
    )


def test_inferred_types_are_widened_across_files(new_run, land):
    land("parts/a.csv", "code,size,seen,ok,note\n007,1,2024-01-05,true, x ")
    land("parts/b.csv", "size;code;seen;ok\n 1.5 ;2147483648;2024-01-05 10:00:00;FALSE")
    lake = new_run(folders="parts", infer_types=True)
    load_bronze(lake)
    parts_df = read_bronze_columns(lake, "code", "size", "seen", "ok", "note")
    assert [dtype for _, dtype in parts_df.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "boolean",
        "string",
    ]
    expected = [
        (7, 1.0, datetime(2024, 1, 5), True, " x "),
        (2**31, 1.5, datetime(2024, 1, 5, 10), False, None),
    ]
    assert_same_rows(parts_df, expected)
    with pytest.raises(ValueError, match="full load"):
        append_new_files(lake)


@pytest.mark.parametrize(
    ("values", "kind", "parse"),
    [
        (
            ["12345678901234567890", "12345678901234567891", "7"],
            "decimal(38,0)",
            Decimal,
        ),
        (
            ["123456789012345678", "123456789012345679", "1.5"],
            "decimal(38,10)",
            Decimal,
        ),
        (["123456789012345678", "123456789012345679", "1e3"], "string", str),
        (["1" * 40, "1" * 39 + "2", "7"], "string", str),
        (["0.12345678901234567891", "0.12345678901234567892", "1e999"], "string", str),
        (["123456789012345", "-0.00025", "1.50E+3"], "double", float),
    ],
)
def test_type_inference_preserves_precision_of_long_ids(
    new_run, land, values, kind, parse
):
    land("parts/a.csv", "\n".join(["id", *values[:2]]))
    land("parts/b.csv", f"id\n{values[2]}")
    lake = new_run(
        rules={"parts": TableRules(key="ID")}, folders="parts", infer_types=True
    )
    full_refresh(lake)
    silver_df = lake.read("silver", "parts").select("ID")
    assert silver_df.dtypes == [("ID", kind)]
    assert_same_rows(silver_df, [(parse(value),) for value in values])


def test_type_inference_preserves_row_counts_for_dirty_files(spark, odd_dir):
    columns = bronze_inferred_types_load(spark, odd_dir).collect()
    with connect_duckdb(odd_dir) as connection:
        expected_counts = (
            connection.sql(load_sql_statements()["nightly_full_refresh"])
            .select("table_name, bronze_rows")
            .fetchall()
        )
    assert {(column.table_name, column.row_count) for column in columns} == set(
        expected_counts
    )


def test_json_field_types_are_inferred_from_values(new_run, land):
    land(
        "parts/a.json",
        '[{"id": "007", "price": 3, "pack": 6, "tags": ["x"]},\n {"blocked": true}]',
    )
    land("parts/b.JSON", '[{"price": 1.5, "id": null}]')
    land("parts/cut off.json", '[{"id": "8"}, {"id"')
    lake = new_run()
    parts_df = load_json_extracts(lake, "parts")
    expected_types = {
        "blocked": "boolean",
        "id": "string",
        "pack": "bigint",
        "price": "double",
        "tags": "string",
    }
    assert dict(parts_df.dtypes[1:]) == expected_types
    assert_same_rows(
        parts_df.select("id", "price", "tags"),
        [("007", 3.0, '["x"]'), (None, None, None), (None, 1.5, None)],
    )
    [unreadable_file] = lake.read("bronze", "parts_json_unreadable").collect()
    assert unreadable_file.file_path.endswith("cut off.json")


def test_json_fields_differing_only_in_case_map_to_separate_columns(new_run, land):
    land("parts/a.json", '[{"ID": "upper", "id": "lower", "source_file": "theirs"}]')
    parts_df = load_json_extracts(new_run(), "parts").drop("source_file")
    assert parts_df.first().asDict() == {
        "id": "lower",
        "ID_": "upper",
        "source_file_": "theirs",
    }


def test_folder_without_json_files_yields_empty_table(new_run, land):
    land("parts/a.csv", "id")
    assert load_json_extracts(new_run(), "parts").isEmpty()


def test_summarizes_landing_folders_on_disk(new_run, land):
    land("Z-Plant (old)/a.csv", "é")
    land("parts/archive/notes.txt", "notes")
    lake = new_run()
    assert_same_rows(
        summarize_landing_folders(
            open_landing_zone(lake.spark, lake.settings), ["parts"]
        ).drop("newest_csv_at"),
        [
            ("Z-Plant (old)", "z_plant_old_", False, 1, 0, 2),
            ("parts/archive", "parts_archive", False, 0, 1, 0),
            ("parts", "parts", True, 0, 0, 0),
        ],
    )
