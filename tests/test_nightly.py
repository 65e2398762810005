"""End-to-end tests for the nightly job, from files on disk to silver and quarantine, using synthetic data."""

import json

import pytest

from masterlake import TableRules
from masterlake.plans.bronze import load_bronze
from masterlake.plans.nightly import full_refresh, incremental_refresh
from masterlake.plans.silver import build_silver, extend_silver, reconcile
from tests.helpers import (
    assert_same_rows,
    description,
    create_df,
    stopped_before_commit,
)

RULES = {
    "parts": TableRules(
        columns="id, size", key="ID", required="ID, SIZE", casts={"SIZE": "int"}
    )
}


def test_rerun_after_interruption_does_not_lose_or_duplicate_rows(new_run, land):
    land("parts/a.csv", "Id;Size\n1;10\n1;9\n2;x\n;3")
    lake = new_run(rules=RULES, folders="parts, nothing yet", run_id="night")
    with stopped_before_commit("parts"):
        full_refresh(lake)
    assert not lake.table("silver", "quarantine").exists()
    with stopped_before_commit("quarantine"):
        full_refresh(lake)

    assert_same_rows(
        full_refresh(lake), [("parts", 0, 4, 1, 2, 1), ("nothing_yet", 0, 0, 0, 0, 0)]
    )
    [row] = lake.read("silver", "parts").collect()
    assert row == ("1", 9, row["_silver_process_time"], "night", "parts")
    assert_same_rows(
        lake.read("silver", "quarantine").drop(
            "_quarantine_time", "_silver_pipeline_run_id"
        ),
        [
            ("1", 10, "DUPLICATE", "DUPLICATE_RECORD_FOUND", None, "parts"),
            (
                "2",
                None,
                "BAD_RECORD",
                "MANDATORY_COLUMNS_MISSING_OR_BLANK",
                "SIZE",
                "parts",
            ),
            (
                None,
                3,
                "BAD_RECORD",
                "MANDATORY_COLUMNS_MISSING_OR_BLANK",
                "ID",
                "parts",
            ),
        ],
    )
    for name, quality in {"parts": "silver", "quarantine": "quarantine"}.items():
        metadata = description(lake, "silver", name)
        assert (metadata["quality"], metadata["layer"]) == (quality, "silver")
        assert metadata["comment"] and metadata["source"] and metadata["project"]


def test_incremental_refresh_keeps_earliest_duplicate_and_full_refresh_keeps_smallest(
    new_run, land
):
    for run_index, size in enumerate((5, 3)):
        land(f"parts/{run_index}.csv", f"id,size\n1,{size}")
        counts = incremental_refresh(new_run(rules=RULES, folders="parts")).collect()
    assert new_run().read("silver", "parts").first().SIZE == 5
    assert full_refresh(new_run(rules=RULES, folders="parts")).collect() == counts
    assert new_run().read("silver", "parts").first().SIZE == 3


def test_incremental_refresh_matches_full_refresh_for_increasing_values(new_run, land):
    def make_lake(run_id):
        return new_run(rules=RULES, folders="parts, plants", run_id=run_id)

    def collect_silver_rows():
        audit_columns = (
            "_silver_process_time",
            "_quarantine_time",
            "_silver_pipeline_run_id",
        )
        dfs = [
            make_lake("reader").read("silver", name).drop(*audit_columns)
            for name in ("parts", "plants", "quarantine")
        ]
        return [sorted(row.asDict().items()) for df in dfs for row in df.collect()]

    land("parts/1.csv", "id,size\n1,5\n2,x")
    land("plants/1.csv", "size\nlarge\nlarge")
    incremental_refresh(make_lake("first"))
    land("parts/2.csv", "id,size\n1,6\n2,7\n2,8\n,9")
    land("plants/2.csv", "size,town\nlarge,\nlarge,Ulm")
    with stopped_before_commit(f"{make_lake('any').settings.silver_schema}/parts"):
        incremental_refresh(make_lake("stopped"))
    land("parts/3.csv", "id,size\n2,9\n3,1")
    counts = incremental_refresh(make_lake("third")).collect()
    incremental_rows = collect_silver_rows()

    run_ids_df = (
        make_lake("reader")
        .read("silver", "parts")
        .select("ID", "_silver_pipeline_run_id")
    )
    assert dict(run_ids_df.collect()) == {"1": "first", "2": "third", "3": "third"}
    assert_same_rows(counts, full_refresh(make_lake("full")))
    assert_same_rows(incremental_rows, collect_silver_rows())


def test_silver_is_rebuilt_when_bronze_or_rules_are_replaced(new_run, land, tmp_path):
    land("plants/a.csv", "code,name\n1,a\n1,b")
    lake = new_run(folders="plants")
    for _ in range(2):
        load_bronze(lake)
        extend_silver(lake)
    assert reconcile(lake).collect() == [("plants", 2, 2, 0, 0)]

    (tmp_path / "rules.json").write_text(json.dumps({"plants": {"key": "CODE"}}))
    lake = new_run(folders="plants", rules_path=str(tmp_path / "rules.json"))
    extend_silver(lake)
    assert reconcile(lake).collect() == [("plants", 2, 1, 0, 1)]


def test_column_name_collision_fails_silver_build_before_any_write(spark, new_run):
    lake = new_run(folders="good, clash")
    lake.table("bronze", "good").replace(create_df(spark, "a string", [("1",)]))
    lake.table("bronze", "clash").replace(
        create_df(spark, "`col a` string, col_a string", [("1", "2")])
    )
    with pytest.raises(ValueError, match="cannot clean clash: .*'col a' -> 'COL_A'"):
        build_silver(lake)
    assert not lake.table("silver", "good").exists()


def test_quarantine_is_empty_when_no_folders_are_configured(new_run):
    lake = new_run(folders=" , ")
    assert full_refresh(lake).isEmpty()
    assert lake.read("silver", "quarantine").isEmpty()
