"""Check that a rollback leaves every layer matching a build that excludes the faulty run."""

from contextlib import nullcontext
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from masterlake import TableRules
from masterlake.operators.cleaning import classify
from masterlake.plans.nightly import incremental_refresh
from masterlake.plans.rollback import get_rollback_impact, rollback_run
from masterlake.plans.silver import QUARANTINE, build_silver
from masterlake.sources.datasets import read_table
from masterlake.storage.scratch import StagingArea
from masterlake.storage.tables import superseded_folders
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    create_df,
    stopped_before_commit,
)
from tests.odd_tables import LOAD_TIMES

PARTS_RULES = {"parts": TableRules(key="ID", required="SIZE")}


def parts(spark, *rows):
    """Create a bronze DataFrame from (id, size, load index, run id) tuples."""
    schema = (
        "id string, size string, _ingestion_time timestamp_ntz, _pipeline_run_id string"
    )
    return create_df(
        spark,
        schema,
        [
            (key, size, LOAD_TIMES[load_index], run_id)
            for key, size, load_index, run_id in rows
        ],
    )


@pytest.mark.parametrize(
    "stop",
    [None, ("bronze", "z_date"), ("silver", "z_prfcent"), ("silver", QUARANTINE)],
)
def test_retried_rollback_matches_build_without_the_run(spark, new_run, odd_dir, stop):
    lake = new_run(folders="z_date, z_prfcent")
    tables = {name: read_table(spark, odd_dir, name) for name in lake.settings.tables}
    for name, df in tables.items():
        lake.table("bronze", name).replace(df)
    build_silver(lake)
    with (
        stopped_before_commit(f"{lake.settings.schema(stop[0])}/{stop[1]}")
        if stop
        else nullcontext()
    ):
        rollback_run(lake, "unknown")
    rollback_run(lake, "unknown")

    for name, df in tables.items():
        assert_same_rows(
            lake.read("bronze", name), df.where("_pipeline_run_id != 'unknown'")
        )
        assert_same_rows(
            lake.read("bronze", f"{name}_withdrawn"),
            df.where("_pipeline_run_id = 'unknown'"),
        )
    after_rollback = {
        name: to_multiset(lake.read("silver", name)) for name in (*tables, QUARANTINE)
    }
    build_silver(lake)
    assert after_rollback == {
        name: to_multiset(lake.read("silver", name)) for name in after_rollback
    }


def test_incremental_refresh_reloads_rolled_back_file_only_after_correction(
    new_run, land
):
    def create_run(run_id):
        return new_run(
            rules={"parts": TableRules(columns="id, size", key="ID")},
            folders="parts",
            run_id=run_id,
        )

    def read_silver():
        return (
            create_run("reader")
            .read("silver", "parts")
            .select("ID", "SIZE", "_silver_pipeline_run_id")
        )

    # The file contents are synthetic test data.
    for nightly_run_id, records in {
        "first": "1,a",
        "faulty": "1,x\n2,x\n3,x",
        "third": "2,b",
    }.items():
        land(f"parts/{nightly_run_id}.csv", f"id,size\n{records}")
        incremental_refresh(create_run(nightly_run_id))
    rollback_run(create_run("mend"), "faulty")
    assert_same_rows(
        get_rollback_impact(create_run("mend"), "faulty").drop("table_name"),
        [
            ("1", 1, 0, "KEPT", None),
            ("2", 1, 0, "REPLACED", "SIZE"),
            ("3", 1, 0, "REMOVED", None),
        ],
    )
    assert incremental_refresh(create_run("idle")).collect() == [
        ("parts", 0, 2, 2, 0, 0)
    ]

    land("parts/faulty.csv", "id,size\n3,c")
    incremental_refresh(create_run("resent"))
    assert_same_rows(
        read_silver(), [("1", "a", "first"), ("2", "b", "mend"), ("3", "c", "resent")]
    )


def test_classification_and_impact_report_do_not_rescan_bronze(spark, new_run):
    lake = new_run(rules=PARTS_RULES, folders="parts")
    bronze = lake.table("bronze", "parts")
    bronze.replace(
        parts(
            spark,
            ("1", "x", 0, "faulty"),
            ("1", "a", 1, "sound"),
            ("2", "b", 1, "sound"),
        )
    )
    build_silver(lake)
    with patch("masterlake.plans.rollback.classify", wraps=classify) as classify_spy:
        survivors = rollback_run(lake, "faulty")

    def reads_bronze(df):
        return any(f"{bronze.location.absolute}/" in file for file in df.inputFiles())

    assert reads_bronze(bronze.read())
    assert not reads_bronze(classify_spy.call_args.args[0])
    assert not reads_bronze(get_rollback_impact(lake, "faulty", survivors))


def test_bronze_rewrite_stores_affected_rows_in_separate_files(either_session, new_run):
    lake = new_run(either_session, PARTS_RULES, folders="parts")
    bronze = lake.table("bronze", "parts")
    original_conf = either_session.conf.getAll
    # The blank, padded and duplicate rows are synthetic test data.
    good_run_df = parts(
        either_session,
        *[(key, "a", 1, "sound") for key in (None, " 1", " 1", "", "2", "2")],
    )
    bronze.replace(
        good_run_df.union(
            parts(either_session, ("1", "x", 0, "faulty"), (None, "x", 0, "faulty"))
        ).coalesce(1)
    )
    build_silver(lake)
    with patch.object(
        StagingArea,
        "store_and_count",
        autospec=True,
        side_effect=StagingArea.store_and_count,
    ) as store_spy:
        rollback_run(lake, "faulty")

    files = [
        file.removeprefix("file://")
        for file in store_spy.call_args.args[1].inputFiles()
    ]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in files
            if bronze.location.absolute in file
        )
        == 3
    )
    assert_same_rows(bronze.read(), good_run_df)
    assert len(superseded_folders(bronze.location)) == 1
    assert either_session.conf.getAll == original_conf


def test_rollback_of_all_rows_preserves_schema(spark, new_run):
    lake = new_run(rules=PARTS_RULES, folders="parts")
    df = parts(spark, ("1", "x", 0, "faulty"))
    lake.table("bronze", "parts").replace(df)
    rollback_run(lake, "faulty")
    spark.sql(f"DROP TABLE {lake.table('bronze', 'parts').name}")
    remaining_df = lake.read("bronze", "parts")
    assert remaining_df.dtypes == df.dtypes and remaining_df.isEmpty()


def test_impact_on_edge_case_rows_matches_with_and_without_survivors(
    either_session, new_run
):
    lake = new_run(either_session, PARTS_RULES, folders="parts")
    # The blank, padded and duplicate rows are synthetic test data.
    faulty_run = [
        (None, "x"),
        (" ", "x"),
        ("copy", "a"),
        ("copy", "a"),
        ("next", "x"),
        ("bad", None),
        ("only", "x"),
    ]
    good_run = [
        (None, "a"),
        ("copy", "a"),
        ("copy", "a"),
        (" next ", "b"),
        ("bad", ""),
        ("only", None),
        ("other", "a"),
    ]
    rows = [(*row, 1, "faulty") for row in faulty_run] + [
        (*row, 2, "sound") for row in good_run
    ]
    rows += [
        ("early", "z", 0, None),
        ("early", "a", 1, "faulty"),
        ("next", "a", 3, "sound"),
    ]
    lake.table("bronze", "parts").replace(parts(either_session, *rows))
    build_silver(lake)

    survivors = rollback_run(lake, "faulty")
    expected = [
        ("copy", 2, 1, "KEPT", None),
        ("early", 1, 0, "KEPT", None),
        ("next", 1, 1, "REPLACED", "SIZE"),
        ("bad", 1, 1, "ABSENT", None),
        ("only", 1, 1, "REMOVED", None),
    ]
    for survivors_arg in (survivors, None, rollback_run(lake, "faulty")):
        assert_same_rows(
            get_rollback_impact(lake, "faulty", survivors_arg).drop("table_name"),
            expected,
        )
    expected_silver = [
        (None, "a"),
        ("copy", "a"),
        ("early", "z"),
        ("next", "b"),
        ("other", "a"),
    ]
    assert_same_rows(lake.read("silver", "parts").select("ID", "SIZE"), expected_silver)


def test_impact_includes_earlier_rollback_of_same_run_id(spark, new_run):
    lake = new_run(rules=PARTS_RULES, folders="parts")
    for key in "12":
        lake.table("bronze", "parts").append(
            parts(spark, (key, "x", 0, "faulty"), (key, "a", 1, "sound")), key
        )
        survivors = rollback_run(lake, "faulty")
    impact_df = get_rollback_impact(lake, "faulty", survivors)
    assert_same_rows(
        impact_df.select("business_key", "outcome"),
        [("1", "REPLACED"), ("2", "REPLACED")],
    )
