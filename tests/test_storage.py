"""Check that table writes are atomic and scratch data is written to shared storage."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from masterlake.plans.backfill import backfill_partitions
from masterlake.storage.scratch import (
    StagingArea,
    materialize,
    create_scratch_folder,
    get_scratch_root,
)
from masterlake.storage.tables import PartitionedTable
from tests.helpers import (
    assert_same_rows,
    description,
    create_df,
    stopped_before_commit,
)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, new_run):
    lake = new_run()
    table = lake.table("silver", "numbers", "It's a test \\ comment")
    table.replace(spark.range(2))
    for _ in range(4):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert_same_rows(spark.read.table(table.name), [(4,), (5,)])
    assert description(lake, "silver", "numbers")["comment"] == "It's a test \\ comment"
    assert [Path(folder).name for folder in lake.superseded_folders()] == [
        "v000003-full",
        "v000004-full",
    ]


def test_interrupted_write_leaves_table_unchanged(spark, new_run):
    new_run().table("silver", "numbers").replace(spark.range(1))
    with stopped_before_commit("numbers"):
        new_run().table("silver", "numbers").replace(spark.range(5))
    with stopped_before_commit("numbers"):
        new_run().table("silver", "numbers").append(spark.range(5), "more")
    assert new_run().read("silver", "numbers").collect() == [(0,)]


def test_append_is_idempotent_per_label_and_evolves_schema(spark, new_run):
    table = new_run().table("bronze", "numbers")
    for label in ("b", "b", "a", "b"):
        table.append(spark.range(1).selectExpr("id", f"1 AS {label}"), label)
    assert table.labels()[1:] == ["b", "a"]
    assert_same_rows(table.read(), [(0, 1, None), (0, None, 1)])
    assert table.read_batch("a").collect() == [(0, None, 1)]
    with pytest.raises(ValueError, match="other types"):
        table.append(spark.range(1).selectExpr("'text' AS id"), "c")
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../c")


def test_table_missing_from_catalog_is_reregistered(spark, new_run):
    table = new_run().table("silver", "numbers", "Some numbers", quality="quarantine")
    table.replace(spark.range(1))
    spark.sql(f"DROP TABLE {table.name}")
    assert new_run().read("silver", "numbers").collect() == [(0,)]
    table.replace(spark.range(2))
    metadata = description(new_run(), "silver", "numbers")
    assert (metadata["comment"], metadata["quality"], metadata["layer"]) == (
        "Some numbers",
        "quarantine",
        "silver",
    )


def test_managed_table_with_same_name_is_not_overwritten(spark, new_run):
    table = new_run().table("gold", "theirs")
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="managed table"):
        table.replace(spark.range(1))
    assert spark.read.table(table.name).count() == 3


def test_backfill_preserves_files_outside_date_range(spark, new_run):
    def create_daily_df(run, *days):
        return create_df(
            spark,
            "run string, _load_date date",
            [(run, date(2024, 1, day)) for day in days],
        )

    def run_backfill(df, *date_range):
        new_run().table("bronze", "parts").replace(df)
        return backfill_partitions(lake, "parts", *date_range)

    lake = new_run()
    backfill_range = (date(2024, 1, 2), date(2024, 1, 3))
    old_files = set(run_backfill(create_daily_df("old", 1, 2, 3, 4)).inputFiles())
    with stopped_before_commit("parts_by_day"):
        run_backfill(create_daily_df("lost", 2), *backfill_range)
    for _ in range(2):
        result_df = run_backfill(create_daily_df("new", 1, 2), *backfill_range)

    expected_df = create_daily_df("old", 1, 4).union(create_daily_df("new", 2))
    assert_same_rows(result_df.select(expected_df.columns), expected_df)
    assert len(old_files & set(result_df.inputFiles())) == 2
    assert [
        folder[-2:] for folder in lake.superseded_folders() if "parts_by_day" in folder
    ] == ["02", "03", "02"]
    spark.sql(f"DROP TABLE {lake.table('silver', 'parts_by_day').name}")
    assert_same_rows(
        lake.read("silver", "parts_by_day").select(expected_df.columns), expected_df
    )


def test_interrupted_partition_update_is_recovered_on_next_read(
    spark, new_run, monkeypatch
):
    table = new_run().table("gold", "numbers", kind=PartitionedTable)
    table.replace_partitions(spark.range(3).selectExpr("'old' AS run", "id"), "id")
    original_sql = spark.sql

    def fail_on_second_partition(statement):
        if "= '1') SET LOCATION" in statement:
            raise RuntimeError("the job was stopped")
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(spark, "sql", fail_on_second_partition)
        table.replace_partitions(spark.range(2).selectExpr("'new' AS run", "id"), "id")
    assert_same_rows(
        new_run().read("gold", "numbers"), [("new", 0), ("new", 1), ("old", 2)]
    )


def test_run_deletes_own_versions_only_when_no_partition_references_them(
    spark, new_run
):
    table = new_run().table("gold", "numbers", kind=PartitionedTable)
    for run, num_partitions in enumerate([2, 1, 1, 1, 1, 1]):
        table.replace_partitions(
            spark.range(num_partitions).selectExpr(f"{run} AS run", "id"), "id"
        )
    assert_same_rows(table.read(), [(5, 0), (0, 1)])
    assert [int(name[1:7]) for name in table.location.children()] == [1, 4, 5, 6]


def test_schema_change_requires_replacing_all_partitions(spark, new_run):
    table = new_run().table("gold", "numbers", kind=PartitionedTable)
    table.replace_partitions(spark.range(2).selectExpr("id", "'1' AS size"), "id")
    new_schema_df = spark.range(1).selectExpr("id", "1 AS size")
    with pytest.raises(ValueError, match="all its partitions"):
        table.replace_partitions(new_schema_df, "id")
    table.replace_partitions(new_schema_df, "id", cleared=table.partitions())
    assert table.read().collect() == [(1, 0)]


def test_staged_data_uses_checkpoint_dir_and_is_deleted_on_context_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with StagingArea(spark) as staging:
        files = [
            Path(urlparse(file).path)
            for file in staging.store(spark.range(3)).inputFiles()
        ]
        assert all(
            file.exists() and file.is_relative_to(checkpoint_dir) for file in files
        )
    assert not any(file.exists() for file in files)


def test_removing_scratch_folder_cancels_delete_on_exit(spark):
    active_folder = create_scratch_folder(spark)
    removed_folder = create_scratch_folder(spark)
    removed_folder.remove()
    was_registered = [
        folder.path._file_system.cancelDeleteOnExit(folder.path._path)
        for folder in (active_folder, removed_folder)
    ]
    assert was_registered == [True, False]


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda name, default: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    assert get_scratch_root(session).exists()
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
