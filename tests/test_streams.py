"""Check that streams match batch results when fed dirty data in three deliveries and interrupted during the second."""

import json
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from masterlake import TableRules
from masterlake.operators import cleaning
from masterlake.plans.bronze import append_new_files, load_bronze
from masterlake.queries.statements import load_sql_statements
from masterlake.queries.streams import stream_silver_material
from masterlake.rules import DIMENSIONS
from masterlake.sources.datasets import read_table, stream_table
from masterlake.storage.scratch import StagingArea
from masterlake.streaming import totals
from masterlake.streaming.bronze import read_bronze_stream, ingest_files
from masterlake.streaming.silver import (
    deduplicate_stream,
    upsert_latest_records,
    read_latest_records,
)
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    stopped_before_commit,
    get_parquet_file_sizes,
)
from tests.odd_tables import (
    LOAD_TIMES,
    bronze_row,
    generate_edge_case_tables,
    write_rows,
)


@pytest.fixture
def arrivals(tmp_path):
    """Return the directory that holds the streaming source tables."""
    return str(tmp_path / "arrivals")


@pytest.fixture
def run_with_a_stop(tmp_path):
    def write_batch(batch_index):
        for table, rows in generate_edge_case_tables(seed=1).items():
            write_rows(
                tmp_path / "arrivals" / f"{table}.parquet" / f"{batch_index}.parquet",
                table,
                rows[batch_index::3],
            )

    def run_with_interruption(start_stream, failing_table):
        write_batch(0)
        start_stream()
        write_batch(1)
        with stopped_before_commit(failing_table):
            start_stream()
        write_batch(2)
        start_stream()

    return run_with_interruption


@pytest.fixture
def batch_result(odd_dir):
    with connect_duckdb(odd_dir) as connection:
        yield lambda query_name: connection.sql(
            load_sql_statements()[query_name]
        ).fetchall()


@pytest.mark.parametrize("compact_after", [200, 1])
def test_new_files_are_ingested_exactly_once(
    new_run, arrivals, run_with_a_stop, batch_result, compact_after
):
    landing_path = f"{arrivals}/landing_files.parquet"
    settings = {
        "folders": "z_prfcent",
        "landing_format": "parquet",
        "landing_path": landing_path,
    }
    run_with_a_stop(
        lambda: ingest_files(new_run(**settings, compact_after=compact_after)),
        "z_prfcent",
    )
    assert len(new_run().table("bronze", "landing_log").labels()) <= compact_after + 1
    bronze_df = (
        new_run()
        .read("bronze", "z_prfcent")
        .drop("_ingestion_time", "_load_date", "_pipeline_run_id")
    )
    assert_same_rows(bronze_df, batch_result("stream_bronze_ingest"))


@pytest.mark.parametrize("compact_after", [200, 1])
def test_rows_reach_silver_or_quarantine_exactly_once(
    spark, new_run, arrivals, run_with_a_stop, compact_after
):
    name = "z_material"
    lake = new_run(compact_after=compact_after)
    run_with_a_stop(
        lambda: deduplicate_stream(lake, name, stream_table(spark, arrivals, name)),
        name,
    )
    assert len(lake.table("silver", name).labels()) <= compact_after

    expected_df = cleaning.classify(read_table(spark, arrivals, name), DIMENSIONS[name])
    silver_df = new_run().read("silver", name)
    quarantine_df = new_run().read("silver", f"{name}_quarantine")
    result_df = silver_df.unionByName(quarantine_df, allowMissingColumns=True).fillna(
        {"_quarantine_type": cleaning.UNIQUE}
    )
    assert_same_rows(
        result_df.select("MATERIAL_ID", "_quarantine_type"),
        expected_df.select("MATERIAL_ID", "_row_class"),
    )
    assert_same_rows(
        result_df.select(expected_df.columns[:-1]), expected_df.drop("_row_class")
    )


def test_stream_silver_material_keeps_one_intact_valid_row_per_material(spark, odd_dir):
    silver_df = stream_silver_material(spark, odd_dir)
    valid_df = cleaning.get_valid_rows(
        read_table(spark, odd_dir, "z_material"), DIMENSIONS["z_material"]
    )
    assert_same_rows(
        silver_df.select("MATERIAL_ID"), valid_df.select("MATERIAL_ID").distinct()
    )
    assert (
        set()
        < set(to_multiset(silver_df))
        < set(
            to_multiset(
                valid_df.selectExpr(*cleaning.data_columns(valid_df), "'z_material'")
            )
        )
    )


@pytest.mark.parametrize("table_existed", [False, True])
def test_batch_reads_existing_keys_only_if_table_predates_stream(
    spark, new_run, arrivals, table_existed
):
    def ingest_batch(filename, *codes):
        rows = [bronze_row("z_prfcent", profit_center_cd=code) for code in codes]
        write_rows(Path(arrivals) / "z_prfcent.parquet" / filename, "z_prfcent", rows)
        lake = new_run(checkpoint_path=checkpoint_path)
        deduplicate_stream(
            lake, "z_prfcent", stream_table(spark, arrivals, "z_prfcent")
        )

    checkpoint_path = f"{arrivals}-checkpoints"
    ingest_batch("first.parquet", "a", "b")
    if table_existed:
        arrivals, checkpoint_path = f"{arrivals}-2", f"{checkpoint_path}-2"
    else:
        for file in get_parquet_file_sizes(new_run().table("silver", "z_prfcent")):
            file.write_text("Deliberately corrupted for the test: reading this fails.")
    ingest_batch("second.parquet", "b", "c")
    assert new_run().read("silver", "z_prfcent_quarantine").select(
        "PROFIT_CENTER_CD"
    ).collect() == [("b",)]


@pytest.fixture
def deliver_centers(spark, arrivals):
    """Return a function that writes a file with the given profit center codes and streams it into silver."""

    def ingest_batch(lake, filename, *codes):
        rows = [bronze_row("z_prfcent", profit_center_cd=code) for code in codes]
        write_rows(Path(arrivals) / "z_prfcent.parquet" / filename, "z_prfcent", rows)
        deduplicate_stream(
            lake, "z_prfcent", stream_table(spark, arrivals, "z_prfcent")
        )

    return ingest_batch


def test_staged_batch_is_not_recounted_or_scanned_for_existing_keys(
    spark, new_run, deliver_centers, capsys
):
    def classify_and_explain(*args, **kwargs):
        classified_df = cleaning.classify(*args, **kwargs)
        classified_df.explain("formatted")
        return classified_df

    count_patch = patch.object(
        type(spark.range(0)),
        "count",
        side_effect=AssertionError("the batch is counted again"),
    )
    with count_patch, patch("masterlake.plans.silver.classify", classify_and_explain):
        deliver_centers(new_run(), "first.parquet", "a", "b")
        assert capsys.readouterr().out.count("ReadSchema") == 1
        deliver_centers(new_run(), "second.parquet", "b", "c")
        assert (
            "PushedFilters: [IsNotNull(is_key), EqualTo(is_key,true)]"
            in capsys.readouterr().out
        )


def test_staged_batch_is_partitioned_by_row_class_for_silver_and_quarantine(
    new_run, deliver_centers
):
    original_store = StagingArea.store
    partition_counts = {}

    def store_and_record_counts(staging, df, partition_by=None):
        staged_df = original_store(staging, df, partition_by)
        if partition_by:
            assert (
                int(
                    df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
                )
                > 3
            )
            for file in (
                Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()
            ):
                partition_counts[file.parent.name] = (
                    partition_counts.get(file.parent.name, 0)
                    + pq.read_metadata(file).num_rows
                )
        return staged_df

    # The blank and duplicate codes are synthetic test data.
    with patch.object(StagingArea, "store", store_and_record_counts):
        deliver_centers(new_run(), "first.parquet", "a", "a", "b", None, "", " ")
    assert partition_counts == {
        "_row_class=UNIQUE": 2,
        "_row_class=DUPLICATE": 1,
        "_row_class=BAD_RECORD": 3,
    }
    assert_same_rows(
        new_run().read("silver", "z_prfcent").select("PROFIT_CENTER_CD"), zip("ab")
    )
    quarantine_df = new_run().read("silver", "z_prfcent_quarantine")
    assert_same_rows(quarantine_df.select("PROFIT_CENTER_CD"), zip(["a", None, "", ""]))


@pytest.mark.parametrize(
    ("required", "kept"),
    [
        ("", [None, "", "a", "b"]),
        ("PROFIT_CENTER_CD", ["a", "b"]),
        ("ABSENT_COLUMN", []),
    ],
)
def test_blank_and_duplicate_keys_are_routed_once_across_batches(
    new_run, deliver_centers, required, kept
):
    lake = new_run(
        rules={"z_prfcent": TableRules(key="PROFIT_CENTER_CD", required=required)}
    )
    # The blank, padded and duplicate codes are synthetic test data.
    for name, codes in {
        "first": [None, " ", "a", "a"],
        "empty": [],
        "last": [None, "", " a", "b"],
    }.items():
        deliver_centers(lake, f"{name}.parquet", *codes)
    silver_df = lake.read("silver", "z_prfcent").select("PROFIT_CENTER_CD")
    quarantine_df = lake.read("silver", "z_prfcent_quarantine").select(
        "PROFIT_CENTER_CD"
    )
    assert_same_rows(silver_df, zip(kept))
    assert_same_rows(
        silver_df.union(quarantine_df), zip([None, None, "", "", "a", "a", "a", "b"])
    )


@pytest.mark.parametrize("compact_after", [200, 1])
def test_upsert_keeps_latest_record_in_any_arrival_order(
    spark, new_run, arrivals, run_with_a_stop, batch_result, compact_after
):
    name = "z_prfcent"
    lake = new_run(compact_after=compact_after)
    quarantine_name = f"{name}_current_quarantine"
    run_with_a_stop(
        lambda: upsert_latest_records(lake, name, stream_table(spark, arrivals, name)),
        quarantine_name,
    )
    assert len(lake.table("silver", f"{name}_current").labels()) <= compact_after
    latest_df = read_latest_records(new_run(), name)
    assert_same_rows(latest_df, batch_result("stream_profit_center_upsert"))
    invalid_df = cleaning.get_invalid_rows(
        read_table(spark, arrivals, name), DIMENSIONS[name]
    )
    assert new_run().read("silver", quarantine_name).count() == invalid_df.count() > 0


def test_rejections_are_counted_exactly_once(
    spark, new_run, arrivals, run_with_a_stop, batch_result
):
    def start_stream():
        totals.count_rejections(
            new_run(),
            {name: stream_table(spark, arrivals, name) for name in DIMENSIONS},
        )

    run_with_a_stop(start_stream, totals.REJECTION_COUNTS)
    counts_df = new_run().read("gold", totals.REJECTION_COUNTS).drop("_month")
    assert_same_rows(counts_df, batch_result("stream_quarantine_counts"))


def test_late_trips_are_aggregated_by_event_hour(
    spark, new_run, arrivals, run_with_a_stop, batch_result
):
    def start_stream():
        totals.aggregate_hourly_fares(
            new_run(), stream_table(spark, arrivals, "taxi_trips")
        )

    run_with_a_stop(start_stream, totals.HOURLY_FARES)
    assert_same_rows(
        new_run().read("gold", totals.HOURLY_FARES).drop("_month"),
        batch_result("stream_zone_fares"),
    )


def test_batch_rewrites_only_affected_month_partitions(spark, new_run, arrivals):
    def ingest_batch(filename, *months):
        trips = [(datetime(2024, month, 1), None, 1.0, 10.0, 7, 7) for month in months]
        write_rows(
            Path(arrivals) / "taxi_trips.parquet" / filename, "taxi_trips", trips
        )
        totals.aggregate_hourly_fares(
            new_run(), stream_table(spark, arrivals, "taxi_trips")
        )
        fares_df = new_run().read("gold", totals.HOURLY_FARES)
        return set(
            fares_df.select("_month", "trip_count", "_metadata.file_path").collect()
        )

    before = ingest_batch("first.parquet", 1, 2, 3)
    after = ingest_batch("late.parquet", 2)
    assert sorted(row[:2] for row in before & after) == [(202401, 1), (202403, 1)]
    assert [row[:2] for row in after - before] == [(202402, 2)]


def test_small_upsert_of_scattered_keys_has_low_write_amplification(
    spark, new_run, arrivals
):
    def ingest_batch(filename, codes):
        rows = [
            bronze_row("z_prfcent", LOAD_TIMES[0], profit_center_cd=str(code**3))
            for code in codes
        ]
        write_rows(Path(arrivals) / "z_prfcent.parquet" / filename, "z_prfcent", rows)
        upsert_latest_records(
            new_run(), "z_prfcent", stream_table(spark, arrivals, "z_prfcent")
        )
        return get_parquet_file_sizes(new_run().table("silver", "z_prfcent_current"))

    before = ingest_batch("all.parquet", range(50_000))
    after = ingest_batch("some.parquet", range(0, 50_000, 500))
    assert before.items() < after.items() and sum(after.values()) < 1.02 * sum(
        before.values()
    )
    assert dict(
        read_latest_records(new_run(), "z_prfcent")
        .groupBy("delivery_count")
        .count()
        .collect()
    ) == {1: 49_900, 2: 100}


def test_stream_resumes_ingestion_after_batch_load(new_run, land, tmp_path):
    settings = {"folders": "parts", "schema_path": str(tmp_path / "schemas")}
    lake = new_run(rules={"parts": TableRules(columns="id")}, **settings)
    land("parts/a.csv", "id\nbatch")
    load_bronze(lake)
    query = ingest_files(lake, every="100 milliseconds")
    try:
        query.processAllAvailable()
        for name, content in {"wrong": "code\nrefused", "b": "ID\nstream"}.items():
            land(f"parts/{name}.tmp", content).rename(
                tmp_path / "landing" / "parts" / f"{name}.csv"
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        lake.read("bronze", "parts").select("id"), [("batch",), ("stream",)]
    )

    assert (
        json.loads((tmp_path / "schemas" / "parts.json").read_text())["fields"][0][
            "name"
        ]
        == "id"
    )
    with pytest.raises(ValueError, match="differ from those recorded"):
        ingest_files(new_run(rules={"parts": TableRules(columns="code")}, **settings))


def test_bronze_stream_reads_appends_but_rejects_full_reload(new_run, land):
    lake = new_run(rules={"parts": TableRules(key="ID")}, folders="parts")
    for name in "ab":
        land(f"parts/{name}.csv", "id\n1")
        append_new_files(lake)
        upsert_latest_records(lake, "parts", read_bronze_stream(lake, "parts"))
    assert read_latest_records(lake, "parts").select(
        "ID", "delivery_count"
    ).collect() == [("1", 2)]

    load_bronze(lake)
    with pytest.raises(ValueError, match="has been replaced"):
        read_bronze_stream(lake, "parts")


def test_silver_stream_without_input_files_creates_empty_tables(
    spark, new_run, arrivals
):
    (Path(arrivals) / "z_prfcent.parquet").mkdir(parents=True)
    deduplicate_stream(
        new_run(), "z_prfcent", stream_table(spark, arrivals, "z_prfcent")
    )
    assert all(
        new_run().read("silver", name).isEmpty()
        for name in ("z_prfcent", "z_prfcent_quarantine")
    )
