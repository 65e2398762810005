"""Tests that jobs updating stored material tables give the same result regardless of how batches arrive."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from masterlake.plans import current
from masterlake.plans.history import (
    HISTORY_TABLE,
    OBSERVATIONS_TABLE,
    merge_history,
    read_history,
)
from masterlake.plans.stewardship import RELEASED, UNREPAIRED, repair_material_types
from masterlake.plans.surrogate_keys import assign_surrogate_keys
from masterlake.rules import DIMENSIONS
from masterlake.storage.merges import BatchConflictError
from tests.helpers import (
    assert_same_rows,
    create_df,
    stopped_before_commit,
    get_parquet_file_sizes,
)
from tests.odd_tables import LOAD_TIMES, bronze_row

PARAMETRIZE_MERGES = pytest.mark.parametrize(
    ("merge", "read", "name"),
    [
        (current.merge_materials, current.current_materials, current.LATEST_TABLE),
        (merge_history, read_history, HISTORY_TABLE),
    ],
)


def make_material_change(
    material_id, material_type, day, load_time=LOAD_TIMES[0], **overrides
):
    changed_at = f"2024-01-{day:02d} 00:00:00"
    return bronze_row(
        "z_material",
        load_time,
        material_id=material_id,
        material_type=material_type,
        changed_at=changed_at,
        **overrides,
    )


def test_late_arriving_row_does_not_overwrite_or_undelete_material(spark, new_run):
    def read_materials():
        return current.current_materials(new_run()).select(
            "MATERIAL_ID", "MATERIAL_TYPE", "source_batch"
        )

    initial_rows = [
        make_material_change("kept", "NEW", 5),
        make_material_change("gone", "A", 5, deletion_flag="X"),
        make_material_change("changed", "A", 1),
    ]
    late_rows = [
        make_material_change("kept", "OLD", 4, LOAD_TIMES[1]),
        make_material_change("gone", "A", 4, LOAD_TIMES[1]),
    ]
    updates_df = create_df(
        spark,
        "z_material",
        [
            *late_rows,
            make_material_change("changed", "B", 2, LOAD_TIMES[1]),
            make_material_change("untyped", " ", 1),
        ],
    )
    current.merge_materials(new_run(), create_df(spark, "z_material", initial_rows), 1)
    with stopped_before_commit(current.LATEST_TABLE):
        current.merge_materials(new_run(), updates_df, 2)
    assert_same_rows(read_materials(), [("kept", "NEW", 1), ("changed", "A", 1)])

    for _ in range(2):
        current.merge_materials(new_run(), updates_df, 2)
    assert_same_rows(read_materials(), [("kept", "NEW", 1), ("changed", "B", 2)])
    assert new_run().read("silver", current.QUARANTINE_TABLE).select(
        "MATERIAL_ID"
    ).collect() == [("untyped",)]


def test_late_arriving_change_splits_existing_version(spark, new_run):
    def merge_and_read(batch_df, batch_id):
        merge_history(new_run(), batch_df, batch_id)
        history_df = read_history(new_run())
        return history_df.selectExpr(
            "material_id",
            "version_number",
            "material_type",
            "day(valid_from)",
            "day(valid_to)",
        )

    initial_df = create_df(
        spark,
        "z_material",
        [
            make_material_change("m", "A", 1),
            make_material_change("m", "A", 5),
            make_material_change("other", "C", 2),
        ],
    )
    late_df = create_df(
        spark, "z_material", [make_material_change("m", "B", 3, LOAD_TIMES[1])]
    )
    unchanged_row = ("other", 1, "C", 2, None)
    assert_same_rows(
        merge_and_read(initial_df, 1), [("m", 1, "A", 1, None), unchanged_row]
    )
    with stopped_before_commit(HISTORY_TABLE):
        merge_history(new_run(), late_df, 2)
    split_versions = [("m", 1, "A", 1, 3), ("m", 2, "B", 3, 5), ("m", 3, "A", 5, None)]
    for _ in range(2):
        assert_same_rows(merge_and_read(late_df, 2), [*split_versions, unchanged_row])


def test_history_merge_scans_each_new_batch_once(spark, new_run):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    for batch_id in (1, 2):
        batch_df = create_df(
            spark, "z_material", [make_material_change("m", f"T{batch_id}", batch_id)]
        )
        merge_history(
            new_run(), batch_df.mapInArrow(count_rows, batch_df.schema), batch_id
        )
        assert rows_read.value == batch_id
    assert_same_rows(
        read_history(new_run()).select("version_number", "material_type"),
        [(1, "T1"), (2, "T2")],
    )


def test_merge_does_not_read_compacted_history(spark, new_run):
    merge_history(
        new_run(),
        create_df(spark, "z_material", [make_material_change("m", "A", 1)]),
        1,
    )
    # Deliberately corrupt the Parquet files so that any read of them fails.
    for file in get_parquet_file_sizes(new_run().table("silver", HISTORY_TABLE)):
        file.write_text("Deliberately corrupted for the test: reading this fails.")
    merge_history(
        new_run(),
        create_df(spark, "z_material", [make_material_change("m", "B", 2)]),
        2,
    )
    merged_df = new_run().table("silver", HISTORY_TABLE).read_batch("2")
    assert_same_rows(merged_df.select("material_type", "_merge"), [("A", 2), ("B", 2)])


def test_merge_supersedes_compacted_versions_regardless_of_merge_number(
    either_session, new_run
):
    lake = new_run(either_session)
    # Synthetic test data with a null key and duplicate rows.
    initial_rows = [
        make_material_change("m", "A", 5),
        make_material_change("m", "A", 5),
        make_material_change("other", "C", 1),
        make_material_change(None, "A", 1),
    ]
    merge_history(lake, create_df(either_session, "z_material", initial_rows), 1)
    table = lake.table("silver", HISTORY_TABLE)
    table.replace(table.read().withColumn("_merge", F.lit(200)), "1")
    merge_history(
        lake,
        create_df(
            either_session,
            "z_material",
            [make_material_change("m", f"T{n}", n) for n in (1, 2, 3, 4, 6)],
        ),
        2,
    )
    expected = [
        ("m", n, material_type)
        for n, material_type in enumerate(["T1", "T2", "T3", "T4", "A", "T6"], 1)
    ] + [("other", 1, "C")]
    assert_same_rows(
        read_history(lake).select("material_id", "version_number", "material_type"),
        expected,
    )


@pytest.mark.parametrize("stop", [OBSERVATIONS_TABLE, HISTORY_TABLE])
def test_interrupted_merge_reserves_batch_id_for_original_rows(spark, new_run, stop):
    batch_df = create_df(spark, "z_material", [make_material_change("m", "A", 1)])
    with stopped_before_commit(stop):
        merge_history(new_run(), batch_df, 1)
    with pytest.raises(BatchConflictError):
        merge_history(
            new_run(),
            create_df(spark, "z_material", [make_material_change("other", "A", 1)]),
            1,
        )
    merge_history(new_run(), batch_df, 1)
    assert read_history(new_run()).select("material_id").collect() == [("m",)]


def test_edge_case_batches_merge_and_reserve_batch_ids(spark, new_run):
    missing_column_rules = {
        "z_material": replace(DIMENSIONS["z_material"], required="ABSENT_COLUMN")
    }
    # Synthetic test data with blank values, padded keys, duplicates and an invalid date.
    invalid_rows = [
        make_material_change(None, "B", 2),
        make_material_change(" ", "B", 2),
        make_material_change("m", None, 2),
        make_material_change("m", "B", 99),
    ]
    batches = [
        (DIMENSIONS, []),
        (
            DIMENSIONS,
            [
                make_material_change("m", "A", 1),
                make_material_change("m", "A", 1),
                make_material_change(" m ", "A", 3),
                *invalid_rows,
            ],
        ),
        (DIMENSIONS, invalid_rows),
        (missing_column_rules, [make_material_change("m", "B", 2)]),
    ]
    for batch_id, (rules, rows) in enumerate(batches):
        for _ in range(2):
            merge_history(
                new_run(rules=rules), create_df(spark, "z_material", rows), batch_id
            )
        with pytest.raises(BatchConflictError):
            merge_history(
                new_run(rules=rules),
                create_df(spark, "z_material", [*rows, invalid_rows[0]]),
                batch_id,
            )
    assert read_history(new_run()).select(
        "material_id", "material_type", "is_current"
    ).collect() == [("m", "A", True)]


@PARAMETRIZE_MERGES
def test_replay_is_noop_and_conflicting_batch_id_is_rejected(
    spark, new_run, tmp_path, merge, read, name
):
    rows = [make_material_change("m", "A", 1), make_material_change("bad", None, 1)]
    merge(new_run(), create_df(spark, "z_material", rows), 1)
    files_before = set((tmp_path / "tables").rglob("*"))
    merge(new_run(), create_df(spark, "z_material", rows[::-1]), 1)
    for conflicting_rows in (
        [*rows, make_material_change("new", "B", 2)],
        [*rows, rows[1]],
        [rows[0], make_material_change(None, "bad", 1)],
    ):
        with pytest.raises(BatchConflictError, match=f"batch 1 of .*{name}"):
            merge(new_run(), create_df(spark, "z_material", conflicting_rows), 1)
    assert set((tmp_path / "tables").rglob("*")) == files_before
    assert read(new_run()).select("material_id").collect() == [("m",)]


@PARAMETRIZE_MERGES
def test_small_batch_has_low_write_amplification(spark, new_run, merge, read, name):
    lake = new_run()
    single_row_df = create_df(spark, "z_material", [make_material_change("7", "A", 1)])
    generated_ids = F.expr(
        "explode(transform(sequence(1, 50000), n -> md5(string(n))))"
    )
    merge(lake, single_row_df.withColumn("material_id", generated_ids), 1)
    sizes_before = get_parquet_file_sizes(lake.table("silver", name))
    merge(lake, single_row_df, 2)
    sizes_after = get_parquet_file_sizes(lake.table("silver", name))
    assert sizes_before.items() < sizes_after.items() and sum(
        sizes_after.values()
    ) < 1.02 * sum(sizes_before.values())
    assert read(lake).count() == 50_001


@PARAMETRIZE_MERGES
def test_merges_are_compacted_even_after_interruption(
    spark, new_run, merge, read, name
):
    lake = new_run(compact_after=2)
    batches = {
        n: create_df(
            spark,
            "z_material",
            [
                make_material_change("m", f"T{n}", n),
                make_material_change(str(n), "A", 1),
            ],
        )
        for n in range(1, 6)
    }
    for batch_id, batch_df in batches.items():
        if batch_id == 3:
            with stopped_before_commit(f"{name}/v000002"):
                merge(lake, batch_df, batch_id)
        merge(lake, batch_df, batch_id)
        assert len(lake.table("silver", name).labels()) <= 2
    merge(lake, batches[2], 2)
    expected = [("m", f"T{n}") for n in (batches if name == HISTORY_TABLE else [5])] + [
        (str(n), "A") for n in batches
    ]
    assert_same_rows(read(lake).select("material_id", "material_type"), expected)


def test_surrogate_keys_are_stable_and_contiguous(spark, new_run):
    def assign_keys(*material_ids):
        batch_df = create_df(
            spark,
            "z_material",
            [make_material_change(material_id, "A", 1) for material_id in material_ids],
        )
        keys_df = assign_surrogate_keys(new_run(), "z_material", batch_df)
        return dict(keys_df.select("business_key", "surrogate_key").collect())

    initial_keys = assign_keys("a", "b", " b", "")
    with stopped_before_commit("z_material_keys"):
        assign_keys("b", "c", "d")
    updated_keys = assign_keys("b", "c", "d")
    assert initial_keys.items() < updated_keys.items() and sorted(
        updated_keys.values()
    ) == [1, 2, 3, 4]
    assert assign_keys("d", "a") == updated_keys


def test_material_type_repair_is_idempotent(spark, new_run):
    rows = [
        make_material_change("m", "", 1, LOAD_TIMES[0]),
        make_material_change("m", "A", 2, LOAD_TIMES[1]),
        make_material_change("m", None, 3, LOAD_TIMES[2], base_unit="KG"),
    ]
    lake = new_run()
    lake.table("bronze", "z_material").replace(create_df(spark, "z_material", rows))
    for _ in range(2):
        repair_material_types(lake)
    assert lake.read("silver", RELEASED).select(
        "MATERIAL_TYPE", "BASE_UNIT"
    ).collect() == [("A", "KG")]
    unrepaired_df = lake.read("silver", UNREPAIRED).select(
        "_repair_outcome", "_missing_required_cols"
    )
    assert unrepaired_df.collect() == [("NO_DONOR", "MATERIAL_TYPE")]
