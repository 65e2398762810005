"""Test scalability: hot keys span partitions, scans are pruned, and plan size is independent of file count."""

import re

import pytest
from pyspark.sql import functions as F

from masterlake import TableRules
from masterlake.audits import loads
from masterlake.operators import cleaning, ordered
from masterlake.operators.merge import split_by_batch
from masterlake.operators.skew import find_hot_keys, skew_aware_join
from masterlake.queries.landing import ragged_record_report
from masterlake.rules import DIMENSIONS
from masterlake.sources import csv_files
from masterlake.sources.datasets import read_table
from masterlake.sources.landing import open_landing_csv_files

ROWS, TASKS = 150_000, 24


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a key, with AQE coalescing and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(0, ROWS, numPartitions=TASKS).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "id"
    )


def get_max_partition_fraction(df, computed_col):
    """Return the largest partition's fraction of rows. Aggregating ``computed_col`` keeps its operator in the plan."""
    partition_stats = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max(computed_col))
        .collect()
    )
    assert sum(count for _, count, _ in partition_stats) == ROWS
    return max(count for _, count, _ in partition_stats) / ROWS


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan_text, re.MULTILINE))


@pytest.mark.parametrize("value", ["string(id)", "'an exact copy'"])
def test_classify_avoids_hot_key_skew(skewed, value):
    classified_df = cleaning.classify(
        skewed.selectExpr("key", f"{value} AS value"), TableRules(key="KEY")
    )
    assert get_max_partition_fraction(classified_df, "_row_class") < 0.1
    assert cleaning.kept(classified_df).count() == ROWS * 2 // 3 + 1


def test_classify_avoids_null_key_skew(skewed):
    df = skewed.selectExpr("nullif(key, '0') AS key", "'a' AS value")
    assert (
        get_max_partition_fraction(
            cleaning.classify(df, TableRules(key="KEY", required="KEY")), "_row_class"
        )
        < 0.1
    )


def test_deduplication_applies_window_group_limit_before_shuffle(skewed, plan):
    plan_tree = plan(cleaning.unique_rows(skewed, TableRules(key="KEY"))).partition(
        "\n\n"
    )[0]
    assert "WindowGroupLimit" in plan_tree.partition("Exchange")[2]


def test_lookup_join_avoids_hot_key_skew(skewed):
    lookup_df = skewed.selectExpr("string(id) AS key", "id AS name")
    assert (
        get_max_partition_fraction(skew_aware_join(skewed, lookup_df, ["key"]), "name")
        < 0.1
    )


def test_running_aggregates_avoid_hot_key_skew(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    ranked_df = ordered.with_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        F.expr("id DIV 1000"),
        hot_keys,
        rank=ordered.count_before(),
    )
    assert get_max_partition_fraction(ranked_df, "rank") < 0.1


def test_only_small_batches_are_broadcast(skewed, plan):
    small_batch_plan = plan(split_by_batch(skewed, skewed.where("id < 100"), ["id"])[1])
    assert count_plan_nodes(small_batch_plan, "BroadcastHashJoin") == 1
    assert "Broadcast" not in "".join(
        map(plan, split_by_batch(skewed, skewed.where("id < 50000"), ["id"]))
    )


def test_cleaning_uses_one_scan_one_shuffle_and_no_python_udfs(spark, usual_dir, plan):
    for operator in (cleaning.classify, cleaning.unique_rows):
        plan_text = plan(
            operator(
                read_table(spark, usual_dir, "z_material"), DIMENSIONS["z_material"]
            )
        )
        assert (
            count_plan_nodes(plan_text, "Scan"),
            count_plan_nodes(plan_text, "Exchange"),
        ) == (1, 1)
        assert "Python" not in plan_text and "_source_file" not in plan_text


def test_scans_use_predicate_pushdown_and_column_pruning(spark, usual_dir, plan):
    materials_df = read_table(spark, usual_dir, "z_material")
    assert "IsNotNull(material_type)" in plan(
        cleaning.get_valid_rows(materials_df, DIMENSIONS["z_material"])
    )
    assert "ReadSchema: struct<_load_date:date>" in plan(
        loads.detect_volume_anomalies({"z_material": materials_df})
    )


def test_hot_key_adds_one_scan_and_reshuffles_only_its_own_rows(skewed, plan):
    plan_text = plan(cleaning.classify(skewed, TableRules(key="KEY")))
    assert (
        count_plan_nodes(plan_text, "Range"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (2, 3)


def test_mixed_csv_files_use_one_scan_and_shuffle_only_the_file_listing(
    new_run, land, plan
):
    for i, delimiter in enumerate(",;|\t" * 5):
        land(f"parts/{i}.csv", delimiter.join("ab" if i % 3 else "ba") + "\n1")
    lake = new_run(folders="parts")
    headers_df = csv_files.with_headers(
        open_landing_csv_files(lake.spark, lake.settings).pieces()
    )
    plan_text = plan(
        csv_files.with_fields(csv_files.split_records(headers_df, spread_above=None))
    )
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "MapInArrow"),
    ) == (1, 1)
    assert "Exchange" not in plan_text.partition("MapInArrow")[0]


def test_ragged_record_report_does_not_shuffle_evenly_sized_files(spark, odd_dir, plan):
    plan_text = plan(ragged_record_report(spark, odd_dir))
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 0)


def test_only_files_too_large_for_one_task_are_repartitioned(spark):
    megabyte = 2**20
    assert (
        csv_files.spread_size(
            spark, total_bytes=150 * megabyte, largest_bytes=50 * megabyte
        )
        < 50 * megabyte
    )
    assert (
        csv_files.spread_size(
            spark, total_bytes=5000 * megabyte, largest_bytes=50 * megabyte
        )
        is None
    )
    assert (
        csv_files.spread_size(spark, total_bytes=megabyte, largest_bytes=megabyte)
        is None
    )
