import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from masterlake.llm import queries
from masterlake.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.helpers import assert_same_rows, to_multiset, create_df
from tests.llm.corpus import assert_no_python_udfs, read_table_rows


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = dict(
        spark.range(60_000).groupBy(shard_for_key("id", [1, 0, 2, 3])).count().collect()
    )
    assert sizes == pytest.approx({0: 10_000, 2: 20_000, 3: 30_000}, rel=0.04)


@pytest.mark.parametrize(
    ("after", "share"), [([1, 1, 2, 1], 1 / 5), ([1, 1, 2, 4], 1 / 2)]
)
def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, after, share):
    shards_df = spark.range(20_000).select(
        shard_for_key("id", [1, 1, 2]).alias("old"),
        shard_for_key("id", after).alias("new"),
    )
    moved_counts = Counter(row.new for row in shards_df.where("old != new").collect())
    assert moved_counts == pytest.approx({3: 20_000 * share}, rel=0.05)


def test_draining_shard_reassigns_only_its_rows(spark):
    shards_df = spark.range(5_000).select(
        shard_for_key("id", [1, 1, 1]).alias("old"),
        shard_for_key("id", [1, 0, 1]).alias("new"),
    )
    assert {row.old for row in shards_df.where("old != new").collect()} == {1}


def test_widening_key_type_preserves_shard(spark):
    int_shard, long_shard = (
        shard_for_key(F.col("id").cast(dtype), [1] * 8) for dtype in ("int", "long")
    )
    assert spark.range(500).where(int_shard != long_shard).isEmpty()


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = create_df(
        spark,
        "key string, block int",
        [(("hot", None, str(n))[n % 3], n) for n in range(3_000)] * 2,
    )
    sharded_df = assign_shards(df, "key", [1, 2, 1], shuffle_by=["block"])
    assert sharded_df.columns == ["key", "block", "shard", "slot"]
    assert_contiguous_positions(sharded_df.collect())
    assert to_multiset(sharded_df) == to_multiset(
        assign_shards(df.repartition(7), "key", [1, 2, 1], shuffle_by=["block"])
    )
    assert sharded_df.select("key", "shard").distinct().count() == 1_002


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("id", weights)


def test_output_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(spark.range(1_000), str(tmp_path / "shards"), "id", [1, 1, 1])
    assert_contiguous_positions(spark.read.parquet(str(tmp_path / "shards")).collect())
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 1_000 and all(
        slots == sorted(slots) for slots in slots_per_file
    )


def test_query_reports_size_and_shard_for_every_document(spark, usual_dir):
    result_df = queries.document_shards(spark, usual_dir)
    assert_no_python_udfs(result_df)
    rows = result_df.collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(usual_dir, "documents")
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_positions(rows)


def test_splitting_hot_key_preserves_shard_and_slot_assignments(spark, strained):
    def build_sharded_df(session):
        keys_df = session.range(3_000, numPartitions=6).selectExpr(
            "if(id % 3 = 0, NULL, id) AS key", "'old' AS slot"
        )
        return assign_shards(keys_df, "key", [1, 2, 1])

    block_based_df = build_sharded_df(spark)
    range_based_df = build_sharded_df(strained)
    assert range_based_df.inputFiles() and not block_based_df.inputFiles()
    assert range_based_df.dtypes == block_based_df.dtypes
    assert_no_python_udfs(range_based_df)
    assert_same_rows(range_based_df, block_based_df)
