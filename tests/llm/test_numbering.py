from pyspark.sql import functions as F

from masterlake.llm.numbering import number_rows_by_range_partition
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import assert_no_python_udfs


def test_row_numbers_are_consecutive_in_sort_order(either_session):
    values_by_key = {None: [n % 7 for n in range(300)], "a": [5] * 400, "b": [1]}
    rows = [
        (key, value, "extra")
        for key, values in values_by_key.items()
        for value in values
    ]
    input_df = create_df(
        either_session, "key string, rows int, serial string", rows
    ).repartition(5)
    numbered_df = number_rows_by_range_partition(
        input_df, "key", [F.desc("rows")], "place"
    )
    expected = [
        (key, value, "extra", (position, len(values)))
        for key, values in values_by_key.items()
        for position, value in enumerate(sorted(values, reverse=True))
    ]
    assert_no_python_udfs(numbered_df)
    assert_same_rows(numbered_df, expected)


def test_tied_rows_are_split_across_partitions(spark):
    tied_df = spark.range(16_000, numPartitions=16).selectExpr("1 AS key", "2 AS value")
    numbered_df = number_rows_by_range_partition(tied_df, "key", ["value"], "place")
    assert (
        max(spark.read.parquet(file).count() for file in numbered_df.inputFiles())
        <= 4_000
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        number_rows_by_range_partition(
            create_df(spark, "key int, value int", []), "key", ["value"], "place"
        ).collect()
        == []
    )
