import math
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from masterlake.sources.datasets import SCHEMAS, table_path
from masterlake.storage.paths import SharedPath


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of a source table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def description(lake, layer, name):
    """Return a table's properties and comment from the catalog."""
    qualified_name = lake.table(layer, name).name
    properties = dict(lake.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
    return properties | {
        "comment": lake.spark.catalog.getTable(qualified_name).description
    }


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def get_parquet_file_sizes(table):
    """Return the size of each Parquet file under the table's location, including unreferenced files."""
    return {
        file: file.stat().st_size
        for file in Path(table.location.absolute).rglob("*.parquet")
    }


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats so that summation order does not affect comparisons."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.10g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(normalize, rows.collect() if hasattr(rows, "collect") else rows))


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


@contextmanager
def stopped_before_commit(table):
    """Inject a failure just before a table or table version is committed, and assert that the block raises it."""
    original_rename = SharedPath.rename

    def rename_or_fail(source, target):
        if re.search(f"/{table}(/v|-)", target.uri):
            raise RuntimeError("the job was stopped")
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="the job was stopped"
    ):
        patch.setattr(SharedPath, "rename", rename_or_fail)
        yield
