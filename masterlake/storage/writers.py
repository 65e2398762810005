"""Partition a write by a low-cardinality column without sorting."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Parquet's default row group size. Each open file buffers up to one row group in memory.
_ROW_GROUP_BYTES = 128 * 2**20


@contextmanager
def open_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily enable concurrent file writers so writes to at most ``count`` partitions skip the sort.

    The writers share the memory budget of one row group. The session config is restored on exit.
    """
    # Allow one extra writer, since Spark falls back to sorting as soon as the limit is reached.
    overrides = {
        "spark.sql.maxConcurrentOutputFileWriters": count + 1,
        "parquet.block.size": _ROW_GROUP_BYTES // count,
    }
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
