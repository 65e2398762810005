"""Read corpus tables from a directory of Parquet tables, and define the training/held-out split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterlake.sources.datasets import table_path
from masterlake.storage.paths import SharedPath

_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` for word-level processing.

    A single small file has only one row group, so it is repartitioned to use all cores.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    size = SharedPath(spark, table_path(data_dir, "documents")).file_size()
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if size and size < _ROW_GROUP_BYTES
        else docs
    )


def held_out() -> Column:
    """Return a predicate for the third of documents excluded from training. A null ``doc_id`` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
