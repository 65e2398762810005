"""Hot key detection and skew-aware joins that distribute a hot key's rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterlake.functions.names import quoted

# Session config for the row count at which a key is considered hot.
HOT_KEY_ROWS_CONF = "spark.masterlake.hot_key_rows"
_DEFAULT_HOT_KEY_ROWS = 25_000
# Session config for the maximum number of narrow rows to broadcast.
BROADCAST_ROWS_CONF = "spark.masterlake.broadcast_rows"
_DEFAULT_BROADCAST_ROWS = 1_000_000
# Any key outside the top 10,000 holds at most 1/10,000 of the rows, which is one core's share on a large cluster.
_MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLE_HITS = 50


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns, for use as a leading sort column.

    Spark sorts on an eight-byte key prefix and compares full rows only on a tie. Zero-padded ids share the same
    prefix, but their hashes do not.
    """
    return F.expr(_hash_sql(key))


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], row_count: int | None = None
) -> Column | None:
    """Return a predicate matching ``key`` values with too many rows for one task, or ``None`` if there are none.

    Runs one job over a sample of the key columns, unless ``row_count`` is given and is below the hot key threshold.
    The predicate applies to any DataFrame with these columns. Operators use it only to choose a row's execution
    path, so their results never depend on the sample.
    """
    threshold = get_hot_key_threshold(rows.sparkSession)
    if row_count is not None and row_count < threshold:
        return None
    fraction = min(1.0, _SAMPLE_HITS / threshold)
    hot_key_counts = (
        rows.sample(fraction, seed=0)
        .groupBy(key_hash(key))
        .count()
        .where(f"count >= {round(threshold * fraction)}")
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_key_counts:
        return None
    return F.expr(
        f"{_hash_sql(key)} IN ({', '.join(f'{value}L' for value, _ in hot_key_counts)})"
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    is_hot: Column | None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` with few rows per key, salting hot keys. ``how`` is left, inner, semi or anti.

    Rows matching ``is_hot`` are salted by input partition id, and only the lookup rows for those keys are
    replicated across salts. No broadcast hint is set; Spark broadcasts ``lookup_df`` if it is small enough.
    """
    if is_hot is None:
        return rows.join(lookup_df, list(key), how)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Detect hot keys in ``rows`` and apply ``salted_join``. ``rows`` should be cheap to scan twice."""
    return salted_join(rows, lookup_df, key, find_hot_keys(rows, key, row_count), how)


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    lookup_count: int,
    how: str = "left",
) -> DataFrame:
    """Join to a narrow ``lookup_df``, broadcasting it to avoid a shuffle if it is small enough.

    Falls back to ``skew_aware_join`` if its row count, ``lookup_count``, exceeds the broadcast threshold.
    """
    if lookup_count <= int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
    ):
        return rows.join(F.broadcast(lookup_df), list(key), how)
    return skew_aware_join(rows, lookup_df, key, how)


def _hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, key))})"
