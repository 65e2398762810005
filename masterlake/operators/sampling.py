"""Deterministic fixed-size uniform sampling that depends only on row values and a seed, not on row order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterlake.operators.frames import with_columns_evaluated_once
from masterlake.operators.skew import get_shuffle_partitions


def repeatable_sample(df: DataFrame, group_col: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows per group without replacement (all rows of a smaller group) and add ``_sample_number``.

    Each row gets an exponentially distributed score from a hash of its values, and the lowest scores are selected.
    Exact duplicates would get the same score, so they are counted first and scored as order statistics: among n
    scores, the gap from the i-th lowest to the next is exponential with rate n - i. Only the lowest ``size`` can be
    selected, so no more are generated, however many duplicates there are.
    """
    if size < 1:
        raise ValueError(f"the sample size is {size}, not at least 1")
    row_counts = (
        df.select(F.struct("*").alias("row"))
        .groupBy("row")
        .agg(F.count("*").alias("copies"))
    )
    # Hashing skips nulls and JSON loses timestamp precision, but together they distinguish any two distinct rows.
    row_counts = with_columns_evaluated_once(
        row_counts, identity=F.xxhash64(F.lit(seed), "row", F.to_json("row"))
    )
    draws = row_counts.withColumn(
        "drawn", F.expr(f"explode(sequence(0, least(copies, {size:d}) - 1))")
    )
    uniform = F.expr(
        "(shiftrightunsigned(xxhash64(identity, drawn), 12) + 0.5D) / pow(2, 52)"
    )
    gap = -F.log(uniform) / F.expr("copies - drawn")
    scored = draws.withColumn(
        "ticket", F.sum(gap).over(Window.partitionBy("row").orderBy("drawn"))
    )

    # Two-stage top-k: rank within salt buckets first, so that no single task ranks an entire group.
    for salt_cols in (
        [F.pmod("identity", get_shuffle_partitions(df.sparkSession))],
        [],
    ):
        window = Window.partitionBy(F.col("row")[group_col], *salt_cols).orderBy(
            "ticket", "identity"
        )
        scored = scored.withColumn("_sample_number", F.row_number().over(window))
        scored = scored.where(F.col("_sample_number") <= size)
    return scored.select("row.*", "_sample_number")
