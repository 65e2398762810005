"""Helpers for creating, reshaping and combining DataFrames."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from masterlake.functions.names import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. They must have the same columns, in any order."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_source_name(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union like ``union_all``, prepending a ``source_col`` column that holds each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def union_merge_schemas(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, placing audit columns (prefixed with ``_``) last.

    Columns are matched by name and cast to string if their types differ. Missing columns are filled with nulls.
    """
    dfs = list(dfs)
    column_types = defaultdict(set)
    for df in dfs:
        for name, type_name in df.dtypes:
            column_types[name].add(type_name)
    merged_types = {
        name: min(types) if len(types) == 1 else "string"
        for name, types in column_types.items()
    }
    names = sorted(merged_types, key=lambda name: name.startswith("_"))

    def align_schema(df: DataFrame) -> DataFrame:
        exprs = {name: quoted(name) for name in df.columns}
        return df.selectExpr(
            *[
                f"CAST({exprs.get(n, 'NULL')} AS {merged_types[n]}) AS {quoted(n)}"
                for n in names
            ]
        )

    return union_all(map(align_schema, dfs))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how often downstream filters reference them.

    Catalyst pushes a filter through a projection by inlining the projected expression at every reference. A
    single-row generator prevents this without affecting any other pushdown.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])


def listing(spark: SparkSession, column: str, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one row per name. Add it to a report's input so names without data still appear."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names)).cast("array<string>")).alias(column)
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0).select(F.lit(None).cast(row_type).alias("row")).select("row.*")
    )
