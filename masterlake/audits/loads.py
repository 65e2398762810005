"""Nightly load monitoring: missed loads, volume anomalies, data quality and late-arriving rows.

Each report first aggregates to one row per table and load date, so window sizes depend on the number of days
rather than on data volume.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from masterlake.functions.casts import cast_text
from masterlake.functions.text import all_populated
from masterlake.operators.cleaning import data_columns, standardize
from masterlake.operators.frames import (
    union_with_source_name,
    with_columns_evaluated_once,
)
from masterlake.operators.keys import extract_business_keys
from masterlake.operators.skew import find_hot_keys, key_hash, salted_join
from masterlake.rules import DIMENSIONS, TableRules

# Each HyperLogLog sketch has 2^14 registers, giving a standard error of 0.8%.
_SKETCH_BITS = 14
# A shortfall of fewer values than this is treated as noise, however small the load.
_MIN_MISSING_VALUES = 10


def check_row_counts(tables: Mapping[str, DataFrame], threshold: int = 5) -> DataFrame:
    """Report each table's row count and whether it ``passed`` the smoke test of exceeding ``threshold`` rows."""
    counts = {
        name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
    }
    return union_with_source_name(counts, "table_name").withColumn(
        "passed", F.col("row_count") > threshold
    )


def find_load_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find date ranges in which a table had no loads, between the first and last load dates across all tables."""
    loads = _count_rows_per_load(tables)
    # Add sentinel loads one day before the first and after the last, so leading and trailing gaps need no special case.
    sentinels = (
        loads.agg(F.min("load_date").alias("first"), F.max("load_date").alias("last"))
        .selectExpr("stack(2, first - 1, false, last + 1, true) AS (load_date, is_end)")
        .withColumn("table_name", F.explode(F.lit(list(tables))))
    )
    load_dates = loads.selectExpr(
        "table_name", "load_date", "false AS is_end"
    ).unionByName(sentinels)
    return (
        load_dates.withColumn(
            "load_before", F.lag("load_date").over(_load_date_window())
        )
        .selectExpr(
            "table_name",
            "load_before + 1 AS first_day",
            "load_date - 1 AS last_day",
            "datediff(load_date, load_before) - 1 AS missed_days",
            "is_end AS still_open",
        )
        .where("missed_days > 0")
    )


def detect_volume_anomalies(
    tables: Mapping[str, DataFrame],
    lookback: int = 14,
    min_loads: int = 7,
    factor: float = 3,
) -> DataFrame:
    """Compare each load's row count with the median of the table's previous ``lookback`` loads.

    A load is ``HIGH`` or ``LOW`` if it deviates by a ratio greater than ``factor``, and ``UNKNOWN`` if fewer than
    ``min_loads`` loads precede it.
    """
    lookback_window = _load_date_window().rowsBetween(-lookback, -1)
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    verdict = (
        F.when(F.count("*").over(lookback_window) < min_loads, "UNKNOWN")
        .when(row_count > factor * baseline, "HIGH")
        .when(factor * row_count < baseline, "LOW")
        .otherwise("NORMAL")
    )
    load_stats = _count_rows_per_load(tables).withColumn(
        "usual_rows", F.percentile(row_count, 0.5).over(lookback_window)
    )
    return load_stats.withColumn("verdict", verdict)


def check_fill_rates(
    tables: Mapping[str, DataFrame],
    lookback: int = 14,
    min_loads: int = 7,
    drop_threshold: float = 0.1,
) -> DataFrame:
    """Compare the fill rate per table, column and load with that of the previous ``lookback`` loads.

    This detects optional columns that the source stops populating, which violates no rule and changes no row count.
    A column is ``DROPPED`` if its fill rate is at least ``drop_threshold`` below the baseline, and ``UNKNOWN`` if
    there are fewer than ``min_loads`` prior loads.
    """

    def count_populated_values(bronze: DataFrame) -> DataFrame:
        standardized = standardize(bronze)
        count_exprs = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(all_populated(name)).alias("filled_values"),
            )
            for name in data_columns(standardized)
        ]
        loads = standardized.groupBy("_load_date").agg(
            F.count("*").alias("row_count"), F.array(*count_exprs).alias("counts")
        )
        return loads.select(
            F.expr("_load_date AS load_date"), "row_count", F.inline("counts")
        )

    lookback_window = (
        Window.partitionBy("table_name", "column_name")
        .orderBy("load_date")
        .rowsBetween(-lookback, -1)
    )
    row_count = F.col("row_count")
    populated_count = F.col("filled_values")
    baseline = F.sum(populated_count).over(lookback_window) / F.sum(row_count).over(
        lookback_window
    )
    verdict = (
        F.when(F.count("*").over(lookback_window) < min_loads, "UNKNOWN")
        .when(
            baseline * row_count - populated_count
            >= F.greatest(drop_threshold * row_count, F.lit(_MIN_MISSING_VALUES)),
            "DROPPED",
        )
        .otherwise("NORMAL")
    )
    return union_with_source_name(
        {name: count_populated_values(bronze) for name, bronze in tables.items()},
        "table_name",
    ).select(
        *("table_name", "column_name", "load_date", "row_count", "filled_values"),
        (populated_count / row_count).alias("fill_rate"),
        baseline.alias("usual_fill_rate"),
        verdict.alias("verdict"),
    )


def quality_scorecard(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = DIMENSIONS
) -> DataFrame:
    """Count invalid rows, new keys and duplicate rows per table and load date."""
    keys = extract_business_keys(tables, rules)
    totals = keys.groupBy("table_name", "load_date").agg(
        F.count("*").alias("total_rows"),
        F.count_if(~F.col("valid")).alias("bad_rows"),
        F.count_if(~F.col("valid") & ~all_populated("business_key")).alias(
            "blank_key_rows"
        ),
    )
    first_loads = (
        keys.where("valid")
        .groupBy("table_name", "business_key")
        .agg(F.min("load_date").alias("load_date"))
    )
    new_key_counts = first_loads.groupBy("table_name", "load_date").count()
    return totals.join(new_key_counts, ["table_name", "load_date"], "left").selectExpr(
        *totals.columns,
        "coalesce(count, 0) AS new_keys",
        "total_rows - bad_rows - coalesce(count, 0) AS duplicate_rows",
        "bad_rows / total_rows AS bad_share",
    )


def key_growth(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = DIMENSIONS
) -> DataFrame:
    """Estimate each table's distinct key count, both per load date and cumulatively.

    One HyperLogLog sketch is built per load; the running total is a union of sketches and needs no second scan.
    """
    populated_keys = extract_business_keys(tables, rules).where(
        all_populated("business_key")
    )
    sketches = populated_keys.groupBy("table_name", "load_date").agg(
        F.count("*").alias("keyed_rows"),
        F.hll_sketch_agg(F.xxhash64("business_key"), _SKETCH_BITS).alias("sketch"),
    )
    return sketches.select(
        "table_name",
        "load_date",
        "keyed_rows",
        F.hll_sketch_estimate("sketch").alias("keys_on_date"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(_load_date_window())
        ).alias("keys_to_date"),
    )


def late_arrivals(materials: DataFrame) -> DataFrame:
    """Report ingestion lag in days and the number of late and outdated material rows per load date.

    A row is late if it was loaded more than one day after its change date, and outdated if an earlier load already
    contained a more recent change to the same material.
    """
    materials_with_id = standardize(materials).where(all_populated("MATERIAL_ID"))
    typed = with_columns_evaluated_once(
        materials_with_id, changed=cast_text(F.col("CHANGED_AT"), "timestamp_ntz")
    )
    changes = typed.where("changed IS NOT NULL").selectExpr(
        "MATERIAL_ID", "_load_date AS load_date", "changed"
    )

    join_keys = ["MATERIAL_ID", "load_date"]
    load_window = Window.partitionBy(key_hash(["MATERIAL_ID"]), "MATERIAL_ID").orderBy(
        "load_date"
    )
    out_of_order_loads = (
        changes.groupBy(*join_keys)
        .agg(F.min("changed").alias("oldest"), F.max("changed").alias("newest"))
        .withColumn(
            "known",
            F.max("newest").over(
                load_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where("oldest < known")
        .select(*join_keys, "known")
    )
    lag_days = F.expr("datediff(load_date, CAST(changed AS DATE))")
    return (
        salted_join(
            changes,
            out_of_order_loads,
            join_keys,
            find_hot_keys(materials_with_id, ["MATERIAL_ID"]),
        )
        .groupBy("load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(lag_days > 1).alias("late_rows"),
            F.max(lag_days).alias("max_lag_days"),
            F.avg(lag_days).alias("mean_lag_days"),
            F.count_if(F.col("changed") < F.col("known")).alias("outdated_rows"),
        )
    )


def _count_rows_per_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    load_dates = {
        name: df.selectExpr("_load_date AS load_date") for name, df in tables.items()
    }
    return (
        union_with_source_name(load_dates, "table_name")
        .groupBy("table_name", "load_date")
        .agg(F.count("*").alias("row_count"))
    )


def _load_date_window() -> WindowSpec:
    return Window.partitionBy("table_name").orderBy("load_date")
