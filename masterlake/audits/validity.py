"""Audits of profit center validity periods: gaps, overlaps and out-of-period material assignments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterlake.functions.casts import DAY_FIRST_RULE, cast_text
from masterlake.functions.text import all_populated
from masterlake.operators.cleaning import standardize
from masterlake.operators.frames import with_columns_evaluated_once
from masterlake.operators.ordered import max_before, with_running_aggregates
from masterlake.operators.skew import find_hot_keys, key_hash, skew_aware_join
from masterlake.storage.scratch import materialize

_PROFIT_CENTER_COLUMN = "profit_center_cd"


def check_periods(centers: DataFrame) -> DataFrame:
    """Compare each distinct period of a profit center with the latest end date of its preceding periods.

    The finding is ``FIRST``, ``OVERLAP``, ``ADJACENT`` or ``GAP``; ``day_count`` is the length of the overlap or
    gap. A period that ends before it starts is ``REVERSED`` and does not affect other periods.
    """
    max_previous_end = max_before(F.expr("if(valid_from <= valid_to, valid_to, NULL)"))
    hot_keys = find_hot_keys(standardize(centers), [_PROFIT_CENTER_COLUMN])
    sort_columns = ["valid_from", "valid_to"]
    periods = with_running_aggregates(
        _parse_validity_periods(centers).distinct(),
        [_PROFIT_CENTER_COLUMN],
        sort_columns,
        F.col("valid_from"),
        hot_keys,
        reach=max_previous_end,
    )
    finding_sql = """CASE WHEN valid_to < valid_from THEN 'REVERSED'
                      WHEN reach IS NULL THEN 'FIRST'
                      WHEN valid_from <= reach THEN 'OVERLAP'
                      WHEN valid_from = reach + 1 THEN 'ADJACENT' ELSE 'GAP' END"""
    day_count_sql = """CASE finding WHEN 'OVERLAP' THEN datediff(least(valid_to, reach), valid_from) + 1
                                WHEN 'GAP' THEN datediff(valid_from, reach) - 1 ELSE 0 END"""
    return (
        periods.withColumn("finding", F.expr(finding_sql))
        .withColumn("day_count", F.expr(day_count_sql))
        .drop("reach")
    )


def assignments_out_of_period(materials: DataFrame, centers: DataFrame) -> DataFrame:
    """Find materials assigned to a profit center outside its validity periods, with the nearest valid dates.

    To avoid a range join, this builds a timeline per profit center with one row per period start or assignment
    date, then uses running aggregates to find the dates that no period covers.
    """
    assigned_materials = standardize(materials).where(
        all_populated("MATERIAL_ID", _PROFIT_CENTER_COLUMN)
    )
    typed = with_columns_evaluated_once(
        assigned_materials,
        day=cast_text(F.col("CHANGED_AT"), "timestamp_ntz").cast("date"),
    )
    assignments = materialize(
        typed.where("day IS NOT NULL")
        .select("material_id", _PROFIT_CENTER_COLUMN, "day")
        .distinct()
    )
    periods = (
        _parse_validity_periods(centers)
        .where("valid_from <= valid_to")
        .withColumn("day", F.col("valid_from"))
    )

    join_keys = [_PROFIT_CENTER_COLUMN, "day"]
    timeline = (
        periods.unionByName(assignments.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
    )
    center_window = Window.partitionBy(
        key_hash([_PROFIT_CENTER_COLUMN]), _PROFIT_CENTER_COLUMN
    )
    uncovered_dates = timeline.select(
        *join_keys,
        F.max("valid_to").over(center_window.orderBy("day")).alias("last_valid_day"),
        F.min("valid_from")
        .over(center_window.orderBy(F.desc("day")))
        .alias("next_valid_day"),
    ).where("coalesce(last_valid_day < day, next_valid_day IS NOT NULL)")
    return skew_aware_join(assignments, uncovered_dates, join_keys, "inner").selectExpr(
        "material_id",
        _PROFIT_CENTER_COLUMN,
        "day AS change_day",
        "last_valid_day",
        "next_valid_day",
    )


def _parse_validity_periods(centers: DataFrame) -> DataFrame:
    """Parse validity periods, dropping rows whose start or end date cannot be parsed."""
    centers_with_code = standardize(centers).where(all_populated(_PROFIT_CENTER_COLUMN))
    typed = with_columns_evaluated_once(
        centers_with_code,
        first=cast_text(F.col("VALID_FROM"), DAY_FIRST_RULE),
        last=cast_text(F.col("VALID_TO"), DAY_FIRST_RULE),
    )
    return typed.selectExpr(
        f"{_PROFIT_CENTER_COLUMN} AS {_PROFIT_CENTER_COLUMN}",
        "first AS valid_from",
        "last AS valid_to",
    ).dropna()
