"""Data quality reports on the bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from masterlake.audits import changes, integrity, loads, profiling, rules, validity
from masterlake.functions.casts import NUMBER_RULE, DAY_FIRST_RULE
from masterlake.plans import stewardship
from masterlake.queries.trial import get_clean_rows, trial_lake
from masterlake.rules import DIMENSIONS
from masterlake.sources.datasets import read_dimensions, read_table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table and flag nearly empty tables."""
    return loads.check_row_counts(
        {
            name: read_table(spark, data_dir, name)
            for name in (*DIMENSIONS, "taxi_trips")
        }
    )


def missed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a dimension's extract did not arrive."""
    return loads.find_load_gaps(read_dimensions(spark, data_dir))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's volume with the table's recent loads."""
    return loads.detect_volume_anomalies(read_dimensions(spark, data_dir))


def fill_rate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's fill rate per load and flag sudden drops."""
    return loads.check_fill_rates(read_dimensions(spark, data_dir))


def load_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate and invalid rows in each load."""
    return loads.quality_scorecard(read_dimensions(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of material changes per load, and how many were already superseded."""
    return loads.late_arrivals(read_table(spark, data_dir, "z_material"))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's distinct key count, per load and cumulatively."""
    return loads.key_growth(read_dimensions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every data column of the five dimensions."""
    return profiling.profile_columns(read_dimensions(spark, data_dir))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that would become null under the calendar casts and proposed material and profit center casts."""
    casts = {
        "z_date": DIMENSIONS["z_date"].casts,
        "z_material": {
            "STANDARD_PRICE": "decimal(13,2)",
            "NET_WEIGHT": NUMBER_RULE,
            "CREATED_ON": DAY_FIRST_RULE,
        },
        "z_prfcent": {"VALID_FROM": DAY_FIRST_RULE, "VALID_TO": DAY_FIRST_RULE},
    }
    return profiling.count_cast_failures(
        {name: read_table(spark, data_dir, name) for name in casts}, casts
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver materials that would be dropped or changed if base unit and profit center were also required."""
    current_rules = DIMENSIONS["z_material"]
    required_columns = [*current_rules.required, "BASE_UNIT", "PROFIT_CENTER_CD"]
    return rules.assess_required_columns_impact(
        read_table(spark, data_dir, "z_material"), current_rules, required_columns
    )


def candidate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each column and column pair as a candidate key for profit center records."""
    return profiling.profile_candidate_keys(read_table(spark, data_dir, "z_prfcent"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot material IDs and codes. Includes all values in at least 1% of rows and none below 0.5%."""
    return profiling.frequent_codes(
        read_table(spark, data_dir, "z_material"),
        profiling.MATERIAL_CODES,
        share=0.0075,
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose duplicate rows have conflicting values, and the columns that differ."""
    return integrity.conflicting_keys(read_dimensions(spark, data_dir))


def key_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that differ only in leading zeros, case or invisible whitespace."""
    return integrity.respelled_keys(read_dimensions(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material foreign keys with no match in the cleaned dimensions."""
    return integrity.orphan_codes(read_dimensions(spark, data_dir))


def unused_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreferenced product groups, profit centers and channels."""
    return integrity.unused_keys(read_dimensions(spark, data_dir))


def late_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product groups, profit centers and channels that arrived after materials first referenced them."""
    return integrity.late_keys(read_dimensions(spark, data_dir))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material price increases or decreases by a factor of five or more, and flag those that were reverted."""
    return changes.price_jumps(read_table(spark, data_dir, "z_material"), factor=5)


def hierarchy_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that changed the parent of a product group or profit center."""
    return changes.hierarchy_moves(read_dimensions(spark, data_dir))


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the cleaned calendar for missing dates, duplicate dates and inconsistent fields."""
    return integrity.check_calendar(
        get_clean_rows(spark, data_dir, "z_date", up_to="DAY")
    )


def validity_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each profit center's validity periods for overlaps, gaps and reversed dates."""
    return validity.check_periods(read_table(spark, data_dir, "z_prfcent"))


def expired_center_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials assigned to a profit center outside its validity periods."""
    materials_df = read_table(spark, data_dir, "z_material")
    centers_df = read_table(spark, data_dir, "z_prfcent")
    return validity.assignments_out_of_period(materials_df, centers_df)


def quarantine_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age and resolution status of each rejected key."""
    return stewardship.waiting_keys(read_dimensions(spark, data_dir))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 invalid rows per dimension."""
    return stewardship.build_review_sample(
        trial_lake(spark, data_dir, *DIMENSIONS), size=100, seed=0
    ).selectExpr(
        "_source_bronze_table AS table_name",
        "_sample_number AS sample_number",
        "_bad_rows AS bad_rows",
        "_business_key AS business_key",
        "_source_file",
        "_load_date",
    )
