"""Registry of reports by name. Each takes a lake, so a scheduler can run it against a deployment's tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from masterlake.audits import (
    bronze,
    changes,
    integrity,
    landing,
    loads,
    profiling,
    validity,
)
from masterlake.lake import Lake
from masterlake.models.column_matching import propose_columns
from masterlake.models.material_types import suggest_types
from masterlake.operators.frames import union_with_source_name
from masterlake.plans import (
    current,
    gold,
    hierarchies,
    history,
    matching,
    silver,
    stewardship,
    trips,
)
from masterlake.sources.landing import Landing, open_landing_zone

Report = Callable[[Lake], DataFrame]


def _open_landing_files(lake: Lake) -> Landing:
    return open_landing_zone(lake.spark, lake.settings)


def _bind_to_tables(
    report_fn: Callable[..., DataFrame], *table_names: str, layer: str = "bronze"
) -> Report:
    """Build a report that calls ``report_fn`` with the named tables from ``layer``."""
    return lambda lake: report_fn(*[lake.read(layer, name) for name in table_names])


def _bind_to_all_bronze_tables(report_fn: Callable[..., DataFrame]) -> Report:
    """Build a report that calls ``report_fn`` with all configured bronze tables and their rules."""
    return lambda lake: report_fn(
        lake.read_all("bronze"),
        {name: lake.rules(name) for name in lake.settings.tables},
    )


def _report_cast_failures(lake: Lake) -> DataFrame:
    casts = {name: lake.rules(name).casts for name in lake.settings.tables}
    return profiling.count_cast_failures(lake.read_all("bronze"), casts)


def _report_candidate_keys(lake: Lake) -> DataFrame:
    tables = lake.read_all("bronze")
    return union_with_source_name(
        {name: profiling.profile_candidate_keys(df) for name, df in tables.items()},
        "table_name",
    )


def _report_fares_by_period(lake: Lake) -> DataFrame:
    return trips.fares_by_fiscal_period(
        lake.read("gold", trips.TRIPS), lake.read("bronze", "z_date")
    )


REPORTS: dict[str, Report] = {
    "landing_inventory": lambda lake: landing.summarize_landing_folders(
        _open_landing_files(lake), lake.settings.folders
    ),
    "delimiter_audit": lambda lake: landing.compare_detected_delimiters(
        _open_landing_files(lake)
    ),
    "header_name_mapping": lambda lake: landing.summarize_header_variants(
        _open_landing_files(lake)
    ),
    "schema_drift": lambda lake: landing.find_schema_drift(
        _open_landing_files(lake), lake.expected_columns()
    ),
    "drifted_column_matching": lambda lake: propose_columns(
        _open_landing_files(lake), lake.expected_columns()
    ),
    "ragged_records": lambda lake: landing.ragged_records(_open_landing_files(lake)),
    "redelivered_files": lambda lake: landing.find_duplicate_files(
        _open_landing_files(lake)
    ),
    "csv_type_inference": lambda lake: landing.infer_field_types(
        _open_landing_files(lake)
    ),
    "loaded_files": bronze.account_for_files,
    "landing_reconciliation": bronze.reconcile_landing,
    "bronze_columns": bronze.describe_columns,
    "reconciliation": silver.reconcile,
    "table_row_counts": lambda lake: loads.check_row_counts(lake.read_all("bronze")),
    "missed_deliveries": lambda lake: loads.find_load_gaps(lake.read_all("bronze")),
    "load_volume_anomalies": lambda lake: loads.detect_volume_anomalies(
        lake.read_all("bronze")
    ),
    "fill_rate_drops": lambda lake: loads.check_fill_rates(lake.read_all("bronze")),
    "load_quality_scorecard": _bind_to_all_bronze_tables(loads.quality_scorecard),
    "approx_key_cardinality": _bind_to_all_bronze_tables(loads.key_growth),
    "late_arrivals": _bind_to_tables(loads.late_arrivals, "z_material"),
    "column_profile": lambda lake: profiling.profile_columns(lake.read_all("bronze")),
    "cast_failures": _report_cast_failures,
    "candidate_keys": _report_candidate_keys,
    "approx_hot_keys": _bind_to_tables(profiling.frequent_codes, "z_material"),
    "duplicate_conflicts": _bind_to_all_bronze_tables(integrity.conflicting_keys),
    "key_spelling_collisions": _bind_to_all_bronze_tables(integrity.respelled_keys),
    "orphan_references": _bind_to_all_bronze_tables(integrity.orphan_codes),
    "unused_dimension_keys": _bind_to_all_bronze_tables(integrity.unused_keys),
    "late_dimension_keys": _bind_to_all_bronze_tables(integrity.late_keys),
    "price_jumps": _bind_to_tables(changes.price_jumps, "z_material"),
    "hierarchy_moves": _bind_to_all_bronze_tables(changes.hierarchy_moves),
    "calendar_audit": _bind_to_tables(
        integrity.check_calendar, "z_date", layer="silver"
    ),
    "validity_overlaps": _bind_to_tables(validity.check_periods, "z_prfcent"),
    "expired_center_assignments": _bind_to_tables(
        validity.assignments_out_of_period, "z_material", "z_prfcent"
    ),
    "quarantine_aging": _bind_to_all_bronze_tables(stewardship.waiting_keys),
    "current_materials": current.current_materials,
    "material_history": history.read_history,
    "golden_record": _bind_to_tables(gold.golden_records, "z_material"),
    "product_group_paths": _bind_to_tables(
        hierarchies.flatten_product_groups, "z_prodgrp", layer="silver"
    ),
    "profit_center_rollup": _bind_to_tables(
        hierarchies.roll_up_profit_centers, "z_prfcent", "z_material", layer="silver"
    ),
    "material_successor_chains": _bind_to_tables(
        hierarchies.resolve_successors, "z_material"
    ),
    "material_identity_clusters": _bind_to_tables(
        matching.identity_clusters, "z_material"
    ),
    "near_duplicate_descriptions": _bind_to_tables(
        matching.similar_descriptions, "z_material"
    ),
    "suggested_material_types": lambda lake: suggest_types(
        lake, lake.read("bronze", "z_material")
    ),
    "zone_fares_by_fiscal_period": _report_fares_by_period,
    "approx_zone_fare_quantiles": _bind_to_tables(
        trips.fare_quantiles, trips.TRIPS, layer="gold"
    ),
}


def publish_report(lake: Lake, name: str, df: DataFrame | None = None) -> DataFrame:
    """Overwrite and return the gold table ``report_<name>``, using ``df`` if given or running the named report."""
    table = lake.table(
        "gold", f"report_{name}", f"The latest result of the report {name}"
    )
    table.replace(REPORTS[name](lake) if df is None else df)
    return table.read()
