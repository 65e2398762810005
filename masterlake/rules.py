"""Per-table rules: expected columns, business key, required columns and type casts."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from masterlake.functions.casts import validate_cast_rule
from masterlake.functions.names import (
    parse_name_list,
    normalize_column_name,
    normalize_column_names,
    table_name,
)

_MISSING_COLUMN_POLICIES = ("quarantine", "ignore", "fail")


@dataclass(frozen=True)
class TableRules:
    """Loading and cleaning rules for one table. Malformed rules raise ``ValueError`` before any data is read.

    Name lists may be sequences or comma-separated strings. Rules refer to columns by normalized name.

    Attributes:
        columns: The bronze table's data columns, which a file's header must match. If empty, the table accepts
            every column in its source files.
        key: The business key. If empty, rows are deduplicated on all data columns.
        required: Columns that must be neither null nor empty after trimming and casting.
        casts: The target type per column: a Spark scalar type name or ``date_ddmmyyyy``. Missing columns are skipped.
        on_absent: How to handle a required column missing from the table: ``quarantine`` every row, ``ignore`` the
            rule, or ``fail`` the job.
    """

    columns: Sequence[str] = ()
    key: Sequence[str] = ()
    required: Sequence[str] = ()
    casts: Mapping[str, str] = field(default_factory=dict)
    on_absent: str = "quarantine"

    def __post_init__(self) -> None:
        for attribute in ("columns", "key", "required"):
            object.__setattr__(
                self, attribute, parse_name_list(getattr(self, attribute))
            )
        object.__setattr__(
            self,
            "casts",
            {name: validate_cast_rule(rule) for name, rule in self.casts.items()},
        )
        if self.on_absent not in _MISSING_COLUMN_POLICIES:
            raise ValueError(
                f"on_absent is {self.on_absent!r}, not one of {_MISSING_COLUMN_POLICIES}"
            )
        for name in (*self.key, *self.required, *self.casts):
            if not name or name != normalize_column_name(name):
                raise ValueError(
                    f"rules use standard column names: write {normalize_column_name(name)!r}, not {name!r}"
                )
        if self.columns and (
            unknown_keys := set(self.key) - set(self.standard_columns)
        ):
            raise ValueError(
                f"key columns {sorted(unknown_keys)} are not among the table's columns"
            )

    @property
    def standard_columns(self) -> list[str]:
        return list(normalize_column_names(self.columns).values())


def parse_rules(json_text: str) -> dict[str, TableRules]:
    """Parse rules from a JSON object that maps table or folder names to ``TableRules`` attributes."""
    rules = {}
    for name, attributes in json.loads(json_text).items():
        try:
            rules[table_name(name)] = TableRules(**attributes)
        except (AttributeError, TypeError, ValueError) as error:
            raise ValueError(f"malformed rules for {name}: {error}") from error
    return rules


# The five dimension tables in the nightly ERP export.
DIMENSIONS = {
    "z_date": TableRules(
        columns="id_date, date_, year_, month_, day_, fiscal_period",
        key="ID_DATE",
        required="ID_DATE, DATE",
        casts={"DATE": "date", "YEAR": "int", "MONTH": "int", "DAY": "int"},
    ),
    "z_distch": TableRules(
        columns="distribution_channel_cd, distribution_channel_desc, distribution_channel_type",
        key="DISTRIBUTION_CHANNEL_CD",
        required="DISTRIBUTION_CHANNEL_CD, DISTRIBUTION_CHANNEL_DESC, DISTRIBUTION_CHANNEL_TYPE",
    ),
    "z_material": TableRules(
        columns="""material_id, material_type, material_desc, plant_cd, base_unit, product_group_hierarchy,
            profit_center_cd, distribution_channel_cd, barcode, successor_id, standard_price, net_weight,
            created_on, changed_at, deletion_flag""",
        key="MATERIAL_ID",
        required="MATERIAL_ID, MATERIAL_TYPE",
    ),
    "z_prfcent": TableRules(
        columns="profit_center_cd, profit_center_desc, company_cd, parent_center_cd, valid_from, valid_to",
        key="PROFIT_CENTER_CD",
        required="PROFIT_CENTER_CD",
    ),
    "z_prodgrp": TableRules(
        columns="product_group_hierarchy, product_group_desc, parent_hierarchy, division_cd",
        key="PRODUCT_GROUP_HIERARCHY",
        required="PRODUCT_GROUP_HIERARCHY",
    ),
}

# Foreign keys in the material table, mapped to the tables they reference.
MATERIAL_REFERENCES = {
    "product_group_hierarchy": "z_prodgrp",
    "profit_center_cd": "z_prfcent",
    "distribution_channel_cd": "z_distch",
    "successor_id": "z_material",
}
# Hierarchy tables, mapped to their parent key columns.
PARENT_COLUMNS = {"z_prodgrp": "parent_hierarchy", "z_prfcent": "parent_center_cd"}
