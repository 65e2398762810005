"""Load extracts that arrive as JSON arrays instead of delimited text."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from masterlake.concurrency import run_concurrently
from masterlake.functions.names import table_name
from masterlake.lake import Lake
from masterlake.sources.csv_files import has_extension
from masterlake.sources.json_files import (
    infer_field_types,
    explode_objects,
    with_parsed_objects,
)
from masterlake.sources.landing import open_landing_zone

logger = logging.getLogger(__name__)

# Field names and types of each object in the material extract.
MATERIAL_JSON_FIELDS = {
    "material_id": "string",
    "material_desc": "string",
    "standard_price": "double",
    "pack_size": "bigint",
    "blocked": "boolean",
}


def load_json_extracts(
    lake: Lake, folder: str, field_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite and return the bronze table ``<folder>_json``, with one row per object in the folder's JSON files.

    ``field_types`` maps each column to its cast rule; if omitted, types are inferred with an extra scan. Files that
    are truncated or otherwise not an array of objects produce no rows and are listed in ``<folder>_json_unreadable``.
    """
    name = f"{table_name(folder)}_json"
    files = (
        open_landing_zone(lake.spark, lake.settings, [folder])
        .where(has_extension("json"))
        .whole()
    )
    field_types = field_types or _infer_json_fields(
        files, folder, lake.settings.most_columns
    )
    table = lake.table(
        "bronze", name, f"Objects of the JSON files in the landing folder {folder}"
    )
    unreadable_table = lake.table(
        "bronze",
        f"{name}_unreadable",
        f"JSON files in {folder} that are no whole list of objects",
    )

    def report_unreadable() -> None:
        parsed_files = with_parsed_objects(files, members={})
        unreadable_table.replace(
            parsed_files.where("objects IS NULL").select(
                "file_path", "folder", "modified_at"
            )
        )
        if count := unreadable_table.read().count():
            logger.warning(
                "%d JSON file(s) cannot be read; %s lists them",
                count,
                unreadable_table.name,
            )

    rows = explode_objects(with_parsed_objects(files, field_types), field_types)
    run_concurrently(lake.spark, [partial(table.replace, rows), report_unreadable])
    return table.read()


def _infer_json_fields(
    files: DataFrame, folder: str, max_columns: int
) -> dict[str, str]:
    """Infer field types, sorted by name. If names differ only in case, lowercase sorts first and so keeps its name."""
    field_types = dict(infer_field_types(files).take(max_columns + 1))
    if len(field_types) > max_columns:
        raise ValueError(
            f"the JSON files of {folder} have over {max_columns} different members; name those to load"
        )
    return {
        name: field_types[name]
        for name in sorted(
            field_types, key=lambda name: (name.lower(), name.swapcase())
        )
    }
