"""Run context for a deployment: its settings, rules, run timestamp and tables."""

from collections.abc import Mapping
from threading import Lock
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterlake.functions.names import quoted, table_name
from masterlake.rules import DIMENSIONS, TableRules, parse_rules
from masterlake.settings import LAYERS, Settings
from masterlake.storage.paths import SharedPath
from masterlake.storage.scratch import set_fallback_scratch_root
from masterlake.storage.tables import PartitionedTable, Table, superseded_folders

Kind = TypeVar("Kind", Table, PartitionedTable)


class Lake:
    """Context passed to every job. Create one per run, as the audit columns' ``run_time`` is set on construction."""

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        rules: Mapping[str, TableRules] = DIMENSIONS,
    ):
        self.spark = spark
        self.settings = settings
        self.run_time = self.now()
        set_fallback_scratch_root(spark, f"{settings.checkpoint_path}/scratch")
        self._rules = dict(rules)
        if settings.rules_path:
            self._rules |= parse_rules(
                SharedPath(spark, settings.rules_path).read_text()
            )
        self._schema_folders: dict[str, SharedPath] = {}
        self._creating_schema = Lock()

    def rules(self, table: str) -> TableRules:
        """Return the table's rules. A table without rules is loaded as is and only deduplicated."""
        return self._rules.get(table, TableRules())

    def expected_columns(self) -> dict[str, list[str]]:
        """Return the required normalized header names per configured folder. An empty list accepts any header."""
        return {
            folder: self.rules(table_name(folder)).standard_columns
            for folder in self.settings.folders
        }

    def now(self) -> Column:
        """Return the current time in the session time zone as a ``timestamp_ntz`` literal."""
        [(timestamp_str,)] = self.spark.sql(
            "VALUES (CAST(localtimestamp() AS STRING))"
        ).collect()
        return F.lit(timestamp_str).cast("timestamp_ntz")

    def table(
        self,
        layer: str,
        name: str,
        comment: str = "",
        *,
        quality: str = "",
        kind: type[Kind] = Table,
    ) -> Kind:
        """Return a table in the layer's schema. ``comment`` and ``quality`` (default: the layer) are set on write."""
        properties = {
            "quality": quality or layer,
            "layer": layer,
            "source": "erp_master_data",
            "project": "masterlake",
        }
        qualified_name = quoted(
            self.settings.catalog, self.settings.schema(layer), name
        )
        return kind(
            self.spark,
            qualified_name,
            self._schema_folder(layer) / name,
            comment,
            properties,
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table, whether partitioned or not."""
        partitioned_table = self.table(layer, name, kind=PartitionedTable)
        return (
            partitioned_table.read()
            if partitioned_table.exists()
            else self.table(layer, name).read()
        )

    def read_all(self, layer: str) -> dict[str, DataFrame]:
        """Read the layer's table for each configured folder, keyed by table name."""
        return {name: self.read(layer, name) for name in self.settings.tables}

    def superseded_folders(self) -> list[str]:
        """List the folders of all superseded table versions. Deleting them is left to a retention job."""
        schemas = map(self._schema_folder, LAYERS)
        return [
            path
            for schema in schemas
            for name in schema.children()
            for path in superseded_folders(schema / name)
        ]

    def _schema_folder(self, layer: str) -> SharedPath:
        with self._creating_schema:
            if layer not in self._schema_folders:
                self._schema_folders[layer] = self._create_schema(
                    self.settings.schema(layer)
                )
            return self._schema_folders[layer]

    def _create_schema(self, name: str) -> SharedPath:
        schema = quoted(self.settings.catalog, name)
        if not self.settings.warehouse_path:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
            return SharedPath(
                self.spark, self.spark.catalog.getDatabase(schema).locationUri
            )
        folder = SharedPath(self.spark, self.settings.warehouse_path).qualified() / name
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :folder",
            args={"folder": folder.uri},
        )
        return folder
