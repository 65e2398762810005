"""Input and output settings for a deployment, shared by all layers."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from masterlake.functions.names import parse_name_list, table_name

CONF_PREFIX = "spark.masterlake."
LAYERS = ("bronze", "silver", "gold")
_LANDING_FORMATS = ("folders", "parquet")
_REQUIRED_SETTINGS = ("catalog", "landing_path", "checkpoint_path")


@dataclass(frozen=True)
class Settings:
    """Deployment settings. The catalog, landing path and checkpoint path are required; the rest have defaults.

    Attributes:
        catalog: The catalog containing the bronze, silver and gold schemas.
        landing_path: The landing zone, by default a folder with one subfolder per extract. See ``landing_format``.
        checkpoint_path: Location of streaming checkpoints. Also stores intermediate results if the session
            does not set ``spark.checkpoint.dir``.
        folders: The landing folders to load, as a sequence or comma-separated string.
        landing_format: ``folders``, or ``parquet`` for a table of (file_path, folder, modified_at, content).
        warehouse_path: Location of table files. Defaults to each schema's location in the catalog.
        schema_path: Location where streams store table schemas. Defaults to a path under the checkpoint path.
        rules_path: A JSON file of table rules that extend or override the built-in ones.
        run_id: Written to the audit columns to trace a row back to its scheduler run.
        strict: Fail the load on a file with an invalid header, instead of reporting and skipping the file.
        infer_types: Infer bronze column types. Off by default because it drops leading zeros from codes.
        most_columns: Maximum column count for a folder without declared columns. Exceeding it fails the load, as it
            suggests headerless files whose first records would each be treated as a new set of columns.
        compact_after: Number of batches after which a table that merges or streams append to is compacted.
    """

    catalog: str = ""
    landing_path: str = ""
    checkpoint_path: str = ""
    folders: Sequence[str] = ()
    bronze_schema: str = "bronze"
    silver_schema: str = "silver"
    gold_schema: str = "gold"
    landing_format: str = "folders"
    warehouse_path: str = ""
    schema_path: str = ""
    rules_path: str = ""
    run_id: str = "unknown"
    strict: bool = False
    infer_types: bool = False
    most_columns: int = 2000
    compact_after: int = 200

    def __post_init__(self) -> None:
        object.__setattr__(self, "folders", parse_name_list(self.folders))
        for bool_field in ("strict", "infer_types"):
            value = str(getattr(self, bool_field)).lower()
            if value not in ("true", "false"):
                raise ValueError(f"{bool_field} is {value!r}, neither true nor false")
            object.__setattr__(self, bool_field, value == "true")
        for int_field in ("most_columns", "compact_after"):
            object.__setattr__(self, int_field, int(getattr(self, int_field)))
            if getattr(self, int_field) < 1:
                raise ValueError(
                    f"{int_field} is {getattr(self, int_field)}, not at least 1"
                )
        if missing := [
            name for name in _REQUIRED_SETTINGS if not getattr(self, name).strip()
        ]:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        if self.landing_format not in _LANDING_FORMATS:
            raise ValueError(
                f"landing_format is {self.landing_format!r}, not one of {_LANDING_FORMATS}"
            )
        if len(set(self.tables)) < len(self.folders):
            raise ValueError(
                f"two of the folders {self.folders} would feed the same table"
            )
        if len({self.schema(layer).lower() for layer in LAYERS}) < len(LAYERS):
            raise ValueError(
                "each layer needs a schema of its own, as their tables share names"
            )

    @classmethod
    def from_session(cls, spark: SparkSession, **overrides: object) -> "Settings":
        """Settings from the session's ``spark.masterlake.<attribute>`` entries; keyword arguments go first."""
        conf_values = {
            field.name: spark.conf.get(CONF_PREFIX + field.name, None)
            for field in fields(cls)
        }
        return cls(
            **{name: value for name, value in conf_values.items() if value is not None}
            | overrides
        )

    @property
    def tables(self) -> list[str]:
        return [table_name(folder) for folder in self.folders]

    def schema(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"layer is {layer!r}, not one of {LAYERS}")
        return getattr(self, f"{layer}_schema")
