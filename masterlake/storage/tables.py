"""Parquet catalog tables with atomic writes.

``saveAsTable`` in overwrite mode drops the table before writing, so an interrupted job leaves no data, and a
merge cannot read the table it overwrites. Here each write goes to a new folder, and the catalog is updated to
point to it once the write is complete::

    <table>/v000007-<label>/                    a version: the output of one ``replace``
    <table>/v000007-<label>/v000001-<label>/    a batch of rows appended to that version
    <table>/v000007-<label>/part-<true|false>/  the flagged or unflagged rows written by ``replace_split``
    <table>/v000007-<label>/<column>=<value>/   a partition of a partitioned table

Labels let a restarted job identify which of its writes were committed.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from masterlake.functions.names import quoted
from masterlake.storage.paths import OwnedFolder, SharedPath
from masterlake.storage.versions import (
    Version,
    validate_label,
    commit,
    find_version,
    get_latest_version,
    list_versions,
    create_draft,
)

logger = logging.getLogger(__name__)

# Label for versions that do not need to be identified later.
UNLABELLED = "full"
# Number of its own superseded versions that a run retains for in-flight readers when rewriting a table repeatedly.
_OLD_VERSIONS_TO_RETAIN = 2
# Schema file in each version of a partitioned table, needed because an empty write produces no Parquet files.
_COLUMNS_FILE = "_columns"


@dataclass(eq=False)
class _ExternalTable:
    """A versioned external table. ``name`` is its qualified, quoted catalog name; ``location`` holds its versions."""

    spark: SparkSession
    name: str
    location: SharedPath
    comment: str
    properties: Mapping[str, str]
    _own_in_use: dict[OwnedFolder, set[str]] = field(default_factory=dict, init=False)
    _own_replaced: list[OwnedFolder] = field(default_factory=list, init=False)

    def _write_draft(
        self, df: DataFrame, partition_by: str | None = None
    ) -> OwnedFolder:
        logger.info("writing to %s", self.name)
        draft = create_draft(self.location)
        df.write.parquet(draft.path.uri, partitionBy=partition_by)
        return draft

    def _tidy_up_after(self, version: OwnedFolder, partitions: set[str]) -> None:
        """Track a new version's partitions and delete this run's superseded versions beyond the retention limit."""
        remaining = {
            folder: active - partitions for folder, active in self._own_in_use.items()
        }
        self._own_replaced += [
            folder for folder, active in remaining.items() if not active
        ]
        self._own_in_use = {
            folder: active for folder, active in remaining.items() if active
        } | {version: partitions}
        while len(self._own_replaced) > _OLD_VERSIONS_TO_RETAIN:
            self._own_replaced.pop(0).remove()

    def _catalog_entry(self) -> dict[str, str]:
        """What the catalog says of the table, if it knows it. Dropping a managed table would delete its files."""
        if not self.spark.catalog.tableExists(self.name):
            return {}
        entry = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        if entry.get("Type") != "EXTERNAL":
            raise ValueError(
                f"{self.name} is a managed table or a view; drop it yourself or use another schema"
            )
        return entry

    def _declare(self, schema_ddl: str, folder: SharedPath, layout_clause: str) -> bool:
        """Register the table with this schema and its comment. Return True if the catalog entry was (re)created."""
        entry = self._catalog_entry()
        if entry and _columns(self.spark.read.table(self.name).schema) == schema_ddl:
            if self.comment and entry.get("Comment") != self.comment:
                self._alter(
                    f"SET TBLPROPERTIES ({_format_table_properties({'comment': self.comment, **self.properties})})"
                )
            return False
        if entry:
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema_ddl}) USING parquet {layout_clause} LOCATION {_to_sql_literal(folder.uri)}"
            f" COMMENT {_to_sql_literal(self.comment)} TBLPROPERTIES ({_format_table_properties(self.properties)})"
        )
        return True

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


@dataclass(eq=False)
class Table(_ExternalTable):
    """A table that supports atomic full overwrites and batch appends."""

    _published: Version | None = field(default=None, init=False)
    _changing: RLock = field(default_factory=RLock, init=False)

    def exists(self) -> bool:
        """Return whether the table has a version committed through this class."""
        return get_latest_version(self.location) is not None

    def read(self) -> DataFrame:
        """Read the table by name, first syncing the catalog if it is stale, such as after an interrupted job."""
        with self._changing:
            self._catch_up()
            return self.spark.read.table(self.name)

    def read_batch(self, label: str) -> DataFrame:
        """Read the appended batch with the given label."""
        batch = find_version(get_latest_version(self.location).path, label)
        schema_ddl = ", ".join(
            f"{quoted(name)} {data_type}"
            for name, data_type in self._stored_types().items()
        )
        return self.spark.read.schema(schema_ddl).parquet(batch.path.uri)

    def read_parts(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows from the last ``replace`` and the rows appended since (``None`` if there are no appends)."""
        reader = self.spark.read.schema(self.read().schema)
        version_path = get_latest_version(self.location).path
        batch_uris = [batch.path.uri for batch in list_versions(version_path)]
        return reader.parquet(f"{version_path.uri}/part-*"), (
            reader.parquet(*batch_uris) if batch_uris else None
        )

    def labels(self) -> list[str]:
        """Return the labels of the current version and its appended batches, oldest first."""
        latest = get_latest_version(self.location)
        return (
            [version.label for version in (latest, *list_versions(latest.path))]
            if latest
            else []
        )

    def has(self, label: str) -> bool:
        """Return whether ``label`` is in ``labels``, without fetching every label of a long-running stream."""
        latest = get_latest_version(self.location)
        return latest is not None and (
            latest.label == label or find_version(latest.path, label) is not None
        )

    def replace(self, df: DataFrame, label: str = UNLABELLED) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        label = validate_label(label)
        draft = self._write_draft(df)
        self._publish(commit(self.location, draft, label), df.schema)
        self._tidy_up_after(draft, {"all"})

    def replace_split(
        self, df: DataFrame, flag_col: str, label: str = UNLABELLED
    ) -> DataFrame:
        """Overwrite the table, writing flagged rows to separate files. Return a DataFrame over only those files.

        The boolean column ``flag_col`` must be non-null and is not stored.
        """
        label = validate_label(label)
        output_df = df.drop(flag_col)
        draft = self._write_draft(df, flag_col)
        # Rename the Hive-style folders so they are not mistaken for partitions of a partitioned table.
        for partition_dir in draft.path.children(f"{flag_col}=*"):
            (draft.path / partition_dir).rename(
                draft.path / f"part-{_parse_partition_value(partition_dir)}"
            )
        if not (draft.path / "part-true").exists():
            output_df.limit(0).write.parquet((draft.path / "part-true").uri)
        version = commit(self.location, draft, label)
        self._publish(version, output_df.schema)
        self._tidy_up_after(draft, {"all"})
        return self.spark.read.schema(output_df.schema).parquet(
            (version.path / "part-true").uri
        )

    def append(
        self, df: DataFrame, label: str, before_commit: Callable[[], None] | None = None
    ) -> None:
        """Append ``df`` unless this label is already committed. New columns are added to the table schema.

        ``before_commit`` is called after the data is written but before it is committed. Multiple threads may
        append through the same instance.
        """
        if self.has(validate_label(label)):
            return
        batch_draft = self._write_draft(df)
        if before_commit:
            before_commit()
        with self._changing:
            if latest := get_latest_version(self.location):
                self._widen(df.schema)
                commit(latest.path, batch_draft, label)
                self.spark.catalog.refreshTable(self.name)
            else:
                version_draft = create_draft(self.location)
                version_draft.path.make_folder()
                commit(version_draft.path, batch_draft, label)
                self._publish(
                    commit(self.location, version_draft, "batches"), df.schema
                )

    def compact(
        self, label: str, threshold: int, read_fn: Callable[[], DataFrame] | None = None
    ) -> None:
        """Rewrite the table from ``read_fn`` or ``read`` once it has ``threshold`` batches. Only ``label`` is kept."""
        if len(self.labels()) > threshold:
            self.replace((read_fn or self.read)(), label)

    def _catch_up(self) -> None:
        latest = get_latest_version(self.location)
        if latest and latest != self._published:
            if (
                self._catalog_entry()
                .get("Location", "")
                .endswith(f"/{self.location.name}/{latest.path.name}")
            ):
                self.spark.catalog.refreshTable(self.name)
                self._published = latest
            else:
                latest_df = self.spark.read.parquet(
                    latest.path.uri, mergeSchema=True, recursiveFileLookup=True
                )
                self._publish(latest, latest_df.schema)

    def _stored_types(self) -> dict[str, str]:
        with self._changing:
            self._catch_up()
            return {
                row.col_name: row.data_type
                for row in self.spark.sql(f"DESCRIBE {self.name}").collect()
            }

    def _widen(self, schema: StructType) -> None:
        stored_types = self._stored_types()
        if mismatched_columns := [
            f.name
            for f in schema
            if f.name in stored_types
            and stored_types[f.name] != f.dataType.simpleString()
        ]:
            raise ValueError(
                f"cannot append to {self.name}: columns {mismatched_columns} have other types there"
            )
        if new_columns := [
            column for column in schema if column.name not in stored_types
        ]:
            self._alter(f"ADD COLUMNS ({_columns(new_columns)})")

    def _publish(self, version: Version, schema: StructType) -> None:
        if not self._declare(
            _columns(schema), version.path, "OPTIONS (recursiveFileLookup 'true')"
        ):
            self._alter(f"SET LOCATION {_to_sql_literal(version.path.uri)}")
        self._published = version


class PartitionedTable(_ExternalTable):
    """A table with dynamic partition overwrite: a write replaces some partitions and leaves the rest untouched.

    It is partitioned by a single non-null date or integer column. Each catalog partition points to its folder in
    the latest version that contains it.
    """

    def exists(self) -> bool:
        """Return whether the table has a version committed through this class."""
        latest = get_latest_version(self.location)
        return latest is not None and (latest.path / _COLUMNS_FILE).exists()

    def has(self, label: str) -> bool:
        return find_version(self.location, label) is not None

    def partitions(self) -> list[str]:
        """Return the partition values as strings."""
        return list(_get_latest_partition_folders(list_versions(self.location)))

    def read(self) -> DataFrame:
        """Read the table by name, first syncing the catalog if it is stale, such as after an interrupted job."""
        if self.exists():
            self.publish()
        return self.spark.read.table(self.name)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_col: str,
        label: str = UNLABELLED,
        *,
        cleared: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``. Partitions in ``cleared`` are truncated if absent from ``df``.

        Rebalancing keeps the file count per partition low and splits partitions that are too large for one task.
        """
        label = validate_label(label)
        schema_ddl = _columns(
            sorted(df.schema, key=lambda column: column.name == partition_col)
        )
        latest = get_latest_version(self.location)
        if (
            latest
            and (latest.path / _COLUMNS_FILE).read_text() != schema_ddl
            and set(self.partitions()) - set(cleared)
        ):
            raise ValueError(
                f"the columns of {self.name} can only change if all its partitions are replaced"
            )
        draft = self._write_draft(df.hint("rebalance", partition_col), partition_col)
        for value in cleared:
            (draft.path / f"{partition_col}={value}").make_folder()
        (draft.path / _COLUMNS_FILE).create_text(schema_ddl)
        version = commit(self.location, draft, label)
        self.publish()
        self._tidy_up_after(draft, set(_get_latest_partition_folders([version])))

    def publish(self) -> None:
        """Register the partitions of all versions newer than the last fully published version in the catalog."""
        versions = list_versions(self.location)
        schema_ddl = (versions[-1].path / _COLUMNS_FILE).read_text()
        partition_col = quoted(StructType.fromDDL(schema_ddl).names[-1])
        self._declare(schema_ddl, self.location, f"PARTITIONED BY ({partition_col})")
        last_published = int(
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
                "version", 0
            )
        )
        if last_published == versions[-1].number:
            self.spark.catalog.refreshTable(self.name)
            return

        registered_values = {
            _parse_partition_value(partition)
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        add_clauses = []
        for value, folder in _get_latest_partition_folders(
            version for version in versions if version.number > last_published
        ).items():
            if value in registered_values:
                self._alter(
                    f"PARTITION ({partition_col} = {_to_sql_literal(value)}) SET LOCATION {_to_sql_literal(folder.uri)}"
                )
            else:
                add_clauses.append(
                    f"PARTITION ({partition_col} = {_to_sql_literal(value)}) LOCATION {_to_sql_literal(folder.uri)}"
                )
        if add_clauses:
            self._alter(f"ADD {' '.join(add_clauses)}")
        self._alter(f"SET TBLPROPERTIES ('version' = '{versions[-1].number}')")


def superseded_folders(location: SharedPath) -> list[str]:
    """Return the data folders under a table's location that have been superseded by later writes."""
    versions = list_versions(location)
    partition_folders = [
        folder
        for version in versions
        for folder in _get_latest_partition_folders([version]).values()
    ]
    if not partition_folders:
        return [version.path.uri for version in versions[:-1]]
    active_folders = set(_get_latest_partition_folders(versions).values())
    return [
        folder.uri
        for folder in partition_folders
        if folder not in active_folders and folder.children()
    ]


def _get_latest_partition_folders(versions: Iterable[Version]) -> dict[str, SharedPath]:
    """Map each partition value to its folder in the last of ``versions`` that contains it."""
    return {
        _parse_partition_value(name): version.path / name
        for version in versions
        for name in version.path.children("*=*")
    }


def _parse_partition_value(partition: str) -> str:
    return partition.rpartition("=")[2]


def _columns(columns: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(column.name)} {column.dataType.simpleString()}" for column in columns
    )


def _format_table_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_to_sql_literal(name)} = {_to_sql_literal(value)}"
        for name, value in properties.items()
    )


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
