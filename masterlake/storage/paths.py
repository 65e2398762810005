"""Path utilities for the cluster's configured file system, built on the Hadoop FileSystem API."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or folder accessible from every cluster node. For metadata only; Spark reads and writes the data."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def absolute(self) -> str:
        """The absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._path).toUri().getPath().rstrip("/")

    def qualified(self) -> "SharedPath":
        """Return the fully qualified path. A catalog would resolve a relative path against its own location."""
        return SharedPath(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted child names matching a glob, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        glob_filter = self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        # Fetch all names in one JVM call, since a long-running stream can leave many batches here.
        statuses = self._file_system.listStatus(self._path, glob_filter)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def file_size(self) -> int | None:
        """Return the file size in bytes, or ``None`` for a folder."""
        status = self._file_system.getFileStatus(self._path)
        return status.getLen() if status.isFile() else None

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def rename(self, target: "SharedPath") -> None:
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(
                f"cannot rename {self.uri} to {target.uri}; is another run writing there?"
            )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = SharedPath(self.spark, f"{self.uri}.{uuid4().hex}.tmp")
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def first_text(self, text: str) -> str:
        """Read the file, first creating it with ``text`` if it is missing. Used to persist values across restarts."""
        if not self.exists():
            self.create_text(text)
        return self.read_text()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )


class OwnedFolder:
    """A uniquely named folder owned by the current run. The library never deletes anything else."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.path = parent / f"{prefix}-{uuid4().hex}"

    def rename(self, target: SharedPath) -> None:
        self.path.rename(target)
        self.path = target

    def remove(self) -> None:
        self.path._file_system.delete(self.path._path, True)
        # Streams create folders in every batch. Unregister them so Hadoop does not track and check each one at exit.
        self.path._file_system.cancelDeleteOnExit(self.path._path)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the Spark application exits. The folder must already exist."""
        self.path._file_system.deleteOnExit(self.path._path)
