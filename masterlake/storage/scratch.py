"""Materialize intermediate results as Parquet on shared storage so they survive executor loss.

Unlike ``DataFrame.checkpoint``, this gives the optimizer accurate size statistics and supports column pruning.
The files are also cleaned up, at the latest when the application exits.
"""

import re
import tempfile
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from masterlake.storage.paths import OwnedFolder, SharedPath

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SCRATCH_PATH_CONF = "spark.masterlake.scratch_path"


def set_fallback_scratch_root(spark: SparkSession, path: str) -> None:
    """Name a folder that all executors reach, for a session that leaves ``spark.checkpoint.dir`` unset."""
    if not spark.conf.get(_SCRATCH_PATH_CONF, None):
        spark.conf.set(_SCRATCH_PATH_CONF, path)


def get_scratch_root(spark: SparkSession) -> SharedPath:
    """The folder that ``spark.checkpoint.dir`` names, or else the one offered. Only a single machine needs neither."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = checkpoint_dir or spark.conf.get(_SCRATCH_PATH_CONF, None)
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return SharedPath(spark, root or tempfile.gettempdir())


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create an empty folder under the scratch root that is deleted when the application exits."""
    folder = OwnedFolder(get_scratch_root(spark), "masterlake")
    folder.path.make_folder()
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage so downstream steps can reuse it without recomputation."""
    return StagingArea(rows.sparkSession).store(rows)


class StagingArea:
    """Temporary storage for intermediate results. Cleared on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()

    def clear(self) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize and return ``rows``. Filters on the ``partition_by`` column benefit from partition pruning."""
        return _materialize(rows, OwnedFolder(self._folder.path, "rows"), partition_by)

    def store_and_count(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and count them during the write. With ``condition``, count only matching rows."""
        observation = Observation()
        count_expr = F.count("*") if condition is None else F.count_if(condition)
        staged_df = self.store(rows.observe(observation, count_expr.alias("rows")))
        return staged_df, observation.get["rows"]


class IterationCheckpoint:
    """Checkpoints an iterative job. Each iteration deletes the previous checkpoint, so at most two copies exist."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark)
        self._latest: OwnedFolder | None = None

    def advance(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Checkpoint the next state and return it with the aggregate ``metrics``, computed during the write."""
        folder = OwnedFolder(self._folder.path, "pass")
        observation = Observation()
        state_df = _materialize(
            rows.observe(
                observation, *[expr.alias(name) for name, expr in metrics.items()]
            ),
            folder,
        )
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return state_df, observation.get


def _materialize(
    rows: DataFrame, folder: OwnedFolder, partition_by: str | None = None
) -> DataFrame:
    # Dictionary encoding takes half the write time, which is not worth it for files read only once or twice.
    rows.write.option("parquet.enable.dictionary", False).parquet(
        folder.path.uri, partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path.uri)
