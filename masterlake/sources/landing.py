"""Landing zone readers for a directory tree or a Parquet table of file paths, folders, timestamps and content."""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masterlake.functions.delimited import split_lines
from masterlake.settings import Settings
from masterlake.sources import csv_files
from masterlake.sources.datasets import SCHEMAS, stream_parquet, escape_glob_chars
from masterlake.sources.folders import list_files, read_ranges
from masterlake.storage.paths import SharedPath

# Session config key for the split size used to read large files in a folder-based landing zone.
SPLIT_BYTES_CONF = "spark.masterlake.piece_bytes"
_DEFAULT_SPLIT_BYTES = 4 * 2**20
# Target bytes per read task, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 128 * 2**20
_OPENING_BYTES = 16 * 2**10
_MIN_TASK_BYTES = 2**20

_LANDING_FILES_SCHEMA = SCHEMAS["landing_files"]
_BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Landing:
    """Files stored as table rows. Each view has ``file_path``, ``folder``, ``modified_at`` and ``size_bytes``."""

    files: DataFrame

    def where(self, condition: Column) -> Self:
        """Filter files by path, folder or modification time. Excluded files are never opened."""
        return replace(self, files=self.files.where(condition))

    def listing(self) -> DataFrame:
        """Return one row per file, without its content."""
        return self.whole().drop("content")

    def whole(self) -> DataFrame:
        """Return one row per file with its full ``content``, for non-splittable formats."""
        return self.files.withColumn(
            "size_bytes", F.octet_length("content").cast("long")
        )

    def heads(self, min_bytes: int = 1) -> DataFrame:
        """Return one row per CSV file, with ``content`` covering at least the header and the first ``min_bytes``."""
        return self.whole().where(csv_files.has_extension("csv"))

    def pieces(self, *, numbered: bool = False) -> DataFrame:
        """Return the CSV files as splits that each include the header. ``start`` gives their order, beginning at 0.

        ``numbered`` adds ``line_offset``, which converts line numbers within a split to line numbers within the file.
        """
        return self.heads().withColumns({"start": F.lit(0), "line_offset": F.lit(0)})

    @cached_property
    def spread_above(self) -> int | None:
        """The split size above which ``csv_files.split_records`` should repartition lines to avoid straggler tasks."""
        total_bytes, largest_bytes = (
            self.heads().agg(F.sum("size_bytes"), F.max("size_bytes")).first()
        )
        return self.spread_size(total_bytes or 0, largest_bytes or 0)

    def spread_size(self, total_bytes: int, largest_bytes: int) -> int | None:
        """Compute the ``spread_above`` threshold from known sizes."""
        return csv_files.spread_size(
            self.files.sparkSession, total_bytes, largest_bytes
        )


@dataclass(frozen=True)
class FolderLanding(Landing):
    """Files of any name and size in the directory tree under ``root``. ``files`` is their listing."""

    root: SharedPath

    def listing(self) -> DataFrame:
        return self.files

    def whole(self) -> DataFrame:
        return self._read(
            self.files.withColumns({"start": F.lit(0), "stop": F.col("size_bytes")})
        ).drop("start")

    def heads(self, min_bytes: int = 1) -> DataFrame:
        return self._read(
            self._csv.withColumns({"start": F.lit(0), "stop": F.lit(min_bytes)})
        ).drop("start")

    def pieces(self, *, numbered: bool = False) -> DataFrame:
        split_bytes = int(
            self.files.sparkSession.conf.get(
                SPLIT_BYTES_CONF, str(_DEFAULT_SPLIT_BYTES)
            )
        )
        start_offsets = F.expr(
            f"explode(sequence(0L, greatest(size_bytes - 1, 0), {split_bytes}L))"
        )
        ranges_df = self._csv.withColumn("start", start_offsets).withColumn(
            "stop", F.col("start") + split_bytes
        )
        if numbered:
            # Only multi-split files are read twice. The first pass counts lines per split, excluding repeated headers.
            line_count = F.size(split_lines(F.col("content"))) - F.expr(
                "if(start = 0, 1, 2)"
            )
            counts_df = self._read(
                ranges_df.where(f"size_bytes > {split_bytes}")
            ).withColumn("lines", line_count)
            prior_lines = F.sum("lines").over(
                Window.partitionBy("file_path").orderBy("start")
            ) - F.col("lines")
            offsets_df = counts_df.select(
                "file_path", "start", (prior_lines - 1).alias("line_offset")
            ).where("start > 0")
            ranges_df = ranges_df.join(
                offsets_df, ["file_path", "start"], "left"
            ).fillna({"line_offset": 0})
        return self._read(ranges_df)

    @property
    def spread_above(self) -> None:
        return None

    def spread_size(self, total_bytes: int, largest_bytes: int) -> None:
        return None

    @property
    def _csv(self) -> DataFrame:
        return self.files.where(csv_files.has_extension("csv"))

    @cached_property
    def _tasks(self) -> int:
        [cost_bytes] = self.files.agg(
            F.sum(F.col("size_bytes") + _OPENING_BYTES)
        ).first()
        parallelism = self.files.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil((cost_bytes or 1) / _TASK_BYTES),
            min(parallelism, (cost_bytes or 0) // _MIN_TASK_BYTES),
        )

    def _read(self, ranges_df: DataFrame) -> DataFrame:
        """Read byte ranges, distributed evenly across tasks. Only the file listing is shuffled."""
        return read_ranges(
            self.root, ranges_df.repartition(self._tasks, "file_path", "start")
        ).drop("stop")


def open_landing_zone(
    spark: SparkSession, settings: Settings, folders: list[str] | None = None
) -> Landing:
    """Return all landing zone files, or only those directly in ``folders``. Missing folders are treated as empty."""
    if settings.landing_format == "parquet":
        landing = Landing(
            spark.read.schema(_LANDING_FILES_SCHEMA).parquet(settings.landing_path)
        )
        return (
            landing if folders is None else landing.where(F.col("folder").isin(folders))
        )
    root = SharedPath(spark, settings.landing_path)
    if not root.exists():
        raise FileNotFoundError(f"there is no landing zone at {root.uri}")
    return FolderLanding(list_files(root, folders), root)


def open_landing_csv_files(spark: SparkSession, settings: Settings) -> Landing:
    """Return the CSV files directly in the configured folders."""
    return open_landing_zone(spark, settings, list(settings.folders)).where(
        csv_files.has_extension("csv")
    )


def stream_files(
    spark: SparkSession, settings: Settings, **options: object
) -> DataFrame:
    """Stream incoming files. Folder sources are only listed here; open each batch with ``open_landing_batch``."""
    if settings.landing_format == "parquet":
        return stream_parquet(
            spark, settings.landing_path, _LANDING_FILES_SCHEMA, **options
        )
    root = SharedPath(spark, settings.landing_path).qualified().uri.rstrip("/")
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILES_SCHEMA)
        .options(recursiveFileLookup=True, **options)
    )
    return reader.load(escape_glob_chars(root)).select(
        F.col("path").alias("file_path"),
        F.regexp_extract("path", rf"(?s)\A.{{{len(root)}}}/(?:(.*)/)?", 1).alias(
            "folder"
        ),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )


def open_landing_batch(files: DataFrame, settings: Settings) -> Landing:
    if settings.landing_format == "parquet":
        return Landing(files)
    return FolderLanding(files, SharedPath(files.sparkSession, settings.landing_path))


def is_hidden_file() -> Column:
    """Return a condition matching the hidden and empty files that Spark's file source skips."""
    return F.col("file_path").rlike(r"/[_.][^/]*\z") | (F.col("size_bytes") == 0)
