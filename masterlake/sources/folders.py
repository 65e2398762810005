"""List and read files from storage on the executors.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and return either whole files or lines
detached from their header. Tasks therefore use Arrow file systems (local, S3, GCS, Azure and HDFS) and divide large
files into splits that are each a self-contained CSV file. Parsing is still done in Spark.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.operators.frames import listing, union_all
from masterlake.operators.skew import get_shuffle_partitions
from masterlake.storage.paths import SharedPath
from masterlake.storage.scratch import materialize

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "millis": pa.int64(),
    }
)
_LINE_END = re.compile(rb"\r\n?|\n")
_LOOKAHEAD_BYTES = 4096
_BATCH_BYTES = 8 * 2**20


def list_files(root: SharedPath, folders: Sequence[str] | None = None) -> DataFrame:
    """List each file's ``file_path``, ``folder``, ``modified_at`` and ``size_bytes`` without opening it.

    Lists the given ``folders`` under the root non-recursively. By default, traverses the whole tree breadth-first.
    """
    spark = root.spark
    uri = root.qualified().uri.rstrip("/")

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _resolve_filesystem(uri)
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            entries = file_system.get_file_info(
                FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            )
            rows = [
                (
                    folder,
                    entry.base_name,
                    entry.type == FileType.Directory,
                    entry.size,
                    (entry.mtime_ns or 0) // 10**6,
                )
                for entry in entries
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_LISTING_SCHEMA))
            )

    level_dfs = []
    pending_df = listing(spark, "folder", [""] if folders is None else folders)
    pending_count = len(folders or [""])
    while pending_count:
        repartitioned_df = pending_df.repartition(
            min(pending_count, get_shuffle_partitions(spark))
        )
        schema = "folder string, name string, is_folder boolean, size long, millis long"
        level_dfs.append(materialize(repartitioned_df.mapInArrow(list_entries, schema)))
        pending_df = (
            level_dfs[-1]
            .where("is_folder")
            .selectExpr("concat_ws('/', nullif(folder, ''), name) AS folder")
        )
        pending_count = pending_df.count() if folders is None else 0
    return (
        union_all(level_dfs)
        .where("NOT is_folder")
        .select(
            F.concat_ws("/", F.lit(uri), F.expr("nullif(folder, '')"), "name").alias(
                "file_path"
            ),
            "folder",
            F.expr("CAST(timestamp_millis(millis) AS TIMESTAMP_NTZ) AS modified_at"),
            F.expr("size AS size_bytes"),
        )
    )


def read_ranges(root: SharedPath, ranges_df: DataFrame) -> DataFrame:
    """Add ``content`` to listed files: the header plus the records that begin in the byte range ``[start, stop)``.

    If ``start`` is 0, the beginning of the file is read as is. Bytes beyond the listed ``size_bytes`` are not read.
    """
    uri = root.qualified().uri.rstrip("/")

    def read_contents(batch: pa.RecordBatch) -> Iterator[bytes]:
        file_system, base_path = _resolve_filesystem(uri)
        for row in batch.select(
            ["file_path", "size_bytes", "start", "stop"]
        ).to_pylist():
            with file_system.open_input_file(
                base_path + row["file_path"].removeprefix(uri)
            ) as file:
                yield _SeekableLineReader(file, row["size_bytes"]).with_header(
                    row["start"], row["stop"]
                )

    def append_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for contents in _batch_by_size(read_contents(batch)):
                yield batch.slice(row_offset, len(contents)).append_column(
                    "content", pa.array(contents, pa.binary())
                )
                row_offset += len(contents)

    output_schema = ranges_df.withColumn(
        "content", F.lit(None).cast("binary")
    ).schema.toNullable()
    return ranges_df.mapInArrow(append_content, output_schema).withColumn(
        "content", F.col("content").cast("string")
    )


class _SeekableLineReader:
    """Reads lines from an open file by byte offset, without scanning the preceding records."""

    def __init__(self, file: pa.NativeFile, size: int):
        self._file, self._size = file, size

    def with_header(self, start: int, stop: int) -> bytes:
        if start == 0 and stop >= self._size:
            return self._read(0, self._size)
        header, body_start = self._header()
        aligned_start, aligned_stop = (
            max(body_start, self._line_start(offset)) for offset in (start, stop)
        )
        return (
            header + b"\n" + self._read(aligned_start, aligned_stop)
            if start
            else self._read(0, aligned_stop)
        )

    def _header(self) -> tuple[bytes, int]:
        """Return the first non-blank line and the offset of the next line."""
        start = 0
        while start < self._size:
            end = self._line_start(start + 1)
            line = self._read(start, end).rstrip(b"\r\n")
            if (line if start else line.removeprefix(BOM_UTF8)).strip(b" \t"):
                return line, end
            start = end
        return b"", self._size

    def _line_start(self, offset: int) -> int:
        """Return the first line start at or after ``offset``, or the file size if there is none."""
        if offset == 0:
            return 0
        for chunk_start in range(offset - 1, self._size, _LOOKAHEAD_BYTES):
            match = _LINE_END.search(
                self._read(chunk_start, chunk_start + _LOOKAHEAD_BYTES + 1)
            )
            if match and match.start() < _LOOKAHEAD_BYTES:
                return chunk_start + match.end()
        return self._size

    def _read(self, start: int, stop: int) -> bytes:
        return self._file.read_at(min(stop, self._size) - start, start)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@"))


def _batch_by_size(contents: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for content in contents:
        batch.append(content)
        size += len(content)
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
