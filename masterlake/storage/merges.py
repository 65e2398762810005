"""Merge-on-read tables and batch tracking for idempotent writes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from masterlake.functions.names import quoted
from masterlake.operators.merge import merge_by_key
from masterlake.storage.tables import Table


class BatchConflictError(ValueError):
    """Raised when a batch number is reused with different data."""


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table that appends on merge and applies ``resolve`` on read to deduplicate rows by key.

    The table is compacted after ``compact_after`` merges, which limits the number of delta batches a read must merge.

    ``numbered_by`` optionally names a column holding the merge sequence number. Resolved rows are assigned number 1,
    so a filter on later merges can skip scanning the compacted data.
    """

    table: Table
    key: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]
    compact_after: int
    numbered_by: str | None = None

    def read(self) -> DataFrame:
        """Return the resolved rows. Unaffected keys are not shuffled if the deltas are small relative to the table."""
        base_df, delta_df = self.table.read_parts()
        if delta_df is None:
            return base_df
        return self._as_first(
            merge_by_key(self._as_first(base_df), delta_df, self.key, self.resolve)
        )

    def next_number(self) -> int:
        """Return the next ``numbered_by`` value, based on the merges since the last compaction."""
        if not self.table.exists():
            return 1
        _, delta_df = self.table.read_parts()
        last_number = (
            None
            if delta_df is None
            else delta_df.agg(F.max(self.numbered_by)).first()[0]
        )
        return (last_number or 1) + 1

    def merge(self, resolved_df: DataFrame, label: str) -> None:
        """Upsert an already deduplicated batch, unless a merge with this label has been committed."""
        if not self.table.exists():
            self.table.replace(resolved_df, label)
        self.table.append(resolved_df, label)
        self.table.compact(label, self.compact_after, self.read)

    def _as_first(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.numbered_by, F.lit(1)) if self.numbered_by else df


class IdempotentBatch:
    """Permanently binds a batch number to a data fingerprint. Reusing it with different data fails before any write.

    ``deferred`` delays fingerprinting a new batch until ``append_to``, which must then be the batch's first write.
    """

    def __init__(
        self, table: Table, number: int, df: DataFrame, *, deferred: bool = False
    ):
        self.label = f"{number:d}"
        self._table = table
        self._rows = df
        metadata_dir = table.location / "_batches"
        self._fingerprint, self._finished = (
            metadata_dir / self.label,
            metadata_dir / f"{self.label}.finished",
        )
        if not deferred or self._fingerprint.exists():
            self._tie()

    def append_to(
        self, target: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply the row-wise ``transform`` and append the result. A new batch is fingerprinted in the same scan."""
        if self._fingerprint.exists():
            target.append(transform(self._rows), self.label)
        elif target.has(self.label):
            self._tie()
        else:
            observation = Observation()
            df = (
                _with_row_checksum(self._rows)
                .observe(observation, *_build_fingerprint_aggregates())
                .drop("_row_checksum")
            )
            target.append(
                transform(df),
                self.label,
                before_commit=lambda: self._tie(_get_observed_metrics(observation)),
            )

    def is_finished(self) -> bool:
        return self._finished.exists()

    def finish(self) -> None:
        self._finished.first_text("")

    def _tie(self, metrics: Mapping[str, object] | None = None) -> None:
        metrics = (
            metrics
            or _with_row_checksum(self._rows)
            .agg(*_build_fingerprint_aggregates())
            .first()
            .asDict()
        )
        fingerprint = f"{metrics['rows']} rows, checksum {metrics['checksum']}"
        if (
            stored_fingerprint := self._fingerprint.first_text(fingerprint)
        ) != fingerprint:
            batch_name = f"batch {self.label} of {self._table.name}"
            raise BatchConflictError(
                f"{batch_name} had {stored_fingerprint}, not {fingerprint}; use a new number"
            )


def _with_row_checksum(df: DataFrame) -> DataFrame:
    """Add a row hash as a separate column so it uses codegen; hashing inside an observation is much slower."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, sorted(df.columns))
    )
    return df.withColumn("_row_checksum", F.expr(f"xxhash64({hash_inputs})"))


def _build_fingerprint_aggregates() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.expr("sum(CAST(_row_checksum AS DECIMAL(38, 0)))").alias("checksum"),
    ]


def _get_observed_metrics(observation: Observation) -> Mapping[str, object] | None:
    """Return the observed metrics, or ``None`` if Spark optimized the plan to an empty result and skipped the scan."""
    try:
        return observation.get
    except Py4JJavaError:
        return None
