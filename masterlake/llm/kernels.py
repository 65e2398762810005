"""Apply NumPy or Arrow kernels to a column in small chunks to bound worker memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Kernel = Callable[[pa.Array], pa.Array]


def encode_utf8(text: Column | str) -> Column:
    """Encode text as bytes, treating null as empty. Kernels take bytes so that invalid UTF-8 cannot fail a task."""
    return F.coalesce(text, F.lit("")).cast("binary")


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode the output of ``encode_utf8``, replacing invalid byte sequences with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def pieces(values: pa.Array, size: int, max_rows: int = 10_000) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` bytes (or list items) and ``max_rows`` rows.

    A value larger than ``size`` gets its own slice.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = np.concatenate([[0], np.cumsum(lengths.to_numpy(), dtype=np.int64)])
    start = 0
    while start < len(values):
        stop_by_size = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def apply_kernel(
    column: Column,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    size: int,
    max_rows: int = 10_000,
) -> Column:
    """Apply a kernel to a column that contains no nulls. Each task calls ``kernel_factory`` once."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in pieces(batch, size, max_rows):
                yield kernel(batch[chunk])

    # Kernels are pure. asNondeterministic() only stops Catalyst from duplicating the UDF in every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )
