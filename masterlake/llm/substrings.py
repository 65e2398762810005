"""Remove duplicate passages from a corpus, using a count-min sketch as a prefilter.

Documents are hash-partitioned into *blocks*, and the hash range of their windows into *slices*. The number of both
scales with the corpus, so each has a bounded size, and the sketch is never broadcast and never saturates.

1. Each block builds a sparse sketch of its windows, four bytes per distinct window, and partitions it by slice.
2. Each slice merges these sketches into count-min counters (Cormode and Muthukrishnan 2005) and returns one bit per
   entry, set if the estimate is at least 2. The sketch never underestimates, so there are no false negatives.
3. Each block emits the 128-bit fingerprints of only those candidate windows, and each slice finds exact duplicates.
4. Each block removes the words covered by confirmed duplicate windows.

Each block emits a distinct window only once, so even a passage shared by a third of the corpus creates no hot key.
The texts are shuffled once, and steps 1, 3 and 4 reuse that shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from masterlake.functions.names import quoted
from masterlake.llm.columns import WORD_PATTERN, find_all_matches
from masterlake.llm.kernels import to_list_array
from masterlake.operators.skew import broadcast_or_salted_join, get_shuffle_partitions
from masterlake.storage.scratch import materialize

# One odd multiplier per sketch row. With three counters per entry, 2% of unique windows are false positives.
_ROW_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_COUNTERS_PER_ENTRY = 3
# Minimum and maximum bytes of text per task.
_TASK_BYTES = (2**17, 2**27)
# Per-row overhead, so that rows with empty text also count toward the block size.
_ROW_BYTES = 16
_BLOCK_SLICE_SCHEMA = "block int, slice int"
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 6 * 2**20,
    slice_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace. Every occurrence of a repeated passage is removed, including the first.
    The text column is replaced by ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words, joined by single
    spaces). These overwrite input columns of the same names; other columns are preserved. Each row is a separate
    document regardless of id, so duplicate rows count as repeats. Null text has no words; empty input returns no rows.

    Rows are hash-partitioned by id and text. A task holds ``block_bytes`` of text, or the windows of ``slice_bytes`` of
    text, at a time, and needs about twenty times ``block_bytes`` in memory. Each block emits one row per slice, so
    beyond a terabyte, scale both with the square root of the corpus size to avoid many tiny rows; neither affects the
    result. Windows are compared by their 128-bit fingerprints. If a row's duplicates would overflow a block, only one
    representative is assigned to it.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    passthrough_cols = docs.drop(
        text_column, *StructType.fromDDL(_RESULT_SCHEMA).names
    ).columns
    output_cols = [*passthrough_cols, *StructType.fromDDL(_RESULT_SCHEMA).names]
    text = F.coalesce(text_column, F.lit(""))
    rows = docs.select(
        F.xxhash64(id_column, text).alias("digest"),
        text.alias("text"),
        *[
            F.col(quoted(name)).alias(f"carried_{index}")
            for index, name in enumerate(passthrough_cols)
        ],
    )
    group_bytes = F.sum(F.octet_length("text") + _ROW_BYTES)
    digest_stats = rows.groupBy("digest").agg(
        F.count("*").alias("copies"), group_bytes.alias("bytes")
    )
    is_hot_key = (F.col("copies") > 1) & (F.col("bytes") > block_bytes)
    total_bytes, hot_key_count = digest_stats.agg(
        F.coalesce(F.sum("bytes"), F.lit(1)), F.count_if(is_hot_key)
    ).first()

    max_tasks, min_tasks = (
        math.ceil(total_bytes / task_bytes) for task_bytes in _TASK_BYTES
    )
    tasks = min(max(get_shuffle_partitions(docs.sparkSession), min_tasks), max_tasks)
    blocks, slices = (
        tasks * math.ceil(total_bytes / limit / tasks)
        for limit in (block_bytes, slice_bytes)
    )
    if not hot_key_count:
        return _cut_in_blocks(rows, window, tasks, blocks, slices).toDF(*output_cols)

    # Keep one representative per hot key so that other documents can still match its windows.
    hot_keys = materialize(digest_stats.where(is_hot_key).select("digest"))
    hot_rows, regular_rows = (
        broadcast_or_salted_join(rows, hot_keys, ["digest"], hot_key_count, how)
        for how in ("semi", "anti")
    )
    representatives = (
        hot_rows.select("digest", "text")
        .distinct()
        .withColumn("carried_stand_in", F.lit(True))
    )
    deduped = _cut_in_blocks(
        regular_rows.unionByName(representatives, allowMissingColumns=True),
        window,
        tasks,
        blocks,
        slices,
    )
    regular_results = deduped.where("carried_stand_in IS NULL").drop("carried_stand_in")
    return regular_results.unionByName(_strip_duplicate_texts(hot_rows, window)).toDF(
        *output_cols
    )


def count_min(keys: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Add the counts to a sketch with ``width`` counters per row, and return each key's estimate."""
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        buckets = _bucket_hashes(keys * np.uint64(multiplier), width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _strip_duplicate_texts(copies: DataFrame, window: int) -> DataFrame:
    """Remove all words from duplicated texts, since every window repeats. Texts shorter than one window keep theirs."""
    n_words = F.size("words").cast("long")
    result_cols = {
        "n_words": n_words,
        "n_removed": F.when(n_words >= window, n_words).otherwise(0),
        "kept_text": F.when(n_words >= window, "").otherwise(
            F.array_join("words", " ")
        ),
    }
    return (
        copies.withColumn("words", find_all_matches(F.col("text"), WORD_PATTERN))
        .withColumns(result_cols)
        .drop("digest", "text", "words")
    )


def _cut_in_blocks(
    rows: DataFrame, window: int, tasks: int, blocks: int, slices: int
) -> DataFrame:
    """Run the four deduplication steps on rows with ``digest``, ``text`` and passthrough columns."""
    bucketed = rows.select(
        F.pmod("digest", blocks).cast("int").alias("block"),
        *rows.drop("digest").columns,
    )
    output_schema = StructType(
        [*bucketed.schema[2:], *StructType.fromDDL(_RESULT_SCHEMA)]
    ).toNullable()

    def group_by(partition_col: str, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(tasks, partition_col).groupBy(partition_col)

    # Wrap the methods in lambdas: Spark inspects the parameter count and would include a bound method's ``self``.
    steps = _BlockSteps(window, slices)
    texts = group_by("block", bucketed)
    sketches = texts.applyInArrow(
        lambda block: steps.sketch(block),
        f"{_BLOCK_SLICE_SCHEMA}, keys binary, twice binary",
    )
    estimates = group_by("slice", sketches).applyInArrow(
        _merge_sketches, f"{_BLOCK_SLICE_SCHEMA}, suspected binary"
    )
    candidates = texts.cogroup(group_by("block", estimates)).applyInArrow(
        lambda block, slice_results: steps.list_suspects(block, slice_results),
        f"{_BLOCK_SLICE_SCHEMA}, suspected binary, fingerprints binary, twice binary",
    )
    duplicate_flags = group_by("slice", candidates).applyInArrow(
        _find_exact_duplicates,
        f"{_BLOCK_SLICE_SCHEMA}, suspected binary, repeated binary",
    )
    arrow_schema = to_arrow_schema(output_schema)
    return texts.cogroup(group_by("block", duplicate_flags)).applyInArrow(
        lambda block, slice_results: steps.cut(block, slice_results).cast(arrow_schema),
        output_schema,
    )


class _Block:
    """The words and windows of a block of documents. Emitted keys are sorted, so input row order does not matter."""

    def __init__(self, docs: pa.Table, window: int):
        word_lists = pc.ascii_split_whitespace(docs["text"].combine_chunks())
        is_nonempty = pc.not_equal(word_lists.flatten(), "")
        self.words = word_lists.flatten().filter(is_nonempty)
        self.document = (
            pc.list_parent_indices(word_lists)
            .filter(is_nonempty)
            .to_numpy()
            .astype(np.int32)
        )
        window_end_docs = self.document[window - 1 :]
        self.starts = np.flatnonzero(
            self.document[: len(window_end_docs)] == window_end_docs
        )
        self._window = window

        encoded = self.words.cast(pa.binary()).dictionary_encode()
        digests = b"".join(
            map(xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        self._digests = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        self._word_ids = encoded.indices.to_numpy()
        self._high = self._hashes(half=0)

    def sketch_keys(self, slices: int) -> np.ndarray:
        """Return one key per window: its slice in the high 32 bits, and its key in that slice's sketch in the rest."""
        return _bucket_hashes(self._high, slices) << 32 | self._high & 0xFFFFFFFF

    def suspects(
        self, slices: int, slice_results: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and fingerprints of the windows that the sketch flags as candidate duplicates."""
        keys = self.sketch_keys(slices)
        unique_keys, _ = np.unique(keys, return_counts=True)
        key_flags = _unpack_flags(
            slice_results["suspected"],
            np.unique(unique_keys >> 32, return_counts=True)[1],
        )
        is_candidate = pc.is_in(
            pa.array(keys), pa.array(unique_keys[key_flags])
        ).to_numpy(zero_copy_only=False)
        return self.starts[is_candidate], np.column_stack(
            [self._high[is_candidate], self._hashes(half=1)[is_candidate]]
        )

    def _hashes(self, half: int) -> np.ndarray:
        """Compute 64 bits of each window's fingerprint. Each pass combines the hashes of two shorter word sequences."""
        hashes = self._digests[:, half][self._word_ids]
        length = 1
        while length < self._window:
            step = min(length, self._window - length)
            hashes = hashes[:-step] * np.uint64(_ROW_MULTIPLIERS[0]) + hashes[step:]
            hashes ^= hashes >> 29
            length += step
        return hashes[self.starts]


@dataclass(frozen=True)
class _BlockSteps:
    window: int
    slices: int

    def sketch(self, docs: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _Block(docs, self.window).sketch_keys(self.slices), return_counts=True
        )
        slice_ids, sizes = np.unique(keys >> 32, return_counts=True)
        partition_cols = {
            "block": pa.repeat(docs["block"][0], len(slice_ids)),
            "slice": slice_ids.astype(np.int32),
        }
        return pa.table(
            partition_cols
            | {
                "keys": _pack_values(keys.astype(np.uint32), sizes),
                "twice": _pack_values(counts > 1, sizes),
            }
        )

    def list_suspects(self, docs: pa.Table, slice_results: pa.Table) -> pa.Table:
        slice_results = slice_results.sort_by("slice")
        _, fingerprints = _Block(docs, self.window).suspects(self.slices, slice_results)
        uniques, codes = _factorize_fingerprints(fingerprints)
        sizes = np.diff(
            np.searchsorted(
                _bucket_hashes(uniques[:, 0], self.slices),
                slice_results["slice"],
                "right",
            ),
            prepend=0,
        )
        candidates = slice_results.append_column(
            "fingerprints", _pack_values(uniques, sizes)
        )
        return candidates.append_column(
            "twice", _pack_values(np.bincount(codes) > 1, sizes)
        )

    def cut(self, docs: pa.Table, slice_results: pa.Table) -> pa.Table:
        slice_results = slice_results.sort_by("slice")
        block = _Block(docs, self.window)
        starts, fingerprints = block.suspects(self.slices, slice_results)
        uniques, codes = _factorize_fingerprints(fingerprints)
        sizes = np.diff(
            np.searchsorted(
                _bucket_hashes(uniques[:, 0], self.slices),
                slice_results["slice"],
                "right",
            ),
            prepend=0,
        )
        duplicate_starts = starts[
            _unpack_flags(slice_results["repeated"], sizes)[codes]
        ]

        coverage_deltas = np.zeros(len(block.words) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.window] -= 1
        keep_mask = np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0
        n_words = np.bincount(block.document, minlength=len(docs))
        n_kept = np.bincount(block.document[keep_mask], minlength=len(docs))
        kept_text = pc.binary_join(
            to_list_array(block.words.filter(keep_mask), n_kept),
            pa.scalar(" ", block.words.type),
        )
        passthrough_cols = {
            name: docs[name]
            for name in docs.column_names
            if name.startswith("carried_")
        }
        return pa.table(
            passthrough_cols
            | {
                "n_words": n_words,
                "n_removed": n_words - n_kept,
                "kept_text": kept_text,
            }
        )


def _merge_sketches(parts: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(parts["keys"].to_pylist()), np.uint32)
    sizes = pc.binary_length(parts["keys"]).to_numpy() // keys.itemsize
    counts = _unpack_flags(parts["twice"], sizes) + np.uint32(1)
    is_candidate = count_min(keys, counts, _COUNTERS_PER_ENTRY * len(keys)) > 1
    return parts.select(["block", "slice"]).append_column(
        "suspected", _pack_values(is_candidate, sizes)
    )


def _find_exact_duplicates(parts: pa.Table) -> pa.Table:
    fingerprints = np.frombuffer(
        b"".join(parts["fingerprints"].to_pylist()), np.uint64
    ).reshape(-1, 2)
    sizes = pc.binary_length(parts["fingerprints"]).to_numpy() // (
        2 * fingerprints.itemsize
    )
    _, codes = _factorize_fingerprints(fingerprints)
    is_duplicate = (
        _unpack_flags(parts["twice"], sizes) | (np.bincount(codes) > 1)[codes]
    )
    return parts.select(["block", "slice", "suspected"]).append_column(
        "repeated", _pack_values(is_duplicate, sizes)
    )


def _factorize_fingerprints(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct fingerprints in ascending order, and each input fingerprint's index into them."""
    order = np.lexsort((fingerprints[:, 1], fingerprints[:, 0]))
    sorted_fingerprints = fingerprints[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (sorted_fingerprints[1:] != sorted_fingerprints[:-1]).any(axis=1)
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return sorted_fingerprints[is_first], codes


def _bucket_hashes(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map hashes uniformly to buckets in ``[0, count)``, preserving their sort order."""
    return (hashes >> 32) * np.uint64(count) >> 32


def _pack_values(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize consecutive chunks of the given sizes as one binary value each. Booleans are bit-packed."""
    chunks = np.split(values, np.cumsum(sizes))[:-1]
    return pa.array(
        [
            (np.packbits(chunk) if chunk.dtype == bool else chunk).tobytes()
            for chunk in chunks
        ],
        pa.binary(),
    )


def _unpack_flags(flags: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    chunks = zip(flags.to_pylist(), sizes, strict=True)
    bits = [
        np.unpackbits(np.frombuffer(chunk, np.uint8), count=size)
        for chunk, size in chunks
    ]
    return np.concatenate([np.zeros(0, np.uint8), *bits]).view(bool)
