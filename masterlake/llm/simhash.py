"""Near-duplicate detection with SimHash (Charikar 2002), using a byte-position inverted index and count filtering.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions. Each distinct
fingerprint is indexed by its positional bytes. Pairs that share a posting list are filtered on that minimum number of
matching bytes, and then verified by exact Hamming distance.

A single-byte posting list holds 1/256 of the corpus, which would make the work quadratic. The index therefore stores
intersections of these lists, chosen so that every pair that meets the minimum shares at least one. Lists that are
still hot are intersected further, up to that minimum number of positions, which caps them at ``256 ** d`` entries.
Tasks return a spanning forest of their matches rather than all matching pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from masterlake.llm.columns import document_key, unique_column_name
from masterlake.llm.kernels import apply_kernel, pieces, encode_utf8
from masterlake.operators.components import connected_components
from masterlake.operators.skew import find_hot_keys, skew_aware_join
from masterlake.storage.scratch import StagingArea, materialize

_SEED = 42
_BYTE_POSITIONS = range(8)
# Within a task, longer posting lists are partitioned on their bits before pairwise comparison.
_SHORT_LIST_THRESHOLD = 128
_ENTRIES_PER_BATCH = 4096


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than
    half of the shingles, including duplicates. Text with fewer than ``shingle_words`` words forms a single shingle.
    Null text and text with no words hash to 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _simhash(text.lower().split(), shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(digests, np.int64))

    return apply_kernel(encode_utf8(text), lambda: kernel, "long", size=2**22)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts have fingerprint 0 and are matched like any other. Null ids are passed
    through; ``component_id`` is null only if every id in the component is. Other columns are ignored, and empty input
    returns no rows.
    """
    hashed = docs.select(
        F.col(id_column).alias("id"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    fingerprints, count = StagingArea(docs.sparkSession).store_and_count(hashed)
    members = skew_aware_join(
        fingerprints,
        _find_cluster_representatives(fingerprints, max_distance).drop("id"),
        ["fingerprint"],
        row_count=count,
    )
    return members.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each of the ``near_duplicate_groups``, with all its columns.

    Null ids sort last, and a hash of the text breaks ties. Among rows with the same id and text, the pick is arbitrary.
    """
    key = unique_column_name(docs, "key")
    rank = unique_column_name(docs, "rank")
    keyed = docs.withColumn(key, document_key(id_column, text_column))
    hashed = keyed.select(
        F.col(key).alias("id"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    representatives = (
        _find_cluster_representatives(materialize(hashed), max_distance)
        .where("id = leader")
        .select(F.col("id").alias(key))
    )
    # The rank filter is also applied before the shuffle. Identical join key types avoid a second shuffle.
    keyed = keyed.withColumn(key, F.col(key).cast(representatives.schema[key].dataType))
    deduped = keyed.withColumn(
        rank, F.row_number().over(Window.partitionBy(key).orderBy(key))
    ).where(F.col(rank) == 1)
    return deduped.join(representatives, key).drop(key, rank)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    key_bytes: int = 3,
    count: int | None = None,
) -> DataFrame:
    """Build edges (``node``, ``other``) whose connected components are the near-duplicate fingerprint clusters.

    Expects distinct fingerprints. Posting lists are intersected over ``key_bytes`` positions; 1 gives the plain index.
    This setting does not affect the clusters.
    """
    if not 0 <= max_distance < len(_BYTE_POSITIONS):
        raise ValueError("only distances from 0 to 7 guarantee a shared byte")
    min_shared_bytes = len(_BYTE_POSITIONS) - max_distance
    key_positions = position_sets(min_shared_bytes, min(key_bytes, min_shared_bytes))
    key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    postings = fingerprints.select(
        "fingerprint", F.explode(_build_byte_masks(key_positions)).alias("mask")
    ).withColumn("key", key)

    is_hot_key = find_hot_keys(postings, ["mask", "key"], count)
    if is_hot_key is not None:
        refined_masks = F.filter(
            _build_byte_masks(combinations(_BYTE_POSITIONS, min_shared_bytes)),
            lambda m: m.bitwiseOR(F.col("mask")) == m,
        )
        mask_expr = F.explode(
            F.when(is_hot_key, refined_masks).otherwise(F.array("mask"))
        )
        postings = postings.select("fingerprint", mask_expr.alias("mask")).withColumn(
            "key", key
        )

    # Most posting lists have one entry, so map-side aggregation would not reduce the shuffle.
    posting_lists = (
        postings.repartition("mask", "key")
        .groupBy("mask", "key")
        .agg(F.collect_set("fingerprint").alias("list"))
    )

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["list"], size=2**18):
                yield spanning_forest(batch["list"][chunk], max_distance)

    return (
        posting_lists.where(F.size("list") > 1)
        .select("list")
        .mapInArrow(build_forests, "node long, other long")
    )


def position_sets(min_shared_bytes: int, size: int) -> list[tuple[int, ...]]:
    """Return sets of ``size`` byte positions such that any ``min_shared_bytes`` positions contain at least one set.

    Positions are split into few enough groups that, by the pigeonhole principle, some group contains at least ``size``
    of any ``min_shared_bytes`` positions.
    """
    num_groups = (min_shared_bytes - 1) // (size - 1) if size > 1 else 1
    return [
        subset
        for group in range(num_groups)
        for subset in combinations(_BYTE_POSITIONS[group::num_groups], size)
    ]


def spanning_forest(posting_lists: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Cluster matches within the posting lists and link each non-root fingerprint to the smallest in its component."""
    fingerprints, entries = np.unique(
        posting_lists.flatten().to_numpy(), return_inverse=True
    )
    bits = fingerprints.view(np.uint64)
    parents = np.arange(len(fingerprints))
    for left, right in _iter_candidate_pairs(
        bits, entries, pc.list_value_length(posting_lists).to_numpy(), max_distance
    ):
        diff_bits = bits[left] ^ bits[right]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= len(_BYTE_POSITIONS) - max_distance)
        verified = candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        _union_sets(parents, left[verified], right[verified])
    non_roots = np.flatnonzero(parents != np.arange(len(fingerprints)))
    return pa.record_batch(
        {
            "node": fingerprints[non_roots],
            "other": fingerprints[_find_roots(parents, non_roots)],
        }
    )


def _find_cluster_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``id`` and its component's smallest id as ``leader``."""
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    distinct, count = StagingArea(fingerprints.sparkSession).store_and_count(min_ids)
    components = connected_components(
        build_fingerprint_edges(distinct, max_distance, count=count)
    )
    members = materialize(
        distinct.join(
            components.selectExpr("node AS fingerprint", "component"), "fingerprint"
        )
    )
    representatives = members.groupBy("component").agg(F.min("id").alias("leader"))
    labeled = skew_aware_join(
        members, representatives, ["component"], row_count=count
    ).select("fingerprint", "leader")
    return distinct.join(labeled, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "id")
    )


def _simhash(words: list[bytes], shingle_words: int) -> bytes:
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*[islice(words, offset, None) for offset in range(size)], strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 2**15):
        bit_counts += (
            np.unpackbits(hashes[start : start + 2**15].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_byte_masks(subsets: Iterable[tuple[int, ...]]) -> Column:
    masks = [
        bytes(0xFF * (position in subset) for position in _BYTE_POSITIONS)
        for subset in subsets
    ]
    return F.array(
        *[F.lit(int.from_bytes(mask, signed=True)).cast("long") for mask in masks]
    )


def _iter_candidate_pairs(
    bits: np.ndarray, entries: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs from consecutive posting lists of the given sizes, including all within ``max_distance``.

    The varying bits of a long list are split into ``max_distance + 1`` bands. Matching entries must agree on at least
    one whole band, so the list is recursively bucketed by each band.
    """
    ends = np.cumsum(sizes)
    is_short = sizes <= _SHORT_LIST_THRESHOLD
    for end, size in zip(ends[~is_short], sizes[~is_short], strict=True):
        members = entries[end - size : end]
        varying_bits = int(np.bitwise_or.reduce(bits[members] ^ bits[members[0]]))
        bit_masks = [
            1 << position for position in range(64) if varying_bits >> position & 1
        ]
        for band in range(max_distance + 1):
            keys = bits[members] & np.uint64(sum(bit_masks[band :: max_distance + 1]))
            yield from _iter_candidate_pairs(
                bits,
                members[np.argsort(keys)],
                np.unique(keys, return_counts=True)[1],
                max_distance,
            )

    pair_counts = np.where(
        np.repeat(is_short, sizes),
        np.repeat(ends, sizes) - np.arange(len(entries)) - 1,
        0,
    )
    for start in range(0, len(entries), _ENTRIES_PER_BATCH):
        batch_counts = pair_counts[start : start + _ENTRIES_PER_BATCH]
        left = start + np.repeat(np.arange(len(batch_counts)), batch_counts)
        right = (
            left
            + 1
            + np.arange(len(left))
            - np.repeat(np.cumsum(batch_counts) - batch_counts, batch_counts)
        )
        yield entries[left], entries[right]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots
