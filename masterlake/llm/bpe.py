"""Byte-level BPE encoding and decoding, with a hierarchical-bitmap priority queue of merge ranks.

The bytes of a pre-token form a linked list. The position of each adjacent pair that forms a token is queued in the
bucket for that token's rank. Find-first-set on a hierarchy of bitmaps selects the lowest non-empty rank, and entries
invalidated by an earlier merge are skipped. Nothing is rescanned, so a pre-token of a million bytes costs no more per
byte than a short one. All distinct pre-tokens in an input chunk share one list and one queue, which lets numpy
vectorize the merges of a whole bucket.
"""

from collections import defaultdict
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterlake.llm.columns import expand_struct
from masterlake.llm.kernels import (
    Kernel,
    to_list_array,
    apply_kernel,
    decode_utf8,
    encode_utf8,
)
from masterlake.llm.vocabulary import Vocabulary

# Bytes of text that a task encodes at a time. Larger chunks deduplicate more pre-tokens but use more memory.
_CHUNK_BYTES = 8 * 2**20


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text, adding tiktoken-compatible ``token_ids`` and ``n_tokens`` without a shuffle.

    No special tokens are used, and null text produces no IDs. With ``round_trip``, the same task also decodes the IDs
    into the binary column ``decoded``. The new columns replace input columns of the same names. An empty input
    produces an empty result.
    """

    def build_kernel() -> Kernel:
        codec = Codec(vocabulary)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = codec.encode(decode_utf8(texts))
            fields = {
                "token_ids": ids,
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
            }
            if round_trip:
                fields["decoded"] = codec.decode(ids)
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return encode_batch

    result_type = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return expand_struct(
        docs_df,
        apply_kernel(encode_utf8(text_column), build_kernel, result_type, _CHUNK_BYTES),
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes. A null array gives empty bytes; any null or unknown ID gives null."""
    ids_or_empty = F.coalesce(ids, F.array()).cast("array<int>")
    return apply_kernel(
        ids_or_empty, lambda: Codec(vocabulary).decode, "binary", _CHUNK_BYTES // 4
    )


class RankQueue:
    """Bucket queue of positions, keyed by rank and indexed by a hierarchical bitmap.

    A set bit on the lowest level marks a non-empty bucket. On higher levels it marks a non-zero 64-bit word in the
    level below.
    """

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while size > 1 or not self._levels:
            size = (size + 63) // 64
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)]), strict=True
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and unordered positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] &= ~(1 << bit)
            if level[index]:
                break


class Codec:
    """BPE encoder and decoder backed by a vocabulary's lookup tables.

    ``none`` is a sentinel greater than every token ID. It is also the rank of any pair that does not form a token.
    """

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        self.none = max(ranks.values()) + 1
        self._split = regex.compile(vocabulary.pattern).findall
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(
            map({rank: token for token, rank in ranks.items()}.get, range(self.none)),
            pa.binary(),
        )
        merges = [
            (ranks[token[:split_index]] << 32 | ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(merges), (2**63 - 1, self.none)]
        ).T.copy()

    def encode(self, texts: list[str]) -> pa.ListArray:
        pre_token_index = defaultdict(count().__next__)
        indices_per_text = [
            np.fromiter(map(pre_token_index.__getitem__, self._split(text)), np.int32)
            for text in texts
        ]
        encoded = self._encode_distinct(
            pa.array(list(pre_token_index), pa.binary())
        ).take(np.concatenate(indices_per_text))
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.cumsum([0, *map(len, indices_per_text)])),
            encoded.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.none)),
            flat_ids,
            None,
        )
        return pc.binary_join(
            to_list_array(
                self._tokens.take(valid_ids), pc.list_value_length(ids).to_numpy()
            ),
            b"",
        )

    def pair_ranks(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self.none
        )

    def _encode_distinct(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode pre-tokens in one sentinel-delimited array. Those already in the vocabulary skip BPE merging."""
        token_ids = (
            pc.index_in(pre_tokens, self._tokens).fill_null(self.none).to_numpy()
        )
        is_token = token_ids != self.none
        lengths = np.where(is_token, 1, pc.binary_length(pre_tokens).to_numpy())
        boundaries = np.concatenate([[0], np.cumsum(lengths + 1)])
        symbols = np.full(boundaries[-1] + 1, -1, np.int32)
        symbols[boundaries] = self.none
        symbols[boundaries[:-1][is_token] + 1] = token_ids[is_token]
        bytes_to_merge = b"".join(
            pre_tokens.filter(~is_token).to_numpy(zero_copy_only=False)
        )
        symbols[symbols < 0] = self._byte_ids[np.frombuffer(bytes_to_merge, np.uint8)]

        _SymbolList(symbols, self).merge_all()
        token_positions = np.flatnonzero(symbols != self.none)
        return to_list_array(
            symbols[token_positions], np.diff(token_positions.searchsorted(boundaries))
        )


class _SymbolList:
    """A doubly linked list over an array of token IDs, merged in place. Removed symbols are set to ``Codec.none``."""

    def __init__(self, symbols: np.ndarray, codec: Codec):
        self._symbols, self._codec = symbols, codec
        positions = np.arange(len(symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        # Current rank of the pair starting at each position. A queue entry with a different rank is stale.
        self._rank = np.full(len(symbols), codec.none, np.int32)
        self._queue = RankQueue(codec.none)
        for offset in range(0, len(symbols) - 1, 2**18):
            pair_starts = positions[:-1][offset : offset + 2**18]
            self._rank[pair_starts] = codec.pair_ranks(
                symbols[pair_starts], symbols[pair_starts + 1]
            )
            self._enqueue(pair_starts)

    def merge_all(self) -> None:
        while self._queue:
            rank, positions = self._queue.pop()
            valid_positions = positions[self._rank[positions] == rank]
            if len(valid_positions):
                self._merge(rank, np.sort(valid_positions))

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge pairs of one rank in a batch, with the same result as merging them sequentially from left to right."""
        left = self._without_overlaps(positions)
        right = self._after[left]
        before = self._before[left]
        after = self._after[right]
        symbols_before = self._symbols[before]
        adjacent = np.flatnonzero(before[1:] == right[:-1])
        before[adjacent + 1], symbols_before[adjacent + 1] = left[adjacent], rank
        rank_before = self._codec.pair_ranks(symbols_before, rank)
        rank_after = self._codec.pair_ranks(rank, self._symbols[after])

        # If a merge creates a lower-rank pair, that pair takes priority and the rest of this bucket is requeued.
        preempting = np.flatnonzero(np.minimum(rank_before, rank_after) < rank)
        batch = slice(preempting[0] + 1 if len(preempting) else None)
        left = left[batch]
        right = right[batch]
        before = before[batch]
        after = after[batch]

        self._symbols[left], self._symbols[right] = rank, self._codec.none
        self._after[left], self._before[after] = after, left
        self._rank[right] = self._codec.none
        self._rank[left] = rank_after[batch]
        self._rank[before] = rank_before[batch]
        unmerged_before = before[1:][before[1:] != left[:-1]]
        self._enqueue(
            np.concatenate(
                [left, before[:1], unmerged_before, positions[positions > right[-1]]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs by keeping every other pair in a run of identical symbols."""
        overlapping = self._after[positions[:-1]] == positions[1:]
        if not overlapping.any():
            return positions
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.concatenate([[False], overlapping]), 0, index)
        )
        return positions[(index - run_start) % 2 == 0]

    def _enqueue(self, positions: np.ndarray) -> None:
        ranks = self._rank[positions]
        mergeable = ranks != self._codec.none
        self._queue.push(ranks[mergeable], positions[mergeable])
