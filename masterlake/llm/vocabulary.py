"""Byte-level BPE vocabularies in tiktoken's file format."""

import os
from base64 import b64decode
from dataclasses import dataclass
from pathlib import Path

# GPT-2's pre-tokenization regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the regex whose matches are encoded separately."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a rank file, by default ``byte_bpe_50k.tiktoken`` in the ``TOKENIZER_DIR`` directory.

    Only the submitting machine needs the file. Spark sends the vocabulary to the tasks that use it.
    """
    rank_file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    lines = map(bytes.split, filter(None, rank_file.read_bytes().splitlines()))
    return Vocabulary({b64decode(token): int(rank) for token, rank in lines}, pattern)
