"""Detect credentials in text using known patterns and token efficiency.

A BPE vocabulary has long tokens for natural language but none for random strings. Words average three or more
characters per token, random keys about one and a half. Digests and identifiers also tokenize poorly but are not
secrets, so they are excluded first.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterlake.llm.columns import unique_column_name
from masterlake.llm.kernels import Kernel, apply_kernel, decode_utf8, encode_utf8
from masterlake.llm.vocabulary import Vocabulary

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Known patterns: a value assigned to a sensitive name, a cloud access key id, and a long hex string.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 6
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Common digest and id formats: MD5 to SHA-512 in hex, subresource integrity values, UUIDs and ULIDs.
_KNOWN_DIGEST_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
        | sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*
        | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
        | [0-7][0-9A-HJKMNP-TV-Z]{25}
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
# One part of an identifier or path: a word in one case or several in camel case, with at most one number in it.
_WORDS_PATTERN = "(?:[A-Z]++(?![a-z])|[a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+)*+[A-Z]{0,4}+)"
_IDENTIFIER_PART_PATTERN = re.compile(f"{_WORDS_PATTERN}(?:[0-9]++{_WORDS_PATTERN})?")
_SEPARATOR_PATTERN = re.compile("[+/_=-]")
# tiktoken's runtime can be quadratic in string length, so long strings are tokenized in chunks.
_CHUNK_CHARS = 512


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class SecretScanner:
    """Detect known secret patterns and random-looking strings.

    A run of at least ``min_length`` key characters is flagged as random if it averages at most ``max_chars_per_token``.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        min_length: int = 20,
        max_chars_per_token: float = 1.9,
    ):
        self._candidates = re.compile(
            f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{min_length},}}={{0,2}}"
        )
        self._max_chars_per_token = max_chars_per_token
        self._encoding = tiktoken.Encoding(
            "scan",
            pat_str=vocabulary.pattern,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def scan(self, text: str, *, whole_assignments: bool = False) -> list[Span]:
        return sorted(
            self._spans(text, whole_assignments),
            key=lambda span: (span.start, KINDS.index(span.kind)),
        )

    def redact(self, text: str, marker: str) -> str | None:
        """Replace each group of overlapping spans with ``marker``. Return ``None`` if no secrets are found."""
        parts, end = [], 0
        for span in self.scan(text):
            if span.start >= end:
                parts += [text[end : span.start], marker]
            end = max(end, span.end)
        return "".join([*parts, text[end:]]) if parts else None

    def _spans(self, text: str, whole_assignments: bool) -> Iterator[Span]:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[2]) >= _MIN_VALUE_LENGTH:
                yield Span("assign", *match.span(0 if whole_assignments else 2))
        for kind, pattern in _SECRET_PATTERNS.items():
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
        for match in self._candidates.finditer(text):
            if (
                not _is_digest_or_identifier(match[0])
                and self._chars_per_token(match[0]) <= self._max_chars_per_token
            ):
                yield Span("random", *match.span())

    def _chars_per_token(self, candidate: str) -> float:
        chunks = (
            candidate[start : start + _CHUNK_CHARS]
            for start in range(0, len(candidate), _CHUNK_CHARS)
        )
        return len(candidate) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )


def find_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    whole_assignments: bool = False,
    **thresholds: float,
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``kind``, ``start`` and ``end`` (code point offsets, end exclusive).

    Spans are sorted by start, then by ``KINDS`` order. Spans of the same kind never overlap. An ``assign`` span covers
    only the value, or with ``whole_assignments`` everything from the name to the end of the value. ``thresholds`` are
    passed to ``SecretScanner``. Null text has no spans, an existing ``secrets`` column is replaced, and empty input
    returns no rows. Does not shuffle.
    """

    def build_kernel() -> Kernel:
        scan = partial(
            SecretScanner(vocabulary, **thresholds).scan,
            whole_assignments=whole_assignments,
        )
        spans_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        )
        return lambda texts: pa.array(
            [scan(text) for text in decode_utf8(texts)], spans_type
        )

    result_type = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn(
        "secrets",
        apply_kernel(encode_utf8(text_column), build_kernel, result_type, size=2**22),
    )


def redact_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    length_column: str | None = None,
    marker: str = "[REDACTED]",
    **thresholds: float,
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``marker``, and update ``length_column`` if given.

    Rows with null text or no secrets are unchanged.
    """

    def build_kernel() -> Kernel:
        scanner = SecretScanner(vocabulary, **thresholds)
        return lambda texts: pa.array(
            [scanner.redact(text, marker) for text in decode_utf8(texts)], pa.string()
        )

    redacted_col = unique_column_name(docs, "redacted")
    updates = {text_column: F.coalesce(redacted_col, text_column)}
    if length_column:
        updates[length_column] = F.coalesce(F.length(redacted_col), length_column)
    scanned = docs.withColumn(
        redacted_col,
        apply_kernel(encode_utf8(text_column), build_kernel, "string", size=2**22),
    )
    return scanned.withColumns(updates).drop(redacted_col)


def _is_digest_or_identifier(candidate: str) -> bool:
    """Return whether the candidate consists only of digests and identifier parts."""
    return all(
        map(
            _IDENTIFIER_PART_PATTERN.fullmatch,
            _SEPARATOR_PATTERN.split(_KNOWN_DIGEST_PATTERN.sub("", candidate)),
        )
    )
