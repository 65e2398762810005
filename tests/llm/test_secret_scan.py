"""All keys, passwords and digests in this module are synthetic test data."""

import hashlib
import random
import re
import string
from base64 import b64encode

import pytest

from masterlake.llm import queries
from masterlake.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    create_texts_df,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def scanner(vocabulary):
    return SecretScanner(vocabulary)


def random_key(seed, length=32, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def shaped_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_formats_match_reference_regexes(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        *"=: '",
        "AKIA",
        "ABCD1234",
        "0a1b2c3d4e5f",
        *"x😀\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdef",
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    texts.append(f"{generate_text(1, 100_000)} password: hunter22")
    rows = (
        find_secrets(create_texts_df(spark, texts), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [span for span in row.secrets if span.kind != "random"] for row in rows
    ] == list(map(shaped_spans, texts))
    assert {span.kind for row in rows for span in row.secrets} >= set(SECRET_PATTERNS)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_lowercase + string.digits,
    ],
)
def test_detects_random_keys(scanner, alphabet):
    detected = [
        ("random", 4, 36) in scanner.scan(f"use {random_key(seed, 32, alphabet)} here")
        for seed in range(300)
    ]
    assert sum(detected) >= 0.95 * len(detected)


@pytest.mark.parametrize(
    "harmless",
    [
        hashlib.sha1(b"made up").hexdigest().upper(),
        "sha256-" + b64encode(hashlib.sha256(b"made up").digest()).decode(),
        "123e4567-e89b-12d3-a456-426614174000",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "getHTTPResponseCodeFromURL",
        "MAX_UTF8_BUFFER_SIZE_IN_KB",
        "/usr/lib/x86_64-linux-gnu/libc6",
        "Donaudampfschifffahrtsgesellschaft",
        "2024-03-31_12-00-00_000123",
        "12345678901234567890123",
        "-" * 80,
    ],
)
def test_digests_and_identifiers_are_not_flagged(scanner, harmless):
    assert scanner.scan(f"see {harmless}.") == []


def test_long_tokens_are_scanned_without_truncation(scanner):
    assert scanner.scan(random_key(1, 500_000)) == [("random", 0, 500_000)]
    assert scanner.scan("Ab" * 10 + "z" * 500_000 + " token" + " " * 500_000) == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, vocabulary):
    rows = [
        (f'😀 token = "{"ab12" * 8}" and {random_key(2)}.', 0),
        ("clean", -1),
        (None, None),
    ]
    redacted_df = redact_secrets(
        create_df(spark, "text string, size long", rows),
        vocabulary,
        length_column="size",
    )
    assert_same_rows(
        redacted_df, [('😀 token = "[REDACTED]" and [REDACTED].', 38), *rows[1:]]
    )


def test_query_reports_every_document(spark, usual_dir):
    def build_expected_row(doc):
        spans = shaped_spans(doc["text"], whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    assert_same_rows(
        queries.secret_spans(spark, usual_dir),
        map(build_expected_row, read_table_rows(usual_dir, "documents")),
    )


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = [
        ("password=hunter22", (1, 0, 0), "assign:0:17"),
        ('😀 "API_Key" : "abcdef"', (1, 0, 0), "assign:3:21"),
        (f"token = {'ab12' * 8}", (1, 0, 1), "assign:0:40,hex:8:40"),
        (f"secret: AKIA{'X' * 16}", (1, 1, 0), "assign:0:28,access:8:28"),
        (f"{'0' * 23}apikey=abcdef", (1, 0, 1), "hex:0:24,assign:23:36"),
        ("password = short", (0, 0, 0), ""),
        ("token=token = abcdef", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    create_texts_df(spark, [text for text, _, _ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )
        for doc_id, (_, counts, serialized_spans) in enumerate(cases)
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)
