import random
import unicodedata
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from masterlake.llm import queries
from masterlake.llm.bpe import Codec, RankQueue, decode_ids, encode_documents
from masterlake.llm.vocabulary import Vocabulary
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    create_texts_df,
)


def build_tiktoken_encoder(vocabulary):
    encoding_kwargs = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_tiktoken_encoder(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.mark.parametrize("size", [1, 64, 65, 4_097, 300_000])
def test_rank_queue_pops_buckets_in_ascending_order(size):
    ranks = np.random.default_rng(size).integers(0, size, 500)
    queue = RankQueue(size)
    queue.push(ranks, np.arange(500))
    for expected in np.unique(ranks):
        rank, positions = queue.pop()
        assert (rank, sorted(positions)) == (
            expected,
            list(np.flatnonzero(ranks == expected)),
        )
    assert not queue


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text("ab '\n\t0s."),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(texts)
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenization_matches_tiktoken_for_all_assigned_characters(
    codec, expected_ids
):
    assigned_chars = [
        chr(code)
        for code in range(0x110000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(f"{character}'s  {character}" for character in assigned_chars)
    assert codec.encode([text]).to_pylist() == [expected_ids(text)]


@pytest.mark.parametrize("seed", range(30))
def test_merges_match_tiktoken_for_random_rank_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    vocabulary = Vocabulary(
        {
            token: rank
            for rank, token in enumerate([*(bytes([n]) for n in range(256)), *tokens])
        }
    )
    texts = ["".join(rng.choices("aab", k=size)) for size in range(80)]
    assert Codec(vocabulary).encode(texts).to_pylist() == list(
        map(build_tiktoken_encoder(vocabulary), texts)
    )


def test_very_long_pre_tokens(codec, expected_ids):
    texts = [
        "a" * 100_001,
        "-=" * 30_000,
        generate_text(1, 20_000).replace(" ", ""),
        "7" * 50_000,
        " " * 20_000 + "x",
    ]
    assert codec.encode(texts).to_pylist() == list(map(expected_ids, texts))


def test_round_trip_through_spark(spark, vocabulary, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> here",
        generate_text(2, 100_000, "ru"),
    ]
    encoded_df = encode_documents(create_texts_df(spark, texts), vocabulary)
    result_df = encoded_df.select(
        "doc_id",
        "token_ids",
        "n_tokens",
        decode_ids("token_ids", vocabulary).cast("string"),
    )
    filled_texts = [text or "" for text in texts]
    assert_same_rows(
        result_df,
        [
            (n, expected_ids(text), len(expected_ids(text)), text)
            for n, text in enumerate(filled_texts)
        ],
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = create_df(
        spark,
        "ids array<long>",
        [(None,), ([],), ([64],), ([64, None],), ([-1],), ([50_256],)],
    )
    assert [
        row[0] for row in ids_df.select(decode_ids("ids", vocabulary)).collect()
    ] == [b"", b"", b"a", None, None, None]


def test_query_matches_tiktoken(spark, usual_dir, expected_ids):
    def build_expected_row(doc):
        ids = expected_ids(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *digests

    assert_same_rows(
        queries.token_round_trip(spark, usual_dir),
        map(build_expected_row, read_table_rows(usual_dir, "documents")),
    )
