import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from masterlake.llm import queries, substrings
from masterlake.llm.substrings import count_min, remove_repeated_passages
from masterlake.sources.datasets import table_path
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    create_texts_df,
    words_of,
)


def brute_force_substring_dedup(texts, window):
    tokenized = list(map(words_of, texts))
    ngrams_per_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for doc_id, (words, ngrams) in enumerate(
        zip(tokenized, ngrams_per_doc, strict=True)
    ):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


@pytest.mark.parametrize("window", [1, 4, 35])
def test_matches_brute_force(spark, window):
    passage = generate_text("passage", 60)
    short_passage = generate_text("short", 34)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(n, n)}\n{passage}  {generate_text(-n, 40)}"
            for n in range(1, 30)
        ],
        *[f"x{n} {short_passage} y{n}" for n in range(5)],
        f"{generate_text('own', 40)} between {generate_text('own', 40)}",
        *[generate_text("copy", 35)] * 40,
        "again " * 36,
        "once " * 35,
        passage.upper(),
        generate_text("long", 50_000),
    ]
    deduplicated_df = remove_repeated_passages(
        create_texts_df(spark, texts), window, block_bytes=20_000, slice_bytes=15_000
    )
    assert_same_rows(deduplicated_df, brute_force_substring_dedup(texts, window))


def test_small_vocabulary_and_document_boundaries_cause_no_false_positives(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(400)]
    assert_same_rows(
        remove_repeated_passages(create_texts_df(spark, texts), 14),
        brute_force_substring_dedup(texts, 14),
    )


def test_heavily_duplicated_rows_are_processed_once(either_session, monkeypatch):
    repeated_text = generate_text("piled", 50)
    unique_texts = [
        f"{generate_text(1, 20)} {repeated_text} end",
        f"{generate_text(2, 40)} too short",
        generate_text("long", 3_000),
        *EDGE_CASE_TEXTS,
    ]
    repeated_rows = [
        (None, repeated_text),
        (50, " too  short"),
        (51, generate_text("exact", 35)),
        (None, None),
    ]
    rows = [*enumerate(unique_texts), *repeated_rows * 700]
    docs_df = create_df(
        either_session,
        "number int, doc_id long, text string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    input_counts = []
    cut_in_blocks = substrings._cut_in_blocks

    def spy_cut_in_blocks(df, *sizes):
        input_counts.append(df.count())
        return cut_in_blocks(df, *sizes)

    monkeypatch.setattr(substrings, "_cut_in_blocks", spy_cut_in_blocks)
    deduplicated_df = remove_repeated_passages(docs_df, block_bytes=10_000)
    assert_same_rows(
        deduplicated_df.drop("doc_id"),
        brute_force_substring_dedup([text for _, text in rows], 35),
    )
    assert input_counts == [len(unique_texts) + len(repeated_rows)]


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    keys = np.random.default_rng(0).integers(0, 2**32, 100_000, dtype=np.uint32)
    keys[:10_000] = keys[10_000:20_000]
    estimates = count_min(keys, np.ones(len(keys), np.uint32), 3 * len(keys))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    assert (estimates >= counts[inverse]).all()
    assert (estimates[20_000:] > 1).mean() < 0.03


def test_query_matches_reference_sql_and_shuffles_texts_once(spark, usual_dir):
    result_df = queries.repeated_passages(spark, usual_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(usual_dir, "documents")).create_view(
            "documents"
        )
        assert_same_rows(
            result_df, connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
        )
    final_plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and "Broadcast" not in final_plan
