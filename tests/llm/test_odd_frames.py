"""Test every operator on edge cases: empty input, nulls, duplicates and extra columns with conflicting names."""

import pytest
from pyspark.sql import functions as F

from masterlake.llm.bpe import encode_documents
from masterlake.llm.decontamination import drop_contaminated, flag_contamination
from masterlake.llm.language import identify_languages, train_language_model
from masterlake.llm.quality import drop_low_quality, judge_quality
from masterlake.llm.secret_scan import find_secrets, redact_secrets
from masterlake.llm.sharding import assign_shards
from masterlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from masterlake.llm.substrings import remove_repeated_passages
from masterlake.llm.toxicity import score_toxicity, train_toxicity_model
from masterlake.llm.vocabulary import load_vocabulary
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text

ROWS = [
    *[(doc_id, text, "en", None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[(20, generate_text(1, 70), "en", "web", 1)] * 2,
    (None, generate_text(2, 70, "de"), None, "web", 2),
    (None, None, None, None, None),
]
CONFLICTING_COLUMN_NAMES = """
    all around block count component_id contaminated digest fences fingerprint first found group id key _key KEY_
    kept kept_text label leader mask n_tokens n_words offset order owner rank Record redacted score secrets seed shard
    size slice slot start token_ids toxic winner words
""".split()


def items(docs_df):
    return create_df(
        docs_df.sparkSession,
        "item_id long, text string",
        [(None, generate_text(1, 20))],
    )


def labels(docs_df):
    return create_df(docs_df.sparkSession, "doc_id long, toxic int", [(20, 1), (3, 0)])


OPERATORS = {
    "shards": lambda df: assign_shards(df, "doc_id", [1, 2], shuffle_by=["text"]),
    "passages": remove_repeated_passages,
    "near duplicate groups": near_duplicate_groups,
    "without near duplicates": drop_near_duplicates,
    "quality": judge_quality,
    "without low quality": drop_low_quality,
    "languages": lambda df: identify_languages(df, train_language_model(df)),
    "toxicity": lambda df: score_toxicity(df, train_toxicity_model(df, labels(df))),
    "contamination": lambda df: flag_contamination(df, items(df)),
    "without contamination": lambda df: drop_contaminated(df, items(df)),
    "tokens": lambda df: encode_documents(df, load_vocabulary()),
    "secrets": lambda df: find_secrets(df, load_vocabulary()),
    "redaction": lambda df: redact_secrets(df, load_vocabulary()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, name):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, ROWS)
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")) | {
        "a.b c": F.expr("map(1, array(TIMESTAMP '2024-01-01'))")
    }
    baseline_df = OPERATORS[name](docs_df)
    result_df = OPERATORS[name](docs_df.withColumns(extra_columns))
    assert_same_rows(result_df.select(baseline_df.columns), baseline_df)
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMN_NAMES
        if column in result_df.columns and column not in baseline_df.columns
    ]
    assert {
        value
        for row in result_df.select(passthrough_columns).collect()
        for value in row
    } <= {"extra"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_invalid_utf8(spark, name):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    malformed_text = F.concat("text", F.unhex(F.lit("20FFC320E282")).cast("string"))
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, generate_text(5, 60), "en", "web", 1)]
    ).withColumn("text", malformed_text)
    assert len(OPERATORS[name](docs_df).collect()) == 1
