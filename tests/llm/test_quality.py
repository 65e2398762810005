import random
from collections import Counter

from masterlake.llm import queries
from masterlake.llm.quality import drop_low_quality, judge_quality, text_counts
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_text,
    read_table_rows,
    create_texts_df,
    words_of,
)

GROUPED_DOCS_SCHEMA = "doc_id string, text string, lang string, source string"


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_tabular_text(seed):
    return generate_text(seed, 80).replace(" ", " | ")


def test_text_counts_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a", "b", "#", " ", "\n", "\r", "😀"], k=size))
        for size in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "ab c d x a bc d",
        generate_text(1, 100_000),
        "line\n" * 50_000,
    ]
    counts_df = create_texts_df(spark, texts).select("doc_id", text_counts("text"))
    assert_no_python_udfs(counts_df)
    assert {n: counts[:5] for n, counts in counts_df.collect()} == dict(
        enumerate(map(plain_counts, texts))
    )


def test_quality_thresholds_depend_on_source(either_session):
    rows = [(f"news {n}", generate_text(n, 80), "en", "news") for n in range(200)]
    rows += [(f"sheet {n}", generate_tabular_text(n), "en", None) for n in range(40)]
    rows += [
        ("in news", generate_tabular_text("x"), "en", "news"),
        ("in sheets", generate_tabular_text("x"), "en", None),
    ]
    rows += [
        ("in a tiny source", generate_tabular_text("x"), "en", "tiny"),
        ("alone", generate_tabular_text("x"), None, None),
    ]
    rejected_rows = (
        judge_quality(create_df(either_session, GROUPED_DOCS_SCHEMA, rows))
        .where("NOT kept")
        .collect()
    )
    assert {row.doc_id for row in rejected_rows} == {"in news", "in a tiny source"}
    assert all(
        "symbols" in row.failed_rules and not row.base_failed for row in rejected_rows
    )
    filtered_df = drop_low_quality(create_df(either_session, GROUPED_DOCS_SCHEMA, rows))
    assert_same_rows(
        filtered_df,
        [row for row in rows if row[0] not in ("in news", "in a tiny source")],
    )


def test_heavy_duplication_does_not_reject_other_documents(spark):
    rows = [(str(n), generate_text(max(n, 500), 90), "en", "web") for n in range(600)]
    assert (
        judge_quality(create_df(spark, GROUPED_DOCS_SCHEMA, rows))
        .where("NOT kept")
        .isEmpty()
    )


def test_base_rules_at_threshold_boundaries(spark):
    unique_words = [f"w{n}" for n in range(60)]
    texts = {"49": unique_words[:49], "50": unique_words[:50]}
    texts |= {
        "half": unique_words[:45] + unique_words[:15],
        "more": unique_words[:44] + unique_words[:16],
    }
    rows = [(name, " ".join(words), "en", "web") for name, words in texts.items()] + [
        ("null", None, "xx", "web")
    ]
    results = judge_quality(create_df(spark, GROUPED_DOCS_SCHEMA, rows)).collect()
    assert {row.doc_id for row in results if row.base_failed} == {"49", "more", "null"}
    assert not any(
        row.kept is None or (row.kept and row.base_failed) for row in results
    )


def test_query_matches_reference_counts_and_labels(spark, usual_dir):
    rows = queries.quality_verdicts(spark, usual_dir).collect()
    docs = read_table_rows(usual_dir, "documents")
    assert_same_rows(
        [row[:6] for row in rows],
        [(doc["doc_id"], *plain_counts(doc["text"])) for doc in docs],
    )
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(usual_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
