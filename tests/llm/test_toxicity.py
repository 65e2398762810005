"""The insults in this module are synthetic test data."""

import random

import numpy as np
import pytest

from masterlake.llm import queries, toxicity
from masterlake.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity_model
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    create_texts_df,
)

INSULTS = ["blorgface", "Snarfwit", "grubnik,", "ZOUNDREL!", "mückrat"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed, length=120):
    rng = random.Random(seed)
    words = generate_text(seed, length).split()
    for index in rng.sample(range(length), 4):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    return fit_toxicity(
        [insulting(n) for n in range(90)],
        [generate_text(-n, 120) for n in range(100, 400)],
    )


def test_classifies_unseen_texts(model):
    assert model.scores(insulting(f"new {n}") for n in range(50)).min() >= 0.7
    assert model.scores(generate_text(f"new {n}", 120) for n in range(50)).max() < 0.3


def test_detects_toxic_passage_at_end_of_long_text(model):
    clean_score, toxic_score = model.scores(
        [
            generate_text(1, 100_000),
            f"{generate_text(1, 100_000)} {insulting(1, 40)} {insulting(2, 40)}",
        ]
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_toxic_near_duplicates_do_not_bias_model_against_neutral_words():
    german_text = generate_text("copied", 150, "de")
    near_duplicates = [f"{german_text} blorgface snarfwit {n}" for n in range(200)]
    model = fit_toxicity(
        [*near_duplicates, *map(insulting, range(90))],
        [generate_text(-n, 120) for n in range(100, 400)],
    )
    assert model.scores([german_text])[0] < 0.3


def test_edge_case_texts_score_low(spark, model):
    rows = (
        score_toxicity(create_texts_df(spark, EDGE_CASE_TEXTS), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert all(0 <= row.score < 0.7 and row.predicted == 0 for row in rows)


@pytest.mark.parametrize(
    "labels",
    [[], [(3, 1)], [(0, 1), (1, 0), (3, None), (None, 1)], [(3, 1), (3, 0), (7, 0)]],
)
def test_insufficient_labels_yield_no_toxic_predictions(spark, labels):
    docs_df = create_texts_df(spark, EDGE_CASE_TEXTS)
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(EDGE_CASE_TEXTS)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_toxicity", lambda *samples, odds: list(map(list, samples))
    )
    texts = [generate_text(n, 100 if n % 2 else 2) for n in range(200)]
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(200)])
    toxic, non_toxic = train_toxicity_model(
        create_texts_df(spark, texts), labels_df, sample_rows=20, sample_bytes=3_000
    )
    assert len(non_toxic) == 20 and set(non_toxic) <= set(texts[::2])
    assert 2_000 < len("".join(toxic)) <= 3_000 and set(toxic) <= set(texts[1::2])


def test_prior_odds_use_all_distinct_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda *samples, odds: odds)
    texts = [*[generate_text(n, 5) for n in range(108)], *[generate_text(0, 5)] * 50]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n < 9 or n >= 108)) for n in range(len(texts))]
    )
    assert train_toxicity_model(
        create_texts_df(spark, texts), labels_df, sample_rows=5
    ) == pytest.approx(0.1)


def test_lower_prior_odds_reduce_all_scores():
    samples = [insulting(n) for n in range(30)], [
        generate_text(-n, 120) for n in range(100, 200)
    ]
    texts = [insulting("new"), generate_text("new", 120)]
    balanced_scores, low_prior_scores = (
        fit_toxicity(*samples, odds=odds).scores(texts) for odds in (1, 0.1)
    )
    assert low_prior_scores / (1 - low_prior_scores) == pytest.approx(
        0.1 * balanced_scores / (1 - balanced_scores)
    )


def test_held_out_accuracy(spark, large_dir):
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_table_rows(large_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_dir).where("held_out").collect()
    assert (
        np.mean([row.predicted for row in rows if true_labels.get(row.doc_id) == 1])
        > 0.9
    )
    assert (
        np.mean([row.predicted for row in rows if true_labels.get(row.doc_id) == 0])
        < 0.03
    )
