import zlib

import numpy as np
import pytest

from masterlake.llm import queries
from masterlake.llm.language import (
    ProfileEncoder,
    identify_languages,
    letter_vector,
    train_language_model,
)
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    read_table_rows,
    create_texts_df,
)

LABELLED_TEXTS = [
    (generate_text(n, 80, language), language)
    for n in range(20)
    for language in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [("abc", None), (None, "fr"), ("1", "es")]
    return train_language_model(
        create_df(spark, "text string, lang string", LABELLED_TEXTS + invalid_rows)
    )


def compute_reference_profile(text, dimensions):
    code_points = [ord(char) if char.isalpha() else 32 for char in f" {text.lower()} "]
    profile = np.zeros(dimensions, np.int64)
    for trigram in zip(code_points, code_points[1:], code_points[2:], strict=False):
        if trigram[1] != 32:
            first, middle, last = (
                letter_vector(code_point, dimensions) for code_point in trigram
            )
            profile += np.roll(first, 2) * np.roll(middle, 1) * last
    return profile


def test_profiles_match_reference_implementation():
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "İstanbul'da",
        generate_text(1, 300, "de"),
        "漢字かな交じり文",
    ]
    profiles = ProfileEncoder(64).bundle(texts, np.arange(len(texts)))
    assert np.array_equal(
        profiles, [compute_reference_profile(text, 64) for text in texts]
    )


def test_encodes_very_long_text_without_truncation():
    sentence = generate_text(2, 11) + " "
    profiles = ProfileEncoder(64).bundle(["ab", sentence * 30_000, "cd"], np.arange(3))
    assert np.array_equal(
        profiles[1:],
        [
            30_000 * compute_reference_profile(sentence, 64),
            compute_reference_profile("cd", 64),
        ],
    )


def test_prototypes_do_not_depend_on_partitioning(spark, model):
    assert model.languages == ("de", "en", "ru")
    retrained_model = train_language_model(
        create_df(spark, "text string, lang string", LABELLED_TEXTS).repartition(5)
    )
    assert np.array_equal(retrained_model.prototypes, model.prototypes)


def test_classifies_full_text_and_rejects_non_alphabetic_or_unknown_language_text(
    spark, model
):
    expected = {
        generate_text("new", 8, "ru").upper(): ("ru", False),
        f"{generate_text('head', 2_000)} {generate_text('rest', 60_000, 'de')}": (
            "de",
            False,
        ),
        None: ("und", True),
        "": ("und", True),
        "12 + 3 ½ 😀": ("und", True),
    }
    unknown_language_text = "".join(chr(0x4E00 + n * n % 5_000) for n in range(900))
    *rows, unknown_row = (
        identify_languages(
            create_texts_df(spark, [*expected, unknown_language_text]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in rows] == list(expected.values())
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1 for row in rows
    )
    assert unknown_row.rejected and unknown_row.lang_pred in model.languages


def test_breaks_language_ties_alphabetically(spark):
    model = train_language_model(
        create_df(
            spark, "text string, lang string", [("same text", "b"), ("same text", "a")]
        )
    )
    assert identify_languages(create_texts_df(spark, ["same text"]), model).first()[
        2:
    ] == ("a", 1.0, False)


def test_empty_model_rejects_only_text_without_letters(spark):
    model = train_language_model(
        create_df(spark, "text string, lang string", [("text", None)])
    )
    rows = (
        identify_languages(create_texts_df(spark, ["text", "1"]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[2:] for row in rows] == [("und", 0.0, False), ("und", 0.0, True)]


def test_training_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 values"):
        train_language_model(
            create_df(spark, "text string, lang string", LABELLED_TEXTS),
            most_languages=2,
        )


def test_held_out_accuracy(spark, usual_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(usual_dir, "documents")
    }
    rows = queries.predicted_languages(spark, usual_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.95
    )
