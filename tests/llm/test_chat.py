"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from masterlake.llm.chat import (
    END,
    LINE_BREAK,
    SEPARATOR,
    START,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from tests.helpers import create_df
from tests.llm.corpus import assert_no_python_udfs, get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df):
    text = F.col("formatted")
    spans = F.col("loss_spans")
    sorted_df = formatted_df.orderBy("conv_id", "part")
    return sorted_df.select(
        "*",
        parse_turns(text).alias("turns"),
        extract_loss_text(text, spans).alias("loss"),
    ).collect()


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "B😀"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "A"),
        (1, 3, "user", "<|x"),
    ]
    formatted_df = format_conversations(create_df(spark, TURNS_SCHEMA, rows))
    assert_no_python_udfs(formatted_df)
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nA<|im_sep|>B😀<|im_end|>\n"
        "<|im_start|>user\n<\\|x<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["A", "B😀"]


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(0)
    fragments = [
        START,
        END,
        SEPARATOR,
        LINE_BREAK,
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "assistant",
        "😀",
        "",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    roles = ["user", "assistant"] * 20 + [
        generate_adversarial_text() for _ in range(20)
    ]
    chats = [
        [(rng.choice(roles), generate_adversarial_text()) for _ in range(1 + n % 9)]
        for n in range(300)
    ]
    rows = [
        (n, turn, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    for row, chat in zip(
        parse_formatted_chats(
            format_conversations(create_df(spark, TURNS_SCHEMA, rows))
        ),
        chats,
        strict=True,
    ):
        assert row.turns == chat
        assert row.loss == "".join(text for role, text in chat if role == "assistant")


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "last"),
        *[(None, 1, "user", text) for text in "baa"],
        (None, 0, None, None),
    ]
    turns_df = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"part": F.lit("x"), "messages": F.lit(1), "formatted": F.lit(2)}
    )
    parts = parse_formatted_chats(format_conversations(turns_df))
    assert [row.turns for row in parts] == [
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
    ]
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_splits_long_conversation_into_bounded_parts(spark):
    chat = [
        (("user", "assistant")[turn // 3 % 2], f"turn {turn}") for turn in range(5_000)
    ]
    chat.append(("user", "x" * 2_000_000))
    parts = parse_formatted_chats(
        format_conversations(
            create_df(
                spark,
                TURNS_SCHEMA,
                [(1, turn, *message) for turn, message in enumerate(chat)],
            )
        )
    )
    assert max(len(row.turns) for row in parts) == 1024
    assert [turn for row in parts for turn in row.turns] == chat


def test_merges_turns_across_gaps_in_turn_numbers(spark):
    rows = [
        (1, turn, "user", text)
        for turn, text in zip(
            [-1, 0, 1024, 1_700_000_000_000, None], "abcde", strict=True
        )
    ]
    formatted_df = format_conversations(create_df(spark, TURNS_SCHEMA, rows))
    (row,) = formatted_df.collect()
    assert (row.part, row.n_parts, row.formatted) == (
        0,
        1,
        f"{START}user\n{SEPARATOR.join('abcde')}{END}",
    )
    assert (
        get_physical_plan(formatted_df).partition("Initial Plan")[0].count("Exchange")
        == 1
    )


@pytest.mark.parametrize(("conv_id", "turn"), [(1, 7), (None, None)])
def test_part_size_is_bounded_when_all_turn_numbers_tie(either_session, conv_id, turn):
    chat = [
        *[("user", "again")] * 600,
        *[("assistant", f"answer {n}") for n in range(430)],
    ]
    rows = [*[(conv_id, turn, *message) for message in chat], (2, 0, "user", "alone")]
    turns_df = create_df(either_session, TURNS_SCHEMA, rows).repartition(6)
    *parts, other_chat = parse_formatted_chats(
        format_conversations(turns_df, turns_per_part=100)
    )
    assert [(row.part, row.n_parts) for row in parts] == [(n, 11) for n in range(11)]
    assert [len(row.turns) for row in parts] == [100] * 10 + [30]
    assert [message for row in parts for message in row.turns] == sorted(chat)
    assert (other_chat.n_parts, other_chat.turns) == (1, [("user", "alone")])
