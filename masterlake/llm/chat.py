r"""Format conversations as training text using only native Spark expressions.

A message is ``<|im_start|>role\ntext<|im_end|>\n``. Consecutive turns with the same role are merged into one message,
delimited by ``<|im_sep|>`` so that the individual turns can still be parsed. Texts and roles are escaped by inserting
a backslash after every ``<`` that is followed by ``|`` or a backslash. This prevents control token injection while
leaving other backslashes, such as those in code or formulas, unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterlake.llm.columns import let
from masterlake.llm.numbering import number_rows_by_range_partition
from masterlake.operators.frames import union_all
from masterlake.operators.skew import find_hot_keys

START = "<|im_start|>"
END = "<|im_end|>\n"
SEPARATOR = "<|im_sep|>"
LINE_BREAK = "<|line_break|>"
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Build transcripts from rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``n_parts``, ``formatted`` and ``loss_spans``, which holds the code point offsets
    (``start`` inclusive, ``end`` exclusive) of each ``trained_role`` text. To bound task size, conversations are split
    into parts of up to ``turns_per_part`` rows, regardless of turn numbering. Typical conversations have only part 0.
    Each part starts a new message, and concatenating the parts in order gives the full transcript.

    Null roles and texts are treated as empty strings. Null turn numbers sort last. Rows with duplicate turn numbers
    are all kept, ordered by role and text. Rows with a null ``conv_id`` form one conversation. Empty input returns
    no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part has at least one turn")
    normalized = turns.select(
        "conv_id",
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    conv_window = Window.partitionBy("conv_id")
    position = F.row_number().over(conv_window.orderBy(*order_by)) - 1
    numbering = F.struct(
        position.alias("position"), F.count("*").over(conv_window).alias("count")
    )
    if (is_hot_key := find_hot_keys(normalized, ["conv_id"])) is None:
        numbered_dfs = [normalized.withColumn("place", numbering)]
    else:
        hot_key_df = number_rows_by_range_partition(
            normalized.where(is_hot_key), "conv_id", order_by, "place"
        )
        numbered_dfs = [
            normalized.where(~is_hot_key).withColumn("place", numbering),
            hot_key_df,
        ]
    return union_all(
        _format_parts(df, trained_role, turns_per_part) for df in numbered_dfs
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted transcript into an array of structs with each turn's original ``role`` and ``text``."""

    def extract_turns(header_and_body: Column) -> Column:
        role = _unescape_text(
            F.replace(header_and_body[0], F.lit(LINE_BREAK), F.lit("\n"))
        )
        texts = _split(header_and_body[1], SEPARATOR)
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), _unescape_text(text).alias("text")
            ),
        )

    def parse_message(message: Column) -> Column:
        return let(
            F.split(F.substr(message, F.lit(len(START) + 1)), "\n", 2), extract_turns
        )

    return F.flatten(
        F.transform(F.array_remove(_split(formatted, END), ""), parse_message)
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the texts covered by the loss spans."""
    texts = F.transform(
        spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return F.array_join(F.transform(texts, _unescape_text), "")


def _format_parts(
    numbered_turns: DataFrame, trained_role: str, turns_per_part: int
) -> DataFrame:
    part = F.floor(F.col("place.position") / turns_per_part).alias("part")
    n_parts = F.ceil(F.col("place.count") / turns_per_part).alias("n_parts")
    parts = numbered_turns.groupBy("conv_id", part, n_parts).agg(
        _merge_consecutive_turns(
            F.sort_array(F.collect_list(F.struct("place.position", "role", "text")))
        ).alias("messages")
    )
    rendered = F.transform(
        "messages",
        lambda m: F.concat(_header(m), F.array_join(m["texts"], SEPARATOR), F.lit(END)),
    )
    spans = _loss_spans(F.col("messages"), trained_role)
    return parts.withColumns(
        {"formatted": F.array_join(rendered, ""), "loss_spans": spans}
    ).drop("messages")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages of escaped texts. The turns must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        text = _escape_text(turn["text"])
        is_same_role = last["role"] == turn["role"]
        preceding = F.when(
            is_same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        texts = F.when(is_same_role, F.array_append(last["texts"], text)).otherwise(
            F.array(text)
        )
        return F.array_append(
            preceding, F.struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _loss_spans(messages: Column, trained_role: str) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    def accumulate_message(state: Column, message: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            end = acc["offset"] + F.length(text)
            updated_spans = F.array_append(
                acc["spans"], F.struct(acc["offset"].alias("start"), end.alias("end"))
            )
            return make_state(
                end + len(SEPARATOR),
                F.when(message["role"] == trained_role, updated_spans).otherwise(
                    acc["spans"]
                ),
            )

        def finish_message(acc: Column) -> Column:
            return make_state(acc["offset"] - len(SEPARATOR) + len(END), acc["spans"])

        initial_state = make_state(
            state["offset"] + F.length(_header(message)), state["spans"]
        )
        return F.aggregate(
            message["texts"], initial_state, accumulate_text, finish_message
        )

    return F.aggregate(
        messages, make_state(F.lit(0), F.array().cast(_SPANS_TYPE)), accumulate_message
    )["spans"]


def _header(message: Column) -> Column:
    return F.concat(
        F.lit(START),
        F.replace(_escape_text(message["role"]), F.lit("\n"), F.lit(LINE_BREAK)),
        F.lit("\n"),
    )


def _escape_text(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def _unescape_text(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _split(text: Column, delimiter: str) -> Column:
    return F.split(text, rf"\Q{delimiter}\E")
