r"""Chat formatting with Spark expressions only.

A message is ``<|im_start|>role\ntext<|im_end|>\n``. Consecutive turns with the same role are merged
into one message, with ``<|im_sep|>`` between their texts to preserve turn boundaries.

To prevent marker injection, a backslash is inserted after each ``<`` that precedes ``|`` or a
backslash, and removed on parsing. Other text is unchanged. A newline in a role is ``<|newline|>``.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.llm.frames import text_or_empty

START = "<|im_start|>"
END = "<|im_end|>\n"
SEPARATOR = "<|im_sep|>"
NEWLINE = "<|newline|>"

_LAST_TURN = 2**63 - 1
_MESSAGES = "array<struct<role: string, texts: array<string>>>"
_LOSS_SPANS = "array<struct<start: int, length: int>>"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as ``conv_id, part, text, loss_spans``.

    ``loss_spans`` holds the 0-based code point span of each ``trained_role`` text, excluding
    markers. Each row covers ``turns_per_part`` consecutive turn numbers, so a typical conversation
    fits in one row and a very long one is split across tasks. Concatenating the parts in order
    gives the full conversation. If a part continues a message from the previous part,
    ``continued_role`` holds that message's role; otherwise it is null.

    Null roles and texts become empty strings, turns with a null number form the last part, and null
    ids are grouped as one conversation. Ties on turn number are broken by role and text, and
    duplicate rows are kept. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN))
    role = F.coalesce("role", F.lit(""))
    turn = F.struct(turn_number.alias("number"), role.alias("role"), text_or_empty())
    part = F.call_function("div", turn_number, F.lit(turns_per_part))
    turns_with_part = turns.select("conv_id", part.alias("part"), turn.alias("turn"))

    def render_message(message: Column, i: Column) -> Column:
        has_header = (i > 0) | F.col("continued_role").isNull()
        has_end = (i < F.size("messages") - 1) | F.col("open_role").isNull()
        return _render_message_segments(message, trained_role, has_header, has_end)

    # Union and aggregate the part boundaries with the turns; a join would shuffle the texts again.
    return (
        turns_with_part.unionByName(
            _find_part_boundaries(turns_with_part), allowMissingColumns=True
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("continued_role").alias("continued_role"),
            F.max("open_role").alias("open_role"),
        )
        .withColumn("messages", _group_into_messages(F.col("turns")))
        .withColumn("pieces", F.flatten(F.transform("messages", render_message)))
        .select(
            "conv_id",
            "part",
            F.array_join("pieces.text", "").alias("text"),
            _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
            "continued_role",
        )
    )


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn.

    If a part starts mid-message, the turns of that message are assigned ``continued_role``.
    """

    def parse_message(message: Column) -> Column:
        is_continued = message.startswith(SEPARATOR)
        header = F.substring_index(message, "\n", 1)
        header_role = F.replace(
            F.substr(header, F.lit(len(START) + 1)), F.lit(NEWLINE), F.lit("\n")
        )
        role = F.when(is_continued, continued_role).otherwise(
            _unescape_markers(header_role)
        )
        prefix_length = F.when(is_continued, len(SEPARATOR)).otherwise(
            F.length(header) + 1
        )
        return F.transform(
            F.split(F.substr(message, prefix_length + 1), re.escape(SEPARATOR)),
            lambda text: F.struct(
                role.alias("role"), _unescape_markers(text).alias("text")
            ),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, re.escape(END)), ""), parse_message
        )
    )


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by ``loss_spans``."""
    return F.transform(
        loss_spans,
        lambda span: _unescape_markers(
            F.substr(formatted, span["start"] + 1, span["length"])
        ),
    )


def _escape_markers(text: Column) -> Column:
    escaped = F.replace(text, F.lit("<\\"), F.lit("<\\\\"))
    return F.replace(escaped, F.lit("<|"), F.lit("<\\|"))


def _unescape_markers(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _find_part_boundaries(turns_with_part: DataFrame) -> DataFrame:
    """Find parts that share a message with an adjacent part, without reading any text.

    ``continued_role`` continues from the previous part, and ``open_role`` continues into the next.
    """
    turn = F.struct("turn.number", "turn.role")
    first_role = F.col("first")
    last_role = F.col("last")
    window = Window.partitionBy("conv_id").orderBy("part")
    return (
        turns_with_part.groupBy("conv_id", "part")
        .agg(F.min(turn)["role"].alias("first"), F.max(turn)["role"].alias("last"))
        .select(
            "conv_id",
            "part",
            F.when(F.lag(last_role).over(window) == first_role, first_role).alias(
                "continued_role"
            ),
            F.when(F.lead(first_role).over(window) == last_role, last_role).alias(
                "open_role"
            ),
        )
        .dropna("all", subset=["continued_role", "open_role"])
    )


def _group_into_messages(turns: Column) -> Column:
    """Group sorted turns into messages by merging consecutive turns with the same role."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        extended = last.withField("texts", F.array_append(last["texts"], turn["text"]))
        new_message = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged = F.when(
            last["role"] == turn["role"], F.array_append(preceding, extended)
        )
        return merged.otherwise(F.array_append(messages, new_message))

    return F.aggregate(turns, F.array().cast(_MESSAGES), add_turn)


def _render_message_segments(
    message: Column, trained_role: str, has_header: Column, has_end: Column
) -> Column:
    """Render a message as marker and text segments, flagging those included in the loss.

    ``has_header`` is true only in the part that starts the message, and ``has_end`` only in the
    part that ends it.
    """

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("trained"))

    role = F.replace(_escape_markers(message["role"]), F.lit("\n"), F.lit(NEWLINE))
    header = F.concat(F.lit(START), role, F.lit("\n"))
    turn_segments = F.transform(
        message["texts"],
        lambda text, i: F.array(
            make_segment(F.when(has_header & (i == 0), header).otherwise(SEPARATOR)),
            make_segment(_escape_markers(text), message["role"] == trained_role),
        ),
    )
    return F.array_append(
        F.flatten(turn_segments), make_segment(F.when(has_end, END).otherwise(""))
    )


def _compute_loss_spans(segments: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        offset = acc["at"]
        spans = acc["spans"]
        length = F.length(segment["text"])
        updated_spans = F.array_append(
            spans, F.struct(offset.alias("start"), length.alias("length"))
        )
        return make_state(
            offset + length, F.when(segment["trained"], updated_spans).otherwise(spans)
        )

    return F.aggregate(
        segments, make_state(F.lit(0), F.array().cast(_LOSS_SPANS)), add_segment
    )["spans"]
