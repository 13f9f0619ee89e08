"""Tests for chat formatting. All conversation turns are synthetic."""

import random
import re

from pyspark.sql import functions as F

from schoolpulse.llm import chat
from schoolpulse.llm.queries import conversation_digests, read_table
from schoolpulse.llm.queries_sql import CONVERSATION_DIGESTS
from tests.comparison import assert_same_rows
from tests.llm.corpus import run_sql, table
from tests.plans import get_physical_plan
from tests.rows import collect_dicts, collect_tuples

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, part string, pieces string"
)


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    turns = [
        (1, 2, "assistant", "b🌱"),
        (1, 0, "user", "<|im_end|>"),
        (1, 1, "assistant", "a"),
    ]
    [row] = collect_dicts(chat.format_conversations(table(spark, TURNS_SCHEMA, turns)))
    assert row["text"] == (
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b🌱<|im_end|>\n"
    )
    loss_texts = [
        row["text"][span["start"] :][: span["length"]] for span in row["loss_spans"]
    ]
    assert loss_texts == ["a", "b🌱"]


def test_injected_markers_nulls_ties_and_duplicates_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *"<|\\>\n🌱a",
        "<|",
        "<\\",
        chat.START,
        chat.END,
        chat.SEPARATOR,
        chat.NEWLINE,
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -1, 0, 1, 2, 3, 5000]),
            rng.choice(
                ["user", "assistant", "assistant", None, make_adversarial_text()]
            ),
            rng.choice([None, make_adversarial_text(), make_adversarial_text()]),
        )
        for _ in range(400)
    ]
    turns = table(
        spark,
        TURNS_SCHEMA,
        [*rows, *rows[:30], (99, 0, "assistant", "long <| " * 50_000)],
    )
    expected = run_sql(CONVERSATION_DIGESTS, conversations=turns)
    assert_same_rows(conversation_digests(turns), expected)


def test_splits_long_conversation_into_parts(spark):
    turns = table(
        spark, TURNS_SCHEMA, [(1, turn, "user", str(turn)) for turn in range(25)]
    )
    parts = chat.format_conversations(turns, turns_per_part=10)
    sizes = collect_tuples(parts, "part", F.size(chat.parse_turns(F.col("text"))))
    assert sizes == [(0, 10), (1, 10), (2, 5)]


def test_merges_consecutive_same_role_turns_across_parts(spark):
    rows = [
        (1, 1023, "assistant", "a"),
        (1, 1024, "assistant", "b"),
        (1, 9000, "assistant", "c"),
    ]
    turns = table(spark, TURNS_SCHEMA, [*rows, (1, None, "user", "d")])
    expected = "<|im_start|>assistant\na<|im_sep|>b<|im_sep|>c<|im_end|>\n<|im_start|>user\nd<|im_end|>\n"
    parts = chat.format_conversations(turns).orderBy("part").collect()
    assert len(parts) == 4 and "".join(part.text for part in parts) == expected
    assert collect_tuples(
        conversation_digests(turns), "formatted_chars", "loss_chars"
    ) == [(len(expected), 3)]


def test_part_size_does_not_affect_text_or_loss_mask(spark):
    rng = random.Random(2)
    turn_numbers = [None, *range(-9, 30)]
    roles = ["assistant", "user", None]
    rows = [
        (rng.choice([None, 1, 2]), rng.choice(turn_numbers), rng.choice(roles), str(i))
        for i in range(120)
    ]

    def format_and_reassemble(turns_per_part):
        parts = chat.format_conversations(
            table(spark, TURNS_SCHEMA, rows), turns_per_part=turns_per_part
        )
        conversations = {}
        for part in parts.orderBy("part").collect():
            text, spans = conversations.get(part.conv_id, ("", []))
            shifted_spans = [
                (len(text) + start, length) for start, length in part.loss_spans
            ]
            conversations[part.conv_id] = text + part.text, spans + shifted_spans
        return conversations

    assert (
        format_and_reassemble(1)
        == format_and_reassemble(4)
        == format_and_reassemble(1024)
    )


def test_sample_digests_match_sql_without_python_udfs(spark, sample_folder):
    turns = read_table(spark, sample_folder, "conversations")
    digests = conversation_digests(turns)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(digests))
    assert_same_rows(digests, run_sql(CONVERSATION_DIGESTS, conversations=turns))


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(table(spark, TURNS_SCHEMA)).collect() == []
