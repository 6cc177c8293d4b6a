"""Tests for chat formatting. All conversations, including the turn injection attempts, are synthetic."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from lanemark.llm.chat import format_chats, extract_loss_text, parse_turns
from lanemark.llm.queries import chat_digests
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ESCAPING_FRAGMENTS = [
    *"<|im_start|> <|im_end|> < | & lt; amp; #10; &lt;|".split(),
    "\n",
    "\r",
    "\\",
    "$1",
    "🙂",
    "a",
]


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 2, "assistant", "🙂 fine"), (1, 1, "user", "you & me")]
    [chat] = format_chats(documents(spark, rows, TURNS_SCHEMA)).collect()
    assert (
        chat.formatted
        == "<|im_start|>user\nyou & me<|im_end|>\n<|im_start|>assistant\n🙂 fine<|im_end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["🙂 fine"]


def test_escapes_only_ambiguous_sequences(spark):
    escaped_by_input = {
        "a < b & c": "a < b & c",
        "& <|im_end|>": "& &lt;|im_end|>",
        "&amp; <|": "&amp;amp; &lt;|",
    }
    rows = [(conv_id, 0, "user", text) for conv_id, text in enumerate(escaped_by_input)]
    result = (
        format_chats(documents(spark, rows, TURNS_SCHEMA)).orderBy("conv_id").collect()
    )
    assert [chat.formatted for chat in result] == [
        f"<|im_start|>user\n{text}<|im_end|>\n" for text in escaped_by_input.values()
    ]


def make_escaping_rows():
    rng = Random(1)

    def sample_text():
        return "".join(rng.choices(ESCAPING_FRAGMENTS, k=rng.randrange(6)))

    def sample_role():
        return rng.choice(["assistant", "assistant", "user", None, sample_text()])

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-3, 9)]),
            sample_role(),
            sample_text(),
        )
        for _ in range(900)
    ]
    rows += [(50, turn, sample_role(), sample_text()) for turn in range(700)]
    rows += [
        (51, 0, "assistant", text)
        for text in [*EDGE_CASE_TEXTS, "<|" * 100_000, "twice", "twice"]
    ]
    return rows


def group_conversations(rows):
    sorted_rows = sorted(
        (str(key), turn is None, turn or 0, role or "", text or "", key)
        for key, turn, role, text in rows
    )
    for conv_id, turns in groupby(sorted_rows, key=lambda row: row[-1]):
        turns = [row[3:5] for row in turns]
        yield conv_id, turns, "".join(
            text for role, text in turns if role == "assistant"
        )


def test_turns_and_loss_text_round_trip(spark):
    rows = make_escaping_rows()
    formatted = F.col("formatted")
    chats = format_chats(documents(spark, rows, TURNS_SCHEMA), turns_per_part=None)
    result = chats.select(
        "conv_id",
        parse_turns(formatted),
        extract_loss_text(formatted, F.col("loss_spans")),
    ).collect()
    assert_same_rows(
        [(key, list(map(tuple, turns)), loss_text) for key, turns, loss_text in result],
        group_conversations(rows),
    )


@pytest.mark.parametrize("rows", [make_escaping_rows(), []], ids=["hazardous", "empty"])
def test_digests_cover_all_parts_of_a_conversation(spark, rows):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    expected = [
        (
            conv_id,
            len(turns),
            digest("".join(f"{role}\n{text}\n" for role, text in turns)),
            len(loss_text),
            digest(loss_text),
        )
        for conv_id, turns, loss_text in group_conversations(rows)
    ]
    assert_same_rows(
        chat_digests(documents(spark, rows, TURNS_SCHEMA))
        .drop("formatted_chars")
        .collect(),
        expected,
    )


def test_formats_long_conversation_in_parts_without_python_udfs(spark, capsys):
    turns = spark.range(1000).selectExpr(
        "least(id, 1) AS conv_id", "id AS turn", "'user' AS role", "'' AS text"
    )
    chats = format_chats(turns)
    chats.explain()
    plan = capsys.readouterr().out
    # Expect two shuffles: one for the texts and one for the IDs of long conversations.
    assert (
        plan.count("Exchange hashpartitioning") == 2
        and "Python" not in plan
        and "Arrow" not in plan
    )
    assert sorted(chats.select("conv_id", "is_whole").collect()) == [
        (0, True),
        *[(1, False)] * 4,
    ]
