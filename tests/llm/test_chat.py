"""Tests for formatting and parsing conversations. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from reviewmill.llm.chat import format_conversations, parse_turns
from reviewmill.llm.chat_digests import conversation_digests
from reviewmill.workspace import create_local_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "<say>",
    "</turn>\n",
    "&lt;",
    "&amp;",
    "&",
    "<",
    "\\",
    "\n",
    "😀",
    "%s",
]


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(
    spark, capsys
):
    rows = [
        (1, 2, "assistant", "😀 <ok>"),
        (1, 1, "user", "Well?"),
        (1, 0, "user", "Hi"),
    ]
    formatted_df = format_conversations(
        create_local_dataframe(spark, [*rows, (1, 9, "assistant", "!")], TURNS_SCHEMA)
    )
    (row,) = formatted_df.collect()
    assert row.text == (
        "<turn>user<say>Hi<say>Well?</turn>\n<turn>assistant<say>😀 &lt;ok><say>!</turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 &lt;ok>", "!"]
    formatted_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("max_turns", [1_000, 25])
def test_edge_case_conversations_round_trip(spark, max_turns):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, 7, 7, 7, *range(8)]),
            rng.choice([None, *range(-3, 20)]),
            rng.choice(["user", "assistant", "assistant", None, "</turn>\n<say>"]),
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5)))
            or rng.choice(["", None]),
        )
        for _ in range(250)
    ]
    rows += [*rows[:9], (99, 0, "assistant", "é<" * 300_000)]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    conflicting_columns = dict.fromkeys(
        ["conversation", "segment", "count", "turns", "rank"], lit("x")
    )
    turns_df = create_local_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        conflicting_columns
    )
    formatted_df = format_conversations(turns_df, max_turns=max_turns)
    assert (
        formatted_df.agg(F.max(size(parse_turns(col("text"))))).first()[0] <= max_turns
    )
    actual = conversation_digests(formatted_df).collect()
    assert len(actual) == len(conversations)
    for row in actual:
        messages = [turn[2:] for turn in sorted(conversations[row.conv_id])]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        assert row[1:5] == (len(messages), digests[0], len(assistant_text), digests[1])
        assert row.formatted_chars > sum(len(text) for _, text in messages)


def test_empty_input_returns_no_conversations(spark):
    assert (
        conversation_digests(
            format_conversations(create_local_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
