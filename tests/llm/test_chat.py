"""Tests for chat reconstruction and formatting. All conversations are synthetic."""

import random
import re

import pytest

from fenceline.llm.chat import (
    compute_conversation_digests,
    reconstruct_messages,
    format_chats,
)
from fenceline.llm.chat_template import ChatTemplate
from fenceline.session import temporary_settings
from tests.llm.brute_force import sha256
from tests.llm.support import PYTHON_OPERATOR_PATTERN, table
from tests.support import sorted_rows

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"


def test_applies_deltas_edits_regenerations_and_deletes_in_sequence_order(spark):
    histories = [
        [("message", "user", "Helo"), ("edit", None, "Hello")],
        [
            ("message", "assistant", "A"),
            ("delta", None, "B"),
            ("regenerate", None, None),
            *[("delta", None, "ha")] * 2,
        ],
        [("message", "user", "oops"), ("delete", None, None), ("delta", None, "late")],
        [("message", "user", "oops"), ("delete", None, None), ("edit", None, "back")],
        [
            ("delta", None, "no start"),
            ("typing", "user", "x"),
            (None, None, "y"),
            ("delta", None, None),
        ],
        [
            ("message", "assistant", ""),
            *(("delta", None, f"{i} ") for i in range(5_000)),
        ],
    ]
    events = [
        (1, turn, turn, seq, *event)
        for turn, history in enumerate(histories)
        for seq, event in enumerate(history)
    ]
    events += [
        *events[:9],
        (None, None, None, 1, "delta", None, "b"),
        (None, None, None, 1, "message", "user", "a"),
    ]
    random.Random(1).shuffle(events)
    assert sorted_rows(
        reconstruct_messages(table(spark, EVENT_SCHEMA, events)).drop("part")
    ) == [
        (None, None, "user", "ab"),
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "haha"),
        (1, 3, "user", "back"),
        (1, 4, "", "no start"),
        (1, 5, "assistant", "".join(f"{i} " for i in range(5_000))),
    ]


def test_turns_are_delimited_and_loss_spans_cover_only_assistant_text(spark, plan_of):
    events = [
        (1, 0, 0, 0, "message", "user", "a<b \\ </s>"),
        (1, 1, 1, 0, "message", "assistant", "😀 ok"),
    ]
    formatted_df = format_chats(table(spark, EVENT_SCHEMA, events))
    ((_, _, text, (span,)),) = sorted_rows(formatted_df)
    assert (
        text
        == "<|im_start|>user<|im_sep|>a<b \\ <\\/s><|im_end|><|im_start|>assistant<|im_sep|>😀 ok<|im_end|>"
    )
    assert text[span["start"] : span["end"]] == "😀 ok"
    plan = plan_of(format_chats(table(spark, EVENT_SCHEMA, events)))
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        PYTHON_OPERATOR_PATTERN, plan
    )


def test_adversarial_text_round_trips_across_multiple_parts(spark):
    rng, template = random.Random(2), ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "|im_end|>",
        "INST]",
        "\n",
        "\ufeff",
        "😀",
        "$1",
        "x" * 9_000,
    ]
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>\n"]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in [(None, 3), (1, 1), (2, 500)]
    }
    events = [
        (conv, i, 0, 0, "message", *turn)
        for conv, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_chats(
        table(spark, EVENT_SCHEMA, events), turns_per_part=16
    ).checkpoint()

    texts = [row.text for row in formatted_df.collect()]
    assert len(texts) == 2 + 32
    assert [
        sum(text.count(control) for text in texts) for control in template.controls
    ] == [504] * 3 + [0] * 5
    digests = sorted_rows(compute_conversation_digests(formatted_df))
    assert sum(row[-1] for row in digests) == sum(map(len, texts))
    for (conv_id, turns), digest in zip(chats.items(), digests, strict=True):
        transcript = "".join(f"{role or ''}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert digest[:-1] == (
            conv_id,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_messages_sort_by_turn_nulls_last_then_role_and_text(spark):
    turns = [
        (None, "a", "z"),
        (0, "b", "x"),
        (0, "a", "y"),
        (0, "a", "y"),
        (-1, "c", None),
    ]
    events = [
        (1, turn, i, None, "message", role, text)
        for i, (turn, role, text) in enumerate(turns)
    ]
    (digest,) = compute_conversation_digests(
        format_chats(table(spark, EVENT_SCHEMA, events))
    ).collect()
    assert digest.turns_sha256 == sha256("c\n\na\ny\na\ny\nb\nx\na\nz\n")


def test_digests_are_independent_of_part_layout(spark, either_size):
    turn_ids = {
        None: [0, 4],
        1: [0, 1],
        2: [5, 6],
        3: [-1, 0],
        4: [None],
        5: [3, 4, None],
    }
    events = [
        (conv, turn, 0, 0, "message", "assistant", f"<s>{turn}")
        for conv in turn_ids
        for turn in turn_ids[conv]
    ]
    digests = sorted_rows(
        compute_conversation_digests(
            format_chats(table(spark, EVENT_SCHEMA, events), turns_per_part=4)
        )
    )
    for (conv_id, turns), digest in zip(turn_ids.items(), digests, strict=True):
        transcript, assistant_text = (
            "".join(map(fmt.format, turns)) for fmt in ("assistant\n<s>{}\n", "<s>{}")
        )
        assert digest[:-1] == (
            conv_id,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_long_conversation_is_hashed_without_collect_list(spark, plan_of):
    events = [
        (1, turn, 0, 0, "message", "assistant", f"é{turn}") for turn in range(100)
    ]
    formatted_df = format_chats(
        table(spark, EVENT_SCHEMA, events), turns_per_part=4
    ).checkpoint()
    digests_df = compute_conversation_digests(formatted_df)
    assert "collect_list" not in plan_of(digests_df)
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        (digest,) = sorted_rows(digests_df)
    transcript, assistant_text = (
        "".join(map(fmt.format, range(100))) for fmt in ("assistant\né{}\n", "é{}")
    )
    assert digest[:-1] == (
        1,
        100,
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )
    assert not re.search(
        PYTHON_OPERATOR_PATTERN,
        plan_of(compute_conversation_digests(formatted_df.filter("part = 0"))),
    )


def test_empty_event_log_returns_no_conversations(spark):
    assert format_chats(table(spark, EVENT_SCHEMA, [])).isEmpty()


def test_rejects_unescapable_control_strings():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(reserved=["<<SYS>>"])
