"""Tests for chat formatting and auditing. All chat turns are synthetic."""

import hashlib
import random

from routewarden.llm.chat import messages_to_events, audit_chats, format_chats
from routewarden.session import create_local_df
from tests.llm.corpora import to_multiset, with_clashing_columns

EVENTS_DDL = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURNS_DDL = "conv_id bigint, turn bigint, role string, text string"


def compute_digests(turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return len(turns), full_digest, len(loss_text), loss_digest


def test_reconstructs_final_messages_from_out_of_order_events(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", ""),
        (1, 1, 3, "delta", None, "Dra"),
        (1, 1, 4, "delta", None, "ft"),
        (1, 0, 5, "edit", None, "Hello 😀"),
        (1, 1, 6, "regenerate", None, None),
        (1, 1, 7, "delta", None, "Hi"),
        (1, 1, 7, "delta", None, "Hi"),
        (1, 1, 8, "delta", None, "!"),
        (1, 1, 9, "delta", None, "!"),
        (1, 2, 10, "message", "user", "Oops"),
        (1, 2, 11, "delete", None, None),
        (1, 3, 12, "delta", None, "has no message"),
        (1, 1, 13, "rating", None, "unknown kind"),
        (1, 1, 14, None, None, "no kind"),
        (2, 0, 1, "edit", "user", "has no message"),
    ]
    random.Random(0).shuffle(events)
    (chat,) = format_chats(
        with_clashing_columns(create_local_df(spark, events, EVENTS_DDL))
    ).collect()
    assert chat.text == "### user: Hello 😀</turn>\n### assistant: Hi!!</turn>\n"
    assert [chat.text[start:stop] for start, stop in chat.loss_spans] == ["Hi!!"]


def test_control_strings_round_trip_without_injecting_markers(spark):
    rng = random.Random(2)
    fragments = [
        "#",
        "### ",
        "</turn>",
        "<",
        "/turn>",
        "\\",
        "\n",
        ": ",
        "assistant",
        "😀",
        "$0",
        "\r",
    ]

    def make_fuzzed_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", make_fuzzed_text()]), make_fuzzed_text())
            for _ in range(5)
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    formatted = format_chats(
        messages_to_events(create_local_df(spark, rows, TURNS_DDL))
    )
    assert all(
        c.text.count("##") == c.text.count("</turn>") == 5 for c in formatted.collect()
    )
    expected = [(conv_id, *compute_digests(turns)) for conv_id, turns in chats.items()]
    assert to_multiset(audit_chats(formatted).drop("formatted_chars")) == to_multiset(
        expected
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = "long " * 300_000
    rows = [
        *[(1, None, "user", "last"), (1, 1, "assistant", None), (1, 0, None, "first")],
        *[(2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a")],
        (None, 0, "assistant", long_text),
    ]
    audit = audit_chats(
        format_chats(messages_to_events(create_local_df(spark, rows, TURNS_DDL)))
    )
    assert to_multiset(audit.drop("formatted_chars")) == to_multiset(
        [
            (1, *compute_digests([("", "first"), ("assistant", ""), ("user", "last")])),
            (2, *compute_digests([("user", "a"), ("user", "a"), ("user", "b")])),
            (None, *compute_digests([("assistant", long_text)])),
        ]
    )


def test_long_conversation_is_split_into_parts(spark):
    turns = [(("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(1000)]
    rows = [(1, turn - 200, *message) for turn, message in enumerate(turns)]
    formatted = format_chats(
        messages_to_events(create_local_df(spark, rows, TURNS_DDL)), turns_per_part=100
    )
    parts = formatted.collect()
    assert len(parts) == 10
    total_length = sum(len(part.text) for part in parts)
    assert audit_chats(formatted).collect() == [
        (1, *compute_digests(turns), total_length)
    ]


def test_empty_event_log_returns_no_rows(spark):
    assert (
        audit_chats(format_chats(create_local_df(spark, [], EVENTS_DDL))).collect()
        == []
    )
