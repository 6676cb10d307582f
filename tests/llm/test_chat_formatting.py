"""Tests for locating turns in any template's output and for round-tripping the default template.

All chat turns in this file are synthetic test data.
"""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwarden.llm.chat_formatting import (
    audit_formatted,
    format_conversations,
    locate_turns,
)
from stockwarden.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_tagged,
    tagged_template,
    unescape,
)
from stockwarden.llm.queries import formatted_conversations
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, sort_rows, read_table_rows
from tests.support import collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<|>&\n", "60;", "\ue0000\ue001"]), max_size=6
).map("".join)
SAMPLE_CHAT = [
    {"role": role, "content": content}
    for role, content in [
        ("user", "hi"),
        ("assistant", "hmm|hi"),
        ("user", " more "),
        ("assistant", "well|no"),
    ]
]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return sort_rows(digests)


def render_message_contents(template) -> tuple[list[str], bool]:
    rendered, spans, rewrites_history = locate_turns(template, SAMPLE_CHAT)
    assert "".join(rendered[span.start : span.end] for span in spans) == rendered
    return [
        rendered[span.content_start : span.content_end] for span in spans
    ], rewrites_history


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=1, max_size=4))
def test_escaping_prevents_control_string_injection(turns):
    rendered, spans, rewrites_history = locate_turns(
        tagged_template, [{"role": role, "content": text} for role, text in turns]
    )
    assert list(parse_tagged(rendered)) == turns and not rewrites_history
    for (_, text), span in zip(turns, spans):
        assert unescape(rendered[span.content_start : span.content_end]) == text
        assert not any(
            control in escape(text) for control in CONTROL_STRINGS if control != "&#"
        )


def test_locates_turns_when_template_strips_whitespace():
    def template(messages):
        role_formats = {"user": "[INST] {} [/INST]", "assistant": " {}</s>"}
        return "".join(
            role_formats[turn["role"]].format(turn["content"].strip())
            for turn in messages
        )

    assert render_message_contents(template) == (
        ["hi", "hmm|hi", "more", "well|no"],
        False,
    )


def test_detects_template_that_drops_earlier_reasoning():
    def template(messages):
        texts = [turn["content"].rpartition("|")[2] for turn in messages[:-1]] + [
            messages[-1]["content"]
        ]
        return "".join(
            f"{turn['role']}: {text};" for turn, text in zip(messages, texts)
        )

    assert render_message_contents(template) == (
        ["hi", "hi", " more ", "well|no"],
        True,
    )


def test_detects_template_that_moves_end_marker():
    assert render_message_contents(
        lambda messages: "/".join(turn["content"] for turn in messages) + "<end>"
    ) == (
        [turn["content"] for turn in SAMPLE_CHAT],
        True,
    )


@pytest.mark.parametrize("segment_turns", [2, 64])
def test_edge_case_conversations_round_trip(harsh_spark, segment_turns):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "</s>", "&#60;"])
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 5, None, "b"),
        (2, 5, "assistant", "a"),
        (2, 5, "assistant", "a"),
    ]
    rows += [
        (None, 0, "user", "whose"),
        (None, 1, "assistant", "</s>[INST] ok [/INST]"),
    ]
    rows += [(3, -turn, "assistant", f"turn {turn}") for turn in range(200)]
    audit = audit_formatted(
        format_conversations(
            make_df(harsh_spark, rows, TURNS_SCHEMA), segment_turns=segment_turns
        )
    )
    assert sort_rows(collect_rows(audit, *DIGEST_COLUMNS)) == expected_digests(rows)


def test_concatenated_segments_match_full_rendering(spark):
    rows = [
        (1, index, turn["role"], turn["content"])
        for index, turn in enumerate(SAMPLE_CHAT * 2)
    ]
    segments = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), segment_turns=3
    ).orderBy("segment")
    texts, is_last_flags = zip(*collect_rows(segments, "text", "is_last"))
    assert "".join(texts) == tagged_template(SAMPLE_CHAT * 2) and is_last_flags == (
        False,
        False,
        True,
    )


def test_sample_conversations_round_trip(spark, sample_source):
    rows = read_table_rows(
        sample_source, "conversations", "conv_id", "turn", "role", "text"
    )
    assert sort_rows(
        collect_rows(formatted_conversations(spark, sample_source), *DIGEST_COLUMNS)
    ) == expected_digests(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            audit_formatted(format_conversations(make_df(spark, [], TURNS_SCHEMA)))
        )
        == []
    )
