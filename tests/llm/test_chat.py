"""Tests for locating turns and loss masks in any template's output. All chats are synthetic."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import prose, with_extra_columns
from wiretally.llm.chat import format_conversations
from wiretally.llm.chat_templates import (
    INSTRUCTION_TEMPLATE,
    CHATML_TEMPLATE,
    ChatTemplate,
    Turn,
    parse_instructions,
)

_FRAGMENTS = [
    *INSTRUCTION_TEMPLATE.controls,
    *CHATML_TEMPLATE.controls,
    *"\\\\<[/s> \n😀\U000f0000",
    "user",
]
adversarial_texts = st.lists(st.sampled_from(_FRAGMENTS), max_size=6).map("".join)
chats = st.lists(
    st.builds(
        Turn,
        st.sampled_from(["user", "assistant"]) | adversarial_texts,
        adversarial_texts,
    )
)

REASONING_TURNS = [
    Turn("user", "two?"),
    Turn("assistant", "<think>1+1</think>yes"),
    Turn("user", "sure?"),
    Turn("assistant", "<think>2</think>sure"),
]


def make_conversations_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def extract_turn_texts(rendering):
    return [
        rendering.formatted[span.text_start : span.text_end] for span in rendering.spans
    ]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, CHATML_TEMPLATE])
@settings(max_examples=200, deadline=None, derandomize=True)
@given(turns=chats)
def test_spans_cover_output_and_contain_escaped_text(template, turns):
    rendering = template.locate_turns(turns)
    assert not rendering.rewrites_history
    reconstructed = "".join(
        rendering.formatted[span.start : span.end] for span in rendering.spans
    )
    assert reconstructed == rendering.formatted
    assert list(map(template.unescape, extract_turn_texts(rendering))) == [
        turn.text for turn in turns
    ]
    assert not any(
        token in text
        for text in extract_turn_texts(rendering)
        for token in template.controls
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(chats)
def test_role_or_text_cannot_inject_turns(turns):
    assert (
        parse_instructions(INSTRUCTION_TEMPLATE.locate_turns(turns).formatted) == turns
    )


def test_detects_stripped_reasoning_and_aligns_spans_with_final_output():
    def render(turns):
        history = [
            Turn(role, re.sub("<think>.*</think>", "", text))
            for role, text in turns[:-1]
        ]
        return CHATML_TEMPLATE.render([*history, turns[-1]])

    rendering = ChatTemplate(render).locate_turns(REASONING_TURNS)
    assert rendering.rewrites_history
    assert extract_turn_texts(rendering) == [
        "two?",
        "yes",
        "sure?",
        "<think>2</think>sure",
    ]


def test_turns_dropped_by_template_have_empty_spans():
    rendering = ChatTemplate(
        lambda turns: CHATML_TEMPLATE.render(turns[-2:])
    ).locate_turns(REASONING_TURNS)
    assert rendering.rewrites_history
    assert extract_turn_texts(rendering) == ["", "", "sure?", "<think>2</think>sure"]


def test_locates_text_modified_by_template():
    json_template = ChatTemplate(
        lambda turns: "".join(json.dumps(t, ensure_ascii=False) for t in turns)
    )
    rendering = json_template.locate_turns(
        [Turn("user", "user"), Turn("assistant", 'say "a"\n')]
    )
    assert extract_turn_texts(rendering) == ["user", r"say \"a\"\n"]


def test_edge_case_rows_are_ordered_and_masked(spark):
    long_text = prose(1, 3000)
    ordered_turns = [
        (0, "system", None),
        (1, None, "x"),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
    ]
    ordered_turns += [
        (1, "assistant", "b</s>"),
        (9, "user", long_text),
        (None, "assistant", "😀"),
    ]
    rows = [
        (conv_id, *turn) for conv_id in (1, None) for turn in reversed(ordered_turns)
    ]
    input_df = with_extra_columns(
        make_conversations_df(spark, rows), "part", "turns", "formatted", "conversation"
    )
    actual = format_conversations(input_df).collect()
    assert {row[:3] for row in actual} == {(1, 0, 1), (None, 0, 1)}
    for row in actual:
        assert parse_instructions(row.formatted) == [
            (r or "", t or "") for _, r, t in ordered_turns
        ]
        loss_texts = [row.formatted[span.start : span.end] for span in row.loss_spans]
        assert loss_texts == ["a", "a", r"b<\/s>", "😀"]


def test_splits_long_conversation_without_losing_turns(spark, as_if_large):
    long_chat = [(7, 1000 * (n // 2), "user", f"text {n:03}") for n in range(60)]
    long_chat += [(7, None, "assistant", "same")] * 45
    input_df = make_conversations_df(spark, [*long_chat[::-1], (8, 0, "user", "short")])
    actual = sorted(format_conversations(input_df, part_turns=10).collect())
    assert [row[:3] for row in actual] == [
        *((7, part, 11) for part in range(11)),
        (8, 0, 1),
    ]
    turns = [turn for row in actual[:-1] for turn in parse_instructions(row.formatted)]
    assert turns == [row[2:] for row in long_chat]


def test_empty_input_returns_no_conversations(spark):
    assert_rows_equal(format_conversations(make_conversations_df(spark, [])), [])
