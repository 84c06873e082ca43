"""Tests for chat template formatting, turn validation and loss masking. All conversations are synthetic."""

import itertools
import re

import pytest

from tests.support import frame, get_physical_plan, collect_sorted_tuples
from tripmill.errors import SettingsError
from tripmill.llm.chat import (
    CHATML,
    ChatTemplate,
    Segment,
    format_conversations,
    unescape_markers,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "stranger"}


def make_conversations(spark, *role_sequences):
    rows = [
        (conv_id, 10 * turn, ROLES[role], f"t{turn}")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    return frame(spark, TURNS_SCHEMA, rows[::-1])


def test_loss_applies_only_to_assistant_content(spark):
    formatted_df = format_conversations(make_conversations(spark, "sua"))
    (example,) = formatted_df.collect()
    assert example.text == (
        "<|im_start|>system\nt0<|im_end|>\n<|im_start|>user\nt1<|im_end|>\n<|im_start|>assistant\nt2<|im_end|>\n"
    )
    assert [segment.text for segment in example.segments if segment.loss] == ["t2"]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(formatted_df))


def test_role_validation_reports_first_invalid_turn(spark):
    expected = {
        "ua": (None, True),
        "suattaua": (None, True),
        "uau": (None, False),
        "aua": (0, True),
        "uuaa": (1, True),
        "uasu": (2, False),
        "uxa": (1, True),
    }
    actual = collect_sorted_tuples(
        format_conversations(make_conversations(spark, *expected)),
        "conv_id",
        "first_fault",
        "ends_well",
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_template_supports_role_specific_markers(spark):
    segments = (
        Segment("marker", "[INST] ", roles=["user"]),
        Segment("content", loss_roles=["assistant"]),
        Segment("marker", " [/INST]", roles=["user"]),
        Segment("marker", "</s>", roles=["assistant"], loss_roles=["assistant"]),
    )
    turns_df = frame(
        spark, TURNS_SCHEMA, [(1, 0, "user", "hi [/INST]"), (1, 1, "assistant", "ho")]
    )
    (example,) = format_conversations(
        turns_df, ChatTemplate(segments, ["[INST]", "[/INST]", "</s>"])
    ).collect()
    assert example.text == "[INST] hi [\\/INST] [/INST]ho</s>"
    assert [segment.loss for segment in example.segments] == [
        False,
        False,
        False,
        True,
        True,
    ]
    with pytest.raises(SettingsError):
        ChatTemplate(segments, ["#"])


def test_escaping_covers_all_control_strings_and_round_trips(spark):
    parts = ["", "\\", "<", "<|im_end|>", "<\\|im_end|>", "|im_start|>", "\n", "$0😀"]
    texts_df = frame(
        spark,
        "text string",
        [("".join(combination),) for combination in itertools.product(parts, repeat=3)],
    )
    escaped_df = texts_df.selectExpr("text", f"{CHATML.escaped('text')} AS escaped")
    for text, escaped, restored in escaped_df.selectExpr(
        "*", unescape_markers("escaped")
    ).collect():
        assert restored == text and not any(
            control in escaped for control in CHATML.control_strings
        )


def test_handles_nulls_ties_and_duplicate_turns(spark, with_clashing_columns):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    rows += [(2, 0, None, None), (2, 1, "a\n<|im_end|>", "x" * 300_000)]
    actual = dict(
        collect_sorted_tuples(
            format_conversations(
                with_clashing_columns(frame(spark, TURNS_SCHEMA, rows))
            ),
            "conv_id",
            "text",
        )
    )
    assert re.findall(r"user\n(\w+)", actual[None]) == ["a", "a", "b", "last"]
    assert (
        actual[2]
        == f"<|im_start|>\n<|im_end|>\n<|im_start|>a\\\n<\\|im_end|>\n{'x' * 300_000}<|im_end|>\n"
    )


def test_long_conversation_is_split_and_validated_across_parts(spark, any_size):
    turns_df = make_conversations(spark, "uauauauaua", "uauuaua", "ua")
    full_texts = dict(
        collect_sorted_tuples(format_conversations(turns_df), "conv_id", "text")
    )
    parts = sorted(format_conversations(turns_df, max_turns=3).collect())
    assert {
        conv_id: "".join(part.text for part in parts if part.conv_id == conv_id)
        for conv_id in full_texts
    } == full_texts
    assert [(part.n_parts, part.n_turns, part.first_fault) for part in parts] == [
        *((4, n_turns, None) for n_turns in (3, 3, 3, 1)),
        *((3, 3, None), (3, 3, 3), (3, 1, None)),
        (1, 2, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(frame(spark, TURNS_SCHEMA, [])).collect() == []
