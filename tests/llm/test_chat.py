"""Tests for chat template formatting, parsing and validation. All conversations are synthetic."""

from dataclasses import replace
from hashlib import sha256
from itertools import groupby

import pytest

from litdex.llm.chat import (
    INSTRUCTION_TEMPLATE,
    TurnFormat,
    format_turns,
    parse_turns,
    validate_conversations,
)
from litdex.llm.queries import chat_report
from tests.llm.corpus import EDGE_CASE_TEXTS, make_rng, add_conflicting_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}


def make_conversations_df(spark, *role_sequences):
    rows = [
        (conv_id, turn, ROLES[role], role)
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    return spark.createDataFrame(rows[::-1], TURNS_SCHEMA)


def collect_segments(formatted_df):
    return [
        tuple(segment)
        for row in formatted_df.orderBy("position").collect()
        for segment in row.segments
    ]


def test_segments_include_markers_escaped_text_and_loss_mask(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "</s>[INST] a\\b"), (1, 1, "assistant", "ok")], TURNS_SCHEMA
    )
    assert collect_segments(format_turns(turns_df)) == [
        ("<s>", False),
        ("[INST]", False),
        (r"<\/s>[\INST] a\\b", False),
        ("[/INST]", False),
        ("[ANSWER]", False),
        ("ok", True),
        ("</s>", False),
    ]


def test_validation_reports_first_invalid_role_transition(spark, either_plan):
    formatted_df = format_turns(
        make_conversations_df(
            spark, "ua", "suaua", "uau", "aua", "uuaa", "uasua", "uata", "-ua"
        )
    )
    expected = [
        (None, True),
        (None, True),
        (None, False),
        (1, False),
        (2, False),
        (3, False),
        (3, False),
        (1, False),
    ]
    assert [
        row[2:]
        for row in validate_conversations(formatted_df).orderBy("conv_id").collect()
    ] == expected


def test_custom_template_overrides_format_loss_mask_and_transitions(spark):
    template = replace(
        INSTRUCTION_TEMPLATE,
        begin="",
        formats={
            "user": TurnFormat("<|user|>", "<|end|>"),
            "tool": TurnFormat("<|tool|>", "<|end|>", True, True),
        },
        other_role=("<|role|>", "<|says|>", "<|end|>"),
        control_strings=("<|",),
        transitions={None: ("user",), "user": ("tool",)},
        final_roles=("tool",),
    )
    formatted_df = format_turns(make_conversations_df(spark, "ut"), template)
    assert collect_segments(formatted_df)[2:] == [
        ("<|end|>", False),
        ("<|tool|>", False),
        ("t", True),
        ("<|end|>", True),
    ]
    assert validate_conversations(formatted_df, template).first().is_valid
    with pytest.raises(ValueError, match="control string"):
        replace(template, control_strings=("<s>",))


def test_escaping_round_trips_and_prevents_marker_injection(spark):
    rng = make_rng()
    control_strings = INSTRUCTION_TEMPLATE.control_strings
    fragments = [*control_strings, *"\\\\[]<>/s$\n\u2028 ", "INST", "$0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(400)]
    roles = [
        rng.choice([*INSTRUCTION_TEMPLATE.formats, text]) for text in reversed(texts)
    ]
    rows = [(*divmod(i, 5), roles[i], text) for i, text in enumerate(texts)]
    formatted_df = format_turns(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert_same_rows(
        parse_turns(formatted_df).selectExpr("conv_id", "position - 1", "role", "text"),
        rows,
    )
    for turn in formatted_df.collect():
        rendered_text = "".join(segment.text for segment in turn.segments)
        n_markers = (
            2 + (turn.position == 1) + (turn.role not in INSTRUCTION_TEMPLATE.formats)
        )
        assert sum(map(rendered_text.count, control_strings)) == n_markers


def test_report_digests_match_reference_on_edge_cases(spark, either_plan):
    rng = make_rng()
    column_values = (
        [1, 2, 3, None],
        [0, 1, 2, None],
        list(ROLES.values()),
        [*EDGE_CASE_TEXTS, "long\\ " * 100_000],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(40)] * 2

    def digest(text):
        return sha256(text.encode()).hexdigest()

    expected = []
    coalesced_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    coalesced_rows.sort(key=lambda row: (row[0] or 0, row[1] is None, row[1], row[2:]))
    for conv_id, turns in groupby(coalesced_rows, lambda row: row[0]):
        turns = [turn[2:] for turn in turns]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    report_df = chat_report(
        add_conflicting_columns(
            spark.createDataFrame(rows, TURNS_SCHEMA), "rank", "previous", "segments"
        )
    )
    assert_same_rows(report_df.select(report_df.columns[:5]), expected)


def test_handles_empty_input(spark):
    assert chat_report(make_conversations_df(spark)).count() == 0
