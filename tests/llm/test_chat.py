"""Tests for chat template formatting. All conversations are synthetic."""

import random

import pytest

from tallyhouse.llm import chat
from tallyhouse.llm.chat import (
    DEFAULT_TEMPLATE,
    START_STATE,
    ChatTemplate,
    format_turns,
    concat_segments,
    concat_loss_segments,
)
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    "<|start|>",
    "<|says|>",
    "<|end|>",
    separator="",
    reserved=["<|pad|>"],
    learn_closing=True,
)


def collect_in_order(formatted_df):
    return formatted_df.orderBy("conv_id", "position").collect()


def test_loss_mask_includes_only_assistant_text(spark):
    turns_df = with_conflicting_columns(
        table(
            spark,
            [(1, 1, "assistant", r"\ ### hi </turn>"), (1, 0, "user", "hello")],
            SCHEMA,
        )
    )
    assert [
        tuple(segment)
        for row in collect_in_order(format_turns(turns_df))
        for segment in row.segments
    ] == [
        ("### user:\n", False),
        ("hello", False),
        ("</turn>", False),
        ("\n### assistant:\n", False),
        (r"\\ #\## hi <\/turn>", True),
        ("</turn>", False),
    ]


@pytest.mark.parametrize("stretch", [1, 2, 1024])
def test_state_machine_detects_faults_for_any_chunk_size(spark, monkeypatch, stretch):
    monkeypatch.setattr(chat, "TURNS_PER_STRETCH", stretch)
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    cases = {
        "suaua": ".....",
        "uau": "..!",
        "au": "x!",
        "uuaa": ".x.x",
        "uasua": "..x..",
        "uta": ".xx",
        "?": "x",
    }
    rows = [
        (conv_id, turn - 1, roles[role_code], "")
        for conv_id, case in enumerate(cases)
        for turn, role_code in enumerate(case)
    ]
    fault_codes = {None: ".", "unexpected role": "x", "unfinished": "!"}
    formatted_rows = collect_in_order(format_turns(table(spark, rows, SCHEMA)))
    assert "".join(fault_codes[row.fault] for row in formatted_rows) == "".join(
        cases.values()
    )
    assert [row.position for row in formatted_rows] == [
        turn + 1 for _, turn, _, _ in rows
    ]


def test_preserves_nulls_ties_and_duplicates_in_deterministic_order(spark):
    rows = [
        (None, None, "user", "z"),
        (None, 5000, None, None),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
    ]
    formatted_df = format_turns(table(spark, rows, SCHEMA)).withColumn(
        "written", concat_segments("segments")
    )
    expected = "### user:\na</turn>\n### user:\na</turn>\n### user:\nb</turn>\n### :\n</turn>\n### user:\nz</turn>"
    assert "".join(row.written for row in collect_in_order(formatted_df)) == expected
    assert format_turns(table(spark, [], SCHEMA)).count() == 0


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, TAGGED_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip_without_delimiter_injection(
    spark, template
):
    rng = random.Random(1)
    delimiters = [
        template.opening,
        template.divider,
        template.closing,
        *template.reserved,
    ]
    fragments = [*"\\\\##  ::\n\n<|/$1😀", "turn>", *delimiters]
    messages = [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(size))) for size in (4, 12)
        )
        for _ in range(3000)
    ]
    messages.append(("assistant", "long \\ " * 200_000))
    turns_df = table(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)], SCHEMA
    )
    formatted_df = format_turns(turns_df, template).withColumn(
        "text", concat_segments("segments")
    )
    rendered_text = "".join(row.text for row in collect_in_order(formatted_df))

    assert (
        rendered_text.count(template.opening)
        == rendered_text.count(template.closing)
        == len(messages)
    )
    assert not any(token in rendered_text for token in template.reserved)
    parsed_turns = (
        table(spark, [(rendered_text,)], "text string")
        .select(template.read_back("text"))
        .first()[0]
    )
    assert [tuple(turn) for turn in parsed_turns] == messages


def test_template_supports_custom_roles(spark):
    transitions = {START_STATE: ["ask"], "ask": ["tell"]}
    template = ChatTemplate(
        transitions=transitions,
        final_roles=["tell"],
        learned_roles=["tell"],
        learn_closing=True,
    )
    formatted_df = format_turns(
        table(spark, [(1, 0, "ask", "q"), (1, 1, "tell", "a")], SCHEMA), template
    )
    rows = collect_in_order(
        formatted_df.withColumn("learned", concat_loss_segments("segments"))
    )
    assert [(row.fault, row.learned) for row in rows] == [
        (None, ""),
        (None, "a</turn>"),
    ]


@pytest.mark.parametrize(
    "marks", [{"opening": "#"}, {"closing": "\\end"}, {"closing": "##"}]
)
def test_rejects_unparseable_delimiters(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)
