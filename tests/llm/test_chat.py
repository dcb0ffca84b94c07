"""Round-trip tests for chat template formatting and parsing. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tallymill.llm.chat import (
    INSTRUCTION_TEMPLATE,
    START_STATE,
    Role,
    Template,
    format_turns,
    parse_and_digest_turns,
)
from tallymill.scratch import materialize
from tests.llm.support import table
from tests.support import get_executed_plan, collect_sorted_rows, settings

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), sha256(transcript), len(assistant_text), sha256(assistant_text)


def test_round_trip_preserves_control_strings_in_text_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        *"\\<[/$\n😀",
        "\\\\",
        "[\\INST]",
        "INST]",
        "s>",
        "$0",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "system", "tool"]
    conversations = {
        n: [(rng.choice([*roles, random_text()]), random_text()) for _ in range(5)]
        for n in range(300)
    }
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_turns(table(spark, rng.sample(rows, len(rows)), SCHEMA))

    rendered = defaultdict(str)
    for conv_id, _, segments in collect_sorted_rows(
        formatted_df, "conv_id", "position", "segments"
    ):
        rendered[conv_id] += "".join(segment["text"] for segment in segments)
    assert {
        n: INSTRUCTION_TEMPLATE.parse(text) for n, text in rendered.items()
    } == conversations
    expected = [
        (n, *expected_digests(turns), len(rendered[n]))
        for n, turns in conversations.items()
    ]
    assert (
        collect_sorted_rows(parse_and_digest_turns(formatted_df).drop("in_order"))
        == expected
    )


def test_state_machine_flags_invalid_role_transitions(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
    cases = {
        "sua": "+++",
        "uatta": "+++++",
        "uu": "+-",
        "aua": "-++",
        "usa": "+--",
        "uxa": "+--",
    }
    cases |= {"uau": "++-"}
    rows = [
        (n, i, roles[code], "")
        for n, case in enumerate(cases)
        for i, code in enumerate(case)
    ]
    transitions = collect_sorted_rows(
        format_turns(table(spark, rows, SCHEMA)), "conv_id", "position", "in_order"
    )
    assert "".join("-+"[is_valid] for *_, is_valid in transitions) == "".join(
        cases.values()
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = "</s>" * 300_000
    rows = [(None, None, "user", "last"), (None, 1, "user", None), (None, 1, None, "b")]
    rows += [(None, 2, "assistant", long_text)] * 2
    turns_df = table(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS position", "1 AS previous_role"
    )
    expected_turns = [
        ("", "b"),
        ("user", ""),
        *[("assistant", long_text)] * 2,
        ("user", "last"),
    ]
    result_df = parse_and_digest_turns(format_turns(turns_df)).drop("formatted_chars")
    assert collect_sorted_rows(result_df) == [
        (None, *expected_digests(expected_turns), False)
    ]


def test_handles_conversation_too_large_for_one_window_partition(spark):
    turns_df = spark.range(30_000).selectExpr(
        "1L conv_id",
        "id turn",
        "if(id % 2 = 0, 'user', 'assistant') role",
        "string(id) text",
    )
    expected_turns = [(("user", "assistant")[n % 2], str(n)) for n in range(30_000)]
    result_df = parse_and_digest_turns(format_turns(turns_df)).drop("formatted_chars")
    assert collect_sorted_rows(result_df) == [
        (1, *expected_digests(expected_turns), True)
    ]


def test_turns_are_parsed_before_shuffle_and_hashed_across_arrow_batches(spark):
    conversations = {
        n: [("user", "é" * n), ("assistant", "x" * (n % 2))] * n for n in range(1, 9)
    }
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    result_df = parse_and_digest_turns(format_turns(table(spark, rows, SCHEMA))).drop(
        "formatted_chars"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert collect_sorted_rows(result_df) == [
            (n, *expected_digests(turns), True) for n, turns in conversations.items()
        ]

    materialized_df = materialize(format_turns(table(spark, rows, SCHEMA)))
    after_shuffle, before_shuffle = get_executed_plan(
        parse_and_digest_turns(materialized_df)
    ).split("Exchange", 1)
    assert (
        "ArrowEvalPython" in before_shuffle and "ArrowEvalPython" not in after_shuffle
    )


def test_custom_template_can_include_end_marker_in_loss(spark):
    bot_role = Role(
        "<|bot|>",
        "<|end|>",
        (START_STATE,),
        True,
        loss_on_text=True,
        loss_on_closing=True,
    )
    formatted_df = format_turns(
        table(spark, [(1, 0, "bot", "a<|end|>")], SCHEMA), Template({"bot": bot_role})
    )
    assert formatted_df.first()[2:] == (
        [("<|bot|>", False), ("a<\\|end|>", True), ("<|end|>", True)],
        True,
    )


@pytest.mark.parametrize(
    "opening, closing", [("<a>", "<a>>"), ("###", "<b>"), ("<a>", "\n")]
)
def test_rejects_ambiguous_template(opening, closing):
    with pytest.raises(ValueError, match="marker"):
        Template({"user": Role(opening, closing, (START_STATE,))})


@pytest.mark.parametrize(
    "damaged", ["[INST]a", "x[INST]a[/INST]", "[/INST]", "[INST]a</s>"]
)
def test_parse_rejects_malformed_text(damaged):
    with pytest.raises(ValueError):
        INSTRUCTION_TEMPLATE.parse(damaged)
