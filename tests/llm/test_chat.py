"""Test chat validation, formatting and parsing. All turns are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, size

from adtally.llm.chat import (
    CHATML,
    assemble_examples,
    format_turns,
    extract_loss_text,
    parse_turns,
)
from adtally.sources.tables import local_table
from tests.llm.support import final_plan, uses_python, with_clashing_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}


def make_turns(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(local_table(spark, rows, schema))


def test_loss_applies_only_to_assistant_turns(spark):
    turns = make_turns(spark, [(1, 1, "assistant", "Hi!"), (1, 0, "user", "Hello")])
    chats = assemble_examples(format_turns(turns))
    assert not uses_python(chats)
    chat = chats.first()
    assert (
        chat.text
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi!<|im_end|>\n"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == ["Hi!"]
    end_loss_chat = assemble_examples(
        format_turns(turns, replace(CHATML, loss_on_turn_end=True))
    ).first()
    assert [segment.text for segment in end_loss_chat.segments if segment.loss] == [
        "Hi!",
        "<|im_end|>",
    ]


@pytest.mark.parametrize("turns_per_slice", [1, 2, 1024])
def test_state_machine_flags_first_invalid_role_transition(spark, turns_per_slice):
    cases = {
        **{
            "suaua": (None, True),
            "uatta": (None, True),
            "uau": (None, False),
            "aua": (0, True),
        },
        **{"uua": (1, True), "uasua": (2, True), "ut": (1, False), "ua?a": (2, True)},
    }
    rows = [
        (conv_id, turn, ROLES[role], "…")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles, start=-1)
    ]
    chats = assemble_examples(
        format_turns(make_turns(spark, rows), turns_per_slice=turns_per_slice)
    )
    results = chats.orderBy("conv_id").select("first_violation", "complete").collect()
    assert list(map(tuple, results)) == list(cases.values())


@pytest.mark.parametrize(
    "template",
    [
        CHATML,
        replace(CHATML, turn_start="[*", turn_end="$)", role_end=": ", escape="\\"),
    ],
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    start = template.turn_start
    end = template.turn_end
    rng = random.Random(0)
    fragments = [
        start,
        end,
        start[:-1],
        end[1:],
        template.escape,
        template.role_end,
        *"0123\n𝄞",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)]
    messages = [
        (rng.choice(["assistant", *texts[:5]]), text)
        for text in [*texts, end * 100_000]
    ]
    turns = make_turns(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    chats = assemble_examples(format_turns(turns, template, turns_per_slice=64))
    parsed, loss_text, text = chats.select(
        parse_turns(col("text"), template),
        extract_loss_text(col("segments"), template),
        "text",
    ).first()
    assert list(map(tuple, parsed)) == messages
    assert loss_text == "".join(text for role, text in messages if role == "assistant")
    assert text.count(start) == text.count(end) == len(messages)


def test_nulls_ties_and_duplicates_sort_deterministically(spark):
    rows = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
    ]
    rows += [(1, None, "no role"), (0, "user", None)]
    chats = assemble_examples(
        format_turns(make_turns(spark, [(None, *row) for row in rows]))
    )
    conv_id, parsed = chats.select("conv_id", parse_turns(col("text"))).first()
    assert conv_id is None
    assert [turn.text for turn in parsed] == ["", "no role", "a", "a", "b", "last"]
    assert parsed[1].role == ""


def test_long_conversation_is_split_into_parts(spark):
    rows = [(1, turn, ROLES["ua"[turn % 2]], "…") for turn in range(2500)]
    parts = assemble_examples(format_turns(make_turns(spark, rows))).orderBy("part")
    results = parts.select(size(parse_turns(col("text"))), "first_violation").collect()
    assert list(map(tuple, results)) == [(1024, None), (1024, None), (452, None)]


@pytest.mark.parametrize(("n_turns", "moves_again"), [(4, False), (6, True)])
def test_only_multi_slice_conversations_are_reshuffled(spark, n_turns, moves_again):
    lengths = {1: 2, 2: n_turns}
    rows = [
        (conv_id, n, ROLES["ua"[n % 2]], str(n))
        for conv_id in lengths
        for n in range(lengths[conv_id])
    ]
    chats = assemble_examples(format_turns(make_turns(spark, rows), turns_per_slice=4))
    turn_texts = chats.select("conv_id", parse_turns(col("text"))["text"])
    assert dict(turn_texts.collect()) == {
        conv_id: list(map(str, range(n))) for conv_id, n in lengths.items()
    }
    assert (
        bool(re.search(r"Exchange hashpartitioning\(conv_id", final_plan(turn_texts)))
        == moves_again
    )


@pytest.mark.parametrize(
    "change", [{"turn_end": "###"}, {"escape": "|"}, {"turn_start": ""}]
)
def test_rejects_unparseable_template(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)


def test_empty_input_returns_empty_output(spark):
    assert assemble_examples(format_turns(make_turns(spark, []))).collect() == []
