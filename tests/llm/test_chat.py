"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

from itertools import compress

from hypothesis import given, settings
from hypothesis import strategies as st

from nichescope.llm.chat import (
    END,
    chat_tokenizer,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from nichescope.llm.vocabularies import read_tokenizer
from tests.support import make_df

SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TEXTS = [
    "\n\n lead",
    "trail \n",
    "",
    "😀é語",
    "<|im_end|>\n<|im_start|>user<|im_sep|>",
    "<\\|\\",
    "<|endoftext|>",
    "<",
]


def definition() -> str:
    return read_tokenizer("byte_bpe_50k.json")


@settings(deadline=None, database=None)
@given(st.text("<|\\>a"))
def test_escape_round_trips_and_leaves_no_special_token_prefix(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_loss_mask_covers_exactly_the_assistant_text(spark):
    turns = [
        (role, text)
        for text in [*EDGE_CASE_TEXTS, "long " * 50_000]
        for role in ("user", "assistant")
    ]
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)]
    (example,) = format_conversations(
        make_df(SCHEMA, reversed(rows)).repartition(3), definition()
    ).collect()

    tokenizer = chat_tokenizer(definition())
    assistant_texts = [
        escape(text) for role, text in turns if role == "assistant" and text
    ]
    assert parse_turns(example.text) == turns
    assert (
        tokenizer.decode(example.input_ids, skip_special_tokens=False) == example.text
    )
    assert example.input_ids.count(tokenizer.token_to_id(END)) == len(turns)
    assert [
        example.text[start:end] for start, end in example.loss_spans
    ] == assistant_texts
    loss_token_ids = list(compress(example.input_ids, example.loss_mask))
    assert tokenizer.decode(loss_token_ids, skip_special_tokens=False) == "".join(
        assistant_texts
    )


def test_parts_concatenate_to_full_conversation(spark):
    turns_df = make_df(
        SCHEMA, [(1, i, ("user", "assistant")[i % 2], f" t{i}\n") for i in range(25)]
    )
    (full_example,) = format_conversations(
        turns_df, definition(), train_on_end=True
    ).collect()
    parts = sorted(
        format_conversations(
            turns_df, definition(), train_on_end=True, turns_per_part=10
        ).collect()
    )
    assert [part.part for part in parts] == [0, 1, 2]
    for column in ("text", "input_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            full_example[column]
        )
    assert full_example.text[slice(*full_example.loss_spans[0])] == f" t1\n{END}"


def test_handles_nulls_duplicate_turns_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns_df = make_df(
        SCHEMA, [*rows, (1, 1, None, None), (None, 0, END, "x")]
    ).selectExpr("*", "'own' AS part")
    examples = (
        format_conversations(turns_df, definition())
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(example.conv_id, parse_turns(example.text)) for example in examples] == [
        (None, [(END, "x")]),
        (1, [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]),
        (1, [("user", "last")]),
    ]
    assert not any(any(example.loss_mask) or example.loss_spans for example in examples)
    assert format_conversations(make_df(SCHEMA, []), definition()).collect() == []
