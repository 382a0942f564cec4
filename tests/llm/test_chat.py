"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealflow.llm.chat import (
    INSTRUCTION_FORMAT,
    format_conversations,
    parse_instruction_text,
    summarize_formatted,
    unescape,
)
from dealflow.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import (
    create_dataframe,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import rows_of

TURNS_SCHEMA = CORPUS_SCHEMAS["conversations"]
TEMPLATE = INSTRUCTION_FORMAT.compile()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*INSTRUCTION_FORMAT.control_strings, *"\\<[/s> \n🙂"]), max_size=6
).map("".join)


def render(turns):
    return TEMPLATE.render([{"role": role, "content": text} for role, text in turns])


def summarize_conversation(turns):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    loss_text = "".join(text for role, text in turns if role == "assistant")
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        hash_text(serialized_turns),
        len(loss_text),
        hash_text(loss_text),
        len(render(turns)[0]),
    )


def test_renders_instruction_format():
    text, spans = render(
        [("system", "Be brief."), ("user", "a\\b [INST]"), ("assistant", "</s>")]
    )
    assert (
        text
        == r"<s>[ROLE]system[/ROLE] Be brief.</s>[INST] a\\b [\INST] [/INST] <\/s></s>"
    )
    assert [text[start:end] for start, end in spans] == [r"<\/s>"]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=5,
    )
)
def test_turns_round_trip_with_adversarial_text(turns):
    text, spans = render(turns)
    assert list(parse_instruction_text(text)) == turns
    assert [unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant"
    ]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = generate_random_text(1, 300_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (1, -1, "x", "y"),
    ]
    rows += [(1, 7, "assistant", "twice")] * 2 + [
        (None, 1, "assistant", long_text),
        (None, 0, "assistant", None),
    ]
    sorted_turns = [
        ("x", "y"),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "twice")] * 2,
        ("user", "last"),
    ]
    formatted_df = format_conversations(
        add_conflicting_columns(
            create_dataframe(spark, rows, TURNS_SCHEMA), "section total count"
        )
    )
    assert rows_of(summarize_formatted(formatted_df)) == [
        (None, *summarize_conversation([("assistant", ""), ("assistant", long_text)])),
        (1, *summarize_conversation(sorted_turns)),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_splits_long_conversation_across_partitions(spark):
    turns = [
        (("user", "assistant")[index % 2], f"turn {index:03}") for index in range(300)
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)] + [
        (2, 0, *turn) for turn in turns[::2]
    ]
    random.Random(2).shuffle(rows)
    formatted_df = format_conversations(
        create_dataframe(spark, [*rows, (3, 0, *turns[1])], TURNS_SCHEMA),
        turns_per_part=16,
    )

    parts = rows_of(
        formatted_df.where("conv_id = 1").select(
            "earlier_turns", "text", F.spark_partition_id()
        )
    )
    assert "".join(text for _, text, _ in parts) == render(turns)[0]
    assert len(parts) == 19 and len({partition_id for *_, partition_id in parts}) > 2
    expected = [
        (1, *summarize_conversation(turns)),
        (2, *summarize_conversation(turns[::2])),
        (3, *summarize_conversation(turns[1:2])),
    ]
    assert rows_of(summarize_formatted(formatted_df)) == expected


def test_handles_empty_input(spark):
    assert summarize_formatted(
        format_conversations(create_dataframe(spark, [], TURNS_SCHEMA))
    ).isEmpty()
