"""Test chat formatting on synthetic conversations."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gablemark.llm.chat_audit import compute_conversation_digests
from gablemark.llm.chat_format import ChatTemplate, format_conversations
from tests.llm.support import collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "\\",
    "<",
    ">",
    "<turn>",
    "</turn>",
    "<says>",
    "<\\/turn>",
    "turn>",
    "[x]",
    "\n",
    "é😀",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)
CONVERSATION = st.lists(st.tuples(st.just("assistant") | TEXTS, TEXTS), min_size=1)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[x]", "[y]", "<z>", "")]
)
@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(CONVERSATION, min_size=1))
def test_escaping_prevents_turn_injection_and_preserves_loss_spans(
    template, conversations
):
    turns = [
        [{"role": role, "text": text} for role, text in conversation]
        for conversation in conversations
    ]
    for original, row in zip(
        conversations, template.assemble(pa.array(turns)).to_pylist()
    ):
        span_texts = [
            row["text"][span["start"] : span["stop"]] for span in row["loss_spans"]
        ]
        assert template.parse(row["text"]) == original
        assert {row["text"].count(marker) for marker in template.markers} == {
            len(original)
        }
        assert list(map(template.unescape, span_texts)) == [
            t for r, t in original if r == "assistant"
        ]


def test_handles_nulls_ties_and_column_collisions(table):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "é</turn>"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "user", "b"), (None, 0, "user", "a"), (None, 0, "user", "a")]
    turns_df = table(
        f"{TURNS_SCHEMA}, part long, id long", [(*row, 9, 9) for row in rows]
    )
    first_text = "<turn><says></turn>\n<turn>assistant<says>é<\\/turn></turn>\n"
    first_text += "<turn>user<says>last</turn>\n"
    second_text = "".join(f"<turn>user<says>{text}</turn>\n" for text in "aab")
    assert collect_sorted_tuples(format_conversations(turns_df)) == [
        (1, 0, 1, first_text, [(41, 50)]),
        (None, 0, 1, second_text, []),
    ]


def test_long_conversation_is_split_and_round_trips(table):
    messages = [(("user", "assistant")[n % 2], f"line {n} \\") for n in range(500)]
    messages[301] = ("assistant", "long " * 1_000_000)
    turns_df = table(
        TURNS_SCHEMA,
        [(1, n, *turn) for n, turn in enumerate(messages)] + [(2, 0, "user", "hi")],
    )
    formatted_df = format_conversations(turns_df.repartition(4), turns_per_part=64)
    assert collect_sorted_tuples(formatted_df, "conv_id", "part", "n_parts") == [
        *((1, n, 8) for n in range(8)),
        (2, 0, 1),
    ]

    assistant_text = "".join(text for role, text in messages if role == "assistant")
    digests = collect_sorted_tuples(compute_conversation_digests(formatted_df))
    assert digests == collect_sorted_tuples(
        compute_conversation_digests(format_conversations(turns_df))
    )
    assert digests[0][:5] == (
        1,
        500,
        hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        ).hexdigest(),
        len(assistant_text),
        hashlib.sha256(assistant_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize("number", [None, 3])
def test_parts_respect_turn_limit_with_null_or_duplicate_turn_numbers(
    table, as_if_huge, number
):
    texts = [f"line {n:02}" for n in range(30)] + ["same"] * 70
    rows = [(None, number, "user", text) for text in reversed(texts)] + [
        (None, 0, "user", "first")
    ]
    formatted_df = format_conversations(
        table(TURNS_SCHEMA, rows).repartition(4), turns_per_part=16
    )
    parts = [
        ChatTemplate().parse(text)
        for _, text in collect_sorted_tuples(formatted_df, "part", "text")
    ]
    assert list(map(len, parts)) == [*[16] * 6, 5]
    assert [text for part in parts for _, text in part] == ["first", *texts]


def test_splits_on_byte_limit_but_not_on_turn_number_gaps(table):
    rows = [(1, n, "user", "x" * 40) for n in range(5)]
    rows += [(2, n * 10**9, "user", "hi") for n in range(-2, 3)]
    rows += [(3, 0, "user", "x" * 500), (4, 0, "user", ""), (4, 1, "user", None)]
    actual = collect_sorted_tuples(
        format_conversations(table(TURNS_SCHEMA, rows), bytes_per_part=100)
    )
    assert [(*row[:3], len(ChatTemplate().parse(row[3]))) for row in actual] == [
        (1, 0, 3, 2),
        (1, 1, 3, 2),
        (1, 2, 3, 1),
        (2, 0, 1, 5),
        (3, 0, 1, 1),
        (4, 0, 1, 2),
    ]


def test_empty_input_returns_no_rows(table):
    assert (
        collect_sorted_tuples(
            compute_conversation_digests(format_conversations(table(TURNS_SCHEMA, [])))
        )
        == []
    )


@pytest.mark.parametrize(
    "markers", [("<a", "<ab", "<c"), ("##", "<b", "<c"), ("<", "[b", "[c")]
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(*markers)


def test_parse_rejects_truncated_text():
    with pytest.raises(ValueError, match="whole turns"):
        ChatTemplate().parse("<turn>user<says>hi</turn>\n<turn>assistant<says>he")
