"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gablemark.llm.bpe import BpeTokenizer, decode_documents, encode_documents
from gablemark.llm.queries import TOKENIZER_FILE, token_round_trip
from tests.llm.support import collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u200b\ufeff\x00",
    *[
        "  ",
        "'s",
        "'S",
        "'re",
        "'",
        "a",
        "aa",
        "The",
        "ing",
        "1",
        "42",
        "½",
        "!",
        "...",
        "é",
        "é",
    ],
    *[
        "İ",
        "ΟΔΟΣ",
        "ß",
        "語",
        "한",
        "😀",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    return BpeTokenizer.load(request.param), load_reference_tokenizer(request.param)


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        t for t, a, b in zip(texts, ids.to_pylist(), expected, strict=True) if a != b
    ] == []
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=8,
    )
)
def test_matches_reference_on_arbitrary_texts(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_reference_on_latin_characters_in_every_position(both):
    assert_tokenizers_match(
        both, [f"{c}a{c} {c}{c} 1{c}\n!{c}  '{c}" for c in map(chr, range(0x400))]
    )


def test_matches_reference_on_long_words_and_texts(both):
    rng = random.Random(1)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    assert_tokenizers_match(
        both,
        [
            "a" * 100_001,
            "!" * 999,
            letters,
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=200_000)),
        ],
    )


def test_decoding_arbitrary_ids_matches_reference(both):
    tokenizer, reference = both
    rng = random.Random(2)
    ids = [
        rng.choices(range(52_000), k=n) + rng.choices(range(256), k=n)
        for n in range(60)
    ]
    assert tokenizer.decode(pa.array(ids)).to_pylist() == reference.decode_batch(
        ids, False
    )


def test_corpus_digests_match_reference(spark, medium_dir, documents):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference = load_reference_tokenizer(TOKENIZER_FILE)
    expected = []
    for doc_id, text in collect_sorted_tuples(documents, "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted_tuples(token_round_trip(spark, medium_dir)) == expected


def test_handles_nulls_duplicates_empty_input_and_column_collisions(
    table, word_tokenizer
):
    schema = "text string, token_ids string"
    docs_df = table(schema, [(None, "x"), ("", "x"), ("A cat", "x"), ("A cat", "x")])
    decoded_df = decode_documents(
        encode_documents(docs_df, word_tokenizer), word_tokenizer
    )
    assert collect_sorted_tuples(decoded_df) == [
        ("", [], ""),
        *[("A cat", [320, 2368], "a</w> cat</w>")] * 2,
        (None, [], ""),
    ]
    invalid_ids_df = table(
        "token_ids array<long>", [(None,), ([None, -1, 320, 2**40],)]
    )
    assert collect_sorted_tuples(
        decode_documents(invalid_ids_df, word_tokenizer), "decoded_text"
    ) == [("",), ("a</w>",)]
    assert encode_documents(table(schema, []), word_tokenizer).count() == 0


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "NFKD"}},
        {"pre_tokenizer": None},
        {"decoder": {"type": "CTC"}},
    ],
)
def test_rejects_unsupported_pipeline_steps(change):
    spec = json.loads((Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_text())
    with pytest.raises(ValueError, match="(?i)supported"):
        BpeTokenizer({**spec, **change})
