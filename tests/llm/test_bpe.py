"""Tests that BPE token IDs match tiktoken's and decode back to the original bytes."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import bpe
from gaugeline.llm.corpus import load_standard_vocabulary
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    expected_token_ids,
    prose,
    with_clashing_columns,
)
from tests.support.frames import make_df, collect_rows, get_query_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  we'll\n\n\tI'M 12345 naïve 日本語 🙂🙂 <|endoftext|>  ",
    "\x00\x1c\x85   x\r\n",
    "aaaaaaa aaaaaaaa",
    "aaaaaaa aaaaaaaa",
    "a" * 100_001,
    " " * 3_000 + "x",
    "".join(random.Random(0).choices("abcdefghé", k=50_000)),
    prose(1, 200_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS))
    expected = list(
        zip(
            expected_token_ids(vocabulary, EDGE_CASE_TEXTS),
            [(text or "").encode() for text in EDGE_CASE_TEXTS],
        )
    )
    for result_df in (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
        bpe.round_trip(docs, vocabulary),
    ):
        assert collect_rows(result_df.select("token_ids", "decoded")) == expected
    assert_clashing_columns_preserved(result_df.drop("token_ids", "decoded"))
    assert get_query_plan(result_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_query_plan(result_df)


@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.lists(
        st.text("abc ", max_size=30) | st.text("abc", min_size=129, max_size=160),
        max_size=5,
    ),
)
@settings(deadline=None, max_examples=40)
def test_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(token_bytes)})
    encoded = bpe._Encoder(vocabulary, vocabulary.merges()).encode(
        [text.encode() for text in texts]
    )
    assert encoded.to_pylist() == expected_token_ids(vocabulary, texts)


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_WORDS", 30)
    encoder = bpe._Encoder(vocabulary, vocabulary.merges())
    texts = [prose(seed % 3, 20) for seed in range(8)]
    assert [
        encoder.encode([text.encode()])[0].as_py() for text in texts
    ] == expected_token_ids(vocabulary, texts)


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    partial_char_id = vocabulary.ranks["é".encode()[:1]]
    rows = [([],), (None,), ([64, 10**6],), ([64, None],), ([partial_char_id],)]
    decoded_df = bpe.decode(make_df(spark, rows, "token_ids array<int>"), vocabulary)
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
