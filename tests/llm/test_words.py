"""Tests that the vectorised helpers match pure Python reference implementations."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.arrays import concat_ranges, slice_by_size
from gaugeline.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts, shingle_sets
from tests.llm.support import shingles

TEXTS = st.lists(st.text("abAB é É.-\n\t\x00\x0b\x1c ", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_reference_regex(texts):
    encoded = [text.encode() for text in texts]
    for alphabet, pattern in (
        (NON_SPACE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = TokenizedTexts(encoded, alphabet)
        expected = [re.findall(pattern, text.lower()) for text in encoded]
        assert words.spellings().to_pylist() == sum(expected, [])
        assert np.diff(words.bounds).tolist() == list(map(len, expected))


@given(TEXTS)
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(hashes.tolist())
        for hashes in shingle_sets([text.encode() for text in texts], 2)
    ]
    unhashed = [shingles(text, 2) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_word_hash_depends_on_every_byte():
    variants = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(80)
        for suffix_len in (0, 1, 9, 70)
    ]
    variants += [b"a", b"a\x00", b"a\x00\x00"]
    assert len(
        set(TokenizedTexts(variants + variants, NON_SPACE).hashes().tolist())
    ) == len(variants)


def test_concat_ranges_and_slice_by_size():
    assert concat_ranges(np.array([5, 9, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]
    assert list(slice_by_size([3, 2, 9, 0, 1], 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
