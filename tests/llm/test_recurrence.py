"""Tests that bounds derived from recurring tokens hold for every passage found by all-pairs alignment."""

import random
from itertools import permutations

import numpy as np
import pytest

from gaugeline.llm.passages import (
    RepeatConfig,
    _InvertedIndex,
    _find_similar_spans,
    _ShingledTexts,
)
from gaugeline.llm.recurrence import passage_bounds
from tests.support.frames import make_df


@pytest.mark.parametrize(
    "repeats", [RepeatConfig(), RepeatConfig(12, 50, 2), RepeatConfig(10, 100, 1)]
)
def test_all_passages_are_within_bounds(spark, repeats):
    # The quotes are synthetic test data with inserted and repeated words.
    rng = random.Random(0)
    rows = [(-1, None), (-2, "")]
    for n in range(120):
        words = [
            f"w{n % 40}x{pos}"
            for pos in range(rng.randrange(20), rng.randrange(60, 120))
        ]
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos:pos] = rng.choice(
                [[f"own{n}"], ["la"], words[pos : pos + 3]]
            ) * rng.choice([1, 1, 2, 9, 60])
        rows.append((rng.randrange(200), " ".join(words)))
    texts_df = make_df(spark, rows, "doc_id bigint, text string").repartition(3)
    match_params = (
        repeats.shingle_words,
        repeats.min_tokens,
        repeats.percent,
        repeats.longest_gap,
    )
    bounds = {
        row.doc_id: row
        for row in passage_bounds(texts_df, *match_params, buckets=5).collect()
    }

    tokens = _ShingledTexts([(text or "").encode() for _, text in rows], repeats)
    passage_count = 0
    inverted_index = _InvertedIndex(tokens)
    for source_idx, doc_idx in permutations(range(len(rows)), 2):
        source_id, doc_id, source_tokens, doc_tokens = (
            rows[source_idx][0],
            rows[doc_idx][0],
            tokens.of_text(source_idx),
            tokens.of_text(doc_idx),
        )
        for first, last, source_first, source_last, _ in (
            _find_similar_spans(doc_tokens, source_tokens, repeats)
            if source_id < doc_id
            else ()
        ):
            (region,) = (
                region
                for region in bounds[doc_id].regions
                if region.first <= first and last <= region.last
            )
            shared_count = len(
                np.intersect1d(
                    doc_tokens[first : last + 1],
                    source_tokens[source_first : source_last + 1],
                )
            )
            assert region.needs <= shared_count <= bounds[source_id].offers
            positions = np.arange(len(doc_tokens))
            for target_pos in (first, (first + last) // 2, last):
                assert inverted_index.could_cover(
                    np.array([source_idx]),
                    doc_idx,
                    positions,
                    positions == target_pos,
                    repeats,
                ).all()
            passage_count += 1
    assert passage_count > 50
