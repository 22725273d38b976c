"""Tests that pruned vector search returns exactly the same results as brute force."""

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.llm import vector_search
from gaugeline.llm.vector_search import (
    quantize,
    search_blocks,
    segment_statistics,
    top_k_inner_product,
)
from tests.llm.support import with_clashing_columns
from tests.support.frames import (
    make_df,
    collect_rows,
    get_query_plan,
    collect_sorted_rows,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return rows


def to_arrow_block(rows):
    ids, vectors = zip(*rows)
    return pa.table({"id": ids, "vector": pa.array(vectors, pa.list_(pa.int64()))})


def assert_block_search_is_exact(queries, candidates, k):
    actual = search_blocks(
        to_arrow_block(queries), to_arrow_block(candidates), k
    ).to_pylist()
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(queries, candidates, k)
    ]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_upper_bounds_hold_and_tighten_with_finer_segments():
    vectors = np.random.default_rng(0).integers(-99, 99, (40, 64))
    bounds = [
        (stats := segment_statistics(vectors, length)) @ stats.T
        for length in (32, 8, 2)
    ]
    assert (np.diff([*bounds, vectors @ vectors.T], axis=0) <= 1e-6).all()


VECTOR_COMPONENTS = st.integers(-2, 2) | st.sampled_from(
    [2**30 + 1, -(2**31), 2**62, -(2**63)]
)


@given(
    st.lists(st.lists(VECTOR_COMPONENTS, max_size=11), min_size=1, max_size=30),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_handles_ties_ragged_vectors_and_overflow(vectors, k):
    rows = list(enumerate(vectors))[::-1]
    assert_block_search_is_exact(rows, rows, k)


def test_prunes_most_candidates_before_exact_scoring(monkeypatch):
    scored = []
    exact_scores = vector_search._exact_scores
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda *args: scored.extend(args[1]) or exact_scores(*args),
    )
    rows = list(
        enumerate(
            np.random.default_rng(1)
            .integers(-9, 10, (2000, 64))
            .cumsum(axis=1)
            .tolist()
        )
    )
    assert_block_search_is_exact(rows[:10], rows, 5)
    assert len(scored) < 0.1 * 10 * len(rows)


@pytest.mark.parametrize("block_values", [400, 2**19])
def test_top_k_with_duplicate_vectors_is_independent_of_block_size(spark, block_values):
    vectors = np.random.default_rng(2).integers(-50, 50, (300, 16))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_k_inner_product(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 5, block_values
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[::5], rows, 5)
    assert "Join" not in get_query_plan(result_df)


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [9, 9]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [7, 7]),
    ]
    vectors_df = with_clashing_columns(make_df(spark, rows, VECTORS_SCHEMA))
    assert collect_sorted_rows(
        top_k_inner_product(vectors_df.filter("vec_id IN (2, 4)"), vectors_df)
    ) == [(2, 1, 1, 3), (2, 2, 3, 0)]
    assert top_k_inner_product(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_k_inner_product(vectors_df.limit(0), vectors_df).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([math.nan],),
        ([1.0, -math.inf],),
        ([1.0, None],),
        (None,),
    ]
    quantized_df = make_df(spark, rows, "v array<float>").select(
        quantize(F.col("v"), 256)
    )
    assert collect_rows(quantized_df) == [
        ([128, -1],),
        (None,),
        (None,),
        (None,),
        (None,),
    ]
