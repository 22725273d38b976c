"""Tests that MinHash with star-graph candidate pairs finds the same connected components as all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from gaugeline.llm import near_duplicates
from gaugeline.llm.minhash import minhash_signatures
from gaugeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    add_word_suffixes,
    jaccard,
    prose,
    shingles,
    with_clashing_columns,
    random_words,
)
from tests.support.frames import make_df, collect_sorted_rows


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(texts):
    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.75
    ]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(label_connected_components(len(shingle_sets), edges))
    ]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity(size):
    hash_sets = np.random.default_rng(size).integers(0, 2**64, (200, size), np.uint64)
    full_sigs, subset_sigs = (
        minhash_signatures(list(np.sort(sets)), 200)
        for sets in (hash_sets, hash_sets[:, : size * 3 // 4])
    )
    assert (full_sigs == subset_sigs).mean() == pytest.approx(0.75, abs=0.01)
    assert all(
        set(signature) <= set(hashes) for signature, hashes in zip(full_sigs, hash_sets)
    )


def test_edge_case_texts_and_similarity_threshold(spark):
    long_text = prose(1, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        long_text,
        add_word_suffixes(long_text, 7, 900),
    ]
    texts += [
        prose(2, 44),
        " ".join(random_words(2, 44)[:34]),
        prose(3, 45),
        " ".join(random_words(3, 45)[:34]),
    ]
    actual = collect_sorted_rows(
        near_duplicate_components(with_clashing_columns(documents(spark, texts)))
    )
    assert actual == brute_force_near_duplicates(texts)
    assert [doc_id for doc_id, *_, is_kept in actual if not is_kept] == [5, 10, 12]


@pytest.mark.parametrize("block_documents", [16, 512])
def test_finds_edges_between_non_central_bucket_members(
    spark, no_broadcast, monkeypatch, block_documents
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_DOCUMENTS", block_documents)
    rng = random.Random(0)
    base_text = prose(1, 100)
    word_sequence = random_words(2, 400)
    texts = [
        add_word_suffixes(
            base_text, *rng.sample(range(100), rng.randint(1, 4)), mark=f"x{n}"
        )
        for n in range(150)
    ]
    texts += [
        " ".join(word_sequence[start : start + 100]) for start in range(0, 200, 10)
    ]
    texts += [f"{prose(3, 60)} {prose(100 + n // 2, 25)} {n}" for n in range(60)]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        near_duplicate_components(documents(spark, texts))
    ) == brute_force_near_duplicates(texts)


def test_candidate_pairs_scale_linearly_with_duplicates_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    with_both_texts = near_duplicates.with_both_texts
    monkeypatch.setattr(
        near_duplicates,
        "with_both_texts",
        lambda *args: pair_counts.append(args[0].count()) or with_both_texts(*args),
    )
    texts = [prose(1, 200)] * 500 + [
        add_word_suffixes(prose(1, 200), n % 200, mark=f"x{n}") for n in range(500)
    ]
    texts += [f"{prose(2, 100)} {prose(10 + n, 60)}" for n in range(500)]
    assert (
        near_duplicate_components(documents(spark, texts)).filter("kept").count() == 501
    )
    assert sum(pair_counts) < 4 * len(texts)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (7, "a b"),
        (3, "A b"),
        (3, "A b"),
        (None, "a b"),
        (5, None),
        (6, None),
        (8, "d"),
        (8, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_df(spark, rows, "doc_id bigint, text string"))
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (3, "A b"),
        (5, None),
        (6, None),
        (8, "c"),
    ]
    assert_clashing_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
