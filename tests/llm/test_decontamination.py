"""Tests that suffix arrays find the same maximal matches as a brute-force scan, using synthetic benchmark items."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeline.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    count_matched_words,
)
from gaugeline.llm.suffix_array import sort_suffixes
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
    random_words,
)
from tests.support.frames import make_df, get_query_plan, collect_sorted_rows


def benchmark(spark, texts):
    return make_df(spark, enumerate(texts), "item_id bigint, text string")


def longest_matches(words, items, min_words):
    for item_id, item in enumerate(items):
        for start in range(len(words)):
            for item_start in range(len(item)):
                pairs = [*zip(words[start:], item[item_start:]), (0, 1)]
                length = next(
                    i
                    for i, (doc_word, item_word) in enumerate(pairs)
                    if doc_word != item_word
                )
                extends_left = (
                    start and item_start and words[start - 1] == item[item_start - 1]
                )
                if length >= min(min_words, len(item)) and not extends_left:
                    yield start, length, item_id, item_start


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [40, 2**20])
def test_matches_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(0)
    tokenized_docs = [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(30)] + [
        ["a"] * 50
    ]
    items = [rng.choices("abcd", k=size) for size in (0, 2, 3, 4, 9, 12, 20)] + [
        ["a"] * 7
    ]
    docs = documents(spark, map(" ".join, tokenized_docs))
    matches_df = find_benchmark_matches(
        docs.union(docs), benchmark(spark, map(" ".join, items)), 4, block_bytes
    )
    expected = []
    for doc_id, words in enumerate(tokenized_docs):
        matches = sorted(longest_matches(words, items, 4))
        matched_positions = {
            start + offset for start, length, *_ in matches for offset in range(length)
        }
        expected += [(doc_id, len(words), matches, len(matched_positions))] * 2
    assert (
        collect_sorted_rows(
            matches_df.withColumn("covered", count_matched_words(F.col("matches")))
        )
        == expected
    )


def test_default_contamination_threshold_is_ten_words(spark):
    item = random_words(1, 30)
    texts = [
        f"{prose(2, 700_000)} {', '.join(item[5:15]).upper()}!",
        " ".join(item[:9]),
        " ".join(item[9:18]),
        None,
        "",
    ]
    benchmark_df = with_clashing_columns(
        benchmark(spark, [" ".join(item), None, "", "?!"])
    )
    docs = with_clashing_columns(documents(spark, texts))
    matches_df = find_benchmark_matches(docs, benchmark_df.union(benchmark_df))
    assert collect_sorted_rows(matches_df) == [
        (0, 700_010, [(700_000, 10, 0, 5)]),
        (1, 9, []),
        (2, 9, []),
        (3, 0, []),
        (4, 0, []),
    ]
    cleaned_df = drop_contaminated(docs, benchmark_df)
    assert (
        collect_sorted_rows(cleaned_df.select("doc_id", "text"))
        == list(enumerate(texts))[1:]
    )
    assert_clashing_columns_preserved(cleaned_df)
    assert "Exchange" not in get_query_plan(cleaned_df)


def test_handles_null_ids_and_empty_inputs(spark):
    docs = make_df(spark, [(None, "naïve café")], "doc_id bigint, text string")
    benchmark_df = make_df(spark, [(None, "Café")], "item_id string, text string")
    assert collect_sorted_rows(find_benchmark_matches(docs, benchmark_df)) == [
        (None, 2, [(1, 1, None, 0)])
    ]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 1
    assert find_benchmark_matches(documents(spark, []), benchmark_df).collect() == []


def test_multi_block_decontamination_does_not_copy_corpus(
    spark, no_broadcast, tmp_path
):
    items = [(f"item {i}", prose(i, 12)) for i in range(12)]
    texts = [
        None,
        "",
        prose(99, 40),
        *(f"before {text} after" for _, text in items * 2),
    ]
    with_clashing_columns(documents(spark, texts)).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    cleaned_df = drop_contaminated(
        docs, make_df(spark, items, "item_id string, text string"), block_bytes=400
    )
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == list(
        enumerate(texts[:3])
    )
    assert cleaned_df.dtypes == docs.dtypes
    assert_clashing_columns_preserved(cleaned_df)
    intermediate_files = set(cleaned_df.inputFiles()) - set(docs.inputFiles())
    assert spark.read.parquet(*intermediate_files, mergeSchema=True).columns == [
        "digest"
    ]
