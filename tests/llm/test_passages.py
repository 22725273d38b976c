"""Tests for MinHash compact windows and for detecting, verifying and removing repeated passages."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import passages as search
from gaugeline.llm.compact_windows import compact_windows
from gaugeline.llm.pairs import select_texts_with_id
from gaugeline.llm.passages import (
    RepeatConfig,
    _find_collisions,
    _compare,
    _signature_lists,
    _find_similar_spans,
    _ShingledTexts,
    find_repeated_passages,
    remove_passages,
)
from gaugeline.plans.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    add_word_suffixes,
    jaccard,
    prose,
    shingles,
    with_clashing_columns,
)
from tests.support.frames import (
    make_df,
    get_query_plan,
    collect_sorted_rows,
    measure_shuffle_bytes,
)


@given(st.lists(st.integers(0, 9), min_size=1, max_size=30), st.integers(1, 6))
@settings(deadline=None)
def test_each_long_subsequence_maps_to_one_window_centred_on_its_minimum(
    values, min_length
):
    hashes = np.array(values, np.uint64) << np.uint64(32)
    windows = compact_windows(
        hashes, np.array([0]), np.array([len(values)]), min_length
    )
    for start in range(len(values)):
        for stop in range(start + min_length, len(values) + 1):
            mask = (windows.starts <= start) & (start <= windows.centres)
            mask &= (windows.centres < stop) & (stop <= windows.stops)
            assert [values[centre] for centre in windows.centres[mask]] == [
                min(values[start:stop])
            ]


def test_removes_passage_from_all_but_first_document(spark):
    passage, too_short = prose(1, 50), prose(2, 49)
    texts = [
        f"é🙂 {passage} {prose(3, 30)} {too_short}",
        f"{prose(4, 100_000)} {passage.upper()}\n{prose(5, 9)}",
        f"{too_short} {prose(6, 60)}",
        None,
        "",
        prose(7, 300),
    ]
    docs_df = documents(spark, texts)
    docs_df = with_clashing_columns(docs_df.union(docs_df.filter("doc_id = 1")))
    passages_df = find_repeated_passages(docs_df)
    start = len(prose(4, 100_000)) + 1
    assert collect_sorted_rows(passages_df) == [
        (1, 0, start, start + len(passage), 3, 3 + len(passage), 50, 1.0)
    ]

    cleaned_df = remove_passages(docs_df, passages_df)
    input_rows = [*enumerate(texts), (1, texts[1])]
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == sorted(
        (
            (doc_id, text and text.replace(passage.upper(), ""))
            for doc_id, text in input_rows
        ),
        key=lambda row: row[0],
    )
    assert_clashing_columns_preserved(cleaned_df)


def test_finds_exact_and_edited_passages_without_false_positives(spark):
    count = 60
    passages = [prose(n, 51 + n) for n in range(count)]
    variants = [
        *passages,
        *(
            add_word_suffixes(text, 25) if n % 2 else text
            for n, text in enumerate(passages)
        ),
    ]
    texts = [
        f"{prose(1000 + n, 80)} {text} {prose(2000 + n, 40)}"
        for n, text in enumerate(variants)
    ]
    texts += [prose(3000 + n, 200) for n in range(count)]
    matches = find_repeated_passages(documents(spark, texts)).collect()
    assert sorted((row.source_doc_id, row.doc_id) for row in matches) == [
        (n, count + n) for n in range(count)
    ]
    for row in matches:
        passage = texts[row.doc_id][row.start : row.stop]
        source_passage = texts[row.source_doc_id][row.source_start : row.source_stop]
        assert row.n_words == len(passage.split()) == 51 + row.source_doc_id
        assert row.similarity == pytest.approx(
            jaccard(shingles(passage), shingles(source_passage))
        )


def test_frequent_passage_links_each_duplicate_to_first_document(spark, no_broadcast):
    texts = [f"{prose(n, 20)} own{n} {prose(-1, 60)}" for n in range(2, 402)]
    matches = collect_sorted_rows(
        find_repeated_passages(documents(spark, texts)).select(
            "source_doc_id", "doc_id", "n_words"
        )
    )
    assert matches[:399] == [(0, doc_id, 60) for doc_id in range(1, 400)]
    assert len(matches) < 2 * len(texts)


def test_covers_all_exact_repeats_despite_earlier_partial_quotes(spark):
    rng, texts = random.Random(0), []
    for original in (prose(n, 70).split() for n in range(40)):
        for length in (45, 49, 49, 56, 51, 50, 52, 50):
            start = rng.randrange(8)
            quote = " ".join(original[start : start + length])
            texts.append(
                f"{prose(1000 + len(texts), 30)} in{len(texts)} {quote} out{len(texts)}"
            )
    covered = set()
    for row in find_repeated_passages(documents(spark, texts)).collect():
        first = len(texts[row.doc_id][: row.start].split())
        covered |= {(row.doc_id, pos) for pos in range(first, first + row.n_words)}

    seen, repeated = set(), set()
    for doc_id, words in enumerate(map(str.split, texts)):
        ngrams = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        repeated |= {
            (doc_id, start + i)
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(50)
        }
        seen.update(ngrams)
    assert len(repeated) > 3_000
    assert len(repeated - covered) == 0


def test_finds_edited_repeat_despite_earlier_variant(spark):
    # The misspellings are synthetic test data.
    texts = []
    for n in range(100):
        texts += [
            add_word_suffixes(prose(n, 60), 20),
            prose(n, 60),
            add_word_suffixes(prose(n, 60), 40),
        ]
    matches = collect_sorted_rows(
        find_repeated_passages(documents(spark, texts)).select(
            "doc_id", "source_doc_id", "n_words"
        )
    )
    assert {(doc_id, doc_id - 1, 60) for doc_id in range(2, len(texts), 3)} <= set(
        matches
    )


@pytest.mark.parametrize("block_documents", [4, 4096])
def test_edited_passage_coverage_matches_aligning_all_colliding_pairs(
    spark, monkeypatch, block_documents
):
    monkeypatch.setattr("gaugeline.llm.passages._BLOCK_DOCUMENTS", block_documents)
    # The truncated and misspelt quotes are synthetic test data.
    rng = random.Random(0)
    texts = []
    config = RepeatConfig()
    for n in range(300):
        quote = " ".join(
            prose(n % 12, 90).split()[rng.randrange(15) :][: rng.randrange(48, 80)]
        )
        quote = add_word_suffixes(quote, *rng.sample(range(70), rng.randrange(3)))
        texts.append(f"{prose(1000 + n, 20)} {quote} out{n}" if n % 5 else quote)
    covered = set()
    for row in find_repeated_passages(documents(spark, texts)).collect():
        first = len(texts[row.doc_id][: row.start].split())
        covered |= {(row.doc_id, pos) for pos in range(first, first + row.n_words)}

    encoded = [text.encode() for text in texts]
    expected = set()
    tokens = _ShingledTexts(encoded, config)
    signatures = list(map(set, _signature_lists(config, encoded).to_pylist()))
    for source_id, doc_id in combinations(range(len(texts)), 2):
        if signatures[source_id] & signatures[doc_id]:
            for first, last, *_ in _find_similar_spans(
                tokens.of_text(doc_id), tokens.of_text(source_id), config
            ):
                expected |= {
                    (doc_id, pos) for pos in range(first, last + config.shingle_words)
                }
    assert len(expected) > 10_000
    assert len(covered ^ expected) == 0


def test_finds_minimum_length_passages_with_one_edited_word(spark):
    # The misspellings are synthetic test data.
    texts = [
        text
        for n in range(300)
        for text in (prose(n, 50), add_word_suffixes(prose(n, 50), 25))
    ]
    matches_df = find_repeated_passages(documents(spark, texts)).select(
        "doc_id", "source_doc_id", "n_words"
    )
    assert collect_sorted_rows(matches_df) == [
        (doc_id, doc_id - 1, 50) for doc_id in range(1, len(texts), 2)
    ]


def test_texts_are_shuffled_once(spark, sample_archive, no_broadcast):
    texts_df = select_texts_with_id(
        spark.read.parquet(f"{sample_archive}/documents.parquet")
    )
    matches_df = _compare(
        materialize(_find_collisions(texts_df, RepeatConfig()), "collisions"),
        texts_df,
        RepeatConfig(),
    )
    assert matches_df.collect()
    assert re.search(
        r"ReusedExchange \[own_id#\d+L, own_text", get_query_plan(matches_df)
    )


def _spy_on_step(monkeypatch, step_name: str) -> list[list]:
    """Patch a comparison step and return a list that records the input rows of each subsequent call."""
    calls = []
    original_step = getattr(search, step_name)

    def spy(df, *args, **kwargs):
        calls.append(df.collect())
        return original_step(df, *args, **kwargs)

    monkeypatch.setattr(search, step_name, spy)
    return calls


def test_texts_sharing_only_a_short_phrase_are_pruned_before_comparison(
    spark, monkeypatch
):
    pair_calls = _spy_on_step(monkeypatch, "_compare")
    cell_calls = _spy_on_step(monkeypatch, "_compare_in_cells")
    texts = [
        f"{prose(n, 60)} in{n} {prose(-1, 30)} out{n} {prose(1000 + n, 60)}"
        for n in range(2, 202)
    ]
    matches_df = find_repeated_passages(documents(spark, [*texts, texts[7]]))
    assert collect_sorted_rows(
        matches_df.select("doc_id", "source_doc_id", "n_words")
    ) == [(200, 7, 152)]
    assert [(row.doc_id, row.other_id) for rows in pair_calls for row in rows] == [
        (200, 7)
    ]
    assert cell_calls == [[]]


def test_texts_compared_in_one_group_are_not_replicated_to_another(spark, monkeypatch):
    cell_calls = _spy_on_step(monkeypatch, "_compare_in_cells")
    quotes = [prose(n, 60) for n in range(5)]
    texts = [
        *quotes,
        *(f" {prose(100 + n, 20)} ".join([*quotes, prose(5, 70)]) for n in range(2)),
    ]
    matches_df = find_repeated_passages(documents(spark, texts)).select(
        "doc_id", "source_doc_id", "n_words"
    )
    quote_matches = [
        (doc_id, source_id, 60) for doc_id in (5, 6) for source_id in range(5)
    ]
    assert collect_sorted_rows(matches_df) == [
        *quote_matches,
        *[(6, 5, 60)] * 5,
        (6, 5, 70),
    ]
    assert sorted(
        (row.other_id, row.doc_id) for rows in cell_calls for row in rows
    ) == [(0, 5), (0, 6)]


def test_multi_pass_comparison_bounds_pass_size_and_matches_single_pass(
    spark, monkeypatch
):
    docs_df = documents(
        spark,
        [
            f"{prose(n, 60)} {suffix}"
            for n in range(1_000)
            for suffix in ("", "and so", "and yet")
        ],
    )
    single_pass_rows = collect_sorted_rows(find_repeated_passages(docs_df))
    assert [row[:2] for row in single_pass_rows if row[6] == 61] == [
        (n, n - 1) for n in range(2, 3_000, 3)
    ]
    monkeypatch.setattr(search, "_pass_tokens", lambda bounds: 40_000)
    calls_by_step = _spy_on_step(monkeypatch, "_compare"), _spy_on_step(
        monkeypatch, "_compare_in_cells"
    )
    assert collect_sorted_rows(find_repeated_passages(docs_df)) == single_pass_rows
    for passes in calls_by_step:
        assert len(passes) > 1
        assert max(sum(row["size"] for row in rows) for rows in passes) < 50_000


def test_finds_reordered_and_repetitive_passages(spark):
    first, second = prose(1, 60), prose(2, 70)
    texts = [
        f"{first} {prose(3, 500)} {second}",
        f"{second} {first}",
        "la " * 5_000,
        f"{prose(4, 9)} " + "la " * 80,
    ]
    matches_df = find_repeated_passages(documents(spark, texts))
    assert collect_sorted_rows(
        matches_df.select("doc_id", "source_doc_id", "n_words")
    ) == [(1, 0, 60), (1, 0, 70), (3, 2, 80)]


def test_overlapping_spans_are_removed_once(spark):
    spans_df = make_df(
        spark,
        [(0, 1, 5), (0, 2, 3), (0, 4, 6), (0, 8, 9)],
        "doc_id bigint, start bigint, stop bigint",
    )
    assert (
        remove_passages(documents(spark, ["0123456789"]), spans_df).first().text
        == "0679"
    )


def test_removal_shuffles_only_affected_documents(spark, no_broadcast):
    texts = [prose(n, 500) for n in range(400)]
    spans_df = make_df(
        spark,
        [(doc_id, 0, 5) for doc_id in range(0, 400, 40)],
        "doc_id bigint, start bigint, stop bigint",
    )
    cleaned_df = remove_passages(documents(spark, texts), spans_df).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(cleaned_df) == [
        (doc_id, text if doc_id % 40 else text[5:]) for doc_id, text in enumerate(texts)
    ]
    assert 0 < measure_shuffle_bytes(cleaned_df) < sum(map(len, texts)) / 10


@pytest.mark.parametrize("id_type", ["bigint", "int", "string"])
def test_removal_preserves_rows_with_null_or_duplicate_ids(spark, id_type):
    rows = [(None, "abc"), (1, "abc"), (1, "abc"), (2, None), (3, "abc"), (3, "abc")]
    spans_df = make_df(
        spark,
        [(None, 0, 1), (1, 0, 1), (2, 0, 1), (4, 0, 1)],
        "doc_id bigint, start bigint, stop bigint",
    )
    docs_df = make_df(spark, rows, f"doc_id {id_type}, text string")
    expected_df = make_df(
        spark,
        [(1, "bc") if row[0] == 1 else row for row in rows],
        f"doc_id {id_type}, text string",
    )
    assert collect_sorted_rows(
        remove_passages(docs_df, spans_df)
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        remove_passages(docs_df, spans_df.limit(0))
    ) == collect_sorted_rows(docs_df)


def test_empty_input_null_ids_and_invalid_config(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
    null_id_df = make_df(
        spark, [(None, prose(1, 60)), (1, prose(1, 60))], "doc_id bigint, text string"
    )
    assert find_repeated_passages(null_id_df).collect() == []
    with pytest.raises(ValueError):
        RepeatConfig(min_words=4)
