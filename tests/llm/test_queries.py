"""Tests for the full-table queries and the pipeline, on a sample corpus and a copy with nulls and duplicates."""

import hashlib
import html
import re
import zlib
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gaugeline.llm import queries
from gaugeline.llm.corpus import Corpus, load_standard_vocabulary
from gaugeline.plans.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    expected_token_ids,
    jaccard,
    prose,
    run_duckdb,
    shingles,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import collect_sorted_rows

TABLES = ("documents", "embeddings", "benchmark", "pages", "labels")


def read_table_rows(corpus_dir, name):
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def copy_corpus_with_transform(source_dir, target_dir, transform):
    """Copy a corpus, applying ``transform(name, rows)`` to each table, and return the target path."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform(name, table.to_pylist()), table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def with_nulls_and_copies(name, rows):
    key_column, *value_columns = rows[0]
    for i, row in enumerate(rows):
        if i % 3 == 0:
            row |= {column: rows[0][column] for column in value_columns}
        if i % 7 == 5:
            row[value_columns[i // 7 % len(value_columns)]] = None
    return rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def corpus(request, sample_archive, tmp_path_factory):
    if request.param == "sample":
        return sample_archive
    return copy_corpus_with_transform(
        sample_archive, tmp_path_factory.mktemp("corpus"), with_nulls_and_copies
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (
            queries.documents_without_boilerplate,
            queries.DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_reference_sql(spark, corpus, query, statement):
    assert_same_rows(query(spark, corpus).toArrow(), run_duckdb(statement, corpus))


def test_token_digests_match_tiktoken(spark, corpus):
    docs = read_table_rows(corpus, "documents")
    encodings = expected_token_ids(
        load_standard_vocabulary(), [doc["text"] for doc in docs]
    )

    def digest(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    assert collect_sorted_rows(queries.token_digests(spark, corpus)) == sorted(
        (
            doc["doc_id"],
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(doc["text"]),
        )
        for doc, token_ids in zip(docs, encodings)
    )


def test_reports_every_document_with_repeated_fifty_word_passage(spark, corpus):
    inverted_index = defaultdict(set)
    for doc in read_table_rows(corpus, "documents"):
        for passage in shingles(doc["text"], 50):
            inverted_index[passage].add(doc["doc_id"])
    expected_ids = {
        doc_id
        for passage, ids in inverted_index.items()
        if len(passage) == 50
        for doc_id in sorted(ids)[1:]
    }
    assert expected_ids and expected_ids <= {
        row.doc_id for row in queries.repeated_passages(spark, corpus).collect()
    }


def test_repeated_passages_include_length_and_digest_of_cleaned_text(spark, corpus):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(corpus, "documents")}
    removed_positions = defaultdict(set)
    matches = queries.repeated_passages(spark, corpus).collect()
    for row in matches:
        removed_positions[row.doc_id].update(range(row.start, row.stop))
    assert matches
    for row in matches:
        cleaned = "".join(
            char
            for pos, char in enumerate(texts[row.doc_id])
            if pos not in removed_positions[row.doc_id]
        )
        assert (row.cleaned_chars, row.cleaned_sha256) == (
            len(cleaned),
            hashlib.sha256(cleaned.encode()).hexdigest(),
        )


def test_detects_license_in_exactly_the_documents_that_mention_one(spark, corpus):
    docs = read_table_rows(corpus, "documents")
    expected_ids = {
        doc["doc_id"]
        for doc in docs
        if re.search("[Ll]icense|rights reserved", doc["text"] or "")
    }
    assert expected_ids == {
        row.doc_id
        for row in queries.document_licenses(spark, corpus).collect()
        if row.license
    }


def test_page_main_text_matches_article_content(spark, corpus):
    def extract_article(page_html):
        inner_html = "".join(
            re.findall("<article>(.*)</article>", page_html or "", re.DOTALL)
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())

    assert collect_sorted_rows(queries.page_main_texts(spark, corpus)) == sorted(
        (
            page["page_id"],
            page["url"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in read_table_rows(corpus, "pages")
    )


def test_predicts_held_out_quality_without_label_leakage(
    spark, larger_archive, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    def flip_held_out_labels(name, rows):
        flipped = (
            row | {"quality": 1 - row["quality"]} if is_held_out(row["doc_id"]) else row
            for row in rows
        )
        return list(flipped) if name == "labels" else rows

    scores = collect_sorted_rows(queries.quality_scores(spark, larger_archive))
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.7)
        for doc_id, held_out, score, predicted in scores
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(larger_archive, "labels")
    }
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 50
    assert (
        collect_sorted_rows(
            queries.quality_scores(
                spark,
                copy_corpus_with_transform(
                    larger_archive, tmp_path, flip_held_out_labels
                ),
            )
        )
        == scores
    )


def test_each_pipeline_stage_applies_its_transformation(spark, larger_archive):
    docs_df = with_clashing_columns(Corpus(spark, larger_archive).documents())
    input_dtypes = docs_df.dtypes
    snapshots = [dict(collect_sorted_rows(docs_df.select("doc_id", "text")))]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, larger_archive), name)
        assert docs_df.dtypes == input_dtypes
        snapshots.append(dict(collect_sorted_rows(docs_df.select("doc_id", "text"))))
    raw, filtered, stripped, deduplicated, decontaminated = snapshots

    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(larger_archive, "labels")
    }
    assert filtered.items() < raw.items()
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality in labels.items()
    ) >= 0.98 * len(labels)
    assert stripped != filtered
    assert all(
        set(text.split("\n")) <= set(filtered[doc_id].split("\n"))
        for doc_id, text in stripped.items()
    )
    assert decontaminated.items() < deduplicated.items() < stripped.items()
    shingle_sets = sorted(map(shingles, deduplicated.values()), key=len)
    assert all(
        jaccard(a, b) < 0.75
        for a, b in combinations(shingle_sets, 2)
        if len(a) >= 0.75 * len(b)
    )
    contamination = run_duckdb(
        queries.BENCHMARK_CONTAMINATION_SQL, larger_archive
    ).to_pylist()
    assert decontaminated.keys() == deduplicated.keys() - {
        row["doc_id"] for row in contamination if row["contaminated"]
    }

    tokenized_df = corpus_pipeline.tokenize(spark, docs_df, larger_archive)
    assert collect_sorted_rows(
        tokenized_df.select("doc_id", "token_ids", "n_chars", "lossless")
    ) == [
        (doc_id, token_ids, len(decontaminated[doc_id]), True)
        for doc_id, token_ids in zip(
            decontaminated,
            expected_token_ids(load_standard_vocabulary(), decontaminated.values()),
        )
    ]
    assert_clashing_columns_preserved(
        tokenized_df.drop("token_ids", "n_tokens", "lossless")
    )


def test_each_stage_handles_nulls_duplicates_and_long_text(spark, sample_archive):
    schema = Corpus(spark, sample_archive).documents().schema
    long_text = "\n".join(
        f"Line {i} of the long text, with a few more plain words in it."
        for i in range(30_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "Said once, and said again."),
        (4, "Said once, and said again."),
    ]
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in [*rows, (None, None)]], schema
    )
    all_ids = [None, 1, 2, 3, 4, 4]
    expected = [[3, 4, 4], all_ids, [1, 2, 3, 4], all_ids, all_ids]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected, strict=True):
        assert [
            row[0] for row in collect_sorted_rows(stage(spark, docs_df, sample_archive))
        ] == expected_ids


def test_keeps_one_copy_of_heavily_duplicated_text(spark, sample_archive):
    articles = [f"{prose(n, 30)}\n{prose(100 + n, 30)}" for n in range(21)]
    docs_df = documents(
        spark, [f"menu\n{text}" for text in [*articles, *[articles[0]] * 9]]
    )
    for stage in (
        corpus_pipeline.strip_boilerplate,
        corpus_pipeline.keep_one_of_each_group,
    ):
        docs_df = stage(spark, docs_df, sample_archive)
    assert collect_sorted_rows(docs_df.select("doc_id", "text")) == list(
        enumerate(articles)
    )


def test_pipeline_handles_empty_corpus(spark, sample_archive, tmp_path):
    assert (
        corpus_pipeline.run(
            spark,
            copy_corpus_with_transform(sample_archive, tmp_path, lambda name, rows: []),
        ).collect()
        == []
    )
