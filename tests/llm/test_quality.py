"""Tests that the CRF matches brute-force enumeration and separates synthetic prose from synthetic junk."""

from itertools import pairwise, product

import numpy as np
import pytest

from gaugeline.llm.crf import ChainModel
from gaugeline.llm.quality import (
    extract_line_features,
    fit_quality_model,
    filter_by_quality_score,
    with_quality,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
    random_words,
)
from tests.support.frames import make_df, get_query_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def good_line(seed):
    return prose(seed, 8 + seed % 30).capitalize() + "."


def junk_line(seed):
    words = random_words(seed, 8 + seed % 30)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 20)][
        seed % 3
    ]


def labelling_probabilities(model, features):
    labellings = list(product((0, 1), repeat=len(features)))
    scores = np.exp(
        [
            features @ model.weights @ labels
            + sum(model.transitions[pair] for pair in pairwise(labels))
            for labels in labellings
        ]
    )
    return dict(zip(labellings, scores / scores.sum()))


def test_marginals_and_gradient_match_enumeration():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=7)
    features = rng.normal(size=(10, 3))
    labels = rng.integers(0, 2, 10)
    bounds = np.array([0, 4, 4, 5, 10])
    chains = [slice(start, stop) for start, stop in pairwise(bounds) if start < stop]

    def build_model(values):
        return ChainModel(values[:3], values[3:].reshape(2, 2))

    def log_likelihood(values):
        return sum(
            np.log(
                labelling_probabilities(build_model(values), features[c])[
                    tuple(labels[c])
                ]
            )
            for c in chains
        )

    distributions = [
        labelling_probabilities(build_model(parameters), features[chain])
        for chain in chains
    ]
    marginals = np.concatenate(
        [np.array(list(dist.values())) @ np.array(list(dist)) for dist in distributions]
    )
    assert build_model(parameters).marginals(features, bounds) == pytest.approx(
        marginals
    )
    numerical_gradient = [
        (log_likelihood(parameters + step) - log_likelihood(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert build_model(parameters).gradient(features, bounds, labels) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_line_features_use_adjacent_lines_from_same_document_only():
    text = b"One two.\n\n### $$$"
    single = extract_line_features([text])
    batched = extract_line_features([b"A!", b"", text, b"b"])
    assert batched.bounds.tolist() == [0, 1, 1, 3, 4]
    assert (batched.features[1:3] == single.features).all()
    assert (
        extract_line_features([b"One two."]).features[0] != single.features[0]
    ).any()


@pytest.fixture(scope="module")
def model(spark):
    line_factories = [
        junk_line if doc_id % 4 == 0 else good_line for doc_id in range(300)
    ]
    texts = [
        "\n".join(make_line(n + 300 * k) for k in range(1 + n % 5))
        for n, make_line in enumerate(line_factories)
    ]
    labels = [
        (doc_id, int(make_line is good_line))
        for doc_id, make_line in enumerate(line_factories)
    ]
    edge_case_labels = [(0, 1), (1, None), (2, 7), (None, 0), (300, 1), (999, 0)]
    docs_df = documents(spark, [*texts, None])
    labels = make_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    return fit_quality_model(
        with_clashing_columns(docs_df), with_clashing_columns(labels)
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        good_line(5001),
        good_line(5002),
        junk_line(5003),
        junk_line(5004),
        good_line(5005),
    ]
    quality = (
        with_quality(documents(spark, ["\n\n".join(lines)]), model).first().quality
    )
    assert [score > 0.5 for score in quality.line_scores] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert quality.score == pytest.approx(
        np.average(quality.line_scores, weights=list(map(len, lines)))
    )


def test_scores_and_filters_unseen_and_edge_case_documents(spark, model):
    long_text = "\n".join(map(good_line, range(20_000)))
    texts = [
        None,
        "",
        " \n ",
        long_text,
        *map(good_line, range(7000, 7030)),
        *map(junk_line, range(7000, 7030)),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    assert (
        collect_sorted_rows(
            with_quality(docs_df, model).filter("doc_id < 3").select("quality.*")
        )
        == [(0.0, [])] * 3
    )
    filtered_df = filter_by_quality_score(
        docs_df.union(docs_df.filter("doc_id = 4")), model
    )
    assert [row[0] for row in collect_sorted_rows(filtered_df.select("doc_id"))] == [
        3,
        4,
        *range(4, 34),
    ]
    assert_clashing_columns_preserved(filtered_df)
    assert "Exchange" not in get_query_plan(filtered_df)


def test_model_fitted_without_labels_scores_every_line_one_half(spark):
    docs_df = documents(spark, ["Some words.\n###"])
    untrained_model = fit_quality_model(docs_df, make_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(
        with_quality(docs_df, untrained_model).select("quality.*")
    ) == [(0.5, [0.5, 0.5])]
    assert filter_by_quality_score(docs_df, untrained_model, min_score=0.5).count() == 1
    assert with_quality(documents(spark, []), untrained_model).collect() == []
