"""Tests that the random forest detects secrets and rejects false positives. All credentials here are fake."""

import hashlib
import random
import string

import pytest

from gaugeline.llm.secret_scan import (
    DICTIONARY,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support.frames import make_df, get_query_plan, collect_sorted_rows

REVIEWED_SCHEMA = "doc_id bigint, text string, source string, is_secret boolean"
FAKE_SECRET_KEY = "q7Zx1Lm9Rt3Vb8Kd2Hs6Wp4N"


def make_reviewed_documents(doc_ids):
    """Yield labelled documents with one candidate each. Each false positive differs from a secret in only one way."""
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        alphabet = rng.choice(
            [string.ascii_letters + string.digits, "0123456789abcdef"]
        )
        key = "a1" + "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        dictionary_phrase = "".join(map(str.title, rng.choices(DICTIONARY, k=5))) + "2"
        name = rng.choice(["token", "api_key", "password"])
        line, path, is_secret = rng.choice(
            [
                (f'{name} = "{key}"', "site", True),
                (f"{name}={key}", "config/.env", True),
                (f'{name} = "{key}"', "tests/fixtures/login.py", False),
                (f'commit = "{key}"', "site", False),
                (f'{name} = "{dictionary_phrase}"', "site", False),
            ]
        )
        yield doc_id, f"{prose(doc_id, 12)} {line} {prose(-doc_id, 5)}", path, is_secret


@pytest.fixture(scope="module")
def findings(spark):
    reviewed_df = make_df(spark, make_reviewed_documents(range(400)), REVIEWED_SCHEMA)
    return find_candidates(reviewed_df).join(
        reviewed_df.select("doc_id", "is_secret"), "doc_id"
    )


@pytest.fixture(scope="module")
def model(spark, findings):
    invalid_df = make_df(
        spark,
        [(None, True), ("", False), (FAKE_SECRET_KEY, None)],
        "candidate string, is_secret boolean",
    )
    return fit_secret_model(findings.unionByName(invalid_df, allowMissingColumns=True))


def test_classifies_held_out_findings_accurately(spark, model):
    rows = list(make_reviewed_documents(range(1000, 1300)))
    result_df = scan_secrets(make_df(spark, rows, REVIEWED_SCHEMA), model)
    flagged_ids = {row.doc_id for row in result_df.collect()}
    assert (
        len(flagged_ids ^ {doc_id for doc_id, *_, is_secret in rows if is_secret}) <= 3
    )
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Pandas", "MapInArrow")
    )


def test_reports_exact_spans_for_edge_case_rows(spark, model):
    text = f'é🙂 token = "{FAKE_SECRET_KEY}" and {prose(0, 100_000)} password={FAKE_SECRET_KEY[::-1]}'
    rows = [
        (1, text, "site"),
        (1, text, "site"),
        (None, f"token={FAKE_SECRET_KEY}", None),
        (2, None, None),
        (3, "", "site"),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, rows, "doc_id bigint, text string, source string")
    )
    expected = [
        (None, 6, FAKE_SECRET_KEY),
        (1, 12, FAKE_SECRET_KEY),
        (1, len(text) - len(FAKE_SECRET_KEY), FAKE_SECRET_KEY[::-1]),
    ]
    assert collect_sorted_rows(
        scan_secrets(docs_df, model).select("doc_id", "start", "stop", "fingerprint")
    ) == [
        (doc_id, start, start + len(key), hashlib.sha256(key.encode()).hexdigest())
        for doc_id, start, key in expected
    ]


def test_min_probability_threshold_is_inclusive(spark, model):
    docs_df = documents(spark, [f'token = "{FAKE_SECRET_KEY}"'])
    assert (
        scan_secrets(
            docs_df,
            model,
            min_probability=scan_secrets(docs_df, model).first().probability,
        ).count()
        == 1
    )


def test_find_candidates_matches_only_credential_like_strings(spark):
    texts = [
        FAKE_SECRET_KEY,
        "pwd: 'hunter-two'",
        "pwd: short",
        "a" * 40,
        "1" * 40,
        "note = something-else",
    ]
    assert collect_sorted_rows(
        find_candidates(documents(spark, texts)).drop("path")
    ) == [
        (0, 0, FAKE_SECRET_KEY, "", ""),
        (1, 6, "hunter-two", "pwd: '", "'"),
    ]


def test_scan_handles_empty_input_and_fit_requires_both_classes(spark, model, findings):
    assert scan_secrets(documents(spark, []), model).collect() == []
    for missing_class_df in (findings.where("is_secret"), findings.limit(0)):
        with pytest.raises(ValueError, match="both"):
            fit_secret_model(missing_class_df)
