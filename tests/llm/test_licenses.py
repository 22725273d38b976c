"""Tests for license detection in free text, checked against a pure-Python Dice coefficient."""

import re
from itertools import pairwise

import pytest

from gaugeline.llm.license_templates import COMMON_TEMPLATES, Template, read_templates
from gaugeline.llm.licenses import with_licenses
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    add_word_suffixes,
    prose,
    with_clashing_columns,
)
from tests.support.frames import get_query_plan


def run_license_scan(spark, texts, *scan_args):
    rows = (
        with_licenses(documents(spark, texts), *scan_args).orderBy("doc_id").collect()
    )
    return [list(map(tuple, row.licenses)) for row in rows]


def dice(left, right):
    left, right = (
        set(pairwise(re.findall("[a-z0-9]+", text.lower()))) for text in (left, right)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def test_detects_each_template_embedded_in_text(spark):
    texts = [
        f"{prose(1, 30)} of the\n{template.text}\nin the {prose(2, 30)}"
        for template in COMMON_TEMPLATES
    ]
    assert [
        [match[:2] for match in matches] for matches in run_license_scan(spark, texts)
    ] == [[(template.license, 1.0)] for template in COMMON_TEMPLATES]


def test_pruned_search_matches_brute_force(spark):
    templates = [
        Template(f"L{size}", prose(size, size)) for size in (20, 45, 100, 230, 500)
    ]
    texts = [
        add_word_suffixes(text, *range(4, len(text.split()) - 4, step))
        for _, text in templates
        for step in (5, 9, 14, 40)
    ]
    expected = [
        [
            (name, pytest.approx(dice(text, body)))
            for name, body in templates
            if dice(text, body) >= 0.8
        ]
        for text in texts
    ]
    assert [
        [match[:2] for match in matches]
        for matches in run_license_scan(spark, texts, templates, 0.8)
    ] == expected
    assert any(expected) and not all(expected)


def test_match_spans_handle_line_wrapping_and_spelling_variants(spark):
    notice = "RELEASED under\n# the “MIT” Licence"
    text = f"é🙂 {prose(0, 200_000)}. {notice}. All rights reserved."
    [matches] = run_license_scan(spark, [text])
    assert [(name, text[start:stop]) for name, _, start, stop in matches] == [
        ("MIT", notice),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]


def test_ignores_license_mentions_and_fragments(spark):
    texts = [
        None,
        "",
        "MIT",
        "She was licensed under the old rules.",
        "All rights",
        "reserved",
        prose(1, 500),
    ]
    assert run_license_scan(spark, texts) == [[]] * len(texts)


def test_ties_resolve_to_first_template_and_threshold_is_inclusive(spark):
    duplicate_templates = [
        Template("first", "a b c d e f"),
        Template("second", "a b c d e f"),
    ]
    assert run_license_scan(
        spark, ["a b c d", "a b c d", "a b c"], duplicate_templates, 0.75
    ) == [[("first", 0.75, 0, 7)]] * 2 + [[]]


def test_preserves_other_columns_without_shuffle(spark):
    result_df = with_licenses(
        with_clashing_columns(documents(spark, ["All rights reserved."]))
    )
    assert_clashing_columns_preserved(result_df)
    assert "Exchange" not in get_query_plan(result_df)
    assert with_licenses(documents(spark, [])).collect() == []


def test_reads_templates_from_folder_and_rejects_single_word_template(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text(prose(1, 50))
    assert run_license_scan(spark, [prose(1, 50)], read_templates(tmp_path))[0][0][
        :2
    ] == ("Made-Up-1.0", 1.0)
    with pytest.raises(ValueError, match="two or more words"):
        run_license_scan(spark, [], [Template("short", "word")])
