"""Tests for boilerplate removal based on the fraction of a site's pages that contain each line."""

import pytest

from gaugeline.llm.boilerplate import drop_boilerplate_lines
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support.frames import make_df, get_query_plan, collect_sorted_rows

PAGES_SCHEMA = "doc_id bigint, source string, text string"


def test_detects_boilerplate_per_site(spark):
    rows = [
        (1, "a", "menu\nhalf\n\none\nmenu"),
        (2, "a", " menu\r\nhalf\n\ntwo\ntwo\ntwo"),
        (3, "a", "menu"),
        (4, "a", None),
        (5, "b", "menu\nalone"),
        (6, None, "footer\nsix"),
        (7, None, "footer\n"),
        (8, "", "footer"),
        (9, "", ""),
    ]
    cleaned_df = drop_boilerplate_lines(
        with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA)),
        ratio=0.5,
        min_pages=2,
    )
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (1, "half\n\none", 5, 2),
        (2, "half\n\ntwo\ntwo\ntwo", 6, 1),
        (3, "", 1, 1),
        (4, None, 0, 0),
        (5, "menu\nalone", 2, 0),
        (6, "six", 2, 1),
        (7, "", 2, 1),
        (8, "footer", 1, 0),
        (9, "", 1, 0),
    ]
    assert_clashing_columns_preserved(cleaned_df)
    assert not any(
        node in get_query_plan(cleaned_df)
        for node in ("Python", "Pandas", "MapInArrow")
    )


def test_small_site_drops_line_shared_by_two_pages_and_keeps_unique_lines(spark):
    unique_lines = [f"page {i}" for i in range(50)]
    docs = documents(
        spark,
        [f"menu\n{unique_lines[0]}", f"{unique_lines[1]}\nmenu", *unique_lines[2:]],
    )
    assert collect_sorted_rows(
        drop_boilerplate_lines(docs).select("doc_id", "text")
    ) == list(enumerate(unique_lines))


def test_rows_with_null_or_duplicate_ids_are_not_merged(spark):
    rows = [
        (1, "a", "menu\nx"),
        (1, "a", "menu\nx"),
        (1, "a", "y\nmenu"),
        (None, "a", "z\nmenu"),
        (None, "a", "v\nw"),
    ]
    cleaned_df = drop_boilerplate_lines(
        make_df(spark, rows, PAGES_SCHEMA), ratio=0.7, min_pages=1
    )
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (None, "v\nw"),
        (None, "z"),
        (1, "x"),
        (1, "x"),
        (1, "y"),
    ]


def test_copies_count_once_excludes_duplicate_pages_from_line_frequencies(spark):
    docs = documents(
        spark,
        [
            *["story\nmenu"] * 20,
            "menu\nfooter\nx",
            "menu\nfooter\ny",
            "footer\nz",
            None,
            None,
        ],
    )

    def get_cleaned_texts(copies_count_once):
        cleaned_df = drop_boilerplate_lines(
            docs, ratio=0.5, min_pages=2, copies_count_once=copies_count_once
        )
        return [
            text for _, text in collect_sorted_rows(cleaned_df.select("doc_id", "text"))
        ]

    assert get_cleaned_texts(False) == [
        *[""] * 20,
        "footer\nx",
        "footer\ny",
        "footer\nz",
        None,
        None,
    ]
    assert get_cleaned_texts(True) == [*["story"] * 20, "x", "y", "z", None, None]


def test_handles_skewed_line_and_very_long_page_without_broadcast(spark, no_broadcast):
    unique_lines = [f"line {i}" for i in range(100_000)]
    texts = [
        "\nmenu\n".join(unique_lines),
        *(f"menu\npage {i}" for i in range(1, 3000)),
    ]
    actual = collect_sorted_rows(
        drop_boilerplate_lines(documents(spark, texts)).select("doc_id", "text")
    )
    assert actual == [
        (0, "\n".join(unique_lines)),
        *((i, f"page {i}") for i in range(1, 3000)),
    ]


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    assert drop_boilerplate_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        drop_boilerplate_lines(documents(spark, []), ratio=5)
