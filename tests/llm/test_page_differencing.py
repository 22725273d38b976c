"""Tests for main text extraction by markup filtering and diffing neighbouring pages. All pages are synthetic."""

from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import page_differencing
from gaugeline.llm.html_blocks import extract_text_blocks
from gaugeline.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
    find_neighbouring_pages,
)
from tests.llm.support import with_clashing_columns
from tests.support.frames import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def run_text_extraction(spark, rows):
    return collect_sorted_rows(
        extract_main_text(
            with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA))
        ).select("page_id", "text")
    )


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


@given(
    st.lists(st.integers(0, 4), max_size=25),
    st.lists(st.integers(0, 4), max_size=25),
    st.sampled_from([4, 2**26]),
)
@settings(deadline=None)
def test_alignment_is_longest_common_subsequence(left, right, table_bits):
    with patch.object(page_differencing, "_TABLE_BITS", table_bits):
        subsequence = [left[i] for i in sorted(longest_common_subsequence(left, right))]
    assert len(subsequence) == lcs_length(subsequence, right) == lcs_length(left, right)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a &amp;\n b&#33;<b>c</b> <i>d</i><br>e<p>f &lt;p&gt;",
            ["a & b!c d e", "f <p>"],
        ),
        (
            '<head><title>t</title><script>x="</p>"</script><style>p{}</style><p>a<!-- b -->c',
            ["ac"],
        ),
        (
            "<header>h</header><nav>n</nav><aside>s</aside><form><p>f</p></form>text<footer>f</footer>",
            ["text"],
        ),
        (
            '<div class="top-ad">a</div><p id="cookieNotice">c<p class="address">kept<p hidden>h',
            ["kept"],
        ),
        (
            '<div role="navigation"><div>a</div>b</div><ul><li class="share">s<li>one<li>two</ul>',
            ["one", "two"],
        ),
        (
            "outside<main>beside<article><header><h1>T</h1></header><p>a</article></main>",
            ["T", "a"],
        ),
        (
            '<body class="has-sidebar"><div class="sidebar-layout">x<article><p>a</p></article></div>',
            ["a"],
        ),
        (
            '<div id="left-sidebar"><article>teaser</article></div><p class="ad"><b>x<p>a<p>* * *',
            ["a", "* * *"],
        ),
        ('<div class="post has-comments tag-social">a</div>', ["a"]),
        (
            '<div><a href="/">Home</a> | <a href="/b"><b>B</b></a></div><p>see <a href="/">this</a>',
            ["see this"],
        ),
        (
            '<article><p>a</p></article><section id="comments"><article><p>me too</p></article></section>',
            ["a"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></b></div><![bogus[ x ]]>d",
            ["a", "b", "c", "d"],
        ),
        pytest.param(
            f"a&#{'9' * 5000};&#xD800;",
            ["a" + "\N{REPLACEMENT CHARACTER}" * 2],
            id="bad references",
        ),
    ],
)
def test_extracts_text_blocks(html, expected):
    assert [block.text for block in extract_text_blocks(html)] == expected


@given(st.text("<>/![]-&#;?=\"' apdivx1\n", max_size=40))
@settings(deadline=None)
def test_malformed_html_does_not_raise(html):
    assert all(block.text for block in extract_text_blocks(html))


def test_differencing_removes_template_without_semantic_markup(spark):
    rows = [
        (
            n,
            f"https://Site.example/news/{n}",
            wrap_in_divs("Home", "news", f"story {n}", "Home", f"end {n}", "Imprint"),
        )
        for n in range(3)
    ]
    rows += [
        (
            3,
            "http://site.example/news/3#top",
            wrap_in_divs("Home", "news", "story 3", "Home", "Imprint", "Home"),
        )
    ]
    rows += [(4, "https://other.example/news/1", wrap_in_divs("Home", "alone"))]
    assert run_text_extraction(spark, rows) == [
        *((n, f"story {n}\n\nend {n}") for n in range(3)),
        (3, "story 3\n\nHome"),
        (4, "Home\n\nalone"),
    ]


def test_preserves_text_of_duplicate_pages_and_quotations(spark):
    article = "<article><p>quoted</p><p>own {}</p><div>Tell a friend</div></article>"
    rows = [(n, f"//a.example/{n}", article.format(n)) for n in (1, 2)]
    rows += [(n, "//b.example/same", wrap_in_divs("twice")) for n in (3, 4)]
    assert run_text_extraction(spark, rows) == [
        (1, "quoted\n\nown 1"),
        (2, "quoted\n\nown 2"),
        (3, "twice"),
        (4, "twice"),
    ]


def test_handles_nulls_duplicates_long_pages_and_empty_input(spark):
    lines = [
        [f"line {page} {i}" if i % 2 else "rule" for i in range(20_000)]
        for page in (5, 6)
    ]
    rows = [
        (1, None, "<p>a"),
        (2, "no url", None),
        (None, "//a.example/", ""),
        *[(3, "//a.example/3", "<p>b")] * 2,
    ]
    rows += [
        (5 + n, f"//long.example/{n}", wrap_in_divs(*page))
        for n, page in enumerate(lines)
    ]
    assert run_text_extraction(spark, rows) == [
        *[(None, ""), (1, "a"), (2, ""), (3, "b"), (3, "b")],
        *((5 + n, "\n\n".join(page[1::2])) for n, page in enumerate(lines)),
    ]
    assert run_text_extraction(spark, []) == []


def test_finds_neighbours_across_range_partitions_of_large_host(spark):
    pages_df = make_df(
        spark,
        [(n, f"https://big.example/{n:03d}", None) for n in range(400)],
        PAGES_SCHEMA,
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs_df = find_neighbouring_pages(pages_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(pairs_df.inputFiles()) > 1
    assert collect_sorted_rows(
        pairs_df.select("page.page_id", "neighbour.page_id")
    ) == [
        (n, neighbour_id)
        for n in range(400)
        for neighbour_id in (n - 1, n + 1)
        if 0 <= neighbour_id < 400
    ]
