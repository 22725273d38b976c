"""Remove boilerplate lines repeated across many pages of a site, using only built-in DataFrame functions.

Lines are hashed and pre-aggregated before the shuffle, so neither a very large site nor a very
common line causes task skew. The texts are shuffled once, by page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.plans.scratch import Scratch, materialize
from gaugeline.plans.skew import join_summary, lookup_join

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 2

_TRIM_CHARS = " \t\r"


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _page_key(host_col: str) -> Column:
    """Build a join key that distinguishes pages even when ids are null or duplicated."""
    return F.struct(
        "doc_id",
        F.xxhash64(F.col(host_col).isNull(), host_col, "text").alias("content"),
    ).alias("page")


def _find_frequent_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    site_totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    lines = pages.select(
        "site", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
    )
    line_counts = (
        lines.groupBy("site", "line").count().filter(F.col("count") >= min_pages)
    )
    frequent_lines = join_summary(line_counts, site_totals, "site").filter(
        F.col("count") / F.col("site_pages") > ratio
    )
    return frequent_lines.select("site", "line")


def drop_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Drop lines from ``text`` that appear on more than ``ratio`` of the pages with the same ``host_col``.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose every line.
    Comparison ignores surrounding spaces, tabs and carriage returns. Adds ``n_lines`` (the original
    line count) and ``n_dropped``, and preserves all rows and all other columns.

    If a page has enough duplicates, all its lines become frequent and are dropped. ``copies_count_once``
    prevents this by deduplicating pages with the same lines in the same order before counting.

    A line counts once per page. Blank lines and lines exactly at the ratio are kept. A null text stays
    null and has no lines, but counts as a page; a text that loses all its lines becomes empty.
    Rows with a null host form one site. By default, duplicate rows count as separate pages. Ids may be null.
    The cost is linear in text length. Empty input returns an empty DataFrame.
    """
    if not 0 <= ratio <= 1:
        raise ValueError(f"ratio must be from 0 to 1, not {ratio!r}")
    line_hashes = F.transform(_split_lines(F.col("text")), _line_hash)
    with Scratch(docs.sparkSession, "line-hashes") as scratch:
        pages = scratch.store(
            docs.select(
                _page_key(host_col),
                F.xxhash64(host_col).alias("site"),
                line_hashes.alias("lines"),
            )
        )
        pages_to_count = (
            pages.select("site", "lines").distinct() if copies_count_once else pages
        )
        frequent_lines = scratch.store(
            _find_frequent_lines(pages_to_count, ratio, min_pages)
        )
        lines = pages.select(
            "page", "site", F.posexplode("lines").alias("place", "line")
        ).dropna(subset="line")
        matched_lines = lookup_join(
            lines, frequent_lines, ["site", "line"], "left_semi"
        )
        drop_positions = materialize(
            matched_lines.groupBy("page").agg(F.collect_set("place").alias("places")),
            "boilerplate",
        )

    joined = docs.select(F.struct("*").alias("row"), _page_key(host_col)).join(
        drop_positions.hint("shuffle_hash"), "page", "left"
    )
    joined = joined.select(
        "row",
        _split_lines(F.col("row.text")).alias("lines"),
        F.coalesce("places", F.array()).alias("places"),
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "places"
    )
    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.array_join(
                F.transform(keep_positions, lambda pos: F.get("lines", pos)), "\n"
            ),
        )
        .withField(
            "n_lines", F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint")
        )
        .withField("n_dropped", F.array_size("places").cast("bigint"))
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")
