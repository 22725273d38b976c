"""Extract the main text of web pages by diffing each page against its neighbours on the same host.

Pages with adjacent URL paths share a template, so their text blocks are aligned by longest common
subsequence (LCS) and the blocks a page shares with its neighbours are removed as boilerplate.
Explicit markup takes precedence: menus and adverts are removed even if they vary between pages, and
a paragraph marked up as article content is kept even if a neighbour quotes it.

Neighbours are found from URLs alone and compared by block hashes, so the text is shuffled only once.
"""

import json
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.batches import map_texts
from gaugeline.llm.html_blocks import Block, extract_text_blocks
from gaugeline.plans.scratch import materialize

_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_TABLE_BITS = 2**26


def _iter_lcs_rows(left: Sequence[int], right: Sequence[int]) -> Iterator[int]:
    """Iterate over the LCS table as integer bit vectors, one row per prefix of ``right`` (Hyyro, 2004).

    Bit ``i`` of a row is clear if ``left[i]`` extends the common subsequence.
    """
    positions = defaultdict(list)
    full_mask = (1 << len(left)) - 1
    for pos, value in enumerate(left):
        positions[value].append(pos)
    frequent_masks = {
        value: sum(1 << pos for pos in indices)
        for value, indices in positions.items()
        if len(indices) > 64
    }

    def compute_next_row(row: int, value: int) -> int:
        matched = row & (
            frequent_masks.get(value)
            or sum(1 << pos for pos in positions.get(value, ()))
        )
        return ((row + matched) | (row - matched)) & full_mask

    return accumulate(right, compute_next_row, initial=full_mask)


def _lcs_prefix_lengths(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the LCS length between ``right`` and each prefix of ``left``."""
    (row,) = deque(_iter_lcs_rows(left, right), maxlen=1)
    return list(
        accumulate((bit == "0" for bit in f"{row:0{len(left)}b}"[::-1]), initial=0)
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``.

    If the table is too large for memory, split it where the optimal alignment crosses its middle row (Hirschberg, 1975).
    """
    if len(right) > 1 and len(left) * len(right) > _TABLE_BITS:
        upper = right[: len(right) // 2]
        lower = right[len(right) // 2 :]
        prefix_lengths = _lcs_prefix_lengths(left, upper)
        suffix_lengths = _lcs_prefix_lengths(left[::-1], lower[::-1])[::-1]
        split = max(
            range(len(left) + 1),
            key=lambda pos: prefix_lengths[pos] + suffix_lengths[pos],
        )
        return longest_common_subsequence(left[:split], upper) | {
            split + pos for pos in longest_common_subsequence(left[split:], lower)
        }
    rows = list(_iter_lcs_rows(left, right))
    lcs_indices = set()
    pos, row = len(left) - 1, len(right)
    while pos >= 0 and row > 0:
        if rows[row] >> pos & 1:
            pos -= 1
        else:
            row -= 1
            if left[pos] == right[row]:
                lcs_indices.add(pos)
                pos -= 1
    return lcs_indices


def _hash_blocks(blocks: Sequence[Block]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(block.text) >> 1 for block in blocks]


def build_main_text(
    blocks: Sequence[Block], neighbours: Sequence[Sequence[int]]
) -> str:
    """Join blocks that are ``certain`` or missing from a neighbour. Neighbours with every block are ignored as duplicates."""
    hashes = _hash_blocks(blocks)
    alignments = [
        longest_common_subsequence(hashes, neighbour)
        for neighbour in neighbours
        if neighbour
    ]
    partial_alignments = [
        alignment for alignment in alignments if len(alignment) < len(blocks)
    ]
    boilerplate = set.intersection(*partial_alignments) if partial_alignments else set()
    return "\n\n".join(
        block.text
        for pos, block in enumerate(blocks)
        if block.certain or pos not in boilerplate
    )


def _hash_page_blocks(pages: list[bytes]) -> list[list[int]]:
    return [
        _hash_blocks(extract_text_blocks(html.decode(errors="replace")))
        for html in pages
    ]


def _compress_page_blocks(pages: list[bytes]) -> list[bytes]:
    """Extract and compress each page's blocks, since the shuffle codec compresses prose poorly."""
    serialized = (
        json.dumps(
            extract_text_blocks(html.decode(errors="replace")), ensure_ascii=False
        )
        for html in pages
    )
    return [zlib.compress(blocks.encode(), level=1) for blocks in serialized]


def _build_main_text_batch(packed: pa.Array, neighbours: pa.Array) -> pa.Array:
    pages = (
        [Block(*block) for block in json.loads(zlib.decompress(page.as_py()))]
        for page in packed
    )
    texts = (
        build_main_text(blocks, hashes.as_py() or [])
        for blocks, hashes in zip(pages, neighbours, strict=True)
    )
    return pa.array(texts, pa.string())


def _page_key() -> Column:
    """Build a join key that distinguishes rows with null or duplicate ids without reading their HTML."""
    return F.struct("page_id", F.xxhash64("url").alias("address")).alias("page")


def find_neighbouring_pages(pages: DataFrame) -> DataFrame:
    """Return ``page, neighbour`` rows pairing each page with the previous and next on its host, ordered by path.

    URLs are range-partitioned to spread a large host across many tasks. Only the first and last rows
    of each partition are then ordered per host, to pair pages across partition boundaries.
    """
    host, path = (F.regexp_extract(F.trim("url"), _URL, group) for group in (1, 2))
    urls = pages.select(
        F.lower(host).alias("host"),
        F.struct(path.alias("path"), _page_key()).alias("place"),
    )
    partitioned = (
        urls.filter("host != ''").distinct().repartitionByRange("host", "place")
    )
    partitioned = materialize(
        partitioned.withColumn("range", F.spark_partition_id()), "sorted-urls"
    )

    def get_previous_page(order_col: str, *partition_cols: str) -> Column:
        return (
            F.lag(F.col(order_col)["page"])
            .over(Window.partitionBy(*partition_cols).orderBy(order_col))
            .alias("neighbour")
        )

    boundaries = partitioned.groupBy("host", "range").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    adjacent_pairs = partitioned.select(
        "place.page", get_previous_page("place", "host", "range")
    ).union(boundaries.select("first.page", get_previous_page("last", "host")))
    reversed_pair = F.struct(
        F.col("neighbour").alias("page"), F.col("page").alias("neighbour")
    )
    return adjacent_pairs.dropna().select(
        F.inline(F.array(F.struct("page", "neighbour"), reversed_pair))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Transform ``page_id, url, html`` into ``page_id, url, text``, with blocks separated by a blank line.

    Null or empty HTML produces empty text, and pages are never truncated. If a page is the only one
    on its host, or its URL is null or has no host, it is cleaned using markup only. Pages with the
    same path are ordered by id. Null ids and duplicate rows are preserved, and a row is never its
    own neighbour. Empty input returns an empty DataFrame.
    """
    html = F.col("html")
    block_hashes = pages.select(
        _page_key().alias("neighbour"),
        map_texts(html, _hash_page_blocks, "array<bigint>").alias("lines"),
    )
    neighbour_hashes = (
        find_neighbouring_pages(pages)
        .join(block_hashes, "neighbour")
        .groupBy("page")
        .agg(F.collect_set("lines").alias("nearby"))
    )
    blocks = pages.select(
        _page_key(),
        "url",
        map_texts(html, _compress_page_blocks, "binary").alias("blocks"),
    )
    joined = blocks.join(neighbour_hashes.hint("shuffle_hash"), "page", "left")
    return joined.select(
        "page.page_id",
        "url",
        F.arrow_udf(_build_main_text_batch, "string")("blocks", "nearby").alias("text"),
    )
