"""Detect benchmark contamination in training documents with suffix arrays, and drop contaminated documents.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per
shard, and binary-searches it for every suffix of every benchmark item. The search needs no shuffle.
The benchmark is sent to executors in size-bounded blocks, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. They are
compared as strings, not by hash.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import concat_ranges, slice_by_size
from gaugeline.llm.batches import map_texts
from gaugeline.llm.suffix_array import UNKNOWN, SuffixArray
from gaugeline.llm.words import ALPHANUMERIC, TokenizedTexts
from gaugeline.options import require_positive
from gaugeline.plans.scratch import materialize
from gaugeline.plans.skew import lookup_join

MIN_MATCH_WORDS = 10
BLOCK_BYTES = 4 * 2**20

_SHARD_BYTES = 4 * 2**20
_OCCURRENCES_PER_BATCH = 2**20


class _BenchmarkBlock:
    """A block of benchmark items as one token sequence, with a separator before and after each item."""

    def __init__(self, items: DataFrame, min_words: int):
        rows = items.select("item_id", F.col("text").cast("binary")).collect()
        words = TokenizedTexts([bytes(row.text) for row in rows], ALPHANUMERIC)
        item_indices = words.text_of(np.arange(len(words)))
        remaining = words.remaining()
        min_lengths = np.minimum(np.diff(words.bounds), min_words)[item_indices]
        self.ids = [row.item_id for row in rows]
        self.starts = words.bounds[:-1] + np.arange(len(rows)) + 1
        self._spellings = words.spellings().dictionary_encode()
        self._places = np.arange(len(words)) + item_indices + 1
        self.suffixes = self._places[remaining >= min_lengths]
        self.needed = min_lengths[remaining >= min_lengths]

    def in_symbols_of(self, shard: SuffixArray) -> np.ndarray:
        symbols = np.full(len(self._places) + len(self.ids) + 1, UNKNOWN)
        symbols[self._places] = shard.symbols_of(self._spellings.dictionary)[
            self._spellings.indices.to_numpy()
        ]
        return symbols


def _find_maximal_matches(
    shard: SuffixArray, items: _BenchmarkBlock
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield shard positions, item positions and lengths of matches that cannot be extended in either direction."""
    query = items.in_symbols_of(shard)
    low, high = shard.search(query, items.suffixes, items.needed)
    counts = high - low
    for batch in slice_by_size(counts, _OCCURRENCES_PER_BATCH):
        shard_pos = shard.suffixes[concat_ranges(low[batch], counts[batch])]
        item_pos = np.repeat(items.suffixes[batch], counts[batch])
        lengths = np.repeat(items.needed[batch], counts[batch])
        left_maximal = shard.symbols[shard_pos - 1] != query[item_pos - 1]
        shard_pos = shard_pos[left_maximal]
        item_pos = item_pos[left_maximal]
        lengths = lengths[left_maximal]
        active = np.arange(len(lengths))
        while len(active):
            offsets = lengths[active]
            active = active[
                shard.symbols[shard_pos[active] + offsets]
                == query[item_pos[active] + offsets]
            ]
            lengths[active] += 1
        yield shard_pos, item_pos, lengths


def _search_shard(items: _BenchmarkBlock, texts: list[bytes]) -> list[tuple[int, list]]:
    shard = SuffixArray(texts)
    matches_by_text: list[list] = [[] for _ in texts]
    for shard_pos, item_pos, lengths in _find_maximal_matches(shard, items):
        text_indices = np.searchsorted(shard.text_starts, shard_pos, "right") - 1
        item_indices = np.searchsorted(items.starts, item_pos, "right") - 1
        rows = np.column_stack(
            [
                text_indices,
                shard_pos - shard.text_starts[text_indices],
                lengths,
                item_indices,
                item_pos - items.starts[item_indices],
            ]
        )
        for text_index, start, length, item_index, item_start in rows.tolist():
            matches_by_text[text_index].append(
                (start, length, items.ids[item_index], item_start)
            )
    return list(zip(shard.word_counts.tolist(), matches_by_text, strict=True))


def _build_search_column(block: DataFrame, min_words: int) -> Column:
    require_positive("min_words", min_words)
    match_schema = f"start bigint, length bigint, item_id {dict(block.dtypes)['item_id']}, item_start bigint"
    search = partial(_search_shard, _BenchmarkBlock(block, min_words))
    return map_texts(
        F.col("text"),
        search,
        f"n_words bigint, matches array<struct<{match_schema}>>",
        _SHARD_BYTES,
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    require_positive("block_bytes", block_bytes)
    items = benchmark.select("item_id", "text").filter(F.col("text") != "").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == index)
        for index in range(n_blocks)
    ]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_MATCH_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each document's maximal exact matches with the ``item_id, text`` rows of ``benchmark``.

    Returns ``doc_id, n_words, matches``. Matches are ``start, length, item_id, item_start`` structs,
    sorted by those fields, with 0-based word offsets. A match spans at least ``min_words`` words, or
    an entire item if the item is shorter. Equal-length and overlapping matches are all included.

    Null or empty documents and items have no words and match nothing. Texts are never truncated.
    Null ids are preserved. Duplicate documents produce duplicate rows, while items are deduplicated.
    An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    blocks = _split_benchmark(benchmark, block_bytes)

    def search_block(block: DataFrame, *keys: Column) -> DataFrame:
        results = docs.select(
            "doc_id", _build_search_column(block, min_words).alias("found"), *keys
        )
        return results.select("*", "found.*").drop("found")

    if len(blocks) == 1:
        return search_block(blocks[0]).withColumn("matches", F.array_sort("matches"))
    block_results = [
        materialize(search_block(block, F.xxhash64("text").alias("content")), "matches")
        for block in blocks
    ]
    merged = (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("doc_id", "content", "n_words")
        .agg(
            F.array_sort(F.flatten(F.collect_set(F.array_sort("matches")))).alias(
                "matches"
            ),
            (F.count("*") / len(blocks)).cast("int").alias("repeats"),
        )
    )
    return merged.select(
        "doc_id",
        "n_words",
        F.explode(F.array_repeat("matches", "repeats")).alias("matches"),
    )


def count_matched_words(matches: Column) -> Column:
    """Count the words of a document covered by at least one match. ``matches`` must be sorted."""

    def add_match(acc: Column, match: Column) -> Column:
        covered_end = F.greatest(acc["reach"], match["start"] + match["length"])
        new_words = covered_end - F.greatest(acc["reach"], match["start"])
        return F.struct(
            covered_end.alias("reach"), (acc["words"] + new_words).alias("words")
        )

    initial = F.struct(
        F.lit(0).cast("bigint").alias("reach"), F.lit(0).cast("bigint").alias("words")
    )
    return F.aggregate(matches, initial, add_match)["words"]


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_MATCH_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_benchmark_matches` finds no match.

    Passes before the last materialise only digests of the matched texts, so the corpus is never copied.
    """

    def is_contaminated(block: DataFrame) -> Column:
        return F.size(_build_search_column(block, min_words)["matches"]) > 0

    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    if earlier_blocks:
        digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")
        block_digests = (
            materialize(
                docs.filter(is_contaminated(block)).select(digest).distinct(), "leaks"
            )
            for block in earlier_blocks
        )
        contaminated = (
            reduce(DataFrame.union, block_digests)
            .distinct()
            .withColumn("leaked", F.lit(True))
        )
        flagged_docs = lookup_join(
            docs.select(F.struct("*").alias("row"), digest),
            contaminated,
            ["digest"],
            "left",
        )
        docs = flagged_docs.filter(F.isnull("leaked")).select("row.*")
    return docs.filter(~is_contaminated(last_block))
