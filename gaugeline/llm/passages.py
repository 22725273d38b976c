"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

Tokens are word shingles. Compact windows assign every minimum-length passage a few signatures, each
combining several min-hashes. A document is compared with the earliest document containing each of its
signatures, so a passage in n documents costs O(n) pairs rather than O(n^2). These pairs form a star
graph centred on the earliest document. The two texts of each pair are then aligned to get the full
spans and exact similarities of their passages.

The earliest document may contain only part, or a variant, of what two later documents share. A document
with uncovered words is therefore also compared with all other documents that share the signature, in
cells: tasks that each process two size-bounded blocks of documents. Exact bounds select the pairs that
could cover another word, and those are aligned too. No document is skipped, so the number of tasks is
quadratic in a signature's block count.

Most collisions come from common phrases, increasingly so as the corpus grows. A text is therefore only
shuffled for comparison if its recurring tokens could form a passage. The remaining work runs in passes
that each copy about one corpus's worth of text, which bounds disk usage for any number of comparisons.

Identical passages always share all signatures. With the default settings, the false negative rate is
about 13 in 10,000 at the minimum length and similarity, and lower for longer or more similar passages.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    intersection_size,
    sorted_unique,
)
from gaugeline.llm.batches import BATCH_BYTES, to_utf8_bytes, iter_text_batches
from gaugeline.llm.compact_windows import band_signatures
from gaugeline.llm.pairs import select_texts_with_id, iter_pair_batches, with_both_texts
from gaugeline.llm.recurrence import BUCKET_TEXT_BYTES, passage_bounds
from gaugeline.llm.words import NON_SPACE, SHINGLE_WORDS, TokenizedTexts
from gaugeline.plans.scratch import Scratch, releasing_shuffles, materialize
from gaugeline.plans.skew import (
    join_summary,
    bloom_semi_join,
    shuffle_partitions,
    repartition_by_key,
    bloom_anti_join,
)

_PASSAGE = "start bigint, stop bigint, source_start bigint, source_stop bigint, n_words bigint, similarity double"
_FOUND = f"doc_id bigint, source_doc_id bigint, passages array<struct<{_PASSAGE}>>"
_COMPARISON = (
    f"{_FOUND}, crowded boolean, size bigint, whole boolean, "
    "covered array<struct<content bigint, first bigint, last bigint>>"
)
_PACK = (
    "bucket bigint, signatures array<bigint>, ids array<bigint>, common array<boolean>"
)
_COLLISION = "signature bigint, doc_id bigint, other_id bigint, crowded boolean"
_FEW_HOLDERS = 16
_SMALLEST_PASS_TOKENS = 2**24
_BLOCK_TOKENS, _BLOCK_DOCUMENTS = 2**19, 2**12
_CELL = ["other_id", "first_block", "second_block"]
_LOOKUPS_AT_ONCE = 2**16
_SCREEN_GROWTH = 16


@dataclass(frozen=True)
class RepeatConfig:
    """Detection settings: a duplicate needs at least ``min_words`` words and ``percent`` shingle Jaccard similarity.

    Passages collide if all ``hashes_per_band`` min-hashes match in any of the ``bands``.
    """

    min_words: int = 50
    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    bands: int = 8
    hashes_per_band: int = 2

    def __post_init__(self):
        min_value = min(
            self.min_tokens, self.shingle_words, self.bands, self.hashes_per_band
        )
        if not 0 < self.percent <= 100 or min_value < 1:
            raise ValueError(
                f"percent must be from 1 to 100, the rest positive, and a shingle fit a passage: {self}"
            )

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def longest_gap(self) -> int:
        """Maximum number of consecutive unmatched tokens allowed in a minimum-length passage."""
        return self.min_tokens * (100 - self.percent) // 100


class _ShingledTexts:
    """Full-length shingle hashes for a batch of texts. Text ``i`` maps to ``hashes[starts[i]:stops[i]]``."""

    def __init__(self, texts: list[bytes], repeats: RepeatConfig):
        self._texts = texts
        self._words = TokenizedTexts(texts, NON_SPACE)
        self._overhang = repeats.shingle_words - 1
        self._repeats = repeats
        self.hashes = self._words.shingles(repeats.shingle_words)
        self.starts = self._words.bounds[:-1]
        self.stops = np.maximum(self.starts, self._words.bounds[1:] - self._overhang)

    def of_text(self, text: int) -> np.ndarray:
        return self.hashes[self.starts[text] : self.stops[text]]

    def band(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one band's signatures for all texts, with the start position of each."""
        band_size = self._repeats.hashes_per_band
        seeds = range(number * band_size, (number + 1) * band_size)
        return band_signatures(
            self.hashes, self.starts, self.stops, self._repeats.min_tokens, seeds
        )

    def character_span(self, text: int, first: int, last: int) -> tuple[int, int]:
        start = self.starts[text]
        return self._words.character_span(
            self._texts[text], start + first, start + last + self._overhang
        )


def _signature_lists(repeats: RepeatConfig, texts: list[bytes]) -> pa.Array:
    shingles = _ShingledTexts(texts, repeats)
    signatures, positions = map(
        np.concatenate, zip(*map(shingles.band, range(repeats.bands)), strict=True)
    )
    text_indices = np.searchsorted(shingles.starts, positions, "right") - 1
    order = np.lexsort([signatures, text_indices])
    order = order[
        run_start_mask(signatures[order]) | run_start_mask(text_indices[order])
    ]
    offsets = np.searchsorted(text_indices[order], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), signatures[order])


def _pack_signatures(
    repeats: RepeatConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's signatures and document ids into one row per bucket.

    A signature in more than ``_FEW_HOLDERS`` documents of the batch is flagged ``common``. One entry stays
    in the signature's bucket as a marker, and the rest are hash-partitioned by id to avoid skew.
    """
    for batch in filter(len, batches):
        signature_lists = pa.concat_arrays(
            [
                _signature_lists(repeats, texts)
                for texts in iter_text_batches([batch["text"]])
            ]
        )
        signatures, ids = signature_lists.flatten().to_numpy(), np.repeat(
            batch["doc_id"].to_numpy(), signature_lists.value_lengths()
        )
        order, (is_first, is_common) = np.argsort(signatures), np.empty(
            (2, len(signatures)), bool
        )
        is_run_start = run_start_mask(signatures[order])
        doc_counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        is_first[order], is_common[order] = is_run_start, np.repeat(
            doc_counts > _FEW_HOLDERS, doc_counts
        )
        bucket_ids = (
            np.where(
                is_first | ~is_common,
                signatures,
                mix64(ids.view(np.uint64)).view(np.int64),
            )
            % buckets
        )
        order, sizes = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        ), np.bincount(bucket_ids)
        offsets = lengths_to_offsets(sizes[sizes > 0]).astype(np.int32)
        list_columns = (
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (signatures, ids, is_common)
        )
        yield pa.record_batch(
            [np.flatnonzero(sizes), *list_columns],
            ["bucket", "signatures", "ids", "common"],
        )


def _bucket_collisions(packs: pa.Table) -> pa.Table:
    """Return candidate pairs for signatures local to this bucket, and ``signature, doc_id`` rows for common ones."""
    signatures, ids, is_common = (
        pc.list_flatten(packs[name]).to_numpy()
        for name in ("signatures", "ids", "common")
    )
    order = np.argsort(signatures)
    is_run_start = run_start_mask(signatures[order])
    order = order[is_common[order] | ~(is_run_start & np.roll(is_run_start, -1))]
    signatures, ids = signatures[order], ids[order]
    starts = np.flatnonzero(run_start_mask(signatures))
    doc_counts = np.diff(starts, append=len(ids))
    signature_stats = (
        np.logical_or.reduceat(is_common[order], starts),
        np.minimum.reduceat(ids, starts),
        doc_counts > 2,
    )
    is_common, earliest_ids, is_crowded = (
        np.repeat(values, doc_counts) for values in signature_stats
    )
    pairs = pa.table(
        [ids, earliest_ids, is_crowded], ["doc_id", "other_id", "crowded"]
    ).filter(~is_common & (ids != earliest_ids))
    distinct_pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    common_postings = pa.table(
        [signatures[is_common], ids[is_common]], ["signature", "doc_id"]
    )
    return pa.concat_tables(
        [common_postings, distinct_pairs], promote_options="default"
    ).combine_chunks()


def _bucket_count(texts: DataFrame) -> int:
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        2 * shuffle_partitions(texts.sparkSession), text_bytes // BUCKET_TEXT_BYTES
    )


def _pair_with_earliest_doc(postings: DataFrame) -> DataFrame:
    """Return ``doc_id, other_id, crowded``, pairing each signature's later documents with its earliest one."""
    signature_stats = postings.groupBy("signature").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("holders")
    )
    pairs = join_summary(postings, signature_stats, "signature").where(
        F.col("doc_id") != F.col("other_id")
    )
    return pairs.select("doc_id", "other_id", (F.col("holders") > 2).alias("crowded"))


def _find_collisions(
    texts: DataFrame,
    repeats: RepeatConfig,
    persist: Callable = lambda df: df,
    buckets: int | None = None,
) -> DataFrame:
    """Return ``doc_id, other_id`` pairs where ``other_id`` is the earliest document with a signature of ``doc_id``.

    A pair is ``crowded`` if such a signature is in three or more documents. ``persist`` avoids recomputing signatures.
    """
    packs = texts.mapInArrow(
        partial(_pack_signatures, repeats, buckets or _bucket_count(texts)), _PACK
    )
    collisions = persist(
        packs.groupBy("bucket").applyInArrow(_bucket_collisions, _COLLISION)
    )
    common_postings = collisions.where("signature IS NOT NULL").select(
        "signature", "doc_id"
    )
    pairs = (
        collisions.where("signature IS NULL")
        .drop("signature")
        .union(_pair_with_earliest_doc(common_postings))
    )
    return pairs.groupBy("doc_id", "other_id").agg(
        F.bool_or("crowded").alias("crowded")
    )


def _filter_candidate_pairs(pairs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Keep pairs that could share a passage, adding the shorter text's ``size`` and a ``later_is_shorter`` flag."""
    later = bounds.select(
        "doc_id",
        F.col("size").alias("own_size"),
        F.array_min("regions.needs").alias("needs"),
    )
    earlier = bounds.select(F.col("doc_id").alias("other_id"), "size", "offers")
    candidates = (
        pairs.join(later.dropna(), "doc_id")
        .join(earlier, "other_id")
        .where(F.col("offers") >= F.col("needs"))
    )
    size_cols = F.least("own_size", "size").alias("size"), (
        F.col("own_size") < F.col("size")
    ).alias("later_is_shorter")
    return candidates.select(*pairs.columns, *size_cols)


def _align_tokens(
    tokens: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of tokens that also occur in ``source``, and a matching source position for each.

    If a token has several matches, prefer one at the same offset as a neighbouring token with a unique match.
    """
    if not len(source):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    source_order = np.argsort(source)
    token_order = np.argsort(tokens)
    vocab_ids = np.empty(len(tokens), np.int64)
    is_run_start = np.append(run_start_mask(source[source_order]), True)
    starts = np.flatnonzero(is_run_start[:-1])
    vocab = source[source_order[starts]]
    vocab_ids[token_order] = np.searchsorted(vocab[:-1], tokens[token_order])
    positions = np.flatnonzero(vocab[vocab_ids] == tokens)
    source_positions = np.minimum.reduceat(source_order, starts)[vocab_ids[positions]]
    anchors = np.flatnonzero(is_run_start[starts + 1][vocab_ids[positions]])
    if 0 < len(anchors) < len(positions):
        next_anchor = np.searchsorted(anchors, np.arange(len(positions)))
        offsets = (source_positions - positions)[anchors]
        for neighbour in (next_anchor, next_anchor - 1):
            aligned_positions = np.clip(
                positions + offsets.take(neighbour, mode="clip"), 0, len(source) - 1
            )
            source_positions = np.where(
                source[aligned_positions] == tokens[positions],
                aligned_positions,
                source_positions,
            )
    return positions, source_positions


def _find_similar_spans(
    tokens: np.ndarray,
    source: np.ndarray,
    repeats: RepeatConfig,
    target_mask: np.ndarray | None = None,
) -> Iterator[tuple]:
    """Yield verified token spans as ``(first, last, source_first, source_last, similarity)``.

    Aligned tokens are grouped into runs, split at gaps of more than ``longest_gap`` unmatched tokens.
    A run below the similarity threshold is split at its largest alignment jump, and both parts are retried.
    A segment with no jump equals its source, so runs are represented as ranges of segments. If
    ``target_mask`` is given, only spans containing a selected token are yielded.
    """
    positions, source_positions = _align_tokens(tokens, source)
    if not len(positions) or positions[-1] - positions[0] + 1 < repeats.min_tokens:
        return
    steps = np.maximum(
        positions[1:] - positions[:-1],
        np.abs(source_positions[1:] - source_positions[:-1]),
    )
    bounds = np.concatenate([[0], np.flatnonzero(steps > 1) + 1, [len(positions)]])
    firsts = positions[bounds[:-1]].tolist()
    lasts = positions[bounds[1:] - 1].tolist()
    source_mins, source_maxes = (
        ufunc.reduceat(source_positions, bounds[:-1]).tolist()
        for ufunc in (np.minimum, np.maximum)
    )
    jumps, bounds = [0, *steps[bounds[1:-1] - 1].tolist()], bounds.tolist()
    duplicate_count = sum(
        len(side) - len(sorted_unique(side)) for side in (tokens, source)
    )
    max_gap = repeats.longest_gap
    min_tokens = repeats.min_tokens
    splits = (
        segment
        for segment in range(1, len(firsts))
        if firsts[segment] - lasts[segment - 1] - 1 > max_gap
    )
    runs = list(pairwise([0, *splits, len(firsts)]))
    mask_bytes = None if target_mask is None else target_mask.tobytes()
    while runs:
        start, stop = runs.pop()
        first, last = firsts[start], lasts[stop - 1]
        if last - first + 1 < min_tokens or (
            mask_bytes and mask_bytes.find(1, first, last + 1) < 0
        ):
            continue
        source_first = min(source_mins[start:stop])
        source_last = max(source_maxes[start:stop])
        max_overlap = bounds[stop] - bounds[start]
        min_union = (
            (last - first + 1)
            + (source_last - source_first + 1)
            - duplicate_count
            - max_overlap
        )
        if 100 * max_overlap >= repeats.percent * min_union:
            token_set = sorted_unique(tokens[first : last + 1])
            source_set = sorted_unique(source[source_first : source_last + 1])
            overlap = intersection_size(token_set, source_set)
            union = len(token_set) + len(source_set) - overlap
            if 100 * overlap >= repeats.percent * union:
                yield first, last, source_first, source_last, overlap / union
                continue
        max_jump = max(jumps[start + 1 : stop])
        split_candidates = [
            segment for segment in range(start + 1, stop) if jumps[segment] == max_jump
        ]
        split = split_candidates[len(split_candidates) // 2]
        runs += [(start, split), (split, stop)]


def _spans_to_passages(
    shingles: _ShingledTexts,
    text: int,
    source_shingles: _ShingledTexts,
    source: int,
    spans: list[tuple],
    repeats: RepeatConfig,
) -> list:
    """Convert token spans to passages with character offsets and word counts."""
    passages = []
    for first, last, *source_span, similarity in spans:
        char_offsets = *shingles.character_span(
            text, first, last
        ), *source_shingles.character_span(source, *source_span)
        passages.append(
            (*char_offsets, last - first + repeats.shingle_words, similarity)
        )
    return passages


def _verify_candidate_pairs(
    repeats: RepeatConfig, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in iter_pair_batches(batches, 2 * BATCH_BYTES):
        shingles, source_shingles = (
            _ShingledTexts(to_utf8_bytes(pairs[name]), repeats)
            for name in ("text", "other_text")
        )
        rows = []
        for i, row in enumerate(
            pairs.select(["doc_id", "other_id", "crowded", "content"]).to_pylist()
        ):
            spans = list(
                _find_similar_spans(
                    shingles.of_text(i), source_shingles.of_text(i), repeats
                )
            )
            passages = _spans_to_passages(
                shingles, i, source_shingles, i, spans, repeats
            )
            size = len(shingles.of_text(i))
            covered = [(row["content"], first, last) for first, last, *_ in spans]
            is_full_match = (row["content"], 0, size - 1) in covered
            rows.append(
                (
                    row["doc_id"],
                    row["other_id"],
                    passages,
                    row["crowded"],
                    size,
                    is_full_match,
                    covered,
                )
            )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _compare(
    pairs: DataFrame,
    texts: DataFrame,
    repeats: RepeatConfig,
    copy_later: Column | bool = False,
) -> DataFrame:
    """Return each pair's verified ``passages``, the ``covered`` token spans and the text's ``size`` in tokens.

    ``whole`` is true if one passage spans the entire text. ``content`` is a hash that distinguishes texts with the same id.
    The earlier text of each pair is shuffled to the later one, or the reverse if ``copy_later`` is true.
    """

    def swap_columns(df: DataFrame, *column_pairs: tuple[str, str]) -> DataFrame:
        swaps = {
            name: other for pair in column_pairs for name, other in (pair, pair[::-1])
        }
        return df.withColumns(
            {
                name: F.when(F.lit(copy_later), F.col(other)).otherwise(F.col(name))
                for name, other in swaps.items()
            }
        )

    schema = StructType.fromDDL(_COMPARISON)
    id_cols = ("doc_id", "other_id")
    with_texts = swap_columns(
        with_both_texts(swap_columns(pairs, id_cols), texts),
        id_cols,
        ("text", "other_text"),
    )
    with_texts = with_texts.withColumn("content", F.xxhash64("text"))
    return with_texts.mapInArrow(
        partial(_verify_candidate_pairs, repeats, to_arrow_schema(schema)), schema
    )


class _InvertedIndex:
    """Index from each token to the texts that contain it. Token ids are assigned in ascending hash order."""

    def __init__(self, shingles: _ShingledTexts):
        sizes = shingles.stops - shingles.starts
        self._count = len(sizes)
        self._bounds = lengths_to_offsets(sizes)
        vocab, self._numbers = np.unique(
            shingles.hashes[concat_ranges(shingles.starts, sizes)], return_inverse=True
        )
        n_tokens = len(self._numbers)
        token_ids, positions = np.divmod(
            np.sort(self._numbers * n_tokens + np.arange(n_tokens)), max(n_tokens, 1)
        )
        entries = (
            token_ids * self._count
            + np.repeat(np.arange(self._count), sizes)[positions]
        )
        is_first = run_start_mask(entries)
        self._entries = entries[is_first]
        # Prefix counts of tokens first seen in their text: before each position, through each entry's first
        # position, and before its last. The difference of two counts is a lower bound on a span's distinct tokens.
        self._ranks = lengths_to_offsets(
            np.bincount(positions[is_first], minlength=n_tokens)
        )
        self._lows, self._highs = (
            self._ranks[positions[is_first] + 1],
            self._ranks[positions[np.roll(is_first, -1)]],
        )
        token_ids, self._texts = np.divmod(self._entries, self._count)
        self._firsts = lengths_to_offsets(np.bincount(token_ids, minlength=len(vocab)))

    def numbers(self, text: int) -> np.ndarray:
        return self._numbers[self._bounds[text] : self._bounds[text + 1]]

    def earliest(self, token_ids: np.ndarray) -> np.ndarray:
        return self._texts[self._firsts[token_ids]]

    def of_any(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the sorted indices of texts that contain any of the tokens."""
        token_ids = sorted_unique(token_ids)
        entries = concat_ranges(
            self._firsts[token_ids],
            self._firsts[token_ids + 1] - self._firsts[token_ids],
        )
        return np.flatnonzero(np.bincount(self._texts[entries]))

    def table(self, texts: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Return a boolean membership matrix with one row per text and one column per token."""
        lookup_keys = token_ids[:, None] * self._count + texts
        return (
            self._entries.take(np.searchsorted(self._entries, lookup_keys), mode="clip")
            == lookup_keys
        ).T

    def could_cover(
        self,
        sources: np.ndarray,
        text: int,
        places: np.ndarray,
        uncovered: np.ndarray,
        repeats: RepeatConfig,
    ) -> np.ndarray:
        """Return whether each source could match a passage within ``places`` that has an ``uncovered`` token.

        The matches between a passage's endpoints bound the intersection, and the endpoints' distance in both texts bounds
        the union. The source span may have the endpoints in either order, and is never smaller than the intersection.
        """
        lookup_keys = self.numbers(text)[places, None] * self._count + sources
        percent = repeats.percent
        entry = np.searchsorted(self._entries[:-1], lookup_keys)
        matched = self._entries[entry] == lookup_keys
        lows = self._lows[entry]
        highs = self._highs[entry]
        match_counts = np.cumsum(matched, axis=0)
        index = np.arange(len(places))
        rank_before, rank_after = (
            self._ranks[self._bounds[text] + places + step, None] for step in (0, 1)
        )
        last_uncovered = np.maximum.accumulate(np.where(uncovered[places], index, -1))
        latest_start = np.minimum(index - repeats.min_tokens + 1, last_uncovered)
        valid_ends = matched & (latest_start >= 0)[:, None]
        for weight, source_before, source_after in (
            (100 + percent, highs, lows),
            (100 + percent, -lows, -highs),
            (100, 0, 0),
        ):
            start_scores = np.where(
                matched,
                weight * (match_counts - 1) - percent * (rank_before + source_before),
                np.iinfo(np.int64).max,
            )
            min_start_scores = np.minimum.accumulate(start_scores).take(
                latest_start, axis=0, mode="clip"
            )
            valid_ends &= (
                weight * match_counts - percent * (rank_after + source_after)
                >= min_start_scores
            )
            if not valid_ends.any():
                break
        return valid_ends.any(axis=0)


def _find_candidate_runs(
    matched: np.ndarray,
    tokens: np.ndarray,
    uncovered: np.ndarray,
    repeats: RepeatConfig,
) -> list[tuple]:
    """Return ``row, start, stop`` for runs in ``matched`` that could contain a passage with an ``uncovered`` token.

    Runs with the most uncovered tokens come first. There are no false negatives, because a passage
    lies within one run and at least ``percent`` of its distinct tokens match.
    """
    rows, positions = np.nonzero(matched)
    if not len(rows):
        return []
    is_run_start = run_start_mask(rows)
    is_run_start[1:] |= np.diff(positions) - 1 > repeats.longest_gap
    bounds = np.append(np.flatnonzero(is_run_start), len(rows))
    rows = rows[is_run_start]
    starts = positions[is_run_start]
    stops = positions[bounds[1:] - 1] + 1
    min_distinct = repeats.min_tokens - (len(tokens) - len(sorted_unique(tokens)))
    prefix_sums = lengths_to_offsets(uncovered)
    gains = prefix_sums[stops] - prefix_sums[starts]
    meets_thresholds = (stops - starts >= repeats.min_tokens) & (
        100 * np.diff(bounds) >= repeats.percent * min_distinct
    )
    candidates = np.flatnonzero(meets_thresholds & (gains > 0))
    candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
    return list(
        zip(
            rows[candidates].tolist(),
            starts[candidates].tolist(),
            stops[candidates].tolist(),
        )
    )


def _iter_candidate_sources(
    index: _InvertedIndex,
    eligible: np.ndarray,
    text: int,
    uncovered: np.ndarray,
    repeats: RepeatConfig,
) -> Iterator[int]:
    """Yield earlier texts that could cover more of ``text``. The caller must update ``uncovered`` in place.

    ``eligible`` is a mask of the earlier texts to consider; pruned texts are cleared in place.
    A candidate either contains an uncovered token or spans a short uncovered gap from a token just before it.
    """
    token_ids = index.numbers(text)
    seen = index.earliest(token_ids) < len(eligible)
    runs = _find_candidate_runs(seen[None], token_ids, uncovered, repeats)
    batch_size = 1
    if not runs:
        return
    positions = np.concatenate(
        [np.arange(start, stop) for _, start, stop in sorted(runs)]
    )
    for _, start, stop in runs:
        run_tokens = token_ids[start:stop]
        run_uncovered = uncovered[start:stop]
        probe_mask = run_uncovered.copy()
        for low, high in pairwise(np.flatnonzero(run_start_mask(run_uncovered))[1:]):
            if run_uncovered[low] and high - low <= repeats.longest_gap:
                probe_mask[max(0, low - repeats.longest_gap) : low] = True
        sources = index.of_any(run_tokens[probe_mask])
        chunk_size = max(1, _LOOKUPS_AT_ONCE // len(run_tokens))
        sources = sources[sources < len(eligible)]
        sources = sources[eligible[sources]]
        while len(sources) and run_uncovered.any():
            source_chunk = sources[:chunk_size]
            sources = sources[chunk_size:]
            ranked_runs = _find_candidate_runs(
                index.table(source_chunk, run_tokens),
                run_tokens,
                run_uncovered,
                repeats,
            )
            # The top candidate often covers the whole run. If not, prefilter the rest in increasingly large batches.
            while ranked_runs and run_uncovered.any():
                top_runs, ranked_runs = (
                    ranked_runs[:batch_size],
                    ranked_runs[batch_size:],
                )
                if len(top_runs) > 1:
                    candidates = sorted_unique(
                        source_chunk[[row for row, _, _ in top_runs]]
                    )
                    eligible[candidates] &= index.could_cover(
                        candidates, text, positions, uncovered, repeats
                    )
                for row, low, high in top_runs:
                    if eligible[source_chunk[row]] and run_uncovered[low:high].any():
                        yield source_chunk[row]
                batch_size = max(
                    1,
                    min(
                        _SCREEN_GROWTH * batch_size, _LOOKUPS_AT_ONCE // len(positions)
                    ),
                )


def _earlier_star_members(members: pa.Table) -> list[list[np.ndarray]]:
    """For each member of a cell, return the member indices of every earlier star it also belongs to."""
    centres_by_member, members_by_centre = members["stars"].to_pylist(), defaultdict(
        list
    )
    for member, centres in enumerate(centres_by_member):
        for centre in centres:
            members_by_centre[centre].append(member)
    members_by_centre = {
        centre: np.array(indices) for centre, indices in members_by_centre.items()
    }
    return [
        [members_by_centre[centre] for centre in centres]
        for centres in centres_by_member
    ]


def _find_remaining_passages(
    repeats: RepeatConfig, schema: pa.Schema, members: pa.Table
) -> pa.Table:
    """Compare each ``unsettled`` member with all earlier ones and return the pairs that increase its coverage.

    To avoid redundant work, documents that share several stars are compared only in the first one.
    Documents in the same block share several cells and are compared only in the block's ``home`` cell.
    """
    members = members.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = members["doc_id"].to_numpy()
    shingles = _ShingledTexts(to_utf8_bytes(members["text"]), repeats)
    index = _InvertedIndex(shingles)
    covered = members["covered"].to_pylist()
    rows = []
    shingle_kernel = np.ones(repeats.shingle_words)
    earlier_stars = _earlier_star_members(members)
    blocks = members["block"].to_numpy()
    is_home_cell = members["home"].to_numpy()
    for text in np.flatnonzero(members["unsettled"].to_numpy()):
        tokens = shingles.of_text(text)
        eligible = (blocks != blocks[text]) | is_home_cell[text]
        for star_members in earlier_stars[text]:
            eligible[star_members] = False
        eligible = eligible[: np.searchsorted(ids, ids[text])]
        if not eligible.any():
            continue
        uncovered_words = np.ones(len(tokens) + repeats.shingle_words - 1, bool)
        for span in covered[text] or []:
            uncovered_words[span["first"] : span["last"] + repeats.shingle_words] = (
                False
            )
        uncovered = np.convolve(uncovered_words, shingle_kernel, "valid") > 0
        for source in _iter_candidate_sources(
            index, eligible, text, uncovered, repeats
        ):
            eligible[source] = False
            if any(
                _find_similar_spans(
                    tokens, shingles.of_text(source), repeats, uncovered
                )
            ):
                spans = list(
                    _find_similar_spans(tokens, shingles.of_text(source), repeats)
                )
                rows.append(
                    (
                        ids[text],
                        ids[source],
                        _spans_to_passages(
                            shingles, text, shingles, source, spans, repeats
                        ),
                    )
                )
                for first, last, *_ in spans:
                    uncovered_words[first : last + repeats.shingle_words] = False
                uncovered[:] = np.convolve(uncovered_words, shingle_kernel, "valid") > 0
    return pa.Table.from_batches(
        [pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))]
    )


def _compute_coverage_states(
    pairs: DataFrame, comparisons: DataFrame, bounds: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Return the ``covered`` spans and the ``needs`` threshold of each document in crowded ``stars``.

    ``needs`` is the minimum ``offers`` a source must have to cover more of the text. It is null if
    no passage could cover another word, or if one passage covers the whole text.
    """
    coverage_by_source = comparisons.groupBy("doc_id", "source_doc_id").agg(
        F.bool_and("whole").alias("whole"),
        F.flatten(F.collect_list("covered")).alias("covered"),
    )
    coverage = coverage_by_source.groupBy("doc_id").agg(
        F.bool_or("whole").alias("whole"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("covered")))).alias(
            "covered"
        ),
    )
    stars = (
        pairs.where("crowded")
        .groupBy("doc_id")
        .agg(F.collect_set("other_id").alias("stars"))
    )

    def extend_coverage(end: Column, span: Column) -> Column:
        return F.greatest(
            end, F.when(span["first"] <= end, span["last"] + repeats.shingle_words)
        )

    def has_uncovered_words(region: Column) -> Column:
        covered_end = F.coalesce(
            F.aggregate("covered", region["first"], extend_coverage), region["first"]
        )
        # Regions are merged across texts with the same id, so one text's passages cannot mark them as covered.
        return (F.col("texts") > 1) | (
            covered_end < region["last"] + repeats.shingle_words
        )

    source_threshold = F.when(
        ~F.col("whole").eqNullSafe(True),
        F.array_min(F.filter("regions", has_uncovered_words)["needs"]),
    )
    joined = stars.join(bounds, "doc_id").join(coverage, "doc_id", "left")
    return joined.select(
        "doc_id", "size", "offers", source_threshold.alias("needs"), "covered", "stars"
    )


def _select_star_members(states: DataFrame) -> DataFrame:
    """Select each star's ``unsettled`` members, whose coverage could still grow, and their candidate sources."""
    is_unsettled = F.col("needs").isNotNull()
    states = states.withColumn("first_star", F.array_min("stars"))
    members = states.select(
        F.explode("stars").alias("other_id"),
        "doc_id",
        "size",
        "offers",
        "needs",
        "first_star",
    )
    thresholds = members.where(is_unsettled).groupBy("other_id")
    thresholds = thresholds.agg(
        F.min("needs").alias("least"), F.max("doc_id").alias("latest")
    )
    is_candidate_source = (F.col("offers") >= F.col("least")) & (
        F.col("doc_id") < F.col("latest")
    )
    selected_members = join_summary(members, thresholds, "other_id").where(
        is_unsettled | is_candidate_source
    )
    return selected_members.select(
        "other_id", "doc_id", "size", "first_star", is_unsettled.alias("unsettled")
    )


def _explode_to_block_pairs(members: DataFrame) -> DataFrame:
    """Hash-partition each star's members into blocks and replicate them for every block pair.

    The ``unsettled`` blocks come first, followed by source-only blocks, which need not be paired with each other.
    A star is skipped if all its members have the same earlier ``first_star``, since they are compared there.
    """
    is_redundant = (F.min("first_star") == F.max("first_star")) & (
        F.min("first_star") < F.col("other_id")
    )
    is_unsettled = F.col("unsettled")
    block_fraction = F.greatest(
        F.col("size") / _BLOCK_TOKENS, F.lit(1 / _BLOCK_DOCUMENTS)
    )
    block_counts = members.groupBy("other_id").agg(
        F.ceil(F.sum(F.when(is_unsettled, block_fraction))).alias("outer"),
        F.ceil(F.sum(F.when(is_unsettled, 0).otherwise(block_fraction))).alias("inner"),
        (
            (F.max(F.when(is_unsettled, F.col("doc_id"))) > F.min("doc_id"))
            & ~is_redundant
        ).alias("needed"),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    id_hash = F.xxhash64("doc_id")
    block = F.when(is_unsettled, F.pmod(id_hash, n_outer)).otherwise(
        n_outer + F.pmod(id_hash, n_inner)
    )
    # If a star has only one block, pair it with an empty block.
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_unsettled, F.greatest(n_outer + n_inner, F.lit(2))).otherwise(n_outer)
        - 1,
    )
    replicated = join_summary(
        members, block_counts.where("needed"), "other_id"
    ).withColumn("partner", F.explode(partner_blocks))
    cell_cols = F.least(block, "partner").alias("first_block"), F.greatest(
        block, "partner"
    ).alias("second_block")
    block_cols = block.alias("block"), (
        F.col("partner") == F.when(block == 0, 1).otherwise(0)
    ).alias("home")
    return replicated.where(F.col("partner") != block).select(
        "other_id", *cell_cols, *block_cols, "doc_id", "size", "unsettled"
    )


def _compare_in_cells(
    cells: DataFrame, texts: DataFrame, states: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Return ``doc_id, source_doc_id, passages`` for pairs within each cell that cover words not yet ``covered``."""
    earlier_stars = F.filter("stars", lambda centre: centre < F.col("other_id"))
    with_states = cells.join(
        states.select("doc_id", "covered", "stars"), "doc_id"
    ).withColumn("stars", earlier_stars)
    members = texts.withColumn("content", F.xxhash64("text")).join(
        with_states.hint("shuffle_hash"), "doc_id"
    )
    members = members.withColumn(
        "covered", F.filter("covered", lambda span: span["content"] == F.col("content"))
    )
    schema = StructType.fromDDL(_FOUND)
    find_passages = partial(_find_remaining_passages, repeats, to_arrow_schema(schema))
    return (
        repartition_by_key(members, *_CELL)
        .groupBy(*_CELL)
        .applyInArrow(lambda cell: find_passages(cell), schema)
    )


def _split_into_passes(
    workload: DataFrame,
    keys: list[str],
    ids: list[str],
    texts: DataFrame,
    tokens_per_pass: int,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Hash-partition ``workload`` by ``keys`` into chunks of about ``tokens_per_pass``, each with the texts for its ``ids``."""
    n_passes = max(
        1, math.ceil((workload.agg(F.sum("size")).first()[0] or 0) / tokens_per_pass)
    )
    for pass_index in range(n_passes):
        chunk = workload.where(F.pmod(F.xxhash64(*keys), F.lit(n_passes)) == pass_index)
        yield chunk, bloom_semi_join(
            texts, chunk.select(F.explode(F.array(*ids)).alias("doc_id")), "doc_id"
        )


def _pass_tokens(bounds: DataFrame) -> int:
    return max(_SMALLEST_PASS_TOKENS, bounds.agg(F.sum("size")).first()[0] or 0)


def find_repeated_passages(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Find passages duplicated from a document with a smaller id, with one row per passage and source.

    Returns ``doc_id, source_doc_id, start, stop, source_start, source_stop, n_words, similarity``.
    Spans are zero-based, half-open code point ranges. Words are split on ASCII whitespace, with
    A-Z lower-cased, and texts are never truncated. If a passage has many sources, enough of them
    are reported to cover all its duplicated words.

    Null, empty and short texts have no passages, and duplicates within one document are not reported.
    Length and similarity thresholds are inclusive. Rows with a null id are dropped, and
    duplicate rows count once. Empty input returns an empty DataFrame.
    """
    texts = select_texts_with_id(docs)
    with releasing_shuffles(docs.sparkSession), Scratch(
        docs.sparkSession, "passage-pairs"
    ) as scratch:
        buckets = _bucket_count(texts)
        match_params = (
            repeats.shingle_words,
            repeats.min_tokens,
            repeats.percent,
            repeats.longest_gap,
        )
        pairs = scratch.store(_find_collisions(texts, repeats, scratch.store, buckets))
        bounds = scratch.store(passage_bounds(texts, *match_params, buckets))
        tokens_per_pass = _pass_tokens(bounds)

        def run_in_passes(
            compare: Callable, workload: DataFrame, keys: list[str], ids: list[str]
        ) -> DataFrame:
            passes = _split_into_passes(
                scratch.store(workload), keys, ids, texts, tokens_per_pass
            )
            return reduce(
                DataFrame.union,
                (scratch.store(compare(*inputs, repeats=repeats)) for inputs in passes),
            )

        compare_pairs = partial(_compare, copy_later=F.col("later_is_shorter"))
        comparisons = run_in_passes(
            compare_pairs,
            _filter_candidate_pairs(pairs, bounds),
            ["doc_id"],
            ["doc_id", "other_id"],
        )
        states = scratch.store(
            _compute_coverage_states(pairs, comparisons, bounds, repeats)
        )
        cells = _explode_to_block_pairs(scratch.store(_select_star_members(states)))
        cell_matches = run_in_passes(
            partial(_compare_in_cells, states=states), cells, _CELL, ["doc_id"]
        )
        matches = comparisons.select(cell_matches.columns).union(cell_matches)
        return materialize(
            matches.select("doc_id", "source_doc_id", F.inline("passages")).distinct(),
            "passages",
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the ``start, stop`` spans in ``passages`` from ``text``, keeping each passage in its earliest document.

    Spans may overlap. All rows and other columns are preserved, and null text stays null.
    ``docs`` is scanned twice to avoid shuffling documents with nothing to remove.
    """
    spans = passages.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")
    )
    # Cast the join key, since equal ids only hash to the same value if their types match.
    rows = docs.select(
        F.col("doc_id").try_cast(spans.schema[0].dataType).alias("doc_id"),
        F.struct("*").alias("row"),
    )
    # A sort-merge join would sort the texts and spill them to disk a second time.
    candidate_rows = bloom_semi_join(rows, passages, "doc_id").join(
        spans.hint("shuffle_hash"), "doc_id", "left"
    )

    @F.udf("string", useArrow=True)
    def remove_spans(text: str | None, sorted_spans: list | None) -> str | None:
        if text is None:
            return None
        segments, cursor = [], 0
        for start, stop in sorted_spans:
            segments.append(text[cursor:start])
            cursor = max(cursor, stop)
        return "".join(segments) + text[cursor:]

    text_to_clean = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    cleaned_text = F.coalesce(remove_spans(text_to_clean, "spans"), "row.text")
    cleaned_rows = candidate_rows.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    )
    return cleaned_rows.select("row.*").union(
        bloom_anti_join(rows, passages, "doc_id").select("row.*")
    )
