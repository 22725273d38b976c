"""Find candidate regions for repeated passages using corpus-wide token recurrence.

A token's first occurrence cannot match an earlier text, and its last cannot match a later one. The
``percent`` similarity threshold therefore limits the number of first occurrences in a passage and of
last occurrences in its source. This prunes most texts without pairwise comparison. There are no false
negatives, because uncertain tokens are treated as recurring. Each token is shuffled once, or twice if it recurs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    slice_by_size,
    sorted_unique,
)
from gaugeline.llm.batches import BATCH_BYTES, iter_text_batches
from gaugeline.llm.words import NON_SPACE, TokenizedTexts

BUCKET_TEXT_BYTES = 2**24

_OCCURRENCE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("token", "<u4"), ("place", "<u4"), ("marks", "u1")]
)
# Bit flags: the token also occurs earlier (_EARLIER), later (_LATER), or less than one passage length
# earlier (_ECHO). _END flags the last token of a text.
_EARLIER, _LATER, _ECHO, _END = 1, 2, 4, 8
_COMMON_TOKEN_THRESHOLD = 8
_POSITION_BITS = 32
_SENTINEL_DISTANCE = 2**38
_PACK_SCHEMA = "bucket bigint, occurrences binary"
_BOUNDS_SCHEMA = (
    "doc_id bigint, texts bigint, size bigint, offers bigint, "
    "regions array<struct<first bigint, last bigint, needs bigint>>"
)


def _argsort_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of 32-bit tokens and a mask of first occurrences in sorted order."""
    keys = np.sort(
        tokens.astype(np.uint64) << np.uint64(32)
        | np.arange(len(tokens), dtype=np.uint64)
    )
    return keys.astype(np.uint32).astype(np.int64), run_start_mask(
        keys >> np.uint64(32)
    )


def _bucket_by_id(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return mix64(doc_ids.astype(np.uint64)).astype(np.uint32) % np.uint32(buckets)


def _pack_occurrences(
    occurrences: np.ndarray, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialize occurrences into one row per bucket. Records are byte-transposed for much better compression."""
    sizes = np.bincount(bucket_ids)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    records = occurrences.view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize)
    offsets = lengths_to_offsets(sizes)
    packs = [
        records.take(order[offsets[n] : offsets[n + 1]], axis=0).T.tobytes()
        for n in np.flatnonzero(sizes)
    ]
    return pa.record_batch(
        [np.flatnonzero(sizes), pa.array(packs, pa.binary())], ["bucket", "occurrences"]
    )


def _unpack_occurrences(packs: pa.Table) -> np.ndarray:
    buffers = [
        np.frombuffer(pack.as_buffer(), np.uint8) for pack in packs["occurrences"]
    ]
    records = [
        np.ascontiguousarray(buffer.reshape(_OCCURRENCE_DTYPE.itemsize, -1).T).ravel()
        for buffer in buffers
    ]
    return np.concatenate(records).view(_OCCURRENCE_DTYPE)


def _extract_occurrences(
    doc_ids: np.ndarray, texts: list[bytes], width: int, length: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token occurrences in a batch of texts and their bucket ids.

    A token that is frequent within the batch is treated as recurring everywhere. To avoid task skew,
    one representative occurrence goes to the token's bucket and the rest are bucketed by document id.
    """
    words = TokenizedTexts(texts, NON_SPACE)
    sizes = np.maximum(np.diff(words.bounds) - width + 1, 0)
    hashes = words.shingles(width)[concat_ranges(words.bounds[:-1], sizes)]
    tokens = hashes.astype(np.uint32)
    flags = np.zeros(len(hashes), np.uint8)
    order, is_first = _argsort_tokens(tokens)
    counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
    is_common = np.repeat(counts > _COMMON_TOKEN_THRESHOLD, counts)
    flags[order[is_common]], rebucket_idx = (
        _EARLIER | _LATER,
        order[is_common & ~is_first],
    )
    flags[order[1:][~is_first[1:] & (np.diff(order) < length)]] |= _ECHO
    flags[np.cumsum(sizes)[sizes > 0] - 1] |= _END
    occurrences = np.empty(len(hashes), _OCCURRENCE_DTYPE)
    occurrences["doc_id"], occurrences["place"] = np.repeat(
        doc_ids, sizes
    ), concat_ranges(np.zeros_like(sizes), sizes)
    occurrences["token"], occurrences["marks"] = tokens, flags
    bucket_ids = (hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(buckets)
    bucket_ids[rebucket_idx] = _bucket_by_id(
        occurrences["doc_id"][rebucket_idx], buckets
    )
    return occurrences, bucket_ids


def _pack_tokens(
    width: int, length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for texts in iter_text_batches([batch["text"]], BUCKET_TEXT_BYTES):
            chunks = slice_by_size(list(map(len, texts)), BATCH_BYTES)
            extracted = (
                _extract_occurrences(
                    doc_ids[chunk], texts[chunk], width, length, buckets
                )
                for chunk in chunks
            )
            yield _pack_occurrences(
                *map(
                    np.concatenate,
                    zip(
                        *(
                            (rows.view(np.uint8), bucket_ids)
                            for rows, bucket_ids in extracted
                        )
                    ),
                )
            )
            doc_ids = doc_ids[len(texts) :]


def _mark_recurring(buckets: int, packs: pa.Table) -> pa.Table:
    """Flag the recurring tokens in a bucket and rebucket the flagged occurrences by document id."""
    occurrences = _unpack_occurrences(packs)
    doc_order = np.argsort(occurrences["doc_id"], kind="stable")
    order, is_first = _argsort_tokens(occurrences["token"][doc_order])
    order = doc_order[order]
    is_last = np.roll(is_first, -1)
    flags = occurrences["marks"].copy()
    token_group = np.cumsum(is_first) - 1
    is_common = np.zeros(len(occurrences), bool)
    is_common[token_group[flags[order] & _EARLIER > 0]] = True
    flags[order[is_common[token_group] | ~is_first]] |= _EARLIER
    flags[order[is_common[token_group] | ~is_last]] |= _LATER
    occurrences["marks"] = flags
    flagged = occurrences.take(np.flatnonzero(flags))
    flagged["token"] = 0
    return pa.Table.from_batches(
        [_pack_occurrences(flagged, _bucket_by_id(flagged["doc_id"], buckets))]
    )


def _find_dense_span_ends(
    positions: np.ndarray, percent: int, longest_gap: int
) -> np.ndarray:
    """For each sorted position, return the last index of the longest span from it with density >= ``percent``."""
    deltas = np.diff(positions, prepend=positions[:1])
    deficit = np.cumsum(
        np.where(deltas - 1 > longest_gap, _SENTINEL_DISTANCE, percent * deltas - 100)
    )
    suffix_min = np.minimum.accumulate(deficit[::-1])[::-1]
    return np.searchsorted(suffix_min, deficit + 100 - percent, "right") - 1


def _find_candidate_regions(
    positions: np.ndarray,
    local_repeats: np.ndarray,
    length: int,
    percent: int,
    longest_gap: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate region's first and last position, and the minimum token overlap for a passage in it."""
    span_ends = _find_dense_span_ends(positions, percent, longest_gap)
    span_starts = np.flatnonzero(positions[span_ends] - positions + 1 >= length)
    running_max_end = np.maximum.accumulate(span_ends[span_starts])
    is_region_start = span_starts > np.append(-1, running_max_end)[:-1]
    region_starts = positions[span_starts[is_region_start]]
    region_ends = positions[running_max_end[np.roll(is_region_start, -1)]]
    region_idx = np.searchsorted(region_ends, local_repeats)
    max_repeats = np.zeros(len(region_starts), np.int64)
    in_region = np.searchsorted(region_starts, local_repeats, "right") > region_idx
    window_counts = np.searchsorted(local_repeats, local_repeats + length) - np.arange(
        len(local_repeats)
    )
    np.maximum.at(max_repeats, region_idx[in_region], window_counts[in_region])
    return (
        region_starts,
        region_ends,
        np.maximum(1, -(percent * (max_repeats - length) // 100)),
    )


def _compute_bucket_bounds(
    length: int, percent: int, longest_gap: int, packs: pa.Table
) -> pa.Table:
    occurrences = _unpack_occurrences(packs)
    doc_ids = pa.array(occurrences["doc_id"]).dictionary_encode()
    flags = occurrences["marks"].copy()
    doc_idx = doc_ids.indices.to_numpy().astype(np.int64)
    num_docs = len(doc_ids.dictionary)
    positions = doc_idx << _POSITION_BITS | occurrences["place"]
    is_end = flags & _END > 0
    seen_earlier, seen_later, local_repeats = (
        sorted_unique(positions[flags & flag > 0]) for flag in (_EARLIER, _LATER, _ECHO)
    )
    sizes, max_overlap = np.zeros((2, num_docs), np.int64)
    np.add.at(sizes, doc_idx[is_end], occurrences["place"][is_end] + 1)
    span_token_counts = (
        _find_dense_span_ends(seen_later, percent, 2 ** (_POSITION_BITS - 1))
        - np.arange(len(seen_later))
        + 1
    )
    np.maximum.at(max_overlap, seen_later >> _POSITION_BITS, span_token_counts)
    region_starts, region_ends, min_overlap = _find_candidate_regions(
        seen_earlier, local_repeats, length, percent, longest_gap
    )
    fields = [
        region_starts % 2**_POSITION_BITS,
        region_ends % 2**_POSITION_BITS,
        min_overlap,
    ]
    offsets = np.searchsorted(
        region_starts >> _POSITION_BITS, np.arange(num_docs + 1)
    ).astype(np.int32)
    regions = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["first", "last", "needs"])
    )
    columns = [
        doc_ids.dictionary,
        np.bincount(doc_idx[is_end], minlength=num_docs),
        sizes,
        max_overlap,
        regions,
    ]
    return pa.table(columns, ["doc_id", "texts", "size", "offers", "regions"])


def passage_bounds(
    texts: DataFrame,
    width: int,
    length: int,
    percent: int,
    longest_gap: int,
    buckets: int,
) -> DataFrame:
    """Compute candidate regions and overlap bounds for each ``doc_id`` that has shingles of ``width`` words.

    In the result, ``texts`` is the number of texts with that id and ``size`` is their total token count.

    Every repeated passage of at least ``length`` tokens, with at most ``longest_gap`` consecutive new tokens,
    lies between the ``first`` and ``last`` token of one of the ``regions``. The number of distinct tokens it
    shares with its source is bounded below by the region's ``needs`` and above by the source's ``offers``.
    """
    mark_recurring = partial(_mark_recurring, buckets)
    compute_bounds = partial(_compute_bucket_bounds, length, percent, longest_gap)
    by_token = texts.mapInArrow(
        partial(_pack_tokens, width, length, buckets), _PACK_SCHEMA
    ).groupBy("bucket")
    by_doc = by_token.applyInArrow(
        lambda packs: mark_recurring(packs), _PACK_SCHEMA
    ).groupBy("bucket")
    return by_doc.applyInArrow(lambda packs: compute_bounds(packs), _BOUNDS_SCHEMA)
