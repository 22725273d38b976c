"""Compact windows: all long subsequences of a text, grouped by their min-hash (Peng, Wang and Deng, 2023).

A text of n tokens has n^2 / 2 subsequences, but those of t or more tokens have only about 2n / t
distinct min-hashes. The nodes of the Cartesian tree over the token hashes enumerate them.
"""

from dataclasses import dataclass

import numpy as np

from gaugeline.llm.arrays import mix64, sorted_unique

_HALF_BITS = np.uint64(32)
# Break hash ties by position times this odd constant, which keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


@dataclass(frozen=True)
class Windows:
    """Compact windows. Every subsequence of ``[start, stop)`` containing ``centre`` has its min-hash at that token."""

    starts: np.ndarray
    centres: np.ndarray
    stops: np.ndarray


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_length: int
) -> Windows:
    """Return the windows of at least ``min_length`` tokens in each text ``[start, stop)``, sorted by centre.

    The Cartesian trees of all texts are built together top-down, one level per iteration: a range's
    minimum is its node, and the subranges on either side are its children.
    """
    tie_breakers = np.arange(len(hashes) + 1, dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    keys = np.append(hashes, np.uint64(0)) >> _HALF_BITS << _HALF_BITS | tie_breakers
    spans = np.column_stack([starts, stops])
    levels = [np.empty((0, 3), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= min_length]):
        min_keys = np.minimum.reduceat(keys, spans.ravel())[::2]
        centres = (
            min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        levels.append(np.column_stack([spans[:, 0], centres, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], centres, centres + 1, spans[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(levels)
    return Windows(*nodes[np.argsort(nodes[:, 1])].T)


def band_signatures(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int, seeds: range
) -> tuple[np.ndarray, np.ndarray]:
    """Group the subsequences of ``length`` tokens by their combined min-hashes across all ``seeds``.

    For each hash function, the windows partition the subsequence start offsets into intervals.
    Intersecting the intervals of all hash functions gives the groups. Returns each group's signature
    and first start offset.
    """
    intervals = []
    for multiplier in mix64(np.array(seeds, np.uint64) + np.uint64(1)) | np.uint64(1):
        windows = compact_windows(tokens * multiplier, starts, stops, length)
        intervals.append(
            (np.maximum(windows.starts, windows.centres - length + 1), windows.centres)
        )
    group_starts = sorted_unique(
        np.concatenate([interval_starts for interval_starts, _ in intervals])
    )
    signatures = np.full(len(group_starts), seeds.start, np.uint64)
    for interval_starts, centres in intervals:
        interval_indices = np.searchsorted(interval_starts, group_starts, "right") - 1
        signatures = mix64(signatures + tokens[centres[interval_indices]])
    return signatures.view(np.int64), group_starts
