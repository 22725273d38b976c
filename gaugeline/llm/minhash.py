"""MinHash signatures using one-permutation hashing with optimal densification (Shrivastava, 2017)."""

import numpy as np

from gaugeline.llm.arrays import run_start_mask, mix64

_HALF_BITS = np.uint64(32)


def minhash_signatures(hash_sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return a signature of ``n_bins`` values for each sorted set of 64-bit hashes, or zeros for an empty set.

    The hash range is split into equal bins, and each bin keeps its minimum hash. Each empty bin probes
    the others in its own random order, the same for every set, and copies the first non-empty one.
    Two signatures agree in a bin with probability equal to the Jaccard similarity of their sets.
    """
    probe_order = mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )
    np.fill_diagonal(probe_order, 0)
    # Row j packs each bin's priority for probing bin j into the high 32 bits, and j into the low 32 bits.
    probe_keys = probe_order << _HALF_BITS | np.arange(n_bins, dtype=np.uint64)[:, None]
    signatures = np.zeros((len(hash_sets), n_bins), np.uint64)
    for signature, hashes in zip(signatures, hash_sets, strict=True):
        if len(hashes):
            bin_indices = (
                (hashes >> _HALF_BITS) * np.uint64(n_bins) >> _HALF_BITS
            ).astype(np.int64)
            is_bin_min = run_start_mask(bin_indices)
            filled_bins = bin_indices[is_bin_min]
            signature[filled_bins] = hashes[is_bin_min]
            signature[:] = signature[
                probe_keys[filled_bins].min(axis=0).astype(np.uint32)
            ]
    return signatures


def band_keys(hash_sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Return one LSH bucket key per band for each set. Sets share a key if their signatures agree on the band's ``rows``."""
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(hash_sets), 1))
    for values in np.split(minhash_signatures(hash_sets, bands * rows), rows, axis=1):
        keys = mix64(keys + values)
    return keys.view(np.int64)
