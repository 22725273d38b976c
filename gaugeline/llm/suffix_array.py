"""A word-level suffix array for one corpus shard."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.llm.arrays import run_start_mask
from gaugeline.llm.words import ALPHANUMERIC, TokenizedTexts

UNKNOWN = -1


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes in ascending order by prefix doubling and return their offsets. The last symbol must be unique.

    Each pass sorts only the suffixes that are still tied, so it is cheap unless the text is repetitive.
    """
    order = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int64)
    tied = order.copy()
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_first = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_first)
        still_tied = ~(is_first & np.roll(is_first, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class SuffixArray:
    """A suffix array over texts that are dictionary-encoded into one sequence of word ids.

    Each text ends with a unique sentinel, so matches cannot cross text boundaries.
    """

    def __init__(self, texts: Sequence[bytes]):
        words = TokenizedTexts(texts, ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        sentinels = len(self._vocabulary) + np.arange(len(texts))
        self.symbols = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], sentinels
        )
        self.text_starts = words.bounds[:-1] + np.arange(len(texts))
        self.word_counts = np.diff(words.bounds)
        self.suffixes = sort_suffixes(self.symbols)

    def symbols_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's id in this shard's vocabulary, or ``UNKNOWN`` if it is absent."""
        return pc.index_in(words, self._vocabulary).fill_null(UNKNOWN).to_numpy()

    def search(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each ``query[start : start + length]``, return the half-open range of ``suffixes`` with that prefix."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        active, depth = np.arange(len(starts)), 0
        while len(
            active := active[(lengths[active] > depth) & (low[active] < high[active])]
        ):
            targets = query[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
            depth += 1
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for each target's lower bound among suffixes that share their first ``depth`` symbols."""
        active = np.arange(len(targets))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            below_target = self.symbols[self.suffixes[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
        return low
