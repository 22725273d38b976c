"""Vectorized tokenization and shingling of text batches, operating directly on UTF-8 bytes."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from gaugeline.llm.arrays import lengths_to_offsets, mix64, sorted_unique

SHINGLE_WORDS = 5

_SPACE = 0x20
_CHUNK_BYTES = 8
_LONG_WORD_BYTES = 64
_CHUNK_MASKS = np.array([256**size - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Word characters: anything except ASCII whitespace (NON_SPACE), or letters, digits and non-ASCII (ALPHANUMERIC).
NON_SPACE = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class TokenizedTexts:
    """A batch of texts split into words, with A-Z lowercased and words indexed across the whole batch.

    Text ``i`` covers the word indices from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.joined = b"\n".join([b"", *texts, b"\n" * _CHUNK_BYTES])
        self._folded = np.frombuffer(self.joined.translate(translation_table), np.uint8)
        is_word_byte = self._folded != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.stops = boundaries[1::2].copy()
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self._text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))

    def character_span(self, text: bytes, first: int, last: int) -> tuple[int, int]:
        """Return the half-open code point range of words ``first`` through ``last`` in their source ``text``."""
        text_start = self._text_starts[self.text_of(first)]
        start = self.starts[first] - text_start
        stop = self.stops[last] - text_start
        char_start = len(text[:start].decode(errors="replace"))
        return char_start, char_start + len(text[start:stop].decode(errors="replace"))

    def spellings(self) -> pa.Array:
        """Return the normalized words as an Arrow binary array."""
        offsets = lengths_to_offsets(self.stops - self.starts)
        content = self._folded[self._folded != _SPACE]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(content)],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across processes."""
        lengths = self.stops - self.starts
        chunk_view = np.ndarray(
            len(self._folded) - _CHUNK_BYTES + 1, "<u8", self._folded, strides=(1,)
        )

        def read_chunks(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            size = np.minimum(lengths[word_indices] - offset, _CHUNK_BYTES)
            return chunk_view[self.starts[word_indices] + offset] & _CHUNK_MASKS[size]

        hashes = mix64(
            read_chunks(slice(None), 0) + lengths.astype(np.uint64) * _GOLDEN_RATIO
        )
        pending = np.flatnonzero(lengths > _CHUNK_BYTES)
        for offset in range(_CHUNK_BYTES, _LONG_WORD_BYTES, _CHUNK_BYTES):
            hashes[pending] = mix64(hashes[pending] + read_chunks(pending, offset))
            pending = pending[lengths[pending] > offset + _CHUNK_BYTES]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._folded[self.starts[index] : self.stops[index]]
            )
        return hashes

    def shingles(self, width: int = SHINGLE_WORDS) -> np.ndarray:
        """Return the hash of the ``width``-word shingle starting at each word, truncated at the end of its text."""
        hashes = np.pad(self.hashes(), (0, width))
        remaining = self.remaining()
        combined = np.zeros(len(self), np.uint64)
        for offset in range(width):
            combined *= _GOLDEN_RATIO
            combined += hashes[offset : offset + len(self)] * (remaining > offset)
        return mix64(combined)


def shingle_sets(
    texts: Sequence[bytes], width: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text of 1 to ``width - 1`` words yields one hash."""
    tokenized = TokenizedTexts(texts, NON_SPACE)
    shingles = tokenized.shingles(width)
    return [
        sorted_unique(shingles[start : min(stop, max(start + 1, stop - width + 1))])
        for start, stop in pairwise(tokenized.bounds.tolist())
    ]
