"""Detect licences in documents using the Dice coefficient between document and template word bigrams.

A licence may cover a whole text or a single sentence, so each text is first reduced to candidate
segments that are dense in template bigrams. A size filter then prunes most templates per segment:
a Dice coefficient of t requires the two set sizes to be within a factor of (2 - t) / t. The
templates ship with the job's code, and the corpus is not shuffled.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import sorted_unique
from gaugeline.llm.batches import map_texts
from gaugeline.llm.license_templates import COMMON_TEMPLATES, Template
from gaugeline.llm.words import ALPHANUMERIC, TokenizedTexts

MIN_DICE = 0.85

_MAX_GAP = 12
_FILTER_BITS = 18
_TOLERANCE = 1e-9
# Typographic marks and spelling variants to normalise. Replacements have the same byte length to preserve offsets.
_REPLACEMENTS = {
    **{mark.encode(): b" " * len(mark.encode()) for mark in "“”‘’–—© "},
    b"icence": b"icense",
    b"ICENCE": b"ICENSE",
}


class _Match(NamedTuple):
    template: int
    dice: float
    shared: int
    first: int
    last: int


def _normalise_text(text: bytes) -> bytes:
    for variant, replacement in _REPLACEMENTS.items():
        text = text.replace(variant, replacement)
    return text


class _TemplateMatcher:
    """Match texts against licence templates using a template-by-bigram membership matrix."""

    def __init__(self, templates: Sequence[Template], min_dice: float):
        words = TokenizedTexts(
            [_normalise_text(template.text.encode()) for template in templates],
            ALPHANUMERIC,
        )
        if not templates or np.diff(words.bounds).min() < 2:
            raise ValueError("give one or more templates, each of two or more words")
        positions = np.flatnonzero(words.remaining() > 1)
        bigrams = words.shingles(2)[positions]
        self._names = [template.license for template in templates]
        self._min_dice = min_dice - _TOLERANCE
        self._bigrams = sorted_unique(bigrams)
        # The last column represents all out-of-vocabulary bigrams.
        self._holds = np.zeros((len(templates), len(self._bigrams) + 1), bool)
        self._holds[
            words.text_of(positions), np.searchsorted(self._bigrams, bigrams)
        ] = True
        self._sizes = self._holds.sum(axis=1)
        self._fewest = self._sizes * self._min_dice / (2 - self._min_dice)
        self._most = self._sizes * (2 - self._min_dice) / self._min_dice

    def _numbers(self, bigrams: np.ndarray) -> np.ndarray:
        """Return each bigram's column index. A prefilter on the leading hash bits avoids most binary searches."""
        shift = np.uint64(64 - _FILTER_BITS)
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[self._bigrams >> shift] = True
        positions = np.flatnonzero(prefilter[(bigrams >> shift).view(np.int64)])
        insertion_points = np.searchsorted(self._bigrams, bigrams[positions])
        found = self._bigrams.take(insertion_points, mode="clip") == bigrams[positions]
        bigram_ids = np.full(len(bigrams), len(self._bigrams))
        bigram_ids[positions[found]] = insertion_points[found]
        return bigram_ids

    def _matches(self, bigrams: np.ndarray, bigram_ids: np.ndarray) -> Iterator[_Match]:
        """Yield each template's best span in a segment, if it meets the size bounds and the Dice threshold."""
        candidates = np.flatnonzero(self._fewest <= len(bigrams))
        overlap_counts = self._holds[np.ix_(candidates, sorted_unique(bigram_ids))].sum(
            axis=1
        )
        _, inverse, counts = np.unique(bigrams, return_inverse=True, return_counts=True)
        for template in candidates[overlap_counts >= self._fewest[candidates]]:
            hits = self._holds[template, bigram_ids]
            # Dice >= t exactly when 2 * shared - t * size reaches a constant, so find the maximum-sum subarray.
            # Divide by the frequency because a repeated bigram counts only once in the set.
            gain = np.concatenate(
                [[0], np.cumsum((2 * hits - self._min_dice) / counts[inverse])]
            )
            stop = np.argmax(gain - np.minimum.accumulate(gain))
            start = np.argmin(gain[:stop])
            size = len(sorted_unique(bigrams[start:stop]))
            if self._fewest[template] <= size <= self._most[template]:
                shared = len(sorted_unique(bigram_ids[start:stop][hits[start:stop]]))
                if (
                    dice := 2 * shared / (size + self._sizes[template])
                ) >= self._min_dice:
                    yield _Match(template, dice, shared, start, stop)

    def scan(self, texts: list[bytes]) -> list[list[tuple]]:
        words = TokenizedTexts(list(map(_normalise_text, texts)), ALPHANUMERIC)
        bigrams = words.shingles(2)
        bigram_ids = self._numbers(bigrams)
        hit_positions = np.flatnonzero(bigram_ids < len(self._bigrams))
        is_boundary = (np.diff(hit_positions) > _MAX_GAP) | (
            np.diff(words.text_of(hit_positions)) > 0
        )
        bounds = np.concatenate(
            [[0], np.flatnonzero(is_boundary) + 1, [len(hit_positions)]]
        )

        matches_by_text: list[list[tuple]] = [[] for _ in texts]
        for segment_index in np.flatnonzero(np.diff(bounds) >= self._fewest.min()):
            segment = slice(
                hit_positions[bounds[segment_index]],
                hit_positions[bounds[segment_index + 1] - 1] + 1,
            )
            text_index = words.text_of(segment.start)
            for match in _drop_overlapping_matches(
                self._matches(bigrams[segment], bigram_ids[segment])
            ):
                span = words.character_span(
                    texts[text_index],
                    segment.start + match.first,
                    segment.start + match.last,
                )
                matches_by_text[text_index].append(
                    (self._names[match.template], match.dice, *span)
                )
        return matches_by_text


def _drop_overlapping_matches(matches: Iterator[_Match]) -> list[_Match]:
    """Resolve overlapping matches by keeping the one with the highest ``shared * dice`` score."""
    selected: list[_Match] = []
    for match in sorted(
        matches, key=lambda match: (-match.shared * match.dice, match.template)
    ):
        if all(
            match.last < other.first or other.last < match.first for other in selected
        ):
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add a ``licenses`` column with the ``license, dice, start, stop`` of each match in the full ``text``, in order.

    Matching ignores case, punctuation, line breaks, typographic quotes and the spelling of "licence".
    Spans are 0-based, half-open ranges of code points.

    A null or empty text has no matches. The ``min_dice`` threshold is inclusive, and ties go to the
    earlier template. Rows are scanned independently, so duplicate rows and null ids are preserved,
    and empty input produces empty output.
    """
    if not 0.01 <= min_dice <= 1:
        raise ValueError(f"min_dice must be from 0.01 to 1, not {min_dice!r}")
    result_type = (
        "array<struct<license string, dice double, start bigint, stop bigint>>"
    )
    return docs.withColumn(
        "licenses",
        map_texts(
            F.col("text"), _TemplateMatcher(templates, min_dice).scan, result_type
        ),
    )
