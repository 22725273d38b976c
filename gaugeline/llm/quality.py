"""Score document quality by classifying each line as good or bad.

A linear-chain conditional random field (CRF) uses the shape features of each line and its adjacent
lines. A document's score is the length-weighted mean of its lines' probabilities of being good.
Scores depend only on the text, and scoring requires no shuffle.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import run_start_mask, sorted_unique
from gaugeline.llm.batches import map_texts
from gaugeline.llm.crf import ChainModel, fit_chain_model
from gaugeline.llm.sampling import bounded_sample
from gaugeline.llm.words import NON_SPACE, TokenizedTexts

MIN_QUALITY_SCORE = 0.7
SAMPLE_DOCUMENTS = 4_000
SAMPLE_LINES = 50_000

# Character classes. Any byte not listed in a class is treated as a symbol.
_LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SPACE, _SYMBOL = range(7)
_CHAR_CLASSES = {
    _LOWER: string.ascii_lowercase.encode() + bytes(range(128, 256)),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _STOP: b".?",
    _PUNCTUATION: b",;:'\"()-",
    _SPACE: string.whitespace.encode(),
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class in _CHAR_CLASSES
            if byte in _CHAR_CLASSES[char_class]
        ),
        _SYMBOL,
    )
    for byte in range(256)
)

_SHORT_WORD_BYTES = 3
# Smooth ratios as if each line had this many extra plain words, so very short lines are weak evidence.
_PRIOR_WORDS = 2
_CHAIN_LINES = 32


@dataclass(frozen=True)
class LineFeatures:
    """Feature rows and byte lengths of non-blank lines, with the row offsets of each text."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def _line_shape_features(
    words: TokenizedTexts,
    word_to_line: np.ndarray,
    first_word: np.ndarray,
    last_word: np.ndarray,
) -> np.ndarray:
    char_classes = np.frombuffer(words.joined.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    hashes = words.hashes()
    word_lengths = words.stops - words.starts
    word_counts = last_word - first_word + 1
    leading_class = char_classes[words.starts]
    trailing_class = char_classes[words.stops - 1]
    line_bytes = np.bincount(word_to_line, word_lengths, len(first_word))

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line[mask], minlength=len(first_word)) / (
            word_counts + _PRIOR_WORDS
        )

    def byte_ratio(char_class: int) -> np.ndarray:
        positions = np.flatnonzero(char_classes == char_class)
        class_counts = np.searchsorted(
            positions, words.stops[last_word]
        ) - np.searchsorted(positions, words.starts[first_word])
        return class_counts / line_bytes * word_counts / (word_counts + _PRIOR_WORDS)

    shift = np.uint64(32)
    line_word_keys = word_to_line.astype(np.uint64) << shift | hashes >> shift
    distinct_counts = np.bincount(
        (sorted_unique(line_word_keys) >> shift).astype(np.int64),
        minlength=len(first_word),
    )
    return np.column_stack(
        [
            np.log1p(word_counts) / 4,
            np.log(line_bytes / word_counts) / 2,
            *map(byte_ratio, (_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL)),
            word_ratio(leading_class == _UPPER),
            word_ratio(leading_class == _SYMBOL),
            word_ratio(trailing_class == _SYMBOL),
            word_ratio(trailing_class == _STOP),
            word_ratio((word_lengths <= _SHORT_WORD_BYTES) & (leading_class == _LOWER)),
            word_ratio(~run_start_mask(line_word_keys)),
            (word_counts - distinct_counts) / (word_counts + _PRIOR_WORDS),
            leading_class[first_word] == _UPPER,
            trailing_class[last_word] == _STOP,
        ]
    )


def extract_line_features(texts: list[bytes]) -> LineFeatures:
    """Extract shape features for each line and its neighbours, with flags for missing neighbours.

    A missing neighbour's features default to the line's own. The line's shape features are also
    included scaled by its log length, because longer lines are stronger evidence.
    """
    words = TokenizedTexts(texts, NON_SPACE)
    word_after_newline = np.searchsorted(
        words.starts, np.flatnonzero(np.frombuffer(words.joined, np.uint8) == ord("\n"))
    )
    line_bounds = word_after_newline[run_start_mask(word_after_newline)]
    first_word = line_bounds[:-1]
    last_word = line_bounds[1:] - 1
    line_idx = np.arange(len(line_bounds) - 1)
    shapes = _line_shape_features(
        words, np.repeat(line_idx, np.diff(line_bounds)), first_word, last_word
    )
    bounds = np.searchsorted(first_word, words.bounds)
    text_idx = words.text_of(first_word)
    prev_idx = np.maximum(line_idx - 1, bounds[text_idx])
    next_idx = np.minimum(line_idx + 1, bounds[text_idx + 1] - 1)
    base_features = [
        np.ones(len(line_idx)),
        shapes,
        shapes * np.log1p(np.diff(line_bounds))[:, None],
    ]
    features = np.column_stack(
        [
            *base_features,
            shapes[prev_idx],
            shapes[next_idx],
            prev_idx == line_idx,
            next_idx == line_idx,
        ]
    )
    return LineFeatures(
        features, words.stops[last_word] - words.starts[first_word], bounds
    )


def _feature_lists(texts: list[bytes]) -> pa.Array:
    lines = extract_line_features(texts)
    rows = pa.FixedSizeListArray.from_arrays(
        lines.features.astype(np.float32).ravel(), lines.features.shape[1]
    )
    return pa.ListArray.from_arrays(
        lines.bounds.astype(np.int32), rows.cast(pa.list_(pa.float32()))
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
) -> ChainModel:
    """Fit the quality model on ``labels``, which has ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Training uses at most ``sample_documents`` labelled documents and ``sample_lines`` of their lines,
    sampled by id hash. Lines inherit their document's label. Every fourth training chain is concatenated
    with one from another document, so the model learns that quality can change between lines.

    Labels that are null, neither 0 nor 1, or have no matching document are ignored. Conflicting labels
    resolve to bad. With no training data, every line gets a probability of 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").try_cast("int")).filter(
        F.col("quality").isin(0, 1)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sampled_labels = bounded_sample(
        deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        sample_documents,
        "doc_id",
    )
    doc_features = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            map_texts(F.col("text"), _feature_lists, "array<array<float>>").alias(
                "lines"
            ),
        )
    )
    lines = doc_features.select(
        "doc_id", "quality", F.posexplode("lines").alias("place", "features")
    )
    chain_sort_keys = (
        F.floor(F.col("place") / _CHAIN_LINES),
        F.xxhash64("doc_id"),
        "place",
    )
    sample = lines.orderBy(*chain_sort_keys).limit(sample_lines).toArrow()

    num_features = extract_line_features([]).features.shape[1]
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
        .astype(np.float64)
    )
    chain_starts = np.flatnonzero(sample["place"].to_numpy() % _CHAIN_LINES == 0)
    bounds = np.append(np.delete(chain_starts, slice(1, None, 4)), len(features))
    return fit_chain_model(features, bounds, sample["quality"].to_numpy())


def _score_texts(model: ChainModel, texts: list[bytes]) -> pa.Array:
    lines = extract_line_features(texts)
    good_probs = model.marginals(lines.features, lines.bounds)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(lines.bounds))
    good_bytes, total_bytes = (
        np.bincount(text_idx, weight * lines.lengths, len(texts))
        for weight in (good_probs, 1)
    )
    line_scores = pa.ListArray.from_arrays(lines.bounds.astype(np.int32), good_probs)
    return pa.StructArray.from_arrays(
        [good_bytes / np.maximum(total_bytes, 1), line_scores], ["score", "line_scores"]
    )


def with_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``quality`` struct with the document's ``score`` (0 to 1) and ``line_scores`` for its non-blank lines.

    Null and blank texts score 0. Long texts are not truncated. Rows are scored independently, so
    duplicate rows and null ids are preserved. Empty input returns an empty DataFrame.
    """
    scores = map_texts(
        F.col("text"),
        partial(_score_texts, model),
        "score double, line_scores array<double>",
    )
    return docs.withColumn("quality", scores)


def filter_by_quality_score(
    docs: DataFrame, model: ChainModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, unchanged."""
    scored = with_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("quality.score") >= min_score).select("row.*")
