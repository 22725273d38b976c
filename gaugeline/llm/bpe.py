"""Byte-level BPE encoding and decoding in SQL, using one embedded DuckDB instance per Spark partition.

Texts are pre-tokenized into words by the tokenizer's pattern. Each word not yet in the partition's cache
is expanded to one row per byte, and a recursive query merges the leftmost lowest-rank pair in every
word until no merge applies. Decoding joins ids to their bytes and concatenates them in order. Neither
direction shuffles, and only the vocabulary is sent to the executors.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_size
from gaugeline.llm.batches import iter_text_batches

# Pre-tokenization pattern for GPT-2 style vocabularies. Its letter and number classes depend on
# the Unicode version supported by the installed regex package.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHED_WORDS = 500_000
_DECODED_TOKENS = 2**19
# Each query iteration rewrites the whole word, so longer words use an equivalent heap-based merge.
_LONGEST_QUERIED_WORD = 128

# Each row holds one token of a word, its byte range [start, stop) and the next token.
# Merging a pair keeps the right row, because it already references the token after the pair.
CONTRACT_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next_token, finished) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank::BIGINT << 32 | start) AS by_start, min(rank::BIGINT << 32 | stop) AS by_stop
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT finished
            GROUP BY word
        ), pair AS (
            SELECT word, (by_start >> 32)::INT AS merged,
                   (by_start & 4294967295)::INT AS left_start, (by_stop & 4294967295)::INT AS right_start
            FROM best
        )
        SELECT word, if(start = right_start, left_start, start), stop, if(start = right_start, merged, token),
               if(stop = left_start, merged, next_token), merged IS NULL
        FROM tokens LEFT JOIN pair USING (word)
        WHERE NOT finished AND start IS DISTINCT FROM left_start
    )
)
SELECT word, token FROM tokens WHERE finished ORDER BY word, start
"""

# Tokens can end mid-character, so their bytes are stored as Latin-1 text, one character per byte.
# Single-threaded aggregation preserves the sort order, at a quarter of the cost of sorting per document.
DECODE_TOKENS_SQL = """
SELECT document, string_agg(spelling, '')
FROM (SELECT document, spelling FROM document_tokens JOIN spellings USING (token) ORDER BY place)
GROUP BY document
"""


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping and its pre-tokenization pattern. Each token's id is also its merge rank."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has a base64 token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merges(self) -> pa.Table:
        """Return every token pair that concatenates to another token, with the merged token's rank."""
        ranks = self.ranks
        rows = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        return pa.table(
            list(np.array(rows, np.int32).reshape(-1, 3).T),
            ["token", "next_token", "rank"],
        )


def _bpe_merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_stop and boundary in stop_by_start:
            start = start_by_stop[boundary]
            stop = stop_by_start[boundary]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(merge_heap, (rank, start, boundary, stop))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while merge_heap:
        _, start, boundary, stop = heapq.heappop(merge_heap)
        if stop_by_start.get(start) == boundary and stop_by_start.get(boundary) == stop:
            del stop_by_start[boundary], start_by_stop[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]


def _database(name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """Create an in-memory database with one table. It uses only the task's single core and never spills to disk."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    connection.from_arrow(table).create(name)
    return connection


def _to_token_id_array(id_lists: Sequence[Sequence[int]]) -> pa.ListArray:
    return pa.array(id_lists, pa.list_(pa.int32()))


class _Encoder:
    """Encodes the texts of one partition, using a bounded cache of tokenized words."""

    def __init__(self, vocabulary: Vocabulary, merges: pa.Table):
        self._ranks = vocabulary.ranks
        self._pattern = regex.compile(vocabulary.pattern)
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = _database("merges", merges)
        self._forget()

    def _forget(self) -> None:
        self._word_numbers = defaultdict(count().__next__)
        self._word_tokens = _to_token_id_array([])

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        if len(self._word_numbers) > _CACHED_WORDS:
            self._forget()
        get_word_id = self._word_numbers.__getitem__
        word_ids = [list(map(get_word_id, self._split(text))) for text in texts]
        new_words_reversed = islice(
            reversed(self._word_numbers),
            len(self._word_numbers) - len(self._word_tokens),
        )
        new_tokens = self._tokens_of(
            [word.encode() for word in new_words_reversed][::-1]
        )
        self._word_tokens = pa.concat_arrays([self._word_tokens, new_tokens])
        tokens = self._word_tokens.take(
            np.fromiter(chain.from_iterable(word_ids), np.int64)
        )
        return pa.ListArray.from_arrays(
            tokens.offsets.take(lengths_to_offsets(list(map(len, word_ids)))),
            tokens.values,
        )

    def _split(self, text: bytes) -> list[str]:
        return self._pattern.findall(text.decode(errors="replace"), concurrent=False)

    def _tokens_of(self, words: list[bytes]) -> pa.ListArray:
        in_vocab_idx, short_idx, long_idx = [], [], []
        for i, word in enumerate(words):
            (
                in_vocab_idx
                if word in self._ranks
                else short_idx if len(word) <= _LONGEST_QUERIED_WORD else long_idx
            ).append(i)
        token_arrays = [
            _to_token_id_array([[self._ranks[words[i]]] for i in in_vocab_idx]),
            self._contract([words[i] for i in short_idx]),
            _to_token_id_array(
                [_bpe_merge_with_heap(words[i], self._ranks) for i in long_idx]
            ),
        ]
        return pa.concat_arrays(token_arrays).take(
            np.argsort(in_vocab_idx + short_idx + long_idx)
        )

    def _contract(self, words: list[bytes]) -> pa.ListArray:
        lengths = np.fromiter(map(len, words), np.int64)
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        starts = concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32)
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": starts,
            "token": tokens,
            "next_token": pa.array(np.roll(tokens, -1), mask=np.roll(starts, -1) == 0),
        }
        self._database.register("word_bytes", pa.table(columns))
        result = self._database.execute(CONTRACT_WORDS_SQL).fetchnumpy()
        offsets = lengths_to_offsets(np.bincount(result["word"], minlength=len(words)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), result["token"])


class _Decoder:
    """Decodes the token id lists of one partition."""

    def __init__(self, vocabulary: Vocabulary):
        self._known = pa.array(vocabulary.ranks.values(), pa.int32())
        token_strings = [token.decode("latin-1") for token in vocabulary.ranks]
        self._database = _database(
            "spellings", pa.table({"token": self._known, "spelling": token_strings})
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        tokens = id_lists.flatten()
        doc_indices = np.repeat(np.arange(len(id_lists), dtype=np.int32), lengths)
        columns = {
            "document": doc_indices,
            "place": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        self._database.register("document_tokens", pa.table(columns))
        text_by_doc = dict(self._database.execute(DECODE_TOKENS_SQL).fetchall())
        null_mask = id_lists.is_null().to_numpy(zero_copy_only=False)
        null_mask[
            doc_indices[
                ~np.isin(tokens.fill_null(-1).to_numpy(), self._known.to_numpy())
            ]
        ] = True
        decoded = [
            text_by_doc.get(doc_index, "").encode("latin-1")
            for doc_index in range(len(id_lists))
        ]
        return pa.array(decoded, pa.binary(), mask=null_mask)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of each full ``text``, without special tokens.

    A null or empty text gives an empty list. Among pairs of equal rank, the leftmost is merged first.
    Rows are encoded independently, so duplicates are preserved and empty input returns an empty DataFrame.
    """
    merges = vocabulary.merges()

    @F.arrow_udf("array<int>")
    def encode_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Encoder(vocabulary, merges).encode, iter_text_batches(arrays))

    return docs.withColumn("token_ids", encode_udf(F.col("text").cast("binary")))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is binary because tokens can end mid-character.

    An empty list gives empty bytes. A null list, or one containing a null or unknown id, gives null.
    """

    @F.arrow_udf("binary")
    def decode_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(vocabulary)
        for id_lists in arrays:
            for batch_slice in slice_by_size(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), _DECODED_TOKENS
            ):
                yield decoder.decode(id_lists[batch_slice])

    return encoded.withColumn(
        "decoded", decode_udf(F.col("token_ids").try_cast("array<int>"))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in one Python worker instead of two."""
    merges = vocabulary.merges()

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary, merges)
        decoder = _Decoder(vocabulary)
        for id_lists in map(encoder.encode, iter_text_batches(arrays)):
            yield pa.StructArray.from_arrays(
                [id_lists, decoder.decode(id_lists)], ["token_ids", "decoded"]
            )

    result = round_trip_udf(F.col("text").cast("binary"))
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )
