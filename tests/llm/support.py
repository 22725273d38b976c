"""Synthetic text and small DataFrames for the corpus tests."""

import random
import re
from collections.abc import Iterable
from itertools import product

import duckdb
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.bpe import Vocabulary
from tests.support.frames import make_df

_SYLLABLES = "ka lo mi ne su ta ri vo pe du an el or is um".split()
_VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "row page lines line places site count component digest sketch found matches spans blocks nearby candidate "
    "features probability label id other_id content place start score path a.b"
).split()


def random_words(seed: int, num_words: int) -> list[str]:
    return random.Random(seed).choices(_VOCABULARY, k=num_words)


def prose(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def add_word_suffixes(text: str, *positions: int, mark: str = "x") -> str:
    """Return ``text`` with ``mark`` appended to the words at the given positions."""
    return " ".join(
        word + mark * (i in positions) for i, word in enumerate(text.split())
    )


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(1, len(left | right))


def expected_token_ids(
    vocabulary: Vocabulary, texts: Iterable[str | None]
) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0 and a single source."""
    rows = [(doc_id, text, "site") for doc_id, text in enumerate(texts)]
    return make_df(spark, rows, "doc_id bigint, text string, source string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert {tuple(row[name] for name in CLASHING_COLUMNS) for row in df.collect()} == {
        ("extra",) * len(CLASHING_COLUMNS)
    }


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
