"""Load a corpus and its tokenizer. A corpus is a folder with one ``<table>.parquet`` file or folder per table."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.bpe import Vocabulary

RANK_FILE = "byte_bpe_50k.tiktoken"


def load_standard_vocabulary(folder: str | Path | None = None) -> Vocabulary:
    """Load the 50,256-token vocabulary from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.from_rank_file(
        Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 25% holdout set reserved for model evaluation."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


@dataclass(frozen=True)
class Corpus:
    """Reads the corpus tables in ``folder``."""

    spark: SparkSession
    folder: str

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id, text, lang, source, n_chars``."""
        return self._table("documents")

    def pages(self) -> DataFrame:
        """Read the raw web pages: ``page_id, url, html``."""
        return self._table("pages")

    def embeddings(self) -> DataFrame:
        """Read the embeddings: ``vec_id, embedding``."""
        return self._table("embeddings")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must not appear in training data: ``item_id, text``."""
        return self._table("benchmark")

    def labels(self) -> DataFrame:
        """Read the labels, which cover a subset of the documents: ``doc_id, quality, toxic``."""
        return self._table("labels")

    def training_labels(self) -> DataFrame:
        """Read the labels for training, excluding the holdout set."""
        return self.labels().filter(~is_held_out(F.col("doc_id")))
