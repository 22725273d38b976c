"""Join candidate pairs to their documents so they can be verified against the full texts."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import slice_by_size


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, dropping rows with a null id."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).dropna(subset="doc_id")


def with_both_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``text`` and ``other_text`` to pairs of ``doc_id, other_id``.

    ``other_id`` is the centre of a star graph and can be heavily skewed. It is joined first, while rows
    are narrow and adaptive query execution can split skewed partitions; the second join redistributes
    the pairs. That join has text on both sides, so it uses sort-merge, which can spill to disk. Both
    joins reuse a single shuffle of ``texts``.
    """
    with_other = pairs.hint("shuffle_hash").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    # Spark reuses the shuffle only if both sides are renamed the same way.
    doc_texts = texts.toDF("own_id", "own_text")
    with_both = with_other.hint("merge").join(
        doc_texts, F.col("doc_id") == F.col("own_id")
    )
    return with_both.select(*with_other.columns, F.col("own_text").alias("text"))


def iter_pair_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of pairs into slices with about ``batch_bytes`` of text each."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy()
            for name in ("text", "other_text")
        )
        for row_slice in slice_by_size(sizes, batch_bytes):
            yield batch[row_slice]
