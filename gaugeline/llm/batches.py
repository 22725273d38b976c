"""Apply vectorised Python functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gaugeline.llm.arrays import slice_by_size

BATCH_BYTES = 2**20


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty byte strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_text_batches(
    arrays: Iterator[pa.Array], batch_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole texts, in order, in batches of at most ``batch_bytes``. An oversized text gets its own batch."""
    for array in arrays:
        for batch_slice in slice_by_size(
            pc.binary_length(array).fill_null(0).to_numpy(), batch_bytes
        ):
            yield to_utf8_bytes(array[batch_slice])


def map_texts(
    text: Column,
    batch_fn: Callable[[list[bytes]], pa.Array | list],
    result_type: str | DataType,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to batches of texts in an Arrow UDF and return a column with one result per text."""
    data_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(data_type)

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(arrays, batch_bytes):
            yield pa.array(batch_fn(texts), arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in a filter on its result.
    return F.arrow_udf(process_batches, data_type).asNondeterministic()(
        text.cast("string").cast("binary")
    )
