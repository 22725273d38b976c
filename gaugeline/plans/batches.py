"""Size-bounded Arrow batches for tasks that pre-aggregate or pack their rows before a shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into larger ones of about ``target_rows`` rows.

    Buffered inputs are released before each combined batch is yielded, to limit memory use.
    """
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= target_rows:
            buffer, row_count = [pa.concat_batches(buffer)], 0
            yield buffer.pop()
    if row_count:
        buffer = [pa.concat_batches(buffer)]
        yield buffer.pop()
