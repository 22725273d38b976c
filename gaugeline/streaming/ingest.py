"""Streaming ingestion of raw input lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.sources.lines import (
    READING_SCHEMA,
    select_invalid_lines,
    select_valid_lines,
    parse_reading_lines,
)
from gaugeline.streaming.job import StreamJob

QUARANTINE = "quarantine"


def ingest_lines(
    lines: DataFrame, job: StreamJob, require_time: bool = True
) -> StreamingQuery:
    """Parse a stream of ``line_id, raw_line`` and route valid and invalid lines to separate tables.

    Valid lines are appended to the job's result table as readings with their ``line_id``. Invalid
    lines are appended to its ``quarantine`` table with their raw text and ``verdict``.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        job.table(QUARANTINE).append(
            select_invalid_lines(df).select("line_id", "verdict", "raw_line"), batch_id
        )
        job.result.append(
            select_valid_lines(df, ["line_id", *READING_SCHEMA.names], "drop"), batch_id
        )

    return job.start(
        parse_reading_lines(lines.select("line_id", "raw_line"), require_time),
        process_batch,
    )
