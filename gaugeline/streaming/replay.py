"""Replay stored tables as streams to backfill a new job or rebuild an existing one."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.plans.skew import shuffle_partitions
from gaugeline.plans.workspace import fresh_folder
from gaugeline.sources import files
from gaugeline.sources.archive import Archive
from gaugeline.streaming.job import StreamJob

REPLAY_BATCHES = 3
BATCH_BYTES = 64 * 2**30

_FILES_PER_BATCH = 3
_BYTES_PER_STATE_PARTITION = 16 * 2**20


def create_backfill_job(archive: Archive, name: str) -> StreamJob:
    """Create a job in a new shared folder, with its state partition count sized for replaying the table."""
    spark = archive.spark
    partitions_by_size = math.ceil(
        files.size_in_bytes(spark, archive.path(name)) / _BYTES_PER_STATE_PARTITION
    )
    num_partitions = min(
        shuffle_partitions(spark),
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
    )
    return StreamJob(
        spark, fresh_folder(spark, f"backfill-{name}"), state_partitions=num_partitions
    )


def replay(
    archive: Archive,
    name: str,
    columns: Sequence[str],
    batches: int = REPLAY_BATCHES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the selected columns of an archive table, with no ordering guarantee.

    Produces about ``batches`` micro-batches, or more if a batch would exceed ``batch_bytes``. A table
    with several files per batch is read in place. Otherwise it is first rewritten as smaller files
    in the shared folder, because a file cannot be split across micro-batches.
    """
    spark = archive.spark
    df = archive.table(name).select(*columns)
    path = archive.path(name)
    num_files = len(df.inputFiles())
    if num_files < batches * _FILES_PER_BATCH:
        path = fresh_folder(spark, f"replay-{name}")
        rows_per_file = math.ceil(df.count() / (batches * _FILES_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    reader = spark.readStream.schema(df.schema)
    if files.size_in_bytes(spark, path) > batches * batch_bytes:
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
    return reader.option("maxFilesPerTrigger", math.ceil(num_files / batches)).parquet(
        path
    )


def replay_in_order(
    records: DataFrame,
    job: StreamJob,
    start_query: Callable[[DataFrame, StreamJob], StreamingQuery],
    period_days: int = 365,
    batches: int = 2 * REPLAY_BATCHES,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Run a new job over ``records`` in ``received_at`` order and return the stopped query.

    The records are staged in a single pass, partitioned by arrival period. The query starts once, and
    the partitions are moved into its input folder in about ``batches`` groups, or more if a group
    would exceed ``batch_bytes``. Partitions are never split, so reduce ``period_days`` for very
    large archives.
    """
    spark = job.spark
    replay_dir = fresh_folder(job.spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"
    period = F.floor(F.unix_date(F.col("received_at").cast("date")) / period_days)
    records.withColumn("period", period).write.partitionBy("period").parquet(
        staging_dir
    )
    partitions = sorted(
        files.list_matching_names(spark, staging_dir, "period=*"),
        key=lambda name: int(name.split("=")[1]),
    )
    byte_offsets = [
        0,
        *accumulate(
            files.size_in_bytes(spark, f"{staging_dir}/{name}") for name in partitions
        ),
    ]
    bytes_per_batch = min(batch_bytes, math.ceil(byte_offsets[-1] / batches))
    if not partitions:
        # Supply an empty batch, since a job only creates its tables when it processes one.
        records.limit(0).write.parquet(f"{input_dir}/nothing")

    stream = (
        spark.readStream.schema(records.schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{input_dir}/*")
    )
    query = start_query(stream, replace(job, interval="0 seconds"))
    try:
        query.processAllAvailable()
        for batch_index, group in groupby(
            zip(partitions, byte_offsets), key=lambda entry: entry[1] // bytes_per_batch
        ):
            for name, _ in group:
                files.move(spark, f"{staging_dir}/{name}", f"{staging_dir}/next/{name}")
            files.move(spark, f"{staging_dir}/next", f"{input_dir}/{batch_index}")
            query.processAllAvailable()
    finally:
        query.stop()
    return query
