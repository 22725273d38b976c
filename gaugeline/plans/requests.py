"""Helpers for passing job parameters and requests to executors as bounded-size arrays."""

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

REQUESTS_PER_BATCH = 10_000


def literal_array(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal from a single JSON string, avoiding the per-element JVM calls made by ``lit``."""
    return F.from_json(
        F.lit(json.dumps(values)), ArrayType(element_type), {"mode": "FAILFAST"}
    )


def literal_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Return a generator column that emits the given rows of numbers or strings for each input row."""
    struct = StructType.fromDDL(schema)
    return F.inline(
        literal_array(
            [dict(zip(struct.names, row, strict=True)) for row in rows], struct
        )
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows of numbers or strings without starting Python workers."""
    return spark.range(1, numPartitions=1).select(literal_rows(rows, schema))


def split_into_batches(requests: DataFrame, batch_size: int) -> list[DataFrame]:
    """Split distinct requests by hash into one or more batches of about ``batch_size`` rows. Triggers a count."""
    num_batches = math.ceil(requests.count() / batch_size)
    if num_batches <= 1:
        return [requests]
    batch_id = F.pmod(F.xxhash64(*requests.columns), F.lit(num_batches))
    return [requests.filter(batch_id == index) for index in range(num_batches)]


def cross_join_requests(
    df: DataFrame, requests: DataFrame, batch_size: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """Cross join ``df`` with ``requests`` without shuffling ``df``.

    Gaussian weights are never zero, so an exact forecast needs a term for every station. The
    requests, which must be distinct and narrow, are collected into arrays of about ``batch_size``
    elements. Each task explodes an array against its own rows, so ``df`` is scanned once
    per batch.
    """

    def cross_join_batch(batch: DataFrame) -> DataFrame:
        request_array = batch.agg(F.collect_list(F.struct(*batch.columns))).scalar()
        return df.withColumn("_requests", request_array).select(
            *df.columns, F.inline("_requests")
        )

    return reduce(
        DataFrame.unionByName,
        map(cross_join_batch, split_into_batches(requests, batch_size)),
    )
