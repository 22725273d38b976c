"""Deterministic, size-limited training samples that are independent of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.options import require_positive


def bounded_sample(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Return the ``size`` rows with the smallest hash of ``key_cols``, or all rows if there are fewer.

    A hash threshold estimated from the row count prefilters the input, so only about ``2 * size`` rows are sorted.
    """
    require_positive("size", size)
    key_hash = F.xxhash64(*key_cols)
    fraction = (2 * size + 100) / max(1, df.count())
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *key_cols)
        .limit(size)
    )
