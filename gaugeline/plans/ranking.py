"""Row numbering and ranking without moving an entire table or large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gaugeline.plans.requests import literal_array
from gaugeline.plans.workspace import checkpoint

# monotonically_increasing_id() stores the row number in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_sort_position(sorted_df: DataFrame, name: str = "sort_pos") -> DataFrame:
    """Add a global, 1-based row number to a sorted DataFrame.

    Each partition numbers its rows locally and adds the row count of all preceding partitions as
    an offset. Only partition sizes are collected to the driver. The checkpoint fixes the partition
    boundaries, which could change if the sort were recomputed.
    """
    indexed_df = checkpoint(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    row_in_partition = F.col(name).bitwiseAND(2**_ROW_BITS - 1)
    return indexed_df.withColumn(
        name, literal_array(list(offsets), LongType())[partition_id] + row_in_partition
    )


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, name: str = "sort_pos"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. The limit is applied before the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str = "sort_pos",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark applies the row number limit both before and after the shuffle, so each task shuffles at
    most ``k`` rows per group regardless of group size. This optimization only applies for ``k`` up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)
