"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``action`` to a small number of items, one thread each, so that small jobs run concurrently.

    The jobs inherit the caller's job group and scheduler pool. All of them finish before this returns or raises.
    """
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        # Each thread needs its own copy of the inherited local properties, because Spark mutates them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
