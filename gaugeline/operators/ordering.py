"""Sort orders for results. Each is a total ordering, so row order is deterministic across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.defaults import TOP_ROWS


def order_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort by ``measure`` descending, breaking ties by ``keys`` ascending."""
    return df.orderBy(F.desc(measure), *keys)


def order_by_station(df: DataFrame) -> DataFrame:
    """Sort by station id descending. Ids are strings, so ``"98180"`` comes before ``"105260"``."""
    return df.orderBy(F.desc("station"))


def order_by_period(df: DataFrame) -> DataFrame:
    """Sort by year and month descending."""
    return df.orderBy(F.desc("year"), F.desc("month"))


def top_k(
    df: DataFrame, measure: str, keys: Sequence[str], k: int = TOP_ROWS
) -> DataFrame:
    """Return the first ``k`` rows of :func:`order_by_measure` without a full sort."""
    return order_by_measure(df, measure, keys).limit(k)
