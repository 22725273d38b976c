"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.queries import (
    climatology,
    deliveries,
    forecasts,
    models,
    precipitation,
    quality,
    readings,
    regions,
    streams,
    tables,
    temperature,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    temperature,
    precipitation,
    regions,
    climatology,
    quality,
    forecasts,
    models,
    readings,
    deliveries,
    tables,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions keyed by name, ordered by topic module."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
