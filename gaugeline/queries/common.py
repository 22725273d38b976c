"""Shared constants and helpers for the predefined queries."""

from pyspark.sql import DataFrame

from gaugeline.plans.workspace import fresh_folder
from gaugeline.sources.results import read_result, write_forecast, write_result

# Region used by single-region queries.
HOME_REGION = "Velmora"


def publish(result: DataFrame, label: str) -> DataFrame:
    """Write a result as text to a new directory and read it back to avoid recomputation."""
    path = fresh_folder(result.sparkSession, label)
    write_result(result, path)
    return read_result(result.sparkSession, path, result.schema)


def publish_by_kernel(forecast: DataFrame, label: str) -> DataFrame:
    """Write and reload a forecast like :func:`publish`, partitioning the output by kernel."""
    path = fresh_folder(forecast.sparkSession, label)
    write_forecast(forecast, path)
    return read_result(forecast.sparkSession, path, forecast.schema).select(
        *forecast.columns
    )
