"""Kernel forecast job: read delivered temperature and station files and write predictions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.defaults import (
    TARGET_DATE,
    TARGET_HOURS,
    TARGET_LATITUDE,
    TARGET_LONGITUDE,
)
from gaugeline.forecasting.config import KernelConfig
from gaugeline.forecasting.point import forecast
from gaugeline.sources.delivery import DeliveryLayout
from gaugeline.sources.files import require_absent
from gaugeline.sources.lines import BadLinePolicy
from gaugeline.sources.results import read_result, write_forecast
from gaugeline.sources.text import read_stations, read_temperature


def run_kernel_forecast(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    latitude: float = TARGET_LATITUDE,
    longitude: float = TARGET_LONGITUDE,
    date: datetime.date = TARGET_DATE,
    hours: Sequence[int] = TARGET_HOURS,
    config: KernelConfig = KernelConfig(),
    on_bad: BadLinePolicy = "fail",
    layout: DeliveryLayout = DeliveryLayout(),
) -> DataFrame:
    """Write ``hour;prediction`` lines to one folder per kernel, then read back and return the predictions.

    ``output_folder`` must not exist. ``config`` holds the bandwidths and validates that they are positive.
    """
    require_absent(spark, output_folder)
    temperature = read_temperature(
        spark, f"{input_folder}/{layout.temperature}", on_bad
    )
    stations = read_stations(spark, f"{input_folder}/{layout.stations}", on_bad)
    predictions = forecast(
        temperature, stations, latitude, longitude, date, hours, config
    )
    write_forecast(predictions, output_folder)
    return read_result(spark, output_folder, predictions.schema).select(
        *predictions.columns
    )
