"""Incrementally update a forecast from streaming readings."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.defaults import (
    TARGET_DATE,
    TARGET_HOURS,
    TARGET_LATITUDE,
    TARGET_LONGITUDE,
)
from gaugeline.forecasting.config import CORRECTED_CONFIG, KernelConfig
from gaugeline.forecasting.point import (
    compute_station_distances,
    forecast_from_sums,
    compute_location_sums,
)
from gaugeline.forecasting.sums import aggregate_sums
from gaugeline.streaming.job import StreamJob


def track_forecast(
    readings: DataFrame,
    stations: DataFrame,
    job: StreamJob,
    latitude: float = TARGET_LATITUDE,
    longitude: float = TARGET_LONGITUDE,
    date: datetime.date = TARGET_DATE,
    hours: Sequence[int] = TARGET_HOURS,
    config: KernelConfig = CORRECTED_CONFIG,
) -> StreamingQuery:
    """Overwrite ``kernel, target_hour, readings, prediction`` after each micro-batch, using a static station table.

    Kernel sums are additive, so only 24 rows are stored per micro-batch.
    """
    distances = compute_station_distances(config, stations, latitude, longitude)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        sums_table = job.table("sums")
        sums_table.append(
            compute_location_sums(df, distances, date, config),
            batch_id,
            condense=lambda sums_df: aggregate_sums(sums_df, "obs_hour"),
        )
        job.result.replace(
            forecast_from_sums(sums_table.read(), hours, config), batch_id
        )

    return job.start(readings, process_batch)
