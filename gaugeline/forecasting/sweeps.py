"""Product-kernel forecasts over a spatial grid or a date range.

The two fixed kernels are applied first, producing a pair of columns for each target hour.
The varying kernel is then evaluated once per remaining row and target, and reused for all hours.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.defaults import (
    TARGET_DATE,
    TARGET_HOURS,
    TARGET_LATITUDE,
    TARGET_LONGITUDE,
)
from gaugeline.forecasting.config import CORRECTED_CONFIG, KernelConfig
from gaugeline.forecasting.point import compute_station_distances
from gaugeline.forecasting.sums import (
    hour_kernel,
    distance_kernel,
    aggregate_sums,
    station_hour_sums,
    with_initial_sums,
    filter_usable_history,
    apply_weight,
)
from gaugeline.functions.dates import DAYS_PER_YEAR, day_distance
from gaugeline.functions.kernels import gaussian
from gaugeline.operators.stations import with_distance_to_targets
from gaugeline.options import (
    validate_hours,
    require_valid_coordinates,
    require_positive,
)
from gaugeline.plans.requests import cross_join_requests
from gaugeline.plans.skew import lookup_join


@dataclass(frozen=True)
class Grid:
    """A grid of points ``step`` degrees apart, from the south-west corner to the north-east corner inclusive."""

    south: float
    north: float
    west: float
    east: float
    step: float

    def __post_init__(self) -> None:
        require_valid_coordinates(self.south, self.west)
        require_valid_coordinates(self.north, self.east)
        require_positive("step", self.step)
        if self.north < self.south or self.east < self.west:
            raise ValueError(f"{self} must run from south-west to north-east")

    def points(self, spark: SparkSession) -> DataFrame:
        """Return ``target_latitude, target_longitude`` for every grid point."""
        num_rows = int(round((self.north - self.south) / self.step, 9)) + 1
        num_columns = int(round((self.east - self.west) / self.step, 9)) + 1
        point_id = F.col("id")
        return spark.range(num_rows * num_columns).select(
            (F.floor(point_id / num_columns) * float(self.step) + self.south).alias(
                "target_latitude"
            ),
            (point_id % num_columns * float(self.step) + self.west).alias(
                "target_longitude"
            ),
        )


def _pivot_target_hours(
    sums: DataFrame, key: str, hours: Sequence[int], config: KernelConfig
) -> DataFrame:
    """Apply the hour kernel and pivot to one row per ``key``, with ``weight_<hour>`` and ``total_<hour>`` columns."""
    weights = {hour: hour_kernel(hour, config) for hour in hours}
    return sums.groupBy(key).agg(
        *(
            F.sum(weight * F.col(f"product_{measure}")).alias(f"{measure}_{hour}")
            for hour, weight in weights.items()
            for measure in ("weight", "total")
        )
    )


def _predict_hourly(
    sums: DataFrame, weight: Column, targets: DataFrame, hours: Sequence[int]
) -> DataFrame:
    """Apply the final ``weight`` to the output of :func:`_pivot_target_hours` and predict each target and hour."""
    weight_col = F.col("last_weight")
    weighted_means = (
        F.try_divide(
            F.sum(weight_col * F.col(f"total_{hour}")),
            F.sum(weight_col * F.col(f"weight_{hour}")),
        ).alias(str(hour))
        for hour in hours
    )
    pivoted = (
        sums.withColumn("last_weight", weight)
        .groupBy(*targets.columns)
        .agg(*weighted_means)
    )
    joined = targets.join(pivoted, targets.columns, "left")
    unpivoted = joined.unpivot(
        targets.columns, list(map(str, hours)), "target_hour", "prediction"
    )
    return unpivoted.withColumn("target_hour", F.col("target_hour").cast("int"))


def forecast_grid(
    temperature: DataFrame,
    stations: DataFrame,
    grid: Grid,
    date: datetime.date = TARGET_DATE,
    hours: Sequence[int] = TARGET_HOURS,
    config: KernelConfig = CORRECTED_CONFIG,
) -> DataFrame:
    """Return ``latitude, longitude, target_hour, prediction`` for every grid point on ``date``."""
    hours = validate_hours(hours)
    points = grid.points(temperature.sparkSession)
    station_sums = _pivot_target_hours(
        station_hour_sums(temperature, date, config), "station", hours, config
    )
    station_target_pairs = with_distance_to_targets(
        station_sums, stations, points, config.radius_km, config.swap_axes
    )
    forecast = _predict_hourly(
        station_target_pairs, distance_kernel(config), points, hours
    )
    return forecast.withColumnsRenamed(
        {"target_latitude": "latitude", "target_longitude": "longitude"}
    )


def forecast_days_ahead(
    temperature: DataFrame,
    stations: DataFrame,
    latitude: float = TARGET_LATITUDE,
    longitude: float = TARGET_LONGITUDE,
    start_date: datetime.date = TARGET_DATE,
    days: int = DAYS_PER_YEAR,
    hours: Sequence[int] = TARGET_HOURS,
    config: KernelConfig = CORRECTED_CONFIG,
) -> DataFrame:
    """Return ``target_date, target_hour, prediction`` for ``days`` consecutive days from ``start_date``.

    Every forecast uses the history as of ``start_date``. The day kernel has a 365-day period, so
    observation dates are mapped onto the last 365 dates before aggregation.
    """
    require_positive("days", days)
    hours = validate_hours(hours)
    start = F.lit(start_date)
    distances = compute_station_distances(config, stations, latitude, longitude)
    station_weights = distances.select(
        "station", distance_kernel(config).alias("place")
    )
    history = lookup_join(
        filter_usable_history(temperature, config, start_date),
        station_weights,
        ["station"],
    )
    folded_date = F.date_sub(start, day_distance(F.col("obs_date"), start)).alias(
        "folded_date"
    )
    sums = aggregate_sums(
        apply_weight(
            with_initial_sums(history, F.lit(1), F.col("value")), F.col("place")
        ),
        folded_date,
        "obs_hour",
    )

    dates = temperature.sparkSession.range(days).select(
        F.date_add(start, F.col("id").cast("int")).alias("target_date")
    )
    date_pairs = cross_join_requests(
        _pivot_target_hours(sums, "folded_date", hours, config), dates
    )
    distance_days = day_distance(
        F.col("folded_date"), F.col("target_date"), config.circular
    )
    return _predict_hourly(
        date_pairs, gaussian(distance_days, config.h_date), dates, hours
    )
