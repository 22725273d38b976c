"""Brute-force, row-by-row reference implementation of the kernel forecast."""

import datetime
import math
from collections.abc import Sequence

import numpy as np

from gaugeline.forecasting.config import KernelConfig


def distance_km(origin: Sequence[float], destination: Sequence[float]) -> float:
    """Compute great-circle distance from the angle between unit vectors, independently of the library's formula."""

    def to_unit_vector(location: Sequence[float]) -> np.ndarray:
        latitude, longitude = map(math.radians, location)
        cos_lat = math.cos(latitude)
        return np.array(
            [
                cos_lat * math.cos(longitude),
                cos_lat * math.sin(longitude),
                math.sin(latitude),
            ]
        )

    a = to_unit_vector(origin)
    b = to_unit_vector(destination)
    return 2 * 6367 * math.atan2(math.hypot(*(a - b)), math.hypot(*(a + b)))


def predict(
    readings: Sequence[tuple],
    stations: Sequence[tuple],
    location: Sequence[float],
    date: datetime.date,
    hour: int,
    config: KernelConfig,
    kernel: str,
) -> float | None:
    """Forecast from ``(station, date, hour, value)`` readings and ``(station, latitude, longitude)`` register rows."""
    axes = slice(None, None, -1 if config.swap_axes else 1)
    distances: dict[str, float] = {}
    for station, *position in stations:
        distances[station] = min(
            distances.get(station, math.inf),
            distance_km(position[axes], location[axes]),
        )

    total_weight = weighted_sum = 0.0
    for station, obs_date, obs_hour, value in readings:
        is_feb = obs_date.month == 2
        is_29th = obs_date.day == 29
        excluded = {
            "none": False,
            "leap_day": is_feb and is_29th,
            "feb_or_29th": is_feb or is_29th,
        }[config.rule]
        lead_days = (date - obs_date).days
        if (
            excluded
            or obs_hour is None
            or station not in distances
            or lead_days < (0 if config.include_target_day else 1)
        ):
            continue
        day_distance = (
            min(lead_days % 365, -lead_days % 365)
            if config.circular
            else lead_days % 365
        )
        hour_distance = min((hour - obs_hour) % 24, (obs_hour - hour) % 24)
        kernel_distances = distances[station], day_distance, hour_distance
        weights = [
            math.exp(-((distance / bandwidth) ** 2))
            for distance, bandwidth in zip(kernel_distances, config.bandwidths)
        ]
        weight = sum(weights) if kernel == "sum" else math.prod(weights)
        total_weight += weight
        weighted_sum += weight * value
    return weighted_sum / total_weight if total_weight else None
