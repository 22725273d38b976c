"""Forecasts for a single location and date, and diagnostics of their weights."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.defaults import (
    TARGET_DATE,
    TARGET_HOURS,
    TARGET_LATITUDE,
    TARGET_LONGITUDE,
)
from gaugeline.forecasting.config import CORRECTED_CONFIG, KernelConfig
from gaugeline.forecasting.sums import (
    apply_hour_kernel,
    distance_kernel,
    aggregate_sums,
    compute_predictions,
    station_hour_sums,
    filter_usable_history,
    apply_weight,
)
from gaugeline.functions.kernels import KERNELS, Kernel
from gaugeline.functions.numbers import zero_if_tiny
from gaugeline.operators.features import (
    with_combined_weight,
    with_day_distance,
    with_gaussian_weight,
    with_hour_distance,
)
from gaugeline.operators.stations import attach_station_distance, station_distances
from gaugeline.plans.requests import literal_table
from gaugeline.plans.workspace import checkpoint


def compute_station_distances(
    config: KernelConfig, stations: DataFrame, latitude: float, longitude: float
) -> DataFrame:
    """Compute each station's ``distance_km`` to a location, using the radius and axis order from ``config``."""
    return station_distances(
        stations, latitude, longitude, config.radius_km, config.swap_axes
    )


def compute_location_sums(
    temperature: DataFrame,
    distances: DataFrame,
    date: datetime.date,
    config: KernelConfig,
) -> DataFrame:
    """Aggregate the readings into kernel sums per ``obs_hour``, sufficient to forecast one location and date."""
    station_sums = station_hour_sums(temperature, date, config).join(
        distances, "station"
    )
    return aggregate_sums(
        apply_weight(station_sums, distance_kernel(config)), "obs_hour"
    )


def forecast_from_sums(
    sums: DataFrame,
    hours: Sequence[int],
    config: KernelConfig,
    kernels: Sequence[Kernel] = KERNELS,
) -> DataFrame:
    """Compute ``kernel, target_hour, readings, prediction`` from the output of :func:`compute_location_sums`."""
    # A zero-count placeholder row keeps every target hour in the result when the history is empty.
    placeholder = literal_table(sums.sparkSession, [(0,)], "readings bigint")
    by_hour = apply_hour_kernel(
        sums.unionByName(placeholder, allowMissingColumns=True), hours, config
    )
    predictions = compute_predictions(by_hour, ["target_hour", "readings"], kernels)
    return predictions.select("kernel", "target_hour", "readings", "prediction")


def forecast(
    temperature: DataFrame,
    stations: DataFrame,
    latitude: float = TARGET_LATITUDE,
    longitude: float = TARGET_LONGITUDE,
    date: datetime.date = TARGET_DATE,
    hours: Sequence[int] = TARGET_HOURS,
    config: KernelConfig = KernelConfig(),
    kernels: Sequence[Kernel] = KERNELS,
) -> DataFrame:
    """Return ``kernel, target_hour, prediction`` for one location and date, sorted by kernel and hour.

    The prediction is null if the total weight is zero. Readings from stations without coordinates
    in ``stations`` are excluded. If a station has several rows there, the nearest to the target is used.
    """
    sums = compute_location_sums(
        temperature,
        compute_station_distances(config, stations, latitude, longitude),
        date,
        config,
    )
    return (
        forecast_from_sums(sums, hours, config, kernels)
        .drop("readings")
        .orderBy("kernel", "target_hour")
    )


def forecast_sum_kernel(
    temperature: DataFrame,
    stations: DataFrame,
    latitude: float = TARGET_LATITUDE,
    longitude: float = TARGET_LONGITUDE,
    date: datetime.date = TARGET_DATE,
    hours: Sequence[int] = TARGET_HOURS,
    config: KernelConfig = KernelConfig(),
) -> DataFrame:
    """Run :func:`forecast` with the sum kernel, which favours readings close in location, day or hour."""
    return forecast(
        temperature, stations, latitude, longitude, date, hours, config, ["sum"]
    )


def forecast_product_kernel(
    temperature: DataFrame,
    stations: DataFrame,
    latitude: float = TARGET_LATITUDE,
    longitude: float = TARGET_LONGITUDE,
    date: datetime.date = TARGET_DATE,
    hours: Sequence[int] = TARGET_HOURS,
    config: KernelConfig = KernelConfig(),
) -> DataFrame:
    """Run :func:`forecast` with the product kernel, which favours only readings close in location, day and hour."""
    return forecast(
        temperature, stations, latitude, longitude, date, hours, config, ["product"]
    )


def forecast_per_station(
    temperature: DataFrame,
    date: datetime.date = TARGET_DATE,
    hours: Sequence[int] = TARGET_HOURS,
    config: KernelConfig = CORRECTED_CONFIG,
) -> DataFrame:
    """Return ``station, kernel, target_hour, prediction`` from each station's own history, even if unregistered."""
    zero_distance_sums = apply_weight(
        station_hour_sums(temperature, date, config), F.lit(1.0)
    )
    by_hour = apply_hour_kernel(zero_distance_sums, hours, config, "station")
    return compute_predictions(by_hour, ["station", "target_hour"]).select(
        "station",
        "kernel",
        "target_hour",
        zero_if_tiny(F.col("prediction")).alias("prediction"),
    )


def station_influence(
    temperature: DataFrame,
    stations: DataFrame,
    latitude: float = TARGET_LATITUDE,
    longitude: float = TARGET_LONGITUDE,
    date: datetime.date = TARGET_DATE,
    hour: int = 12,
    config: KernelConfig = CORRECTED_CONFIG,
) -> DataFrame:
    """Return each station's share of a forecast's total weight as ``station, readings, sum_share, product_share``."""
    station_sums = apply_hour_kernel(
        station_hour_sums(temperature, date, config), [hour], config, "station"
    )
    sums_with_distance = station_sums.join(
        compute_station_distances(config, stations, latitude, longitude), "station"
    )
    weight_columns = [f"{kernel}_weight" for kernel in KERNELS]
    weighted = checkpoint(
        apply_weight(sums_with_distance, distance_kernel(config)).select(
            "station", "readings", *weight_columns
        )
    )
    totals = weighted.agg(
        F.struct(*(F.sum(name).alias(name) for name in weight_columns))
    ).scalar()
    shares = (
        F.try_divide(name, totals[name]).alias(f"{kernel}_share")
        for kernel, name in zip(KERNELS, weight_columns)
    )
    return weighted.select("station", "readings", *shares)


def history_weights(
    temperature: DataFrame,
    stations: DataFrame,
    latitude: float = TARGET_LATITUDE,
    longitude: float = TARGET_LONGITUDE,
    date: datetime.date = TARGET_DATE,
    hour: int = 12,
    config: KernelConfig = KernelConfig(),
) -> DataFrame:
    """Return every reading used in a forecast, with its three distances, ``sum_weight`` and ``product_weight``."""
    distances = compute_station_distances(config, stations, latitude, longitude)
    history = attach_station_distance(
        filter_usable_history(temperature, config, date), distances
    )
    history = with_hour_distance(
        with_day_distance(history, date, config.circular), hour
    )
    weight_to_distance = {
        "place_weight": "distance_km",
        "day_weight": "day_distance",
        "hour_weight": "hour_distance",
    }
    for (weight_column, distance_column), bandwidth in zip(
        weight_to_distance.items(), config.bandwidths
    ):
        history = with_gaussian_weight(
            history, distance_column, bandwidth, weight_column
        )
    for kernel in KERNELS:
        history = with_combined_weight(
            history, list(weight_to_distance), kernel, f"{kernel}_weight"
        )
    return history.drop(*weight_to_distance)
