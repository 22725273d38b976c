"""Product-kernel forecasts at every station, in time linear in the number of stations.

An exact forecast at every station would need a weight for every pair of stations. Instead, each
station's history is distributed over the 16 nearest nodes of a latitude-longitude lattice,
the distance kernel is applied between nodes, and the result is interpolated back. Both steps use
cubic Lagrange weights, as in the black-box multipole method of Fong and Darve (2009). The number
of nodes depends on the area and the bandwidth, not on the station count.

Every prediction has an error estimate. Those that exceed the tolerance, typically at remote
stations, fall back to the cell tree, which has a proven error bound.
"""

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.defaults import TARGET_DATE
from gaugeline.forecasting.cell_tree import (
    MOMENTS,
    OWN_MOMENTS,
    REQUEST,
    tree_forecast,
    weighted_sums,
)
from gaugeline.forecasting.config import CORRECTED_CONFIG, KernelConfig
from gaugeline.forecasting.sums import hour_kernel, distance_kernel, station_hour_sums
from gaugeline.functions.dates import ALL_HOURS
from gaugeline.functions.geo import Point, great_circle_km
from gaugeline.functions.numbers import zero_if_tiny
from gaugeline.operators.features import expand_target_hours
from gaugeline.operators.stations import station_positions
from gaugeline.options import require_positive
from gaugeline.plans.skew import lookup_join, repartition_by_key
from gaugeline.plans.workspace import checkpoint

_NODE_KEYS = ["row", "column"]
_TILE_KEYS = ["band", "sector"]
_NODES_PER_BANDWIDTH = 8
_CUTOFF_BANDWIDTHS = 5
_TILES_PER_CUTOFF = 3
_MAX_STEP_DEGREES = 2.0


def _node_spacing_degrees(config: KernelConfig) -> float:
    """Return the spacing between lattice nodes, in degrees."""
    return min(
        math.degrees(config.h_distance_km / config.radius_km) / _NODES_PER_BANDWIDTH,
        _MAX_STEP_DEGREES,
    )


def _weight_error(distance_km: Column, config: KernelConfig) -> Column:
    """Estimate a weight's relative interpolation error at this distance as twice the leading remainder term.

    The distance function is not smooth at the antipode, so the error near it is first order instead.
    """
    scaled_distance = distance_km / config.h_distance_km
    step_km = math.radians(_node_spacing_degrees(config)) * config.radius_km
    near_antipode = distance_km > math.pi * config.radius_km - 4 * step_km
    antipode_error = F.when(
        near_antipode, 2 * scaled_distance * step_km / config.h_distance_km
    ).otherwise(0.0)
    return (
        1.5 * F.pow(scaled_distance, 4) + 2.25
    ) / _NODES_PER_BANDWIDTH**4 + antipode_error


def _explode_to_nodes(df: DataFrame, step: float) -> DataFrame:
    """Explode each row to the 4x4 nodes around its coordinates, with the interpolation weight in ``share``."""

    def explode_stencil(coordinate: str) -> Column:
        lower_index = F.floor(F.col(coordinate) / step)
        t = F.col(coordinate) / step - lower_index
        weights = {
            -1: -t * (t - 1) * (t - 2) / 6,
            0: (t + 1) * (t - 1) * (t - 2) / 2,
            1: -(t + 1) * t * (t - 2) / 2,
            2: (t + 1) * t * (t - 1) / 6,
        }
        return F.inline(
            F.array(
                *(
                    F.struct(lower_index + offset, weight)
                    for offset, weight in weights.items()
                )
            )
        )

    return (
        df.select("*", explode_stencil("latitude").alias("row", "row_share"))
        .select("*", explode_stencil("longitude").alias("column", "column_share"))
        .select(
            *df.columns,
            *_NODE_KEYS,
            (F.col("row_share") * F.col("column_share")).alias("share")
        )
    )


def _join_nearby_nodes(
    target_nodes: DataFrame, source_nodes: DataFrame, config: KernelConfig
) -> DataFrame:
    """Join each target node to the source nodes within the cutoff distance, using nearby tiles as join keys."""
    step = _node_spacing_degrees(config)
    cutoff_km = _CUTOFF_BANDWIDTHS * config.h_distance_km
    # The margin covers the nodes that lie just beyond a pole.
    cutoff_degrees = min(math.degrees(cutoff_km / config.radius_km), 180) + 4 * step
    num_sectors = math.ceil(360 * _TILES_PER_CUTOFF / cutoff_degrees)
    target = Point(F.col("row") * step, F.col("column") * step)
    source = Point(F.col("source_row") * step, F.col("source_column") * step)

    def to_tile(degrees: Column) -> Column:
        return F.floor(degrees * num_sectors / 360)

    longitude_delta = F.degrees(
        F.asin(
            math.sin(math.radians(cutoff_degrees)) / F.cos(F.radians(target.latitude))
        )
    )
    longitude_delta = F.when(
        F.abs(target.latitude) + cutoff_degrees < 90, longitude_delta
    ).otherwise(180.0)
    west = to_tile(target.longitude - longitude_delta)
    east = to_tile(target.longitude + longitude_delta)
    search_tiles = (
        repartition_by_key(target_nodes, *_NODE_KEYS, "target_hour")
        .withColumn(
            "band",
            F.explode(
                F.sequence(
                    to_tile(target.latitude - cutoff_degrees),
                    to_tile(target.latitude + cutoff_degrees),
                )
            ),
        )
        .withColumn(
            "sector", F.explode(F.sequence(west, F.least(east, west + num_sectors - 1)))
        )
        .withColumn("sector", F.pmod("sector", F.lit(num_sectors)))
    )
    tiled_sources = source_nodes.withColumns(
        {
            "band": to_tile(source.latitude),
            "sector": F.pmod(to_tile(source.longitude), F.lit(num_sectors)),
        }
    )
    pairs = lookup_join(
        search_tiles, checkpoint(tiled_sources), [*_TILE_KEYS, "target_hour"]
    )
    pairs = pairs.withColumn(
        "distance_km", great_circle_km(target, source, config.radius_km)
    )
    return pairs.filter(F.col("distance_km") <= cutoff_km)


def _compute_node_moments(
    history: DataFrame,
    target_nodes: DataFrame,
    hours: Sequence[int],
    config: KernelConfig,
) -> DataFrame:
    """Compute the history's kernel-weighted moments and squared weight error (``doubt``) per target node and hour."""
    by_node = _explode_to_nodes(history, _node_spacing_degrees(config)).groupBy(
        *_NODE_KEYS, "obs_hour"
    )
    source_nodes = (
        expand_target_hours(by_node.agg(*weighted_sums(F.col("share"), MOMENTS)), hours)
        .groupBy(
            F.col("row").alias("source_row"),
            F.col("column").alias("source_column"),
            "target_hour",
        )
        .agg(*weighted_sums(hour_kernel(F.col("target_hour"), config), MOMENTS))
    )
    pairs = _join_nearby_nodes(target_nodes, source_nodes, config).withColumn(
        "place", distance_kernel(config)
    )
    squared_error = F.pow(_weight_error(F.col("distance_km"), config), 2)
    squared_error_sum = F.sum(F.col("place") * F.abs("weight") * squared_error).alias(
        "doubt"
    )
    return pairs.groupBy(*_NODE_KEYS, "target_hour").agg(
        *weighted_sums(F.col("place"), MOMENTS), squared_error_sum
    )


def _with_holdout_moments(
    history: DataFrame, requests: DataFrame, config: KernelConfig
) -> DataFrame:
    """Add the held-out station's moments for later subtraction, or zeros if ``hold_out`` is false."""
    holdout_history = (
        requests.filter("hold_out").select(*REQUEST).join(history, "station")
    )
    holdout_moments = holdout_history.groupBy(*REQUEST).agg(
        *weighted_sums(hour_kernel(F.col("target_hour"), config), MOMENTS)
    )
    return requests.join(
        holdout_moments.toDF(*REQUEST, *OWN_MOMENTS), REQUEST, "left"
    ).fillna(0.0, OWN_MOMENTS)


def _lattice_forecast(
    history: DataFrame, requests: DataFrame, hours: Sequence[int], config: KernelConfig
) -> DataFrame:
    """Add an interpolated ``prediction`` and its ``error``, which is infinite where it cannot be estimated."""
    stencils = _explode_to_nodes(requests, _node_spacing_degrees(config))
    target_nodes = stencils.select(*_NODE_KEYS, "target_hour").distinct()
    node_moments = checkpoint(
        _compute_node_moments(history, target_nodes, hours, config)
    )
    stencil_moments = lookup_join(
        stencils, node_moments, [*_NODE_KEYS, "target_hour"], "left"
    )
    interpolated = stencil_moments.groupBy(*requests.columns).agg(
        *weighted_sums(F.col("share"), [*MOMENTS, "doubt"])
    )

    weight, total, squares, mean = map(F.col, [*MOMENTS, "prediction"])
    net_weight = weight - F.col("own_weight")
    predictions = interpolated.withColumn(
        "prediction", F.try_divide(total - F.col("own_total"), net_weight)
    )

    # The effect of weight errors on the mean is bounded by the values' deviation from it (Cauchy-Schwarz).
    # Add the maximum possible contribution of stations beyond the cutoff.
    global_sums = history.agg(
        F.struct(F.sum("weight").alias("weight"), F.sum(F.abs("total")).alias("total"))
    ).scalar()
    truncation_bound = 3 * math.exp(-(_CUTOFF_BANDWIDTHS**2))
    squared_deviations = squares - 2 * mean * total + mean * mean * weight
    numerator_error = F.sqrt(F.abs("doubt")) * F.sqrt(F.abs(squared_deviations))
    numerator_error += truncation_bound * (
        global_sums["total"] + F.abs(mean) * global_sums["weight"]
    )
    weight_error = (
        F.sqrt(F.abs("doubt")) * F.sqrt(F.abs(weight))
        + truncation_bound * global_sums["weight"]
    )
    error = F.when(
        net_weight > 2 * weight_error, numerator_error / (net_weight - weight_error)
    ).otherwise(math.inf)
    return predictions.select(*requests.columns, "prediction", error.alias("error"))


def _forecast_requests(
    temperature: DataFrame,
    positions: DataFrame,
    requests: DataFrame,
    date: datetime.date,
    hours: Sequence[int],
    config: KernelConfig,
    tolerance: float,
) -> DataFrame:
    """Return ``station, target_hour, prediction`` for ``station, target_hour, hold_out`` rows with a known position."""
    require_positive("tolerance", tolerance)
    if config.swap_axes:
        raise ValueError(
            "forecasts across the network need true geometry, not swap_axes"
        )
    weight = F.col("product_weight")
    total = F.col("product_total")
    moments = station_hour_sums(temperature, date, config).select(
        "station",
        "obs_hour",
        weight.alias("weight"),
        total.alias("total"),
        (F.try_divide(total, weight) * total).alias("squares"),
    )
    history = checkpoint(moments.join(positions, "station"))

    pending = checkpoint(
        _with_holdout_moments(history, requests.join(positions, "station"), config)
    )
    estimates = checkpoint(_lattice_forecast(history, pending, hours, config))
    within_tolerance = F.col("error") <= tolerance
    accepted = estimates.filter(within_tolerance).select(*REQUEST, "prediction")
    pending = estimates.filter(~within_tolerance).select(*pending.columns)
    return (
        accepted
        if pending.isEmpty()
        else accepted.unionByName(tree_forecast(history, pending, config, tolerance))
    )


def forecast_all_sites(
    temperature: DataFrame,
    stations: DataFrame,
    date: datetime.date = TARGET_DATE,
    hour: int = 12,
    config: KernelConfig = CORRECTED_CONFIG,
    tolerance: float = 0.05,
) -> DataFrame:
    """Return ``station, prediction`` per geolocated station, within ``tolerance`` degrees of the exact forecast."""
    positions = station_positions(stations)
    requests = positions.select(
        "station", F.lit(hour).alias("target_hour"), F.lit(False).alias("hold_out")
    )
    return _forecast_requests(
        temperature, positions, requests, date, [hour], config, tolerance
    ).drop("target_hour")


def leave_one_station_out(
    temperature: DataFrame,
    stations: DataFrame,
    date: datetime.date = TARGET_DATE,
    config: KernelConfig = CORRECTED_CONFIG,
    tolerance: float = 0.05,
) -> DataFrame:
    """Cross-validate by predicting each station's hourly mean readings on ``date`` from the other stations.

    Returns ``station, obs_hour, observed, prediction``. The errors estimate forecast accuracy
    at locations without a station.
    """
    day_readings = temperature.filter(
        (F.col("obs_date") == date) & F.col("obs_hour").isNotNull()
    )
    by_hour = day_readings.groupBy("station", F.col("obs_hour").alias("target_hour"))
    observed = checkpoint(by_hour.agg(zero_if_tiny(F.avg("value")).alias("observed")))
    requests = observed.select(*REQUEST, F.lit(True).alias("hold_out"))
    forecast = _forecast_requests(
        temperature,
        station_positions(stations),
        requests,
        date,
        ALL_HOURS,
        config,
        tolerance,
    )
    return observed.join(forecast, REQUEST).withColumnRenamed("target_hour", "obs_hour")
