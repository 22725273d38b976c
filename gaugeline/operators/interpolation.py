"""Spatial interpolation of monthly temperatures, at a single point or over a grid."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.defaults import MEAN_YEARS, YearRange
from gaugeline.functions.dates import month_key, year_key
from gaugeline.functions.matrices import distance_matrix_km
from gaugeline.functions.numbers import zero_if_tiny
from gaugeline.operators.features import with_gaussian_weight
from gaugeline.operators.readings import within_years
from gaugeline.operators.stations import station_distances, station_positions
from gaugeline.options import require_positive
from gaugeline.plans.skew import repartition_by_key

# A global grid has about 260,000 cells at this resolution, which bounds the rows per month.
CELL_DEGREES = 0.5

_MAP_SCHEMA = "year bigint, month bigint, latitude double, longitude double, observed double, analysed double"
_WEIGHTS_PER_BATCH = 2**20


def _station_month_sums(readings: DataFrame) -> DataFrame:
    by_month = readings.groupBy("station", year_key(), month_key())
    return by_month.agg(F.count("*").alias("readings"), F.sum("value").alias("total"))


def distance_weighted_monthly_mean(
    temperature: DataFrame,
    stations: DataFrame,
    latitude: float,
    longitude: float,
    h_distance_km: float = 500.0,
) -> DataFrame:
    """Return ``year, month, readings, total_weight, mean_temp``, weighting readings by their distance to a point."""
    distances = station_distances(stations, latitude, longitude)
    weights = with_gaussian_weight(distances, "distance_km", h_distance_km, "weight")
    total_weight = F.sum(F.col("weight") * F.col("readings"))
    mean = F.try_divide(F.sum(F.col("weight") * F.col("total")), total_weight)
    by_month = (
        _station_month_sums(temperature)
        .join(weights, "station")
        .groupBy("year", "month")
    )
    return by_month.agg(
        F.sum("readings").alias("readings"),
        total_weight.alias("total_weight"),
        zero_if_tiny(mean).alias("mean_temp"),
    )


def _cell_centres(cells: pa.Table) -> np.ndarray:
    return np.column_stack([cells["latitude"], cells["longitude"]])


def _interpolate_month(
    month_table: pa.Table, cells: np.ndarray, bandwidths_km: Sequence[float]
) -> pa.Table:
    """Interpolate one month's observations onto all ``cells``, which must be sorted."""
    # Encode centres as complex numbers, which sort by latitude and then longitude.
    observed_indices = np.searchsorted(
        cells @ (1, 1j), _cell_centres(month_table) @ (1, 1j)
    )
    observed = np.full(len(cells), np.nan)
    observed[observed_indices] = month_table["observed"].to_numpy()
    analysed = np.zeros(len(cells))
    batches = np.array_split(
        np.arange(len(cells)),
        1 + len(cells) * len(observed_indices) // _WEIGHTS_PER_BATCH,
    )
    for bandwidth in bandwidths_km:
        residuals = observed[observed_indices] - analysed[observed_indices]
        for batch in batches:
            weights = np.exp(
                -(
                    (
                        distance_matrix_km(cells[batch], cells[observed_indices])
                        / bandwidth
                    )
                    ** 2
                )
            )
            total_weight = weights.sum(axis=1)
            analysed[batch] += (
                weights @ residuals / np.where(total_weight > 0, total_weight, 1)
            )
    return pa.table(
        {
            "year": pa.repeat(month_table["year"][0], len(cells)),
            "month": pa.repeat(month_table["month"][0], len(cells)),
            "latitude": cells[:, 0],
            "longitude": cells[:, 1],
            "observed": pa.array(observed, mask=np.isnan(observed)),
            "analysed": analysed,
        }
    )


def monthly_temperature_map(
    temperature: DataFrame,
    stations: DataFrame,
    bandwidths_km: Sequence[float] = (500.0, 250.0, 125.0),
    years: YearRange | None = MEAN_YEARS,
) -> DataFrame:
    """Return ``year, month, latitude, longitude, observed, analysed`` for every half-degree cell with a station.

    Uses the successive-correction analysis of Barnes (1964). The grid is initialized to zero, and each
    bandwidth in turn adds the weighted mean of the residuals at the observed cells.

    Spark aggregates the readings to one mean per cell and month. The months are then independent,
    and each is interpolated with matrix operations inside a single task.
    """
    for bandwidth in bandwidths_km:
        require_positive("bandwidth", bandwidth)

    def snap_to_grid(name: str) -> Column:
        return ((F.floor(F.col(name) / CELL_DEGREES) + 0.5) * CELL_DEGREES).alias(name)

    station_cells = station_positions(stations).select(
        "station", snap_to_grid("latitude"), snap_to_grid("longitude")
    )
    occupied_cells = station_cells.select("latitude", "longitude").distinct().toArrow()
    cells = _cell_centres(
        occupied_cells.sort_by([("latitude", "ascending"), ("longitude", "ascending")])
    )

    sums = _station_month_sums(within_years(temperature, years)).join(
        station_cells, "station"
    )
    cell_means = sums.groupBy("year", "month", "latitude", "longitude").agg(
        (F.sum("total") / F.sum("readings")).alias("observed")
    )
    by_month = repartition_by_key(cell_means, "year", "month").groupBy("year", "month")
    analysed = by_month.applyInArrow(
        lambda table: _interpolate_month(table, cells, bandwidths_km), _MAP_SCHEMA
    )
    return analysed.withColumns(
        {name: zero_if_tiny(F.col(name)) for name in ("observed", "analysed")}
    )
