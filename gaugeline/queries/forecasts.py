"""Kernel forecast queries for the default location and date, requested targets and the whole station network."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.defaults import TARGET_LATITUDE, TARGET_LONGITUDE
from gaugeline.forecasting import network, point, sweeps
from gaugeline.forecasting.config import CORRECTED_CONFIG, STANDARD_CONFIG
from gaugeline.forecasting.targets import forecast_targets
from gaugeline.operators import neighbours, stations
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.common import publish, publish_by_kernel
from gaugeline.sources.archive import Archive

NETWORK_AREA = sweeps.Grid(south=55.0, north=69.0, west=11.0, east=24.0, step=0.5)

_PAST = f"(SELECT * FROM {sql.HISTORY} WHERE obs_date < DATE '2014-07-10')"
_PLACE_WEIGHT = sql.gaussian_weight("distance_km", 500)
_DAY_WEIGHT = sql.gaussian_weight(sql.day_distance(), 100)
_HOUR_WEIGHT = sql.gaussian_weight(sql.hour_distance("obs_hour", "target_hour"), 5)
_STATION_HOUR_WEIGHTS = f"""(
    SELECT station, target_hour, sum({_DAY_WEIGHT} * {_HOUR_WEIGHT}) AS weight,
           sum({_DAY_WEIGHT} * {_HOUR_WEIGHT} * value) AS total
    FROM {_PAST}, {sql.ALL_HOURS} GROUP BY ALL
)"""
_PLACE_WEIGHTED_MEAN = (
    f"sum({_PLACE_WEIGHT} * total) / nullif(sum({_PLACE_WEIGHT} * weight), 0)"
)


def forecast_sum_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard forecast with the sum of the distance, day and hour kernels and write it as text."""
    archive = Archive(spark, data_dir)
    forecast = point.forecast_sum_kernel(
        archive.temperature(), archive.stations(), config=STANDARD_CONFIG
    )
    return publish(forecast, "forecast_sum_kernel").orderBy("target_hour")


FORECAST_SUM_KERNEL_SQL = f"""
SELECT * FROM {sql.standard_forecast(sql.HISTORY, sql.LOCATED_STATIONS)} WHERE kernel = 'sum'
ORDER BY target_hour
"""


def forecast_product_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard forecast with the product of the distance, day and hour kernels and write it as text."""
    archive = Archive(spark, data_dir)
    forecast = point.forecast_product_kernel(
        archive.temperature(), archive.stations(), config=STANDARD_CONFIG
    )
    return publish(forecast, "forecast_product_kernel").orderBy("target_hour")


FORECAST_PRODUCT_KERNEL_SQL = f"""
SELECT * FROM {sql.standard_forecast(sql.HISTORY, sql.LOCATED_STATIONS)} WHERE kernel = 'product'
ORDER BY target_hour
"""


def forecast_both_kernels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard forecast with both kernels and write the output partitioned by kernel."""
    archive = Archive(spark, data_dir)
    return publish_by_kernel(
        point.forecast(
            archive.temperature(), archive.stations(), config=STANDARD_CONFIG
        ),
        "forecast",
    )


FORECAST_BOTH_KERNELS_SQL = (
    f"SELECT * FROM {sql.standard_forecast(sql.HISTORY, sql.LOCATED_STATIONS)}"
)


def forecast_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the correct coordinate order, a 500 km bandwidth, circular day distance and no look-ahead."""
    archive = Archive(spark, data_dir)
    return point.forecast(
        archive.temperature(), archive.stations(), config=CORRECTED_CONFIG
    )


CORRECTED_FORECAST = f"""(
    SELECT kernel, target_hour, count(value) AS readings, {sql.WEIGHTED_MEAN} AS prediction
    FROM (
        SELECT *, {sql.combine_weights(_PLACE_WEIGHT, _DAY_WEIGHT, _HOUR_WEIGHT)} AS weight
        FROM (SELECT * FROM {sql.KERNELS}, {sql.TARGET_HOURS})
        LEFT JOIN (SELECT * FROM {_PAST} JOIN {sql.DISTANCES} USING (station)) ON true
    ) GROUP BY ALL
)"""
FORECAST_CORRECTED_SQL = (
    f"SELECT kernel, target_hour, prediction FROM {CORRECTED_FORECAST}"
)


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's distance to the default location, with and without swapping latitude and longitude."""
    stations_df = Archive(spark, data_dir).stations()
    distances = stations.station_distances(
        stations_df, TARGET_LATITUDE, TARGET_LONGITUDE
    )
    swapped_distances = stations.station_distances(
        stations_df, TARGET_LATITUDE, TARGET_LONGITUDE, swap_axes=True
    )
    return stations.join_station_summaries(
        distances, swapped_distances.withColumnRenamed("distance_km", "swapped_km")
    )


STATION_DISTANCES_SQL = f"SELECT * FROM {sql.DISTANCES}"


def forecast_history_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading used in the 04:00 forecast with its spatial, day and hour distances and combined weights."""
    archive = Archive(spark, data_dir)
    return point.history_weights(
        archive.temperature(), archive.stations(), hour=4
    ).withColumnRenamed("value", "temp_c")


FORECAST_HISTORY_WEIGHTS_SQL = f"""
SELECT station, obs_date, obs_hour, value AS temp_c, distance_km,
       CAST({sql.DAYS_BEFORE} AS INT) AS day_distance, {sql.hour_distance("obs_hour", "4")} AS hour_distance,
       {sql.gaussian_weight("distance_km", 500000)} + {sql.gaussian_weight("day_distance", 100)} + {sql.gaussian_weight("hour_distance", 5)}
           AS sum_weight,
       {sql.gaussian_weight("distance_km", 500000)} * {sql.gaussian_weight("day_distance", 100)} * {sql.gaussian_weight("hour_distance", 5)}
           AS product_weight
FROM {sql.HISTORY} JOIN {sql.DISTANCES} USING (station) WHERE {sql.IN_STANDARD_HISTORY}
"""


def forecast_station_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's share of the total kernel weight in the corrected noon forecast."""
    archive = Archive(spark, data_dir)
    return point.station_influence(archive.temperature(), archive.stations())


FORECAST_STATION_INFLUENCE_SQL = f"""
SELECT station, readings, added / nullif(sum(added) OVER (), 0) AS sum_share,
       multiplied / nullif(sum(multiplied) OVER (), 0) AS product_share
FROM (
    SELECT station, count(*) AS readings, sum({_PLACE_WEIGHT} + {_DAY_WEIGHT} + {_HOUR_WEIGHT}) AS added,
           sum({_PLACE_WEIGHT} * {_DAY_WEIGHT} * {_HOUR_WEIGHT}) AS multiplied
    FROM (SELECT *, 12 AS target_hour FROM {_PAST}) JOIN {sql.DISTANCES} USING (station) GROUP BY ALL
)
"""


def forecast_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the default date for each station using only that station's history."""
    return point.forecast_per_station(Archive(spark, data_dir).temperature())


FORECAST_PER_STATION_SQL = f"""
SELECT station, kernel, target_hour, {sql.snap_to_zero(sql.WEIGHTED_MEAN)} AS prediction
FROM (
    SELECT *, {sql.combine_weights("1", _DAY_WEIGHT, _HOUR_WEIGHT)} AS weight
    FROM {_PAST}, {sql.KERNELS}, {sql.TARGET_HOURS}
) GROUP BY ALL
"""


def forecast_many_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every requested location and date and write the output partitioned by kernel."""
    archive = Archive(spark, data_dir)
    forecast = forecast_targets(
        archive.temperature(), archive.stations(), archive.table("forecast_targets")
    )
    return publish_by_kernel(forecast, "forecast_many_targets")


FORECAST_MANY_TARGETS_SQL = f"""
SELECT target_id, kernel, target_hour, prediction
FROM (SELECT * FROM forecast_targets, {sql.KERNELS}, {sql.TARGET_HOURS})
NATURAL LEFT JOIN {sql.target_forecasts(sql.CORRECTED_BANDWIDTHS, sql.TARGET_HOURS)}
"""


def nearest_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each forecast target, find the five nearest stations with readings before the target date."""
    archive = Archive(spark, data_dir)
    targets = archive.table("forecast_targets")
    return neighbours.nearest_reporting_stations(
        archive.temperature(), archive.stations(), targets
    )


NEAREST_REPORTING_STATIONS_SQL = f"""
SELECT target_id, CAST(row_number() OVER (PARTITION BY target_id ORDER BY distance_km, station) AS INT) AS sort_pos,
       station, distance_km, count(*) AS readings
FROM {sql.TEMPERATURE} JOIN {sql.TARGET_DISTANCES} USING (station) WHERE obs_date < target_date
GROUP BY target_id, station, distance_km QUALIFY sort_pos <= 5
"""


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the default date on a half-degree grid covering the station network."""
    archive = Archive(spark, data_dir)
    return sweeps.forecast_grid(archive.temperature(), archive.stations(), NETWORK_AREA)


FORECAST_GRID_SQL = f"""
WITH grid AS (
    SELECT 55 + north / 2 AS latitude, 11 + east / 2 AS longitude FROM range(29) a(north), range(27) b(east)
), distances AS (
    SELECT g.*, station, min({sql.great_circle_km("s.latitude", "s.longitude", "g.latitude", "g.longitude")}) AS distance_km
    FROM grid g, {sql.LOCATED_STATIONS} s GROUP BY ALL
)
SELECT latitude, longitude, target_hour, {_PLACE_WEIGHTED_MEAN} AS prediction
FROM (SELECT * FROM grid, {sql.TARGET_HOURS})
NATURAL LEFT JOIN (SELECT * FROM distances JOIN {_STATION_HOUR_WEIGHTS} USING (station)) GROUP BY ALL
"""


def forecast_year_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 365 days at the default location, starting on the default date and using only earlier readings."""
    archive = Archive(spark, data_dir)
    return sweeps.forecast_days_ahead(archive.temperature(), archive.stations())


FORECAST_YEAR_AHEAD_SQL = f"""
WITH days AS (
    SELECT obs_date, target_hour, sum({_PLACE_WEIGHT} * {_HOUR_WEIGHT}) AS weight,
           sum({_PLACE_WEIGHT} * {_HOUR_WEIGHT} * value) AS total
    FROM {_PAST} JOIN {sql.DISTANCES} USING (station), {sql.TARGET_HOURS} GROUP BY ALL
), terms AS (
    SELECT *, {sql.gaussian_weight(sql.day_distance("target_date"), 100)} AS day_weight
    FROM (SELECT DATE '2014-07-10' + CAST(range AS INT) AS target_date, target_hour FROM range(365), {sql.TARGET_HOURS})
    LEFT JOIN days USING (target_hour)
)
SELECT target_date, target_hour, sum(day_weight * total) / nullif(sum(day_weight * weight), 0) AS prediction
FROM terms GROUP BY ALL
"""


def approx_forecast_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the noon forecast at every station to within 0.05 degrees, using the whole network's history."""
    archive = Archive(spark, data_dir)
    return network.forecast_all_sites(archive.temperature(), archive.stations())


_BETWEEN_STATIONS = f"""(
    SELECT a.station AS site, b.station,
           {sql.great_circle_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_km
    FROM {sql.POSITIONS} a, {sql.POSITIONS} b
)"""
EXACT_FORECAST_ALL_SITES_SQL = f"""
SELECT sites.station, {_PLACE_WEIGHTED_MEAN} AS prediction
FROM {sql.POSITIONS} sites
LEFT JOIN (SELECT * FROM {_BETWEEN_STATIONS} JOIN {_STATION_HOUR_WEIGHTS} USING (station)) terms
  ON site = sites.station AND target_hour = 12
GROUP BY ALL
"""


def leave_one_station_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's readings on the default date with a forecast based only on the other stations."""
    archive = Archive(spark, data_dir)
    return network.leave_one_station_out(archive.temperature(), archive.stations())


EXACT_LEAVE_ONE_STATION_OUT_SQL = f"""
SELECT seen.station, obs_hour, observed, {_PLACE_WEIGHTED_MEAN} AS prediction
FROM (
    SELECT station, obs_hour, {sql.snap_to_zero("avg(value)")} AS observed
    FROM {sql.HISTORY} JOIN {sql.POSITIONS} USING (station) WHERE obs_date = DATE '2014-07-10' GROUP BY ALL
) seen
LEFT JOIN (SELECT * FROM {_BETWEEN_STATIONS} JOIN {_STATION_HOUR_WEIGHTS} USING (station) WHERE site <> station) terms
  ON site = seen.station AND target_hour = obs_hour
GROUP BY ALL
"""
