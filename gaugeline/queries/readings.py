"""Reading-level extracts for downstream analysis and modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import defaults
from gaugeline.forecasting.config import CORRECTED_CONFIG
from gaugeline.functions.kernels import KERNELS
from gaugeline.functions.parsing import parse_hour
from gaugeline.operators import features, readings
from gaugeline.operators.stations import attach_station_distance, station_distances
from gaugeline.queries import sql_parts as sql
from gaugeline.sources.archive import Archive

_NOON = 12
_READINGS = f"(SELECT station, obs_date, obs_hour, value FROM {sql.TEMPERATURE})"
_DAYS_TO_TARGET = "CAST(abs(DATE '2014-07-10' - obs_date) % 365 AS INT)"
_HOURS_TO_NOON = sql.hour_distance("obs_hour", "12")


def typed_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert usable temperature records to the readings schema."""
    raw_records = Archive(spark, data_dir).table("temperature_readings")
    return readings.as_readings(
        raw_records, "station", "obs_date", "temp_c", parse_hour(F.col("obs_time"))
    )


TYPED_TEMPERATURES_SQL = f"SELECT * FROM {_READINGS}"


def readings_in_record_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings from 1950 to 2014."""
    return readings.filter_years(
        Archive(spark, data_dir).temperature(), *defaults.RECORD_YEARS
    )


READINGS_IN_RECORD_YEARS_SQL = (
    f"SELECT * FROM {_READINGS} WHERE year(obs_date) BETWEEN 1950 AND 2014"
)


def warm_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings of at least 10 degrees."""
    return readings.filter_at_least(Archive(spark, data_dir).temperature())


WARM_READINGS_SQL = f"SELECT * FROM {_READINGS} WHERE value >= 10"


def readings_until_target_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings on or before the default target date."""
    return readings.history_until(
        Archive(spark, data_dir).temperature(), defaults.TARGET_DATE
    )


READINGS_UNTIL_TARGET_DAY_SQL = (
    f"SELECT * FROM {_READINGS} WHERE obs_date <= DATE '2014-07-10'"
)


def readings_on_forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings excluding February and the 29th of each month, as in the standard forecast."""
    return readings.exclude_calendar_days(Archive(spark, data_dir).temperature())


READINGS_ON_FORECAST_CALENDAR_SQL = (
    f"SELECT * FROM {_READINGS} WHERE month(obs_date) <> 2 AND day(obs_date) <> 29"
)


def readings_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings with year, month, day and year-month columns."""
    return features.with_calendar_parts(Archive(spark, data_dir).temperature())


READINGS_WITH_CALENDAR_SQL = f"""
SELECT *, {sql.YEAR_MONTH}, day(obs_date) AS day, strftime(obs_date, '%Y-%m') AS year_month FROM {_READINGS}
"""


def readings_with_place_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from stations with valid coordinates, adding the distance to the default target location."""
    archive = Archive(spark, data_dir)
    distances = station_distances(
        archive.stations(), defaults.TARGET_LATITUDE, defaults.TARGET_LONGITUDE
    )
    return attach_station_distance(archive.temperature(), distances)


READINGS_WITH_PLACE_DISTANCE_SQL = f"""
SELECT * EXCLUDE (swapped_km) FROM {_READINGS} JOIN {sql.DISTANCES} USING (station)
"""


def readings_with_day_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings with their distance in days from the default target date, modulo 365."""
    return features.with_day_distance(
        Archive(spark, data_dir).temperature(), defaults.TARGET_DATE
    )


READINGS_WITH_DAY_DISTANCE_SQL = (
    f"SELECT *, {_DAYS_TO_TARGET} AS day_distance FROM {_READINGS}"
)


def readings_with_hour_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings with their circular distance in hours from noon."""
    return features.with_hour_distance(Archive(spark, data_dir).temperature(), _NOON)


READINGS_WITH_HOUR_DISTANCE_SQL = (
    f"SELECT *, {_HOURS_TO_NOON} AS hour_distance FROM {_READINGS}"
)


def readings_with_day_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings with the standard forecast's Gaussian day weight."""
    df = readings_with_day_distance(spark, data_dir)
    return features.with_gaussian_weight(
        df, "day_distance", defaults.DATE_BANDWIDTH_DAYS, "day_weight"
    )


READINGS_WITH_DAY_WEIGHT_SQL = f"""
SELECT *, {sql.gaussian_weight("day_distance", 100)} AS day_weight FROM ({READINGS_WITH_DAY_DISTANCE_SQL})
"""


def readings_with_time_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings with the sum and product of their day and hour weights for a noon target."""
    df = features.with_hour_distance(readings_with_day_weight(spark, data_dir), _NOON)
    df = features.with_gaussian_weight(
        df, "hour_distance", defaults.TIME_BANDWIDTH_HOURS, "hour_weight"
    )
    for kernel in KERNELS:
        df = features.with_combined_weight(
            df, ["day_weight", "hour_weight"], kernel, f"{kernel}_weight"
        )
    return df.select(
        "station", "obs_date", "obs_hour", "value", "sum_weight", "product_weight"
    )


READINGS_WITH_TIME_WEIGHTS_SQL = f"""
SELECT *, {sql.gaussian_weight(_DAYS_TO_TARGET, 100)} + {sql.gaussian_weight(_HOURS_TO_NOON, 5)} AS sum_weight,
       {sql.gaussian_weight(_DAYS_TO_TARGET, 100)} * {sql.gaussian_weight(_HOURS_TO_NOON, 5)} AS product_weight
FROM {_READINGS}
"""


def support_per_target_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's readings within one hour of each target hour."""
    hourly_counts = (
        Archive(spark, data_dir).temperature().groupBy("station", "obs_hour").count()
    )
    expanded = features.expand_target_hours(hourly_counts, defaults.TARGET_HOURS)
    count_within_hour = F.when(F.col("hour_distance") <= 1, F.col("count")).otherwise(0)
    by_hour = features.with_hour_distance(expanded, F.col("target_hour")).groupBy(
        "station", "target_hour"
    )
    return by_hour.agg(F.sum(count_within_hour).alias("readings"))


SUPPORT_PER_TARGET_HOUR_SQL = f"""
SELECT station, target_hour, count(*) FILTER ({sql.hour_distance("obs_hour", "target_hour")} <= 1) AS readings
FROM {_READINGS}, {sql.TARGET_HOURS} GROUP BY ALL
"""


def local_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature per hour of day, weighted by proximity to the default target location."""
    archive = Archive(spark, data_dir)
    with_hour = archive.temperature().filter(F.col("obs_hour").isNotNull())
    hourly = with_hour.groupBy("station", "obs_hour").agg(
        F.avg("value").alias("value"), F.count("*").alias("readings")
    )
    distances = station_distances(
        archive.stations(), defaults.TARGET_LATITUDE, defaults.TARGET_LONGITUDE
    )
    with_distance = hourly.join(distances, "station")
    weighted = features.with_gaussian_weight(
        with_distance, "distance_km", CORRECTED_CONFIG.h_distance_km, "nearness"
    )
    weighted = features.with_combined_weight(
        weighted, ["nearness", "readings"], "product"
    )
    return features.weighted_mean(
        weighted, "value", "weight", by=["obs_hour"], name="mean_temp"
    )


LOCAL_DAILY_CYCLE_SQL = f"""
SELECT obs_hour, sum(weight * value) / nullif(sum(weight), 0) AS mean_temp
FROM (SELECT *, {sql.gaussian_weight("distance_km", 500)} AS weight FROM ({READINGS_WITH_PLACE_DISTANCE_SQL}))
WHERE obs_hour IS NOT NULL GROUP BY ALL
"""
