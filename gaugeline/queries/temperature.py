"""Queries for temperature extremes, counts and means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.defaults import MEAN_YEARS, TEMPERATURE_RANGE
from gaugeline.operators import temperature
from gaugeline.operators.ordering import order_by_measure, order_by_station, top_k
from gaugeline.operators.readings import filter_between, filter_years
from gaugeline.plans.ranking import with_sort_position
from gaugeline.plans.workspace import checkpoint, fresh_folder
from gaugeline.queries import sql_parts as sql
from gaugeline.sources.archive import Archive
from gaugeline.sources.results import write_result

_RECORD_YEARS = f"(SELECT *, {sql.YEAR_MONTH} FROM {sql.TEMPERATURE} WHERE year(obs_date) BETWEEN 1950 AND 2014)"
_MEAN_YEAR_DAYS = (
    f"(SELECT * FROM {sql.daily_extremes()} WHERE year(obs_date) BETWEEN 1960 AND 2014)"
)


def _publish_ranking(result: DataFrame, measure: str, label: str) -> DataFrame:
    """Sort a result by ``measure`` descending, write it as text and return the sorted DataFrame."""
    ranking = checkpoint(
        order_by_measure(
            result, measure, [name for name in result.columns if name != measure]
        )
    )
    write_result(ranking, fresh_folder(result.sparkSession, label))
    return ranking


def yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum temperature per year and write a ranking for each measure."""
    extremes = checkpoint(
        temperature.yearly_extremes(Archive(spark, data_dir).temperature())
    )
    output_dir = fresh_folder(spark, "yearly_extremes")
    for measure in ("yearlymax", "yearlymin"):
        write_result(
            order_by_measure(extremes.select("year", measure), measure, ["year"]),
            f"{output_dir}/{measure}",
        )
    return order_by_measure(extremes, "yearlymax", ["year"])


YEARLY_EXTREMES_SQL = f"""
SELECT year, max(value) AS yearlymax, min(value) AS yearlymin FROM {_RECORD_YEARS} GROUP BY ALL
ORDER BY yearlymax DESC, year
"""


def yearly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years by maximum temperature, descending."""
    return order_by_measure(
        temperature.yearly_max(Archive(spark, data_dir).temperature()),
        "yearlymax",
        ["year"],
    )


YEARLY_MAX_SQL = f"""
SELECT year, yearlymax FROM ({YEARLY_EXTREMES_SQL})
ORDER BY yearlymax DESC, year
"""


def yearly_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years by minimum temperature, descending."""
    return order_by_measure(
        temperature.yearly_min(Archive(spark, data_dir).temperature()),
        "yearlymin",
        ["year"],
    )


YEARLY_MIN_SQL = f"""
SELECT year, yearlymin FROM ({YEARLY_EXTREMES_SQL})
ORDER BY yearlymin DESC, year
"""


def yearly_extremes_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's maximum and minimum temperature with the reporting station."""
    extremes = temperature.yearly_extremes_with_station(
        Archive(spark, data_dir).temperature()
    )
    return extremes.withColumnRenamed("value", "temp_c").orderBy(
        "kind", F.desc("temp_c"), "year"
    )


YEARLY_RECORDS = f"""(
    SELECT kind, year, station AS station_id, obs_date, value AS temp_c
    FROM {_RECORD_YEARS}, (VALUES ('max', -1), ('min', 1)) kinds(kind, direction)
    QUALIFY row_number() OVER (PARTITION BY kind, year ORDER BY direction * value, station, obs_date) = 1
)"""
YEARLY_EXTREMES_WITH_STATION_SQL = f"""
SELECT kind, year, station_id, temp_c FROM {YEARLY_RECORDS}
ORDER BY kind, temp_c DESC, year
"""


def yearly_max_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years by maximum temperature and include the reporting station."""
    maxima = temperature.yearly_max_with_station(Archive(spark, data_dir).temperature())
    return order_by_measure(maxima, "yearlymax", ["year"])


YEARLY_MAX_WITH_STATION_SQL = f"""
SELECT year, station_id, temp_c AS yearlymax FROM {YEARLY_RECORDS} WHERE kind = 'max'
ORDER BY yearlymax DESC, year
"""


def yearly_min_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years by minimum temperature and include the reporting station."""
    minima = temperature.yearly_min_with_station(Archive(spark, data_dir).temperature())
    return order_by_measure(minima, "yearlymin", ["year"])


YEARLY_MIN_WITH_STATION_SQL = f"""
SELECT year, station_id, temp_c AS yearlymin FROM {YEARLY_RECORDS} WHERE kind = 'min'
ORDER BY yearlymin DESC, year
"""


def monthly_reading_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by the number of readings of at least 10 degrees and write the result as text."""
    counts = temperature.monthly_reading_count(Archive(spark, data_dir).temperature())
    return _publish_ranking(counts, "count", "monthly_reading_count")


MONTHLY_READING_COUNT_SQL = f"""
SELECT year, month, count(*) AS count FROM {_RECORD_YEARS} WHERE value >= 10 GROUP BY ALL
ORDER BY count DESC, year, month
"""


def monthly_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by the number of distinct stations that reached 10 degrees and write the result as text."""
    counts = temperature.monthly_station_count(Archive(spark, data_dir).temperature())
    return _publish_ranking(counts, "count", "monthly_station_count")


MONTHLY_STATION_COUNT_SQL = f"""
SELECT year, month, count(DISTINCT station) AS count FROM {_RECORD_YEARS} WHERE value >= 10 GROUP BY ALL
ORDER BY count DESC, year, month
"""


def distinct_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct station-months with a reading of at least 10 degrees."""
    return temperature.distinct_station_months(Archive(spark, data_dir).temperature())


DISTINCT_STATION_MONTHS_SQL = (
    f"SELECT DISTINCT year, month, station FROM {_RECORD_YEARS} WHERE value >= 10"
)


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum temperature per station and day."""
    return temperature.daily_extremes(Archive(spark, data_dir).temperature())


DAILY_EXTREMES_SQL = f"SELECT * FROM {sql.daily_extremes()}"


def stack_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily maxima and minima used for the monthly means into long format."""
    readings = filter_years(Archive(spark, data_dir).temperature(), *MEAN_YEARS)
    return temperature.stack_daily_extremes(readings).withColumnRenamed(
        "value", "temp_c"
    )


STACK_DAILY_EXTREMES_SQL = f"""
SELECT station, obs_date, 'max' AS kind, max_day AS temp_c FROM {_MEAN_YEAR_DAYS}
UNION ALL
SELECT station, obs_date, 'min', min_day FROM {_MEAN_YEAR_DAYS}
"""


def monthly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station-months by standard mean temperature and write the result as text."""
    means = temperature.monthly_mean_temperature(Archive(spark, data_dir).temperature())
    return _publish_ranking(means, "avgMonthlyTemperature", "monthly_mean_temperature")


MONTHLY_MEAN_TEMPERATURE_SQL = f"""
SELECT {sql.YEAR_MONTH}, station, {sql.rounded_ratio(sql.EXTREMES_TOTAL, "62")} AS avgMonthlyTemperature
FROM {_MEAN_YEAR_DAYS} GROUP BY ALL
ORDER BY avgMonthlyTemperature DESC, year, month, station
"""


def warmest_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 station-months by standard mean temperature."""
    means = temperature.monthly_mean_temperature(Archive(spark, data_dir).temperature())
    return top_k(means, "avgMonthlyTemperature", ["year", "month", "station"])


WARMEST_STATION_MONTHS_SQL = f"{MONTHLY_MEAN_TEMPERATURE_SQL} LIMIT 20"


def monthly_mean_observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly mean temperature over observed days, with a flag for complete months."""
    return temperature.monthly_mean_observed_days(
        Archive(spark, data_dir).temperature()
    )


MONTHLY_MEAN_OBSERVED_DAYS_SQL = f"""
SELECT {sql.YEAR_MONTH}, station, count(*) AS observed_days,
       {sql.rounded_ratio(sql.EXTREMES_TOTAL, "2 * count(*)")} AS avgMonthlyTemperature,
       count(*) = day(last_day(min(obs_date))) AS complete
FROM {_MEAN_YEAR_DAYS} GROUP BY ALL
"""


def station_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's all-time maximum temperature, an ``in_band`` flag and its sort position by ID."""
    maxima = temperature.station_max(Archive(spark, data_dir).temperature())
    flagged = maxima.withColumn(
        "in_band", F.col("max_temp").between(*TEMPERATURE_RANGE)
    )
    return with_sort_position(order_by_station(flagged))


STATION_MAX_SQL = f"""
SELECT station, max(value) AS max_temp, max(value) BETWEEN 25 AND 30 AS in_band,
       row_number() OVER (ORDER BY station DESC) AS sort_pos
FROM {sql.TEMPERATURE} GROUP BY station
"""


def stations_in_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose all-time maximum temperature is between 25 and 30 degrees, inclusive."""
    maxima = temperature.station_max(Archive(spark, data_dir).temperature())
    return filter_between(maxima, "max_temp", *TEMPERATURE_RANGE)


STATIONS_IN_TEMPERATURE_BAND_SQL = (
    f"SELECT station, max_temp FROM ({STATION_MAX_SQL}) WHERE in_band"
)


def hottest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations by their all-time maximum temperature."""
    return order_by_measure(
        temperature.station_max(Archive(spark, data_dir).temperature()),
        "max_temp",
        ["station"],
    )


HOTTEST_STATIONS_SQL = f"""
SELECT station, max_temp FROM ({STATION_MAX_SQL})
ORDER BY max_temp DESC, station
"""
