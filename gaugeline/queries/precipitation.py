"""Precipitation aggregates, and stations filtered by both temperature and precipitation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.defaults import PRECIPITATION_RANGE
from gaugeline.operators import precipitation, series, storms, weather
from gaugeline.operators.features import with_rounded_ratio
from gaugeline.operators.ordering import order_by_period, order_by_station
from gaugeline.operators.readings import filter_between
from gaugeline.operators.stations import join_station_summaries
from gaugeline.operators.temperature import station_max
from gaugeline.plans.ranking import with_sort_position
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.common import publish
from gaugeline.sources.archive import Archive


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total precipitation per station and day."""
    return precipitation.daily_total(Archive(spark, data_dir).precipitation())


DAILY_TOTAL_SQL = f"SELECT station, obs_date, CAST(total AS DOUBLE) AS daily_prec FROM {sql.daily_totals()}"


def published_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily precipitation totals per station as text and read them back."""
    return publish(daily_total(spark, data_dir), "daily_totals")


PUBLISHED_DAILY_TOTALS_SQL = DAILY_TOTAL_SQL


def station_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total precipitation per station and month, ranked from highest to lowest."""
    totals = precipitation.station_monthly_total(
        Archive(spark, data_dir).precipitation()
    )
    return with_sort_position(
        totals.orderBy(F.desc("monthly_prec"), "station", "year", "month")
    )


STATION_MONTHLY_TOTAL_SQL = f"""
SELECT *, row_number() OVER (ORDER BY monthly_prec DESC, station, year, month) AS sort_pos
FROM (
    SELECT station, {sql.YEAR_MONTH}, CAST({sql.VALUE_TOTAL} AS DOUBLE) AS monthly_prec
    FROM {sql.PRECIPITATION} GROUP BY ALL
)
"""


def station_max_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's wettest day, flagging totals between 100 and 200 mm."""
    wettest_days = precipitation.wettest_day(Archive(spark, data_dir).precipitation())
    return wettest_days.withColumn(
        "in_band", F.col("max_daily_prec").between(*PRECIPITATION_RANGE)
    )


STATION_MAX_DAILY_TOTAL_SQL = f"""
SELECT station, CAST(total AS DOUBLE) AS max_daily_prec, obs_date, total BETWEEN 100 AND 200 AS in_band
FROM {sql.daily_totals()}
QUALIFY row_number() OVER (PARTITION BY station ORDER BY total DESC, obs_date) = 1
"""


def stations_in_precipitation_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations with a maximum daily total of 100 to 200 mm, ordered by ID descending."""
    max_totals = precipitation.station_max_daily_total(
        Archive(spark, data_dir).precipitation()
    )
    return order_by_station(
        filter_between(max_totals, "max_daily_prec", *PRECIPITATION_RANGE)
    )


STATIONS_IN_PRECIPITATION_BAND_SQL = f"""
SELECT station, max_daily_prec FROM ({STATION_MAX_DAILY_TOTAL_SQL}) WHERE in_band
ORDER BY station DESC
"""


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum daily precipitation and maximum temperature of each station that measures both."""
    archive = Archive(spark, data_dir)
    max_totals = precipitation.station_max_daily_total(archive.precipitation())
    return join_station_summaries(max_totals, station_max(archive.temperature()))


STATION_RECORDS_SQL = f"""
SELECT station, max_daily_prec, max(value) AS max_temp
FROM ({STATION_MAX_DAILY_TOTAL_SQL}) JOIN {sql.TEMPERATURE} USING (station) GROUP BY ALL
"""


def stations_in_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stations with a maximum temperature of 25 to 30 degrees and a maximum daily total of 100 to 200 mm."""
    archive = Archive(spark, data_dir)
    matching_stations = weather.stations_in_bands(
        archive.temperature(), archive.precipitation()
    )
    return order_by_station(publish(matching_stations, "stations_in_bands"))


STATIONS_IN_BANDS_SQL = f"""
SELECT * FROM ({STATION_RECORDS_SQL}) WHERE max_temp BETWEEN 25 AND 30 AND max_daily_prec BETWEEN 100 AND 200
ORDER BY station DESC
"""


def network_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total precipitation, station count and mean per station for each month, ranked newest first."""
    totals = precipitation.station_monthly_total(
        Archive(spark, data_dir).precipitation()
    )
    return with_sort_position(
        order_by_period(precipitation.aggregate_monthly_totals(totals))
    )


NETWORK_MONTHLY_PRECIPITATION_SQL = f"""
SELECT *, row_number() OVER (ORDER BY year DESC, month DESC) AS sort_pos
FROM (
    SELECT {sql.YEAR_MONTH}, CAST({sql.VALUE_TOTAL} AS DOUBLE) AS total_prec,
           count(DISTINCT station) AS station_count, {sql.MEAN_PER_STATION} AS mean_prec
    FROM {sql.PRECIPITATION} GROUP BY ALL
)
"""


def monthly_mean_across_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean monthly precipitation across all reporting stations."""
    totals = precipitation.station_monthly_total(
        Archive(spark, data_dir).precipitation()
    )
    return precipitation.monthly_mean_across_stations(totals)


MONTHLY_MEAN_ACROSS_STATIONS_SQL = f"""
SELECT year, month, mean_prec AS avgMonthlyPrecipitation FROM ({NETWORK_MONTHLY_PRECIPITATION_SQL})
"""


def monthly_precipitation_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum station totals for each month, newest first."""
    by_month = precipitation.station_monthly_total(
        Archive(spark, data_dir).precipitation()
    ).groupBy("year", "month")
    return order_by_period(
        by_month.agg(
            F.min("monthly_prec").alias("driest"),
            F.max("monthly_prec").alias("wettest"),
        )
    )


MONTHLY_PRECIPITATION_RANGE_SQL = f"""
SELECT year, month, min(monthly_prec) AS driest, max(monthly_prec) AS wettest
FROM ({STATION_MONTHLY_TOTAL_SQL}) GROUP BY ALL
ORDER BY year DESC, month DESC
"""


def precipitation_per_wet_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's total precipitation, wet-day count and mean per wet day."""
    readings = Archive(spark, data_dir).precipitation()
    wet_days = (
        precipitation.daily_total(readings)
        .filter(F.col("daily_prec") > 0)
        .withColumn("count", F.lit(1))
    )
    return precipitation.merge_sum_and_count(
        readings.withColumnRenamed("value", "total"), wet_days, ["station"]
    )


PRECIPITATION_PER_WET_DAY_SQL = f"""
SELECT station, CAST(sum(total) AS DOUBLE) AS total, nullif(count(*) FILTER (total > 0), 0) AS count,
       CAST(sum(total) AS DOUBLE) / nullif(count(*) FILTER (total > 0), 0) AS mean
FROM {sql.daily_totals()} GROUP BY station
"""


def wet_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each station's observed days with precipitation, rounded to one decimal place."""
    by_station = precipitation.daily_total(
        Archive(spark, data_dir).precipitation()
    ).groupBy("station")
    counts = by_station.agg(
        F.count_if(F.col("daily_prec") > 0).alias("wet_days"),
        F.count("*").alias("observed_days"),
    )
    return with_rounded_ratio(counts, "wet_days", "observed_days", name="wet_share")


WET_DAY_SHARE_SQL = f"""
SELECT *, {sql.rounded_ratio("wet_days", "observed_days")} AS wet_share
FROM (
    SELECT station, count(*) FILTER (total > 0) AS wet_days, count(*) AS observed_days
    FROM {sql.daily_totals()} GROUP BY ALL
)
"""


def wettest_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rolling five-day precipitation total per station and year."""
    max_rolling_totals = precipitation.wettest_spans(
        Archive(spark, data_dir).precipitation(), days=5
    )
    return max_rolling_totals.withColumnRenamed("span_prec", "five_day_prec")


WETTEST_FIVE_DAYS_SQL = f"""
SELECT ends.station, year(ends.obs_date) AS year, CAST(sum(days.total) AS DOUBLE) AS five_day_prec,
       ends.obs_date AS last_day, count(*) AS observed_days
FROM {sql.daily_totals()} ends
JOIN {sql.daily_totals()} days
  ON days.station = ends.station AND days.obs_date BETWEEN ends.obs_date - 4 AND ends.obs_date
GROUP BY ends.station, ends.obs_date
QUALIFY row_number() OVER (PARTITION BY ends.station, year ORDER BY five_day_prec DESC, last_day) = 1
"""


def snow_and_rain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's monthly precipitation into snow and rain using the temperature nearest in time."""
    archive = Archive(spark, data_dir)
    return series.snow_and_rain_totals(
        archive.records("precipitation"), archive.records("temperature")
    )


SNOW_AND_RAIN_TOTALS_SQL = f"""
WITH amounts AS (SELECT *, {sql.OBS_TIMESTAMP} AS moment FROM {sql.PRECIPITATION}),
nearest AS (
    SELECT p.station, p.moment, first(t.value ORDER BY abs(epoch(t.moment - p.moment)), t.moment) AS degrees
    FROM amounts p JOIN {sql.CURRENT_TEMPERATURES} t
      ON t.station = p.station AND t.moment BETWEEN p.moment - INTERVAL 6 HOUR AND p.moment + INTERVAL 6 HOUR
    GROUP BY ALL
)
SELECT station, {sql.YEAR_MONTH},
       CAST(coalesce({sql.VALUE_TOTAL} FILTER (degrees <= 1), 0) AS DOUBLE) AS snow_prec,
       CAST(coalesce({sql.VALUE_TOTAL} FILTER (degrees > 1), 0) AS DOUBLE) AS rain_prec,
       CAST(coalesce({sql.VALUE_TOTAL} FILTER (degrees IS NULL), 0) AS DOUBLE) AS unknown_prec,
       count(*) AS readings, count(degrees) AS matched_readings
FROM amounts LEFT JOIN nearest USING (station, moment) GROUP BY ALL
"""


def heavy_precipitation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per heavy precipitation event, with its duration, extent and peak."""
    archive = Archive(spark, data_dir)
    return storms.heavy_precipitation_events(
        archive.precipitation(), archive.stations()
    )


HEAVY_PRECIPITATION_EVENTS_SQL = f"""
WITH RECURSIVE heavy AS (
    SELECT row_number() OVER (ORDER BY total DESC, obs_date, station) AS id, station, obs_date, total,
           floor(latitude * 2) AS north, floor(longitude * 2) AS east
    FROM {sql.daily_totals()} JOIN {sql.POSITIONS} USING (station) WHERE total >= 10
), links AS (
    SELECT a.id, b.id AS other FROM heavy a JOIN heavy b
      ON b.obs_date BETWEEN a.obs_date - 1 AND a.obs_date + 1
     AND abs(a.north - b.north) <= 1 AND abs(a.east - b.east) <= 1
), reach(peak, id) AS (
    SELECT id, id FROM heavy
    UNION SELECT peak, other FROM reach JOIN links USING (id) WHERE other > peak
)
SELECT arg_min(station, id) AS peak_station, arg_min(obs_date, id) AS peak_day, CAST(max(total) AS DOUBLE) AS peak_prec,
       min(obs_date) AS first_day, max(obs_date) AS last_day, count(*) AS station_days,
       count(DISTINCT station) AS station_count
FROM heavy JOIN (SELECT id, min(peak) AS peak FROM reach GROUP BY id) USING (id) GROUP BY peak
"""
