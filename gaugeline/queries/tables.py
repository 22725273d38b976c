"""Queries that build or update stored tables from the archive and return the stored result."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.jobs import deliveries, monthly_totals, stores
from gaugeline.operators.series import GOOD
from gaugeline.plans.workspace import fresh_folder
from gaugeline.queries import sql_parts as sql
from gaugeline.sources.archive import Archive
from gaugeline.sources.stored import StoredTable

LOAD_CUTOFFS = (
    datetime.date(2014, 7, 1),
    datetime.date(2015, 1, 1),
    datetime.date(2016, 1, 1),
)


def _new_table(spark: SparkSession, label: str) -> StoredTable:
    return StoredTable(spark, fresh_folder(spark, label))


def build_readings_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both archives into one typed table with calendar columns, partitioned by measure and year."""
    archive = Archive(spark, data_dir)
    table = _new_table(spark, "readings")
    stores.build_readings_store(archive.temperature(), archive.precipitation(), table)
    return table.read()


BUILD_READINGS_STORE_SQL = f"""
SELECT measure, station, obs_date, {sql.HOUR} AS obs_hour, value AS reading, {sql.YEAR_MONTH},
       day(obs_date) AS day, strftime(obs_date, '%Y-%m') AS year_month
FROM {sql.RECORDS} WHERE {sql.IS_USABLE}
"""


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of temperature extremes and precipitation per station and day."""
    archive = Archive(spark, data_dir)
    table = _new_table(spark, "daily_weather")
    stores.build_daily_weather(archive.temperature(), archive.precipitation(), table)
    return table.read()


STATION_DAILY_WEATHER_SQL = f"""
WITH warmth AS (
    SELECT station, obs_date, max(value) AS max_day, min(value) AS min_day, count(*) AS readings
    FROM {sql.TEMPERATURE} GROUP BY ALL
), rain AS (
    SELECT station, obs_date, CAST({sql.VALUE_TOTAL} AS DOUBLE) AS daily_prec, count(*) AS readings
    FROM {sql.PRECIPITATION} GROUP BY ALL
)
SELECT station, obs_date, max_day, min_day, daily_prec,
       coalesce(warmth.readings, 0) AS temp_readings, coalesce(rain.readings, 0) AS prec_readings
FROM warmth FULL JOIN rain USING (station, obs_date)
"""


def merge_temperature_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the archived data and return the current temperature per station and timestamp."""
    archive = Archive(spark, data_dir)
    table = _new_table(spark, "current_temperatures")
    deliveries.init_current_values_table(archive.records("temperature"), table)
    deliveries.merge_delivery(
        archive.table("temperature_lines"), table, number=1, on_bad="drop"
    )
    return deliveries.read_merge_outcomes(table).withColumnRenamed("value", "temp_c")


MERGE_TEMPERATURE_DELIVERY_SQL = f"""
WITH archived AS (
    SELECT station, obs_date, obs_time, first(value ORDER BY received_at DESC, value DESC) AS stored
    FROM {sql.TEMPERATURE} WHERE obs_hour IS NOT NULL GROUP BY ALL
), delivery AS (
    SELECT station, obs_date, obs_time, arg_max(value, line_id) AS delivered
    FROM {sql.parsed_lines("temperature_lines", True)} WHERE verdict = 'good' GROUP BY ALL
)
SELECT station, obs_date, obs_time, coalesce(delivered, stored) AS temp_c,
       CASE WHEN delivered IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted'
            WHEN delivered = stored THEN 'unchanged' ELSE 'updated' END AS outcome
FROM archived FULL JOIN delivery USING (station, obs_date, obs_time)
"""


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly precipitation totals per station after four incremental loads in arrival order."""
    records = Archive(spark, data_dir).records("precipitation")
    table = _new_table(spark, "monthly_totals")
    monthly_totals.refresh_monthly_totals(records, table, LOAD_CUTOFFS, catch_up=True)
    return table.read()


REFRESH_MONTHLY_TOTALS_SQL = f"""
SELECT station, {sql.YEAR_MONTH}, CAST({sql.VALUE_TOTAL} AS DOUBLE) AS monthly_prec, count(*) AS readings,
       max(CASE WHEN received_at < DATE '2014-07-01' THEN 1 WHEN received_at < DATE '2015-01-01' THEN 2
                WHEN received_at < DATE '2016-01-01' THEN 3 ELSE 4 END) AS last_load
FROM {sql.PRECIPITATION} GROUP BY ALL
"""


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to hourly intervals so stations with different schedules can be compared."""
    table = _new_table(spark, "hourly_temperatures")
    stores.build_hourly_series(Archive(spark, data_dir).records("temperature"), table)
    return table.read().withColumnRenamed("value", "temp_c")


HOURLY_TEMPERATURE_SERIES_SQL = f"""
WITH spans AS (
    SELECT *, lead(moment) OVER series AS next_moment, lead(value) OVER series AS next_value
    FROM {sql.CURRENT_TEMPERATURES} WINDOW series AS (PARTITION BY station ORDER BY moment)
), hours AS (
    SELECT station, date_trunc('hour', moment) + to_hours(range) AS tick, tick <> moment AS interpolated,
           value + if(interpolated, (next_value - value) * epoch(tick - moment) / epoch(next_moment - moment), 0) AS y
    FROM spans, range(7)
    WHERE tick = moment OR (moment < tick AND tick < next_moment AND next_moment <= moment + INTERVAL 6 HOUR)
)
SELECT station, CAST(tick AS DATE) AS obs_date, CAST(hour(tick) AS INT) AS obs_hour, {sql.snap_to_zero("y")} AS temp_c,
       interpolated
FROM hours
"""


def temperature_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split temperature records into clean and quarantine tables and return each record with its verdict."""
    records = (
        Archive(spark, data_dir)
        .table("temperature_readings")
        .withColumnRenamed("temp_c", "value")
    )
    clean, quarantine = stores.build_clean_and_quarantine_tables(
        records, _new_table(spark, "screened_temperatures")
    )
    combined = clean.withColumn("verdict", F.lit(GOOD)).unionByName(quarantine)
    return combined.select(
        "station", "obs_date", "obs_time", F.col("value").alias("temp_c"), "verdict"
    )


TEMPERATURE_QUALITY_JOB_SQL = f"""
WITH marked AS (
    SELECT station, obs_date, obs_time, value, {sql.OBS_TIMESTAMP} AS moment,
           coalesce({sql.IS_USABLE} AND {sql.VALID_TIME}, false) AS usable,
           row_number() OVER (PARTITION BY usable, station, moment ORDER BY received_at DESC, value DESC) = 1 AS stays
    FROM {sql.RECORDS} WHERE measure = 'temperature'
), compared AS (
    SELECT *, if(moment - lag(moment) OVER series <= INTERVAL 12 HOUR, level - lag(level) OVER series, NULL) AS up,
           if(lead(moment) OVER series - moment <= INTERVAL 12 HOUR, level - lead(level) OVER series, NULL) AS down
    FROM (SELECT *, {sql.to_decimal("value")} AS level FROM marked WHERE usable AND stays)
    WINDOW series AS (PARTITION BY station ORDER BY moment)
), chains AS (
    SELECT *, count_if(up IS DISTINCT FROM 0) OVER (PARTITION BY station ORDER BY moment) AS chain FROM compared
)
SELECT station, obs_date, obs_time, value AS temp_c,
       CASE WHEN (up > 10 AND down > 10) OR (up < -10 AND down < -10) THEN 'spike'
            WHEN count(*) OVER (PARTITION BY station, chain) >= 4 THEN 'stuck' ELSE 'good' END AS verdict
FROM chains
UNION ALL
SELECT station, obs_date, obs_time, value, if(usable, 'superseded', 'unusable') FROM marked WHERE NOT (usable AND stays)
"""
