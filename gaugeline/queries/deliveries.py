"""Queries that run the text readers and jobs on a delivery restored from the archive's raw lines."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.forecasting.config import STANDARD_CONFIG
from gaugeline.jobs import climate_report
from gaugeline.jobs.deliveries import validate_files
from gaugeline.jobs.kernel_forecast import run_kernel_forecast
from gaugeline.operators.readings import union_measures
from gaugeline.plans.workspace import fresh_folder
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.common import HOME_REGION
from gaugeline.sources import text
from gaugeline.sources.archive import Archive
from gaugeline.sources.delivery import restore_delivery

_REPORT_PARTS = ("temperature", "precipitation", "regions")


def _restore_parts(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Restore the given delivery parts to a new directory and return its path."""
    delivery_dir = fresh_folder(spark, "delivery")
    restore_delivery(Archive(spark, data_dir), delivery_dir, parts)
    return delivery_dir


def _restore_part(spark: SparkSession, data_dir: str, part: str) -> str:
    return f"{_restore_parts(spark, data_dir, part)}/{part}"


def _valid_lines_sql(table: str, require_time: bool) -> str:
    return f"(SELECT * FROM {sql.parsed_lines(table, require_time)} WHERE verdict = 'good')"


def read_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw temperature files into typed readings, quarantining malformed lines."""
    path = _restore_part(spark, data_dir, "temperature")
    readings = text.read_temperature(
        spark, path, "drop", fresh_folder(spark, "quarantine")
    )
    return readings.withColumnRenamed("value", "temp_c")


READ_TEMPERATURE_SQL = f"""
SELECT station, obs_date, obs_hour, value AS temp_c FROM {_valid_lines_sql("temperature_lines", True)}
"""


def read_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw precipitation files into typed readings, quarantining malformed lines."""
    path = _restore_part(spark, data_dir, "precipitation")
    readings = text.read_precipitation(
        spark, path, "drop", fresh_folder(spark, "quarantine")
    )
    return readings.withColumnRenamed("value", "precip_mm")


READ_PRECIPITATION_SQL = f"""
SELECT station, obs_date, obs_hour, value AS precip_mm FROM {_valid_lines_sql("precipitation_lines", False)}
"""


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw station metadata, keeping the last record with valid coordinates for each station."""
    return text.read_stations(spark, _restore_part(spark, data_dir, "stations")).drop(
        "height_m"
    )


READ_STATIONS_SQL = f"""
SELECT station, station_name, latitude, longitude
FROM (
    SELECT line_id, f[1] AS station, nullif(f[2], '') AS station_name,
           {sql.parse_number("f[4]")} AS latitude, {sql.parse_number("f[5]")} AS longitude
    FROM (SELECT line_id, string_split(raw_line, ';') AS f FROM station_lines)
)
WHERE station <> '' AND {sql.VALID_COORDINATES} QUALIFY line_id = max(line_id) OVER (PARTITION BY station)
"""


def read_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read station IDs and names from the raw station lists of all regions."""
    return text.read_region_lists(spark, _restore_part(spark, data_dir, "regions"))


READ_STATION_LIST_SQL = """
SELECT region_name, f[1] AS station, nullif(f[2], '') AS station_name
FROM (SELECT region_name, string_split(raw_line, ';') AS f FROM region_lines) WHERE f[1] <> ''
"""


def validate_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each reading file's malformed lines by error type and flag whether it passes strict validation."""
    archive = Archive(spark, data_dir)
    temperature = validate_files(archive.table("temperature_lines"))
    precipitation = validate_files(
        archive.table("precipitation_lines"), require_time=False
    )
    return union_measures(temperature, precipitation).withColumnRenamed(
        "measure", "kind"
    )


VALIDATE_READING_FILES_SQL = f"""
SELECT kind, file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'too_short') AS too_short, count(*) FILTER (verdict = 'no_station') AS no_station,
       count(*) FILTER (verdict = 'bad_date') AS bad_date, count(*) FILTER (verdict = 'bad_time') AS bad_time,
       count(*) FILTER (verdict = 'bad_number') AS bad_number,
       min(line_id) FILTER (verdict <> 'good') AS first_bad_line, bool_and(verdict = 'good') AS accepted
FROM (
    SELECT 'temperature' AS kind, * FROM {sql.parsed_lines("temperature_lines", True)}
    UNION ALL
    SELECT 'precipitation', * FROM {sql.parsed_lines("precipitation_lines", False)}
) GROUP BY ALL
"""


def climate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the climate report job on the raw files and return the union of its seven written outputs."""
    delivery_dir = _restore_parts(spark, data_dir, *_REPORT_PARTS)
    settings = climate_report.ReportSettings(HOME_REGION)
    output_dir = fresh_folder(spark, "climate_report")
    results = climate_report.run_climate_report(
        spark, delivery_dir, output_dir, settings, on_bad="drop"
    )
    return climate_report.union_results(results)


_CLIMATE_RESULTS = f"""(
WITH warmth AS {_valid_lines_sql("temperature_lines", False)},
rain AS {_valid_lines_sql("precipitation_lines", False)},
recorded AS (SELECT * FROM warmth WHERE year(obs_date) BETWEEN 1950 AND 2014)
SELECT 'yearly_max' AS result, strftime(obs_date, '%Y') AS period,
       first(station ORDER BY value DESC, station) AS station, max(value) AS measure, NULL::DOUBLE AS max_temp
FROM recorded GROUP BY period
UNION ALL
SELECT 'yearly_min', strftime(obs_date, '%Y'), first(station ORDER BY value, station), min(value), NULL
FROM recorded GROUP BY ALL
UNION ALL
SELECT 'warm_readings', strftime(obs_date, '%Y-%m'), 'all', count(*), NULL
FROM recorded WHERE value >= 10 GROUP BY ALL
UNION ALL
SELECT 'warm_stations', strftime(obs_date, '%Y-%m'), 'all', count(DISTINCT station), NULL
FROM recorded WHERE value >= 10 GROUP BY ALL
UNION ALL
SELECT 'monthly_mean', strftime(obs_date, '%Y-%m'), station, {sql.rounded_ratio(sql.EXTREMES_TOTAL, "62")}, NULL
FROM {sql.daily_extremes("warmth")} WHERE year(obs_date) BETWEEN 1960 AND 2014 GROUP BY ALL
UNION ALL
SELECT 'bands', 'all', station, CAST(wettest AS DOUBLE), hottest
FROM (SELECT station, max(total) AS wettest FROM {sql.daily_totals("rain")} GROUP BY ALL)
JOIN (SELECT station, max(value) AS hottest FROM warmth GROUP BY ALL) USING (station)
WHERE wettest BETWEEN 100 AND 200 AND hottest BETWEEN 25 AND 30
UNION ALL
SELECT 'regional_precipitation', strftime(obs_date, '%Y-%m'), 'all', {sql.MEAN_PER_STATION}, NULL
FROM rain
WHERE year(obs_date) BETWEEN 1993 AND 2016
  AND station IN (SELECT station FROM ({READ_STATION_LIST_SQL}) WHERE region_name = '{HOME_REGION}')
GROUP BY ALL
)"""
CLIMATE_REPORT_JOB_SQL = f"""
SELECT * REPLACE (CASE WHEN result LIKE 'yearly%' THEN 'all' ELSE station END AS station) FROM {_CLIMATE_RESULTS}
"""


def climate_report_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the top 20 rows from each of the climate report's seven results."""
    delivery_dir = _restore_parts(spark, data_dir, *_REPORT_PARTS)
    settings = climate_report.ReportSettings(HOME_REGION)
    top_rows = climate_report.climate_report_top_rows(
        spark, delivery_dir, settings, on_bad="drop"
    )
    return climate_report.union_results(top_rows)


CLIMATE_REPORT_TOP_ROWS_SQL = f"""
SELECT result, CAST(row_number() OVER ranking AS INT) AS sort_pos, period, station, measure, max_temp
FROM {_CLIMATE_RESULTS}
WINDOW ranking AS (
    PARTITION BY result
    ORDER BY CASE result WHEN 'bands' THEN station WHEN 'regional_precipitation' THEN period END DESC,
             measure DESC, period, station
)
QUALIFY sort_pos <= 20
"""


def kernel_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard forecast job with both kernels on the raw files and return the written predictions."""
    delivery_dir = _restore_parts(spark, data_dir, "temperature", "stations")
    return run_kernel_forecast(
        spark,
        delivery_dir,
        fresh_folder(spark, "kernel_forecast"),
        config=STANDARD_CONFIG,
        on_bad="drop",
    )


KERNEL_FORECAST_JOB_SQL = f"""
SELECT * FROM {sql.standard_forecast(_valid_lines_sql("temperature_lines", True), f"({READ_STATIONS_SQL})")}
"""
