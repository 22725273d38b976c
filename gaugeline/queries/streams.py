"""Streaming jobs backfilled from the archive. Each query returns its job's persisted result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.readings import is_usable, usable_readings
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.forecasts import CORRECTED_FORECAST
from gaugeline.queries.precipitation import STATIONS_IN_BANDS_SQL
from gaugeline.queries.temperature import MONTHLY_MEAN_TEMPERATURE_SQL, YEARLY_RECORDS
from gaugeline.sources.archive import VALUE_COLUMNS, Archive, as_records
from gaugeline.sources.lines import GOOD
from gaugeline.streaming import aggregates, rollups
from gaugeline.streaming.forecast import track_forecast
from gaugeline.streaming.ingest import QUARANTINE, ingest_lines
from gaugeline.streaming.job import StreamJob
from gaugeline.streaming.replay import create_backfill_job, replay, replay_in_order


def _new_job(spark: SparkSession, data_dir: str, measure: str) -> StreamJob:
    return create_backfill_job(Archive(spark, data_dir), f"{measure}_readings")


def _stream_usable_records(
    spark: SparkSession, data_dir: str, measure: str, *more_columns: str
) -> DataFrame:
    """Return a stream of usable records, selecting only ``station, obs_date, value`` and ``more_columns``."""
    columns = ["station", "obs_date", VALUE_COLUMNS[measure], *more_columns]
    return as_records(
        replay(Archive(spark, data_dir), f"{measure}_readings", columns), measure
    ).filter(is_usable())


def stream_read_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest temperature lines into result and quarantine tables, returning all rows with their validation status."""
    archive = Archive(spark, data_dir)
    job = create_backfill_job(archive, "temperature_lines")
    ingest_lines(
        replay(archive, "temperature_lines", ["line_id", "raw_line"]), job
    ).awaitTermination()
    rejected = job.table(QUARANTINE).read().drop("raw_line")
    accepted = (
        job.result.read()
        .withColumn("verdict", F.lit(GOOD))
        .withColumnRenamed("value", "temp_c")
    )
    return rejected.unionByName(accepted, allowMissingColumns=True)


STREAM_READ_TEMPERATURE_SQL = f"""
WITH parsed AS {sql.parsed_lines("temperature_lines", True)}
SELECT line_id, verdict, station, obs_date, obs_hour, value AS temp_c FROM parsed WHERE verdict = 'good'
UNION ALL BY NAME
SELECT line_id, verdict FROM parsed WHERE verdict <> 'good'
"""


def stream_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute yearly temperature extremes with their station and date."""
    job = _new_job(spark, data_dir, "temperature")
    aggregates.track_yearly_records(
        _stream_usable_records(spark, data_dir, "temperature"), job
    ).awaitTermination()
    return job.result.read().withColumnRenamed("value", "temp_c")


STREAM_YEARLY_EXTREMES_SQL = f"SELECT * FROM {YEARLY_RECORDS}"


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute monthly counts of warm readings and of the distinct stations reporting them."""
    job = _new_job(spark, data_dir, "temperature")
    rollups.track_monthly_counts(
        _stream_usable_records(spark, data_dir, "temperature"), job
    ).awaitTermination()
    return job.result.read()


STREAM_MONTHLY_COUNTS_SQL = f"""
SELECT {sql.YEAR_MONTH}, count(*) AS reading_count, count(DISTINCT station) AS station_count
FROM {sql.TEMPERATURE} WHERE year(obs_date) BETWEEN 1950 AND 2014 AND value >= 10 GROUP BY ALL
"""


def stream_monthly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's standard monthly mean temperature, updating it as late readings arrive."""
    job = _new_job(spark, data_dir, "temperature")
    aggregates.track_monthly_mean_temperature(
        _stream_usable_records(spark, data_dir, "temperature"), job
    ).awaitTermination()
    return job.result.read()


STREAM_MONTHLY_MEAN_TEMPERATURE_SQL = f"SELECT * FROM ({MONTHLY_MEAN_TEMPERATURE_SQL})"


def stream_stations_in_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track stations whose maxima are within the temperature and precipitation ranges, using both streams."""
    job = _new_job(spark, data_dir, "temperature")
    temperature = _stream_usable_records(spark, data_dir, "temperature")
    precipitation = _stream_usable_records(spark, data_dir, "precipitation")
    rollups.track_stations_in_bands(temperature, precipitation, job).awaitTermination()
    return job.result.read()


STREAM_STATIONS_IN_BANDS_SQL = f"SELECT * FROM ({STATIONS_IN_BANDS_SQL})"


def stream_regional_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each region's mean monthly precipitation."""
    job = _new_job(spark, data_dir, "precipitation")
    region_lists = Archive(spark, data_dir).region_lists()
    readings = _stream_usable_records(spark, data_dir, "precipitation")
    rollups.track_regional_precipitation(readings, region_lists, job).awaitTermination()
    return job.result.read()


STREAM_REGIONAL_PRECIPITATION_SQL = f"""
SELECT region_name, {sql.YEAR_MONTH}, count(DISTINCT station) AS station_count,
       {sql.MEAN_PER_STATION} AS avgMonthlyPrecipitation
FROM {sql.PRECIPITATION} JOIN {sql.REGION_MEMBERS} USING (station) WHERE year(obs_date) BETWEEN 1993 AND 2016 GROUP BY ALL
"""


def stream_latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's latest temperature by event time, regardless of arrival order."""
    job = _new_job(spark, data_dir, "temperature")
    records = _stream_usable_records(
        spark, data_dir, "temperature", "obs_time", "received_at"
    )
    aggregates.track_latest_readings(records, job).awaitTermination()
    return job.result.read().withColumnRenamed("value", "temp_c")


STREAM_LATEST_TEMPERATURE_SQL = f"""
SELECT station, obs_date, obs_time, value AS temp_c FROM {sql.TEMPERATURE} WHERE obs_hour IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station ORDER BY obs_date DESC, obs_time DESC, received_at DESC, value DESC) = 1
"""


def stream_deduplicated_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily precipitation from a deduplicated stream; rows over 45 days late are counted but not summed."""
    job = _new_job(spark, data_dir, "precipitation")
    records = _stream_usable_records(
        spark, data_dir, "precipitation", "obs_time", "received_at"
    )
    rollups.track_deduplicated_daily_totals(records, job).awaitTermination()
    return job.result.read()


STREAM_DEDUPLICATED_DAILY_TOTAL_SQL = f"""
WITH marked AS (
    SELECT station, obs_date, obs_time, value, CAST(received_at AS DATE) - obs_date > 45 AS late, count(*) AS copies
    FROM {sql.PRECIPITATION} GROUP BY ALL
)
SELECT station, obs_date, count(*) FILTER (NOT late) AS readings,
       CAST({sql.VALUE_TOTAL} FILTER (NOT late) AS DOUBLE) AS daily_prec,
       CAST(coalesce(sum(copies) FILTER (late), 0) AS BIGINT) AS late_rows
FROM marked GROUP BY ALL
"""


def stream_kernel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the corrected forecast for the default target location and date as readings arrive."""
    job = _new_job(spark, data_dir, "temperature")
    stations = Archive(spark, data_dir).stations()
    readings = usable_readings(
        _stream_usable_records(spark, data_dir, "temperature", "obs_time")
    )
    track_forecast(readings, stations, job).awaitTermination()
    return job.result.read()


STREAM_KERNEL_FORECAST_SQL = f"SELECT * FROM {CORRECTED_FORECAST}"


def stream_closed_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in arrival order and return each station's extremes for finalised daily windows.

    Readings received over 45 days late are dropped. Windows within 45 days of the last arrival are still
    open when the replay ends, so they are not emitted.
    """
    job = _new_job(spark, data_dir, "temperature")
    records = Archive(spark, data_dir).records("temperature").drop("obs_time")
    replay_in_order(records, job, aggregates.publish_closed_days)
    return job.result.read()


STREAM_CLOSED_DAILY_EXTREMES_SQL = f"""
SELECT station, obs_date, max(value) AS max_day, min(value) AS min_day FROM {sql.TEMPERATURE}
WHERE CAST(received_at AS DATE) - obs_date <= 45
  AND (SELECT CAST(max(received_at) AS DATE) FROM {sql.TEMPERATURE}) - obs_date > 45
GROUP BY ALL
"""
