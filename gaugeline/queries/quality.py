"""Data quality checks for the archive: coverage, duplicates, gaps, spikes and sensor bias."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import neighbours, quality, spikes
from gaugeline.operators.readings import union_measures
from gaugeline.queries import sql_parts as sql
from gaugeline.sources.archive import Archive


def _all_records(archive: Archive) -> DataFrame:
    return union_measures(
        archive.records("temperature"), archive.records("precipitation")
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date range, gaps, total and usable row counts, and registration status per station and measure."""
    archive = Archive(spark, data_dir)
    return quality.station_coverage(
        _all_records(archive), archive.stations(), by=["measure"]
    )


STATION_COVERAGE_SQL = f"""
WITH marked AS (
    SELECT measure, station, CASE WHEN {sql.IS_USABLE} THEN obs_date END AS day FROM {sql.RECORDS}
    WHERE station IS NOT NULL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY measure, station ORDER BY day) - 1 AS gap FROM marked
)
SELECT measure, station, count(*) AS row_count, count(day) AS usable_rows, min(day) AS first_day,
       max(day) AS last_day, count(DISTINCT day) AS observed_days, greatest(max(gap), 0) AS longest_gap,
       EXISTS (SELECT 1 FROM stations WHERE stations.station = gaps.station) AS registered
FROM gaps GROUP BY measure, station
"""


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings for the same measure, station and timestamp, which inflate counts and totals."""
    return quality.repeated_readings(
        _all_records(Archive(spark, data_dir)), by=["measure"]
    )


REPEATED_READINGS_SQL = f"""
SELECT measure, station, obs_date, obs_time, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       min(value) AS low_value, max(value) AS high_value,
       first(value ORDER BY received_at DESC, value DESC) AS latest_value
FROM {sql.RECORDS} WHERE {sql.IS_USABLE} AND obs_time IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures from the same station's readings on nearby days and hours."""
    return quality.fill_missing_values(Archive(spark, data_dir).records("temperature"))


FILL_MISSING_TEMPERATURES_SQL = f"""
WITH gaps AS (
    SELECT DISTINCT station, obs_date, obs_time, {sql.HOUR} AS obs_hour FROM temperature_readings
    WHERE station IS NOT NULL AND obs_date IS NOT NULL AND {sql.VALID_TIME} AND isfinite(temp_c) IS NOT TRUE
), terms AS (
    SELECT g.*, d.value, {sql.gaussian_weight("g.obs_date - d.obs_date", 2)}
                         * {sql.gaussian_weight(sql.hour_distance("g.obs_hour", "d.obs_hour"), 5)} AS weight
    FROM gaps g LEFT JOIN {sql.TEMPERATURE} d
      ON d.station = g.station AND d.obs_date BETWEEN g.obs_date - 3 AND g.obs_date + 3 AND d.obs_hour IS NOT NULL
)
SELECT station, obs_date, obs_time, count(value) AS donors, {sql.snap_to_zero(sql.WEIGHTED_MEAN)} AS estimate
FROM terms GROUP BY ALL
"""


def clip_temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return min, max and mean temperature per station and calendar month after sigma clipping."""
    return spikes.clip_spikes(Archive(spark, data_dir).temperature()).withColumnRenamed(
        "passes", "rounds"
    )


_CLIPPING_PASSES = "".join(f""", pass_{iteration} AS (
    SELECT station, month, value, coalesce(removed_in, CASE
        WHEN abs(value - avg(kept) OVER months) > 3 * stddev_pop(kept) OVER months + 1e-9 THEN {iteration} END
    ) AS removed_in
    FROM (SELECT *, CASE WHEN removed_in IS NULL THEN value END AS kept FROM pass_{iteration - 1})
    WINDOW months AS (PARTITION BY station, month)
)""" for iteration in range(1, 6))
CLIP_TEMPERATURE_SPIKES_SQL = f"""
WITH pass_0 AS (
    SELECT station, month(obs_date) AS month, value, NULL::INT AS removed_in FROM {sql.TEMPERATURE}
){_CLIPPING_PASSES}
SELECT station, month, count(left_over) AS kept, count(removed_in) AS removed,
       CAST(count(DISTINCT removed_in) AS INT) AS rounds, {sql.snap_to_zero("min(left_over)")} AS min_temp,
       {sql.snap_to_zero("max(left_over)")} AS max_temp, {sql.snap_to_zero("avg(left_over)")} AS mean_temp
FROM (SELECT *, CASE WHEN removed_in IS NULL THEN value END AS left_over FROM pass_5) GROUP BY station, month
"""


def nearest_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily maxima with its nearest neighbour's to detect sensor bias."""
    archive = Archive(spark, data_dir)
    return neighbours.nearest_neighbour_check(archive.temperature(), archive.stations())


NEAREST_NEIGHBOUR_CHECK_SQL = f"""
WITH days AS {sql.daily_extremes()},
reporting AS (SELECT * FROM {sql.POSITIONS} WHERE station IN (SELECT station FROM days)),
pairs AS (
    SELECT a.station, b.station AS neighbour,
           {sql.great_circle_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_km
    FROM reporting a JOIN reporting b ON a.station <> b.station
    QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY distance_km, neighbour) = 1
)
SELECT pairs.*, count(theirs.max_day) AS shared_days,
       {sql.snap_to_zero("avg(own.max_day - theirs.max_day)")} AS mean_difference
FROM pairs JOIN days own ON own.station = pairs.station
LEFT JOIN days theirs ON theirs.station = neighbour AND theirs.obs_date = own.obs_date
GROUP BY ALL
"""
