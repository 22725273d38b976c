"""Regional temperature and precipitation queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.defaults import PRECIPITATION_YEARS, RECORD_YEARS, WARM_THRESHOLD
from gaugeline.operators import regions, stations
from gaugeline.operators.ordering import order_by_period
from gaugeline.operators.readings import filter_years
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.common import HOME_REGION, publish
from gaugeline.sources.archive import Archive
from gaugeline.sources.sql import run_sql

_IN_HOME_REGION = f"station IN (SELECT station FROM region_stations WHERE region_name = '{HOME_REGION}')"
_HOME_PRECIPITATION = f"""(
    SELECT * FROM {sql.PRECIPITATION} WHERE year(obs_date) BETWEEN 1993 AND 2016 AND {_IN_HOME_REGION}
)"""


def regional_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish mean monthly precipitation across the home region's stations as text and return it newest first."""
    archive = Archive(spark, data_dir)
    monthly_means = regions.regional_monthly_precipitation(
        archive.precipitation(), archive.station_list(HOME_REGION)
    )
    return order_by_period(publish(monthly_means, "regional_monthly_precipitation"))


REGIONAL_MONTHLY_PRECIPITATION_SQL = f"""
SELECT {sql.YEAR_MONTH}, {sql.MEAN_PER_STATION} AS avgMonthlyPrecipitation FROM {_HOME_PRECIPITATION} GROUP BY ALL
ORDER BY year DESC, month DESC
"""


def export_region_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the home region's precipitation readings as text and read them back."""
    archive = Archive(spark, data_dir)
    readings = filter_years(archive.precipitation(), *PRECIPITATION_YEARS)
    region_readings = stations.restrict_to_stations(
        readings, archive.station_list(HOME_REGION)
    )
    return publish(
        region_readings.withColumnRenamed("value", "precip_mm"), "region_readings"
    )


EXPORT_REGION_READINGS_SQL = (
    f"SELECT station, obs_date, obs_hour, value AS precip_mm FROM {_HOME_PRECIPITATION}"
)


def home_region_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature readings from the home region's stations."""
    archive = Archive(spark, data_dir)
    return stations.restrict_to_stations(
        archive.temperature(), archive.station_list(HOME_REGION)
    )


HOME_REGION_TEMPERATURES_SQL = f"""
SELECT station, obs_date, obs_hour, value FROM {sql.TEMPERATURE} WHERE {_IN_HOME_REGION}
"""


def join_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join region and station names onto precipitation readings, with one row per matching station list entry."""
    archive = Archive(spark, data_dir)
    readings = (
        archive.precipitation().drop("obs_hour").withColumnRenamed("value", "precip_mm")
    )
    joined = stations.join_station_list(readings, archive.region_lists())
    return joined.select(
        "region_name", "station", "station_name", "obs_date", "precip_mm"
    )


JOIN_STATION_LIST_SQL = f"""
SELECT region_name, station, station_name, obs_date, value AS precip_mm
FROM {sql.PRECIPITATION} JOIN region_stations USING (station)
"""


def regional_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature and mean precipitation per region and month."""
    archive = Archive(spark, data_dir)
    return regions.regional_monthly_climate(
        archive.temperature(), archive.precipitation(), archive.region_lists()
    )


REGIONAL_MONTHLY_CLIMATE_SQL = f"""
WITH warmth AS (
    SELECT region_name, {sql.YEAR_MONTH}, {sql.rounded_ratio(sql.EXTREMES_TOTAL, "2 * count(*)")} AS mean_temp,
           count(DISTINCT station) AS stations
    FROM {sql.daily_extremes()} JOIN {sql.REGION_MEMBERS} USING (station) GROUP BY ALL
), rain AS (
    SELECT region_name, {sql.YEAR_MONTH}, {sql.MEAN_PER_STATION} AS mean_prec, count(DISTINCT station) AS stations
    FROM {sql.PRECIPITATION} JOIN {sql.REGION_MEMBERS} USING (station) GROUP BY ALL
)
SELECT region_name, year, month, mean_temp, coalesce(warmth.stations, 0) AS temp_stations,
       mean_prec, coalesce(rain.stations, 0) AS prec_stations
FROM warmth FULL JOIN rain USING (region_name, year, month) WHERE year BETWEEN 1993 AND 2016
"""


def hottest_days_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 hottest station-days in each region."""
    archive = Archive(spark, data_dir)
    return regions.hottest_days_per_region(
        archive.temperature(), archive.region_lists()
    )


HOTTEST_DAYS_PER_REGION_SQL = f"""
SELECT region_name,
       CAST(row_number() OVER (PARTITION BY region_name ORDER BY max_day DESC, station, obs_date) AS INT) AS sort_pos,
       station, obs_date, max_day
FROM {sql.daily_extremes()} JOIN {sql.REGION_MEMBERS} USING (station)
WHERE year(obs_date) BETWEEN 1950 AND 2014 QUALIFY sort_pos <= 20
"""


def regional_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's temperature trend per decade using only within-station variation."""
    archive = Archive(spark, data_dir)
    return regions.regional_warming_trend(archive.temperature(), archive.region_lists())


REGIONAL_WARMING_TREND_SQL = f"""
WITH centred AS (
    SELECT station, year - avg(year) OVER series AS dx, mean - avg(mean) OVER series AS dy
    FROM {sql.MONTHLY_MEANS} WINDOW series AS (PARTITION BY station, month) QUALIFY count(*) OVER series >= 2
)
SELECT region_name, count(*) AS station_months, {sql.snap_to_zero("10 * sum(dx * dy) / sum(dx * dx)")} AS trend_per_decade
FROM centred JOIN {sql.REGION_MEMBERS} USING (station) GROUP BY ALL
"""

_REGIONAL_EXTREMES_STATEMENT = """
WITH station_years AS (
    SELECT station, CAST(year(obs_date) AS BIGINT) AS year, min(value) AS lowest, max(value) AS highest
    FROM temperature
    WHERE obs_date BETWEEN make_date(:first_year, 1, 1) AND make_date(:last_year, 12, 31)
    GROUP BY ALL
), members AS (
    SELECT DISTINCT region_name, station FROM region_lists WHERE region_name IS NOT NULL
)
SELECT region_name, year, min(lowest) AS yearlymin, max(highest) AS yearlymax, count(*) AS station_count
FROM station_years JOIN members USING (station)
GROUP BY region_name, year
ORDER BY yearlymax DESC, region_name, year
"""


def sql_regional_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each region's yearly temperature extremes with Spark SQL, binding the year range as parameters."""
    archive = Archive(spark, data_dir)
    tables = {
        "temperature": archive.temperature(),
        "region_lists": archive.region_lists(),
    }
    params = dict(zip(("first_year", "last_year"), RECORD_YEARS))
    return run_sql(spark, _REGIONAL_EXTREMES_STATEMENT, tables, params)


SQL_REGIONAL_YEARLY_EXTREMES_SQL = f"""
SELECT region_name, year(obs_date) AS year, min(value) AS yearlymin, max(value) AS yearlymax,
       count(DISTINCT station) AS station_count
FROM {sql.TEMPERATURE} JOIN {sql.REGION_MEMBERS} USING (station) WHERE year(obs_date) BETWEEN 1950 AND 2014 GROUP BY ALL
ORDER BY yearlymax DESC, region_name, year
"""

_FIRST_WARM_DAY_STATEMENT = """
WITH station_years AS (
    SELECT station, CAST(year(obs_date) AS BIGINT) AS year, min(obs_date) AS first_warm_day
    FROM temperature WHERE value >= :threshold GROUP BY ALL
)
SELECT region_name, year, min(first_warm_day) AS first_warm_day
FROM station_years JOIN region_members USING (station)
GROUP BY region_name, year
"""


def sql_regional_first_warm_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Spark SQL to find the first day with a reading of at least 10 degrees per region and year."""
    archive = Archive(spark, data_dir)
    tables = {
        "temperature": archive.temperature(),
        "region_members": stations.region_members(archive.region_lists()),
    }
    return run_sql(
        spark, _FIRST_WARM_DAY_STATEMENT, tables, {"threshold": WARM_THRESHOLD}
    )


SQL_REGIONAL_FIRST_WARM_DAY_SQL = f"""
SELECT region_name, year(obs_date) AS year, min(obs_date) AS first_warm_day
FROM {sql.TEMPERATURE} JOIN {sql.REGION_MEMBERS} USING (station) WHERE value >= 10 GROUP BY ALL
"""
