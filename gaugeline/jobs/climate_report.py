"""Climate report job: compute seven result tables from delivered temperature, precipitation and region files."""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import defaults
from gaugeline.defaults import ValueRange, YearRange
from gaugeline.functions.dates import month_key, period_label, year_key
from gaugeline.functions.numbers import Rounding, exact_sum
from gaugeline.operators.precipitation import daily_total
from gaugeline.operators.readings import within_years
from gaugeline.operators.regions import regional_monthly_precipitation
from gaugeline.operators.temperature import (
    Divisor,
    mean_of_extremes,
    monthly_station_count,
    yearly_max_with_station,
    yearly_min_with_station,
)
from gaugeline.operators.weather import stations_in_bands
from gaugeline.plans.concurrent import map_concurrently
from gaugeline.plans.ranking import top_k_rows
from gaugeline.plans.workspace import checkpoint
from gaugeline.sources.delivery import DeliveryLayout
from gaugeline.sources.files import require_absent
from gaugeline.sources.lines import BadLinePolicy
from gaugeline.sources.results import read_result, write_result
from gaugeline.sources.sql import register_tables
from gaugeline.sources.text import (
    read_precipitation,
    read_region_lists,
    read_temperature,
)

# Maps each result name to its measure column.
MEASURES = {
    "yearly_max": "yearlymax",
    "yearly_min": "yearlymin",
    "warm_readings": "count",
    "warm_stations": "count",
    "monthly_mean": "avgMonthlyTemperature",
    "bands": "max_daily_prec",
    "regional_precipitation": "avgMonthlyPrecipitation",
}


@dataclass(frozen=True)
class ReportSettings:
    """Report parameters. ``region`` selects the region whose precipitation is averaged."""

    region: str
    record_years: YearRange = defaults.RECORD_YEARS
    mean_years: YearRange = defaults.MEAN_YEARS
    precipitation_years: YearRange = defaults.PRECIPITATION_YEARS
    warm_threshold: float = defaults.WARM_THRESHOLD
    temp_band: ValueRange = defaults.TEMPERATURE_RANGE
    prec_band: ValueRange = defaults.PRECIPITATION_RANGE
    divisor: Divisor = defaults.MONTHLY_MEAN_DIVISOR
    rounding: Rounding = "half_up"


class ReportInputs(NamedTuple):
    """Input DataFrames: temperature readings, precipitation readings and per-region station lists."""

    temperature: DataFrame
    precipitation: DataFrame
    region_lists: DataFrame


def _read_inputs(
    spark: SparkSession,
    folder: str,
    layout: DeliveryLayout,
    region: str,
    on_bad: BadLinePolicy,
) -> ReportInputs:
    """Read the report inputs. The report does not use the time of day, so unparseable times are allowed."""
    return ReportInputs(
        read_temperature(
            spark, f"{folder}/{layout.temperature}", on_bad, require_time=False
        ),
        read_precipitation(spark, f"{folder}/{layout.precipitation}", on_bad),
        read_region_lists(spark, f"{folder}/{layout.regions}", region),
    )


def _month_start() -> Column:
    return F.trunc("obs_date", "month").alias("obs_date")


def _aggregate_monthly_temperature(
    temperature: DataFrame, warm_threshold: float
) -> DataFrame:
    daily_stats = temperature.groupBy("station", "obs_date").agg(
        F.max("value").alias("highest"),
        F.min("value").alias("lowest"),
        F.count_if(F.col("value") >= warm_threshold).alias("warm_readings"),
    )
    return daily_stats.groupBy("station", _month_start()).agg(
        F.max("highest").alias("highest"),
        F.min("lowest").alias("lowest"),
        F.sum("warm_readings").alias("warm_readings"),
        exact_sum(F.col("highest"), F.col("lowest")).alias("extremes_total"),
        F.count("*").alias("observed_days"),
    )


def _aggregate_monthly_precipitation(precipitation: DataFrame) -> DataFrame:
    by_month = daily_total(precipitation).groupBy("station", _month_start())
    return by_month.agg(
        F.max("daily_prec").alias("wettest_day"),
        exact_sum(F.col("daily_prec")).alias("total"),
    )


def _monthly_metric_as_readings(monthly_stats: DataFrame, metric_col: str) -> DataFrame:
    """Project a monthly metric onto the readings schema so the standard operators can be reused."""
    return monthly_stats.select("station", "obs_date", F.col(metric_col).alias("value"))


def compute_climate_results(
    inputs: ReportInputs, settings: ReportSettings
) -> dict[str, DataFrame]:
    """Return the seven unsorted results, keyed by name.

    Each readings table is scanned once and eagerly checkpointed with one row per station and month.
    All results derive from the checkpoints, so a malformed line fails the job before any result is written.
    """
    monthly_aggregates = [
        _aggregate_monthly_temperature(inputs.temperature, settings.warm_threshold),
        _aggregate_monthly_precipitation(inputs.precipitation),
    ]
    monthly_temp, monthly_prec = map_concurrently(
        inputs.temperature.sparkSession, checkpoint, monthly_aggregates
    )
    max_temp = _monthly_metric_as_readings(monthly_temp, "highest")
    min_temp = _monthly_metric_as_readings(monthly_temp, "lowest")
    max_daily_prec = _monthly_metric_as_readings(monthly_prec, "wettest_day")
    total_prec = _monthly_metric_as_readings(monthly_prec, "total")
    warm_months = within_years(monthly_temp, settings.record_years).filter(
        F.col("warm_readings") > 0
    )
    region_stations = inputs.region_lists.filter(
        F.col("region_name") == settings.region
    )
    mean_temp = mean_of_extremes(settings.divisor, settings.rounding)
    return {
        "yearly_max": yearly_max_with_station(max_temp, settings.record_years),
        "yearly_min": yearly_min_with_station(min_temp, settings.record_years),
        "warm_readings": warm_months.groupBy(year_key(), month_key()).agg(
            F.sum("warm_readings").alias("count")
        ),
        "warm_stations": monthly_station_count(
            max_temp, settings.warm_threshold, settings.record_years
        ),
        "monthly_mean": within_years(monthly_temp, settings.mean_years).select(
            year_key(), month_key(), "station", mean_temp
        ),
        "bands": stations_in_bands(
            max_temp, max_daily_prec, settings.temp_band, settings.prec_band
        ),
        "regional_precipitation": regional_monthly_precipitation(
            total_prec, region_stations, settings.precipitation_years, settings.rounding
        ),
    }


def _sort_columns(name: str, result: DataFrame) -> list[Column]:
    if name == "bands":
        return [F.desc("station")]
    if name == "regional_precipitation":
        return [F.desc("year"), F.desc("month")]
    tie_breakers = [
        F.col(key) for key in ("year", "month", "station") if key in result.columns
    ]
    return [F.desc(MEASURES[name]), *tie_breakers]


def run_climate_report(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: ReportSettings,
    on_bad: BadLinePolicy = "fail",
    layout: DeliveryLayout = DeliveryLayout(),
) -> dict[str, DataFrame]:
    """Sort and write each result to ``output_folder/<name>``, then return the results read back from there.

    If any of the seven output folders exists, the job fails before it reads or writes anything.
    """
    paths = {name: f"{output_folder}/{name}" for name in MEASURES}
    require_absent(spark, *paths.values())
    results = compute_climate_results(
        _read_inputs(spark, input_folder, layout, settings.region, on_bad), settings
    )

    def write_and_reload(name: str) -> DataFrame:
        result = results[name].drop("station_id")
        write_result(result.orderBy(*_sort_columns(name, result)), paths[name])
        return read_result(spark, paths[name], result.schema)

    return dict(zip(results, map_concurrently(spark, write_and_reload, list(results))))


def climate_report_top_rows(
    spark: SparkSession,
    input_folder: str,
    settings: ReportSettings,
    on_bad: BadLinePolicy = "fail",
    layout: DeliveryLayout = DeliveryLayout(),
    k: int = defaults.TOP_ROWS,
) -> dict[str, DataFrame]:
    """Return the top ``k`` rows of each result, numbered by ``sort_pos``. Yearly extremes include the station.

    The inputs remain registered for later SQL queries as ``delivered_temperature``,
    ``delivered_precipitation`` and ``delivered_region_lists``.
    """
    inputs = _read_inputs(spark, input_folder, layout, settings.region, on_bad)
    tables = {f"delivered_{name}": df for name, df in inputs._asdict().items()}
    register_tables(tables)
    results = compute_climate_results(ReportInputs(*map(spark.table, tables)), settings)
    return {
        name: top_k_rows(result, _sort_columns(name, result), k)
        for name, result in results.items()
    }


def union_results(results: dict[str, DataFrame]) -> DataFrame:
    """Union the results as ``result, [sort_pos,] period, station, measure, max_temp``. Missing keys become ``"all"``."""

    def to_long_format(name: str, result: DataFrame) -> DataFrame:
        result = result.withColumnRenamed("station_id", "station")
        columns = {col_name: F.col(col_name) for col_name in result.columns}
        period = (
            period_label(columns["year"], columns.get("month"))
            if "year" in columns
            else F.lit("all")
        )
        return result.select(
            F.lit(name).alias("result"),
            *(["sort_pos"] if "sort_pos" in columns else []),
            period.alias("period"),
            columns.get("station", F.lit("all")).alias("station"),
            columns[MEASURES[name]].cast("double").alias("measure"),
            columns.get("max_temp", F.lit(None)).cast("double").alias("max_temp"),
        )

    return reduce(
        DataFrame.unionByName,
        (to_long_format(name, result) for name, result in results.items()),
    )
