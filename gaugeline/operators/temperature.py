"""Extremes, counts and means of temperature readings.

Each operator starts with an aggregation that Spark combines map-side before the shuffle, so a
station with a large share of the readings does not cause task skew.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.defaults import (
    MEAN_YEARS,
    MONTHLY_MEAN_DIVISOR,
    RECORD_YEARS,
    WARM_THRESHOLD,
    YearRange,
)
from gaugeline.functions.dates import month_key, year_key
from gaugeline.functions.numbers import Rounding, exact_sum, rounded_ratio
from gaugeline.operators.readings import filter_at_least, within_years
from gaugeline.options import require_choice, require_positive

Pick = Literal["extreme", "first"]
Divisor = int | Literal["observed"]

_SIGNS = {"max": -1, "min": 1}


def yearly_extremes(
    readings: DataFrame, years: YearRange | None = RECORD_YEARS
) -> DataFrame:
    """Return ``year, yearlymax, yearlymin`` across all stations."""
    by_year = within_years(readings, years).groupBy(year_key())
    return by_year.agg(
        F.max("value").alias("yearlymax"), F.min("value").alias("yearlymin")
    )


def yearly_max(
    readings: DataFrame, years: YearRange | None = RECORD_YEARS
) -> DataFrame:
    """Return ``year, yearlymax`` across all stations."""
    return yearly_extremes(readings, years).drop("yearlymin")


def yearly_min(
    readings: DataFrame, years: YearRange | None = RECORD_YEARS
) -> DataFrame:
    """Return ``year, yearlymin`` across all stations."""
    return yearly_extremes(readings, years).drop("yearlymax")


def yearly_records(
    readings: DataFrame, years: YearRange | None = RECORD_YEARS
) -> DataFrame:
    """Return each year's ``"max"`` and ``"min"`` reading as ``kind, year, station_id, obs_date, value``.

    Ties are broken by smallest station id, then earliest date. ``readings`` may be a streaming DataFrame.
    """

    def aggregate_extreme(kind: str) -> Column:
        sort_key = (F.col("value") * _SIGNS[kind]).alias("rank")
        return F.min(F.struct(sort_key, "station", "obs_date", "value")).alias(kind)

    extremes = (
        within_years(readings, years)
        .groupBy(year_key())
        .agg(*map(aggregate_extreme, _SIGNS))
    )
    return extremes.unpivot("year", list(_SIGNS), "kind", "record").select(
        "kind",
        "year",
        F.col("record.station").alias("station_id"),
        "record.obs_date",
        "record.value",
    )


def yearly_extremes_with_station(
    readings: DataFrame, years: YearRange | None = RECORD_YEARS, pick: Pick = "extreme"
) -> DataFrame:
    """Return each year's ``"max"`` and ``"min"`` with a station, as ``kind, year, station_id, value``.

    With ``pick="extreme"``, the station is the smallest id that measured the value. With
    ``"first"``, it is the smallest id with any reading that year.

    Selecting an id requires a sort-based aggregation, so readings are pre-aggregated per station and year.
    """
    require_choice("pick", pick, ("extreme", "first"))

    def aggregate_extreme(kind: str) -> Column:
        extreme = F.min(
            F.struct(F.col(kind) * _SIGNS[kind], "station", F.col(kind).alias("value"))
        )
        station = extreme["station"] if pick == "extreme" else F.min("station")
        return F.struct(
            station.alias("station_id"), extreme["value"].alias("value")
        ).alias(kind)

    by_station = within_years(readings, years).groupBy(year_key(), "station")
    station_years = by_station.agg(
        F.max("value").alias("max"), F.min("value").alias("min")
    )
    extremes = station_years.groupBy("year").agg(*map(aggregate_extreme, _SIGNS))
    return extremes.unpivot("year", list(_SIGNS), "kind", "record").select(
        "kind", "year", "record.*"
    )


def _yearly_with_station(
    readings: DataFrame, kind: str, years: YearRange | None, pick: Pick
) -> DataFrame:
    extremes = yearly_extremes_with_station(readings, years, pick).filter(
        F.col("kind") == kind
    )
    return extremes.select("year", "station_id", F.col("value").alias(f"yearly{kind}"))


def yearly_max_with_station(
    readings: DataFrame, years: YearRange | None = RECORD_YEARS, pick: Pick = "extreme"
) -> DataFrame:
    """Return ``year, station_id, yearlymax``. See :func:`yearly_extremes_with_station`."""
    return _yearly_with_station(readings, "max", years, pick)


def yearly_min_with_station(
    readings: DataFrame, years: YearRange | None = RECORD_YEARS, pick: Pick = "extreme"
) -> DataFrame:
    """Return ``year, station_id, yearlymin``. See :func:`yearly_extremes_with_station`."""
    return _yearly_with_station(readings, "min", years, pick)


def _warm_reading_keys(
    readings: DataFrame, threshold: float, years: YearRange | None
) -> DataFrame:
    return filter_at_least(within_years(readings, years), threshold).select(
        year_key(), month_key(), "station"
    )


def monthly_reading_count(
    readings: DataFrame,
    threshold: float = WARM_THRESHOLD,
    years: YearRange | None = RECORD_YEARS,
) -> DataFrame:
    """Count readings at or above the threshold as ``year, month, count``. Months with none are omitted."""
    return (
        _warm_reading_keys(readings, threshold, years).groupBy("year", "month").count()
    )


def distinct_station_months(
    readings: DataFrame,
    threshold: float = WARM_THRESHOLD,
    years: YearRange | None = RECORD_YEARS,
) -> DataFrame:
    """Return each distinct ``year, month, station`` with a reading at or above the threshold."""
    return _warm_reading_keys(readings, threshold, years).distinct()


def monthly_station_count(
    readings: DataFrame,
    threshold: float = WARM_THRESHOLD,
    years: YearRange | None = RECORD_YEARS,
) -> DataFrame:
    """Count distinct stations that reached the threshold as ``year, month, count``."""
    return (
        distinct_station_months(readings, threshold, years)
        .groupBy("year", "month")
        .count()
    )


def station_max(readings: DataFrame) -> DataFrame:
    """Return each station's highest reading as ``station, max_temp``."""
    return readings.groupBy("station").agg(F.max("value").alias("max_temp"))


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Return ``station, obs_date, max_day, min_day``. The extremes are equal on days with a single reading."""
    by_day = readings.groupBy("station", "obs_date")
    return by_day.agg(F.max("value").alias("max_day"), F.min("value").alias("min_day"))


def stack_daily_extremes(readings: DataFrame) -> DataFrame:
    """Unpivot the daily extremes to ``station, obs_date, kind, value``.

    Each station-day has a ``"max"`` and a ``"min"`` row, even when the values are equal.
    """
    daily = daily_extremes(readings).withColumnsRenamed(
        {"max_day": "max", "min_day": "min"}
    )
    return daily.unpivot(["station", "obs_date"], ["max", "min"], "kind", "value")


def mean_of_extremes(
    divisor: Divisor = MONTHLY_MEAN_DIVISOR, rounding: Rounding = "half_up"
) -> Column:
    """Compute ``avgMonthlyTemperature`` from a month's ``extremes_total`` and ``observed_days``."""
    if divisor == "observed":
        denominator = 2 * F.col("observed_days")
    else:
        require_positive("divisor", divisor)
        denominator = F.lit(divisor)
    return rounded_ratio(F.col("extremes_total"), denominator, 1, rounding).alias(
        "avgMonthlyTemperature"
    )


def _monthly_extremes_total(readings: DataFrame, years: YearRange | None) -> DataFrame:
    by_month = daily_extremes(within_years(readings, years)).groupBy(
        year_key(), month_key(), "station"
    )
    return by_month.agg(
        exact_sum(F.col("max_day"), F.col("min_day")).alias("extremes_total"),
        F.count("*").alias("observed_days"),
    )


def monthly_mean_temperature(
    readings: DataFrame,
    years: YearRange | None = MEAN_YEARS,
    divisor: Divisor = MONTHLY_MEAN_DIVISOR,
    rounding: Rounding = "half_up",
) -> DataFrame:
    """Return ``year, month, station, avgMonthlyTemperature``, rounded to one decimal place.

    The mean is the sum of the daily maxima and minima divided by ``divisor``. The default of 62 biases
    short and incomplete months toward zero; ``"observed"`` divides by twice the number of days with data.
    """
    totals = _monthly_extremes_total(readings, years)
    return totals.select(
        "year", "month", "station", mean_of_extremes(divisor, rounding)
    )


def monthly_mean_observed_days(
    readings: DataFrame, years: YearRange | None = MEAN_YEARS
) -> DataFrame:
    """Compute the monthly mean over ``observed_days`` only, flagging fully observed months as ``complete``."""
    days_in_month = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    is_complete = (F.col("observed_days") == days_in_month).alias("complete")
    totals = _monthly_extremes_total(readings, years)
    return totals.select(
        "year",
        "month",
        "station",
        "observed_days",
        mean_of_extremes("observed"),
        is_complete,
    )
