"""Normalize tables to the readings schema and filter readings."""

import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.defaults import WARM_THRESHOLD, YearRange
from gaugeline.functions.dates import HOURS_PER_DAY
from gaugeline.functions.numbers import is_finite
from gaugeline.functions.parsing import parse_hour
from gaugeline.options import require_choice

CalendarRule = Literal["feb_or_29th", "leap_day", "none"]

CALENDAR_RULES: tuple[CalendarRule, ...] = ("feb_or_29th", "leap_day", "none")


def is_usable() -> Column:
    """Return a predicate matching rows with a non-null ``station`` and ``obs_date`` and a finite ``value``."""
    return (
        F.col("station").isNotNull()
        & F.col("obs_date").isNotNull()
        & is_finite(F.col("value"))
    )


def as_readings(
    df: DataFrame,
    station: Column | str,
    date: Column | str,
    value: Column | str,
    hour: Column | str | None = None,
) -> DataFrame:
    """Select, cast and rename columns to match the readings schema, and drop unusable rows.

    Values that fail to cast become null, as do hours outside 0 to 23.
    """

    def cast_column(column: Column | str | None, data_type: str) -> Column:
        return (F.col(column) if isinstance(column, str) else F.lit(column)).try_cast(
            data_type
        )

    obs_hour = cast_column(hour, "int")
    return df.select(
        cast_column(station, "string").alias("station"),
        cast_column(date, "date").alias("obs_date"),
        F.when(obs_hour.between(0, HOURS_PER_DAY - 1), obs_hour).alias("obs_hour"),
        cast_column(value, "double").alias("value"),
    ).filter(is_usable())


def usable_readings(records: DataFrame) -> DataFrame:
    """Convert usable archive records to readings, without deduplicating."""
    obs_hour = parse_hour(F.col("obs_time")).alias("obs_hour")
    return records.filter(is_usable()).select("station", "obs_date", obs_hour, "value")


def union_measures(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Union both tables, adding a leading ``measure`` column that identifies the source."""
    return temperature.select(F.lit("temperature").alias("measure"), "*").unionByName(
        precipitation.select(F.lit("precipitation").alias("measure"), "*")
    )


def filter_years(readings: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Keep readings from ``first_year`` to ``last_year``, inclusive.

    Filters on the date rather than its year so that the predicate is pushed down to the Parquet scan.
    """
    return readings.filter(
        F.col("obs_date").between(
            datetime.date(first_year, 1, 1), datetime.date(last_year, 12, 31)
        )
    )


def within_years(readings: DataFrame, years: YearRange | None) -> DataFrame:
    """Apply :func:`filter_years` for an operator's optional ``years`` argument. None keeps all years."""
    return readings if years is None else filter_years(readings, *years)


def collect_distinct_years(df: DataFrame) -> list[int]:
    """Collect the sorted, distinct ``year`` values.

    The date range bounds the result size. Using the values as filter literals enables partition pruning.
    """
    return sorted(row.year for row in df.select("year").distinct().collect())


def filter_at_least(
    readings: DataFrame, threshold: float = WARM_THRESHOLD
) -> DataFrame:
    """Keep readings at or above the threshold."""
    return readings.filter(F.col("value") >= threshold)


def filter_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows where ``column`` is between ``low`` and ``high``, inclusive."""
    return df.filter(F.col(column).between(low, high))


def history_until(
    readings: DataFrame, date: datetime.date | Column, include_target_day: bool = True
) -> DataFrame:
    """Keep the readings up to the forecast target ``date``.

    Including the target day allows look-ahead: a morning forecast can use that evening's readings.
    """
    obs_date = F.col("obs_date")
    return readings.filter(obs_date <= date if include_target_day else obs_date < date)


def exclude_calendar_days(
    readings: DataFrame, rule: CalendarRule = "feb_or_29th"
) -> DataFrame:
    """Drop dates according to ``rule`` so that the readings fit a 365-day calendar.

    ``"leap_day"`` drops 29 February. ``"feb_or_29th"``, which the standard forecast uses, drops all
    of February and the 29th of every month. ``"none"`` keeps everything.
    """
    require_choice("rule", rule, CALENDAR_RULES)
    if rule == "none":
        return readings
    is_february = F.month("obs_date") == 2
    is_29th = F.dayofmonth("obs_date") == 29
    return readings.filter(
        ~(is_february & is_29th if rule == "leap_day" else is_february | is_29th)
    )
