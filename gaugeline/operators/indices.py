"""Yearly indices of extreme weather. Thresholds are those of Zhang et al. (2011), used in climate monitoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.dates import year_key
from gaugeline.operators.climatology import group_consecutive_days
from gaugeline.operators.precipitation import daily_total
from gaugeline.operators.temperature import daily_extremes
from gaugeline.operators.weather import station_daily_weather

WET_DAY_MM = 1.0

# Each index counts the rows of the daily weather table that match its SQL predicate.
DAY_COUNTS = {
    "frost_days": "min_day < 0",
    "ice_days": "max_day < 0",
    "summer_days": "max_day > 25",
    "tropical_nights": "min_day > 20",
    "wet_days": f"daily_prec >= {WET_DAY_MM}",
    "heavy_precipitation_days": "daily_prec >= 10",
}


def yearly_day_counts(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Return ``station, year, temp_days, prec_days`` and the :data:`DAY_COUNTS` indices over those observed days.

    An index is null, not zero, for a year with no observations of its measure.
    """
    counts = (
        F.sum(F.expr(condition).cast("int")).alias(name)
        for name, condition in DAY_COUNTS.items()
    )
    by_year = station_daily_weather(temperature, precipitation).groupBy(
        "station", year_key()
    )
    return by_year.agg(
        F.count("max_day").alias("temp_days"),
        F.count("daily_prec").alias("prec_days"),
        *counts,
    )


def longest_dry_spells(
    precipitation: DataFrame, wet_day_mm: float = WET_DAY_MM
) -> DataFrame:
    """Return ``station, year, first_day, last_day, spell_days`` for the longest dry spell ending in each year.

    A day without readings is treated as unknown rather than dry, and ends a spell. Ties go to the earliest spell.
    """
    spells = group_consecutive_days(
        daily_total(precipitation).filter(F.col("daily_prec") < wet_day_mm)
    )
    longest = F.min_by(
        F.struct("first_day", "last_day", "spell_days"),
        F.struct(-F.col("spell_days"), "first_day"),
    )
    by_year = spells.groupBy("station", year_key("last_day"))
    return by_year.agg(longest.alias("longest")).select("station", "year", "longest.*")


def record_days_per_year(temperature: DataFrame) -> DataFrame:
    """Count record highs and lows per year across the network.

    Returns ``year, compared_days, warm_records, cold_records``. A station-day sets a record if it
    exceeds that station's extreme for the same calendar day in all earlier years. In a stationary
    climate, warm and cold records are equally common.
    """
    calendar_day_window = Window.partitionBy(
        "station", F.month("obs_date"), F.dayofmonth("obs_date")
    ).orderBy("obs_date")
    prior_years_window = calendar_day_window.rowsBetween(Window.unboundedPreceding, -1)
    record_flags = daily_extremes(temperature).select(
        year_key(),
        (F.col("max_day") > F.max("max_day").over(prior_years_window)).alias("warmest"),
        (F.col("min_day") < F.min("min_day").over(prior_years_window)).alias("coldest"),
    )
    return record_flags.groupBy("year").agg(
        F.count("warmest").alias("compared_days"),
        F.count_if("warmest").alias("warm_records"),
        F.count_if("coldest").alias("cold_records"),
    )
