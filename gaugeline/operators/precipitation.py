"""Totals and means of precipitation readings, exact to six decimals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.dates import month_key, year_key
from gaugeline.functions.numbers import (
    Rounding,
    exact_large_sum,
    exact_sum,
    rounded_ratio,
)
from gaugeline.options import require_positive


def daily_total(readings: DataFrame) -> DataFrame:
    """Return daily totals as ``station, obs_date, daily_prec``. Days without readings are omitted."""
    return readings.groupBy("station", "obs_date").agg(
        exact_sum(F.col("value")).alias("daily_prec")
    )


def station_max_daily_total(readings: DataFrame) -> DataFrame:
    """Return each station's highest daily total as ``station, max_daily_prec``."""
    return (
        daily_total(readings)
        .groupBy("station")
        .agg(F.max("daily_prec").alias("max_daily_prec"))
    )


def wettest_day(readings: DataFrame) -> DataFrame:
    """Return :func:`station_max_daily_total` with that day's ``obs_date``. Ties go to the earliest date."""
    wettest_date = F.min_by(
        "obs_date", F.struct(-F.col("daily_prec"), "obs_date")
    ).alias("obs_date")
    return (
        daily_total(readings)
        .groupBy("station")
        .agg(F.max("daily_prec").alias("max_daily_prec"), wettest_date)
    )


def station_monthly_total(readings: DataFrame) -> DataFrame:
    """Return monthly totals as ``station, year, month, monthly_prec``."""
    by_month = readings.groupBy("station", year_key(), month_key())
    return by_month.agg(exact_sum(F.col("value")).alias("monthly_prec"))


def aggregate_monthly_totals(
    monthly_totals: DataFrame, by: Sequence[str] = (), rounding: Rounding = "half_up"
) -> DataFrame:
    """Aggregate :func:`station_monthly_total` output to ``total_prec, station_count, mean_prec`` per group and month.

    The mean is rounded to one decimal and covers the stations that reported that month. Stations
    with zero precipitation are included; stations with no readings are not.
    """
    aggregated = monthly_totals.groupBy(*by, "year", "month").agg(
        exact_large_sum(F.col("monthly_prec")).alias("total_prec"),
        F.count("*").alias("station_count"),
    )
    mean = rounded_ratio(F.col("total_prec"), F.col("station_count"), 1, rounding)
    return aggregated.withColumn("mean_prec", mean)


def monthly_mean_across_stations(
    monthly_totals: DataFrame, rounding: Rounding = "half_up"
) -> DataFrame:
    """Return the mean from :func:`aggregate_monthly_totals` as ``year, month, avgMonthlyPrecipitation``."""
    aggregated = aggregate_monthly_totals(monthly_totals, rounding=rounding)
    return aggregated.select(
        "year", "month", F.col("mean_prec").alias("avgMonthlyPrecipitation")
    )


def merge_sum_and_count(
    sums: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge separate ``total`` and ``count`` tables into ``total, count, mean`` per key.

    Either input may have multiple rows per key. The mean is null for a key missing from either input.
    """
    combined = sums.select(*keys, "total").unionByName(
        counts.select(*keys, "count"), allowMissingColumns=True
    )
    merged = combined.groupBy(*keys).agg(
        exact_large_sum(F.col("total")).alias("total"), F.sum("count").alias("count")
    )
    return merged.withColumn("mean", F.try_divide("total", "count"))


def wettest_spans(readings: DataFrame, days: int = 5) -> DataFrame:
    """Find the highest rolling total over ``days`` days for each station and year.

    Returns ``station, year, span_prec, last_day, observed_days``. A window ends on a day with a reading,
    is assigned to that day's year and may start in the previous year. Ties go to the earliest window.
    """
    require_positive("days", days)
    rolling_window = (
        Window.partitionBy("station")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_totals = daily_total(readings).select(
        "station",
        year_key(),
        exact_sum(F.col("daily_prec"), over=rolling_window).alias("span_prec"),
        F.col("obs_date").alias("last_day"),
        F.count("*").over(rolling_window).alias("observed_days"),
    )
    wettest = F.min(
        F.struct(-F.col("span_prec"), "last_day", "observed_days", "span_prec")
    ).alias("wettest")
    yearly = rolling_totals.groupBy("station", "year").agg(wettest)
    return yearly.select(
        "station",
        "year",
        "wettest.span_prec",
        "wettest.last_day",
        "wettest.observed_days",
    )
