"""Regional statistics. Readings are pre-aggregated per station before joining to the station lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.defaults import (
    MEAN_YEARS,
    PRECIPITATION_YEARS,
    RECORD_YEARS,
    TOP_ROWS,
    YearRange,
)
from gaugeline.functions.dates import month_key, year_key
from gaugeline.functions.numbers import (
    Rounding,
    exact_large_sum,
    exact_sum,
    rounded_ratio,
    zero_if_tiny,
)
from gaugeline.operators.climatology import station_monthly_means
from gaugeline.operators.ordering import order_by_period
from gaugeline.operators.precipitation import (
    monthly_mean_across_stations,
    station_monthly_total,
)
from gaugeline.operators.readings import within_years
from gaugeline.operators.stations import join_regions
from gaugeline.operators.temperature import daily_extremes
from gaugeline.operators.weather import station_daily_weather
from gaugeline.plans.ranking import top_k_rows_per_group
from gaugeline.plans.skew import fits_broadcast, bloom_semi_join


def regional_monthly_precipitation(
    precipitation: DataFrame,
    station_list: DataFrame,
    years: YearRange | None = PRECIPITATION_YEARS,
    rounding: Rounding = "half_up",
) -> DataFrame:
    """Average the monthly precipitation totals of the listed stations that reported.

    Returns ``year, month, avgMonthlyPrecipitation``, newest first. Duplicate list entries are ignored.
    Unlisted stations are filtered out before any shuffle: exactly if the list can be broadcast,
    otherwise approximately with a Bloom filter.
    """
    readings = within_years(precipitation, years)
    station_ids = station_list.select("station")
    if fits_broadcast(station_ids):
        listed_totals = station_monthly_total(
            readings.join(F.broadcast(station_ids), "station", "left_semi")
        )
    else:
        totals = station_monthly_total(
            bloom_semi_join(readings, station_ids, "station")
        )
        listed_totals = totals.join(station_ids.distinct(), "station", "left_semi")
    return order_by_period(monthly_mean_across_stations(listed_totals, rounding))


def regional_monthly_climate(
    temperature: DataFrame,
    precipitation: DataFrame,
    region_lists: DataFrame,
    years: YearRange | None = PRECIPITATION_YEARS,
) -> DataFrame:
    """Compute mean temperature and precipitation per region and month.

    Returns ``region_name, year, month, mean_temp, temp_stations, mean_prec, prec_stations``.
    ``mean_temp`` averages the midpoints of the daily extremes over all station-days. ``mean_prec``
    averages the monthly totals of the stations that reported. Each is null if it has no readings.
    """
    station_days = station_daily_weather(
        within_years(temperature, years), within_years(precipitation, years)
    )
    station_months = station_days.groupBy("station", year_key(), month_key()).agg(
        exact_sum(F.col("max_day"), F.col("min_day")).alias("extremes_total"),
        F.count("max_day").alias("observed_days"),
        exact_sum(F.col("daily_prec")).alias("monthly_prec"),
    )
    by_region = join_regions(station_months, region_lists).groupBy(
        "region_name", "year", "month"
    )
    return by_region.agg(
        rounded_ratio(
            exact_large_sum(F.col("extremes_total")), 2 * F.sum("observed_days")
        ).alias("mean_temp"),
        F.count("extremes_total").alias("temp_stations"),
        rounded_ratio(
            exact_large_sum(F.col("monthly_prec")), F.count("monthly_prec")
        ).alias("mean_prec"),
        F.count("monthly_prec").alias("prec_stations"),
    )


def hottest_days_per_region(
    temperature: DataFrame,
    region_lists: DataFrame,
    k: int = TOP_ROWS,
    years: YearRange | None = RECORD_YEARS,
) -> DataFrame:
    """Return each region's ``k`` hottest station-days as ``region_name, sort_pos, station, obs_date, max_day``."""
    hottest_first = [F.desc("max_day"), "station", "obs_date"]
    station_days = daily_extremes(within_years(temperature, years)).drop("min_day")
    # Prune before the join: a day outside its station's top k cannot be in a region's top k.
    candidates = top_k_rows_per_group(station_days, ["station"], hottest_first, k)
    ranked = top_k_rows_per_group(
        join_regions(candidates, region_lists), ["region_name"], hottest_first, k
    )
    return ranked.select("region_name", "sort_pos", "station", "obs_date", "max_day")


def regional_warming_trend(
    temperature: DataFrame,
    region_lists: DataFrame,
    years: YearRange | None = MEAN_YEARS,
) -> DataFrame:
    """Fit one least-squares slope per region and return ``region_name, station_months, trend_per_decade``.

    Each series (one station's means for one calendar month) has its own intercept, so adding a
    cold station does not show up as cooling. Series with fewer than two years are excluded.
    """
    by_series = station_monthly_means(temperature, years).groupBy("station", "month")
    series_stats = by_series.agg(
        F.count("*").alias("years"),
        F.regr_sxy("mean_temp", "year").alias("covariation"),
        F.regr_sxx("mean_temp", "year").alias("variation"),
    )
    by_region = join_regions(
        series_stats.filter(F.col("years") >= 2), region_lists
    ).groupBy("region_name")
    return by_region.agg(
        F.sum("years").alias("station_months"),
        zero_if_tiny(10 * F.sum("covariation") / F.sum("variation")).alias(
            "trend_per_decade"
        ),
    )
