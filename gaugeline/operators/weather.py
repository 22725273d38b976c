"""Operators that combine temperature and precipitation by station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.defaults import PRECIPITATION_RANGE, TEMPERATURE_RANGE, ValueRange
from gaugeline.functions.numbers import exact_sum
from gaugeline.operators.ordering import order_by_station
from gaugeline.operators.precipitation import station_max_daily_total
from gaugeline.operators.readings import filter_between
from gaugeline.operators.stations import join_station_summaries
from gaugeline.operators.temperature import station_max


def stations_in_bands(
    temperature: DataFrame,
    precipitation: DataFrame,
    temp_band: ValueRange = TEMPERATURE_RANGE,
    prec_band: ValueRange = PRECIPITATION_RANGE,
) -> DataFrame:
    """Find the stations whose all-time temperature and daily precipitation maxima are both within their bands.

    Returns ``station, max_daily_prec, max_temp``, sorted by station id descending. The filters apply
    after aggregation, so a single reading above a band excludes the station.
    """
    prec_maxima = filter_between(
        station_max_daily_total(precipitation), "max_daily_prec", *prec_band
    )
    temp_maxima = filter_between(station_max(temperature), "max_temp", *temp_band)
    return order_by_station(join_station_summaries(prec_maxima, temp_maxima))


def station_daily_weather(
    temperature: DataFrame, precipitation: DataFrame
) -> DataFrame:
    """Return temperature extremes, total precipitation and reading counts for each station-day in either table.

    A measure without readings is null, not zero. Aggregating the union of both tables once avoids
    two separate aggregations and a full outer join.
    """
    group_keys = ["station", "obs_date"]
    combined = temperature.select(
        *group_keys, F.col("value").alias("degrees")
    ).unionByName(
        precipitation.select(*group_keys, F.col("value").alias("millimetres")),
        allowMissingColumns=True,
    )
    return combined.groupBy(*group_keys).agg(
        F.max("degrees").alias("max_day"),
        F.min("degrees").alias("min_day"),
        exact_sum(F.col("millimetres")).alias("daily_prec"),
        F.count("degrees").alias("temp_readings"),
        F.count("millimetres").alias("prec_readings"),
    )
