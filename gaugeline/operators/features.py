"""Feature columns: calendar parts, ratios, distances and kernel weights.

Combined with :func:`weighted_mean`, they compute a kernel estimate row by row, which is useful for audits
and experiments. :mod:`gaugeline.forecasting` produces the same results much more efficiently.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.dates import (
    day_distance,
    hour_distance,
    month_key,
    period_label,
    year_key,
)
from gaugeline.functions.kernels import Kernel, combine_weights, gaussian
from gaugeline.functions.numbers import Rounding, rounded_ratio
from gaugeline.options import validate_hours, require_positive


def with_calendar_parts(readings: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day`` and the ``YYYY-MM`` key ``year_month``."""
    parts = readings.select(
        "*", year_key(), month_key(), F.dayofmonth("obs_date").cast("long").alias("day")
    )
    return parts.withColumn("year_month", period_label(F.col("year"), F.col("month")))


def with_rounded_ratio(
    df: DataFrame,
    numerator: str,
    denominator: str,
    scale: int = 1,
    rounding: Rounding = "half_up",
    name: str = "ratio",
) -> DataFrame:
    """Add the exactly rounded ratio of two columns, or null where the denominator is zero."""
    return df.withColumn(
        name, rounded_ratio(F.col(numerator), F.col(denominator), scale, rounding)
    )


def with_day_distance(
    readings: DataFrame, date: datetime.date | Column, circular: bool = False
) -> DataFrame:
    """Add ``day_distance``: days from the reading to ``date``, modulo 365."""
    return readings.withColumn(
        "day_distance", day_distance(F.col("obs_date"), F.lit(date), circular)
    )


def with_hour_distance(readings: DataFrame, hour: int | Column) -> DataFrame:
    """Add ``hour_distance``: the time-of-day distance in hours to ``hour``, or null if ``obs_hour`` is null."""
    if isinstance(hour, int):
        validate_hours([hour])
    return readings.withColumn(
        "hour_distance", hour_distance(F.col("obs_hour"), F.lit(hour))
    )


def with_gaussian_weight(
    df: DataFrame, distance_col: str, bandwidth: float, name: str
) -> DataFrame:
    """Add the Gaussian weight of a distance column."""
    require_positive("bandwidth", bandwidth)
    return df.withColumn(name, gaussian(F.col(distance_col), bandwidth))


def with_combined_weight(
    df: DataFrame, weight_cols: Sequence[str], kernel: Kernel, name: str = "weight"
) -> DataFrame:
    """Add the sum or the product of several weight columns."""
    return df.withColumn(
        name, combine_weights([F.col(weight_col) for weight_col in weight_cols], kernel)
    )


def expand_target_hours(df: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``target_hour``."""
    return df.withColumn("target_hour", F.explode(F.lit(validate_hours(hours))))


def weighted_mean(
    df: DataFrame,
    value_col: str,
    weight_col: str,
    by: Sequence[Column | str] = (),
    name: str = "weighted_mean",
) -> DataFrame:
    """Return the overall or per-group weighted mean of non-null values, or null if their total weight is zero."""
    weighted = F.col(weight_col) * F.col(value_col)
    total_weight = F.sum(F.when(weighted.isNotNull(), F.col(weight_col)))
    return df.groupBy(*by).agg(F.try_divide(F.sum(weighted), total_weight).alias(name))
