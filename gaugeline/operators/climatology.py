"""Long-term temperature statistics: warm spells, climate normals and a network-wide time series.

Window functions here run over station-days or station-months, so the date range bounds their partition size.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gaugeline.defaults import MEAN_YEARS, WARM_THRESHOLD, YearRange
from gaugeline.functions.dates import month_key, year_key
from gaugeline.functions.numbers import zero_if_tiny
from gaugeline.operators.readings import filter_at_least, within_years
from gaugeline.operators.temperature import daily_extremes
from gaugeline.options import require_positive
from gaugeline.plans.requests import literal_array, literal_table
from gaugeline.plans.workspace import checkpoint


def group_consecutive_days(station_days: DataFrame, *aggregates: Column) -> DataFrame:
    """Group distinct station-days into runs of consecutive days.

    Returns ``station, first_day, last_day, spell_days`` and any ``aggregates`` for each run.
    """
    # Gaps and islands: the date minus the row number is constant within a run.
    row_number = F.row_number().over(Window.partitionBy("station").orderBy("obs_date"))
    by_run = station_days.withColumn(
        "run", F.unix_date("obs_date") - row_number
    ).groupBy("station", "run")
    return by_run.agg(
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count("*").alias("spell_days"),
        *aggregates,
    ).drop("run")


def warm_spells(readings: DataFrame, threshold: float = WARM_THRESHOLD) -> DataFrame:
    """Find runs of consecutive days with a maximum at or above ``threshold``.

    Returns ``station, first_day, last_day, spell_days, max_temp``. A cooler day or a day without
    readings ends a spell.
    """
    return group_consecutive_days(
        daily_extremes(filter_at_least(readings, threshold)),
        F.max("max_day").alias("max_temp"),
    )


def station_monthly_means(
    readings: DataFrame, years: YearRange | None = MEAN_YEARS
) -> DataFrame:
    """Return ``station, year, month, mean_temp``, the unrounded monthly mean of daily ``(max + min) / 2``."""
    by_month = daily_extremes(within_years(readings, years)).groupBy(
        "station", year_key(), month_key()
    )
    return by_month.agg(
        F.avg((F.col("max_day") + F.col("min_day")) / 2).alias("mean_temp")
    )


def station_monthly_anomalies(
    readings: DataFrame, years: YearRange | None = MEAN_YEARS
) -> DataFrame:
    """Return each station-month's mean, the station's normal for that calendar month, and their difference.

    ``normal_years`` is the number of years in the normal. ``anomaly`` is null if there is only one.
    """
    month_window = Window.partitionBy("station", "month")
    mean = F.col("mean_temp")
    normal = F.col("normal_temp")
    with_normals = station_monthly_means(readings, years).withColumns(
        {
            "normal_temp": F.avg(mean).over(month_window),
            "normal_years": F.count("*").over(month_window),
        }
    )
    return with_normals.withColumns(
        {
            "mean_temp": zero_if_tiny(mean),
            "normal_temp": zero_if_tiny(normal),
            "anomaly": F.when(F.col("normal_years") > 1, zero_if_tiny(mean - normal)),
        }
    )


def network_temperature_series(
    readings: DataFrame, years: YearRange = MEAN_YEARS, passes: int = 10
) -> DataFrame:
    """Return ``year, month, station_count, raw_mean, adjusted_mean`` for the whole network.

    The raw monthly mean drifts as warm and cold stations open and close. The adjusted mean models
    each station-month as a monthly level plus a station offset, fitted by alternating least squares.
    The raw mean is the level from the first pass.

    Each station's months are collected into one row, and there are twelve levels per year regardless
    of network size. Each pass sends the levels to the tasks as a literal array and collects the
    updated levels on the driver, without reshuffling the station data.
    """
    require_positive("passes", passes)
    first_year, last_year = years
    month_indices = range(12 * (last_year - first_year + 1))
    month_index = (
        ((F.col("year") - first_year) * 12 + F.col("month") - 1)
        .cast("int")
        .alias("slot")
    )
    by_station = station_monthly_means(readings, years).groupBy("station")
    stations = checkpoint(
        by_station.agg(
            F.collect_list(F.struct(month_index, "mean_temp")).alias("months")
        ).drop("station")
    )

    def fit_levels(offset: Column) -> dict[int, Row]:
        by_month = (
            stations.withColumn("offset", offset)
            .select("offset", F.inline("months"))
            .groupBy("slot")
        )
        level = F.avg(F.col("mean_temp") - F.col("offset")).alias("level")
        return {
            row.slot: row
            for row in by_month.agg(F.count("*").alias("stations"), level).collect()
        }

    def fit_offset(fitted: dict[int, Row]) -> Column:
        levels = literal_array(
            [fitted[i].level if i in fitted else None for i in month_indices],
            DoubleType(),
        )
        residual_sum = F.aggregate(
            "months",
            F.lit(0.0),
            lambda acc, month: acc + month.mean_temp - levels[month.slot],
        )
        return residual_sum / F.size("months")

    raw = adjusted = fit_levels(F.lit(0.0))
    for _ in range(passes - 1):
        adjusted = fit_levels(fit_offset(adjusted))

    rows = [
        (
            first_year + i // 12,
            i % 12 + 1,
            raw[i].stations,
            raw[i].level,
            adjusted[i].level,
        )
        for i in sorted(raw)
    ]
    schema = "year bigint, month bigint, station_count bigint, raw_mean double, adjusted_mean double"
    series = literal_table(readings.sparkSession, rows, schema)
    return series.withColumns(
        {name: zero_if_tiny(F.col(name)) for name in ("raw_mean", "adjusted_mean")}
    )
