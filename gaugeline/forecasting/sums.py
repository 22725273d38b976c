"""Kernel sums: six partial aggregates that summarize a set of readings for both kernels.

They are the count (``readings``), the sum of values (``total``), and each kernel's total weight and
weighted total. A weight shared by all readings in a row can be applied after aggregation. A forecast
therefore applies one weight, groups by the columns that the remaining weights depend on, and
continues with far fewer rows. The readings are scanned once for all hours and both kernels.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.forecasting.config import KernelConfig
from gaugeline.functions.dates import day_distance, hour_distance
from gaugeline.functions.kernels import KERNELS, Kernel, gaussian
from gaugeline.operators.features import expand_target_hours
from gaugeline.operators.readings import exclude_calendar_days, history_until

SUM_COLUMNS = (
    "readings",
    "total",
    "sum_weight",
    "sum_total",
    "product_weight",
    "product_total",
)


def _filter_allowed_days(
    temperature: DataFrame, config: KernelConfig, date: datetime.date | Column | None
) -> DataFrame:
    history = (
        temperature
        if date is None
        else history_until(temperature, date, config.include_target_day)
    )
    return exclude_calendar_days(history, config.rule)


def filter_usable_history(
    temperature: DataFrame,
    config: KernelConfig,
    date: datetime.date | Column | None = None,
) -> DataFrame:
    """Filter the history for ``date`` to readings with a non-null hour on an allowed calendar day."""
    return _filter_allowed_days(temperature, config, date).filter(
        F.col("obs_hour").isNotNull()
    )


def distance_kernel(config: KernelConfig) -> Column:
    """Return the Gaussian weight of ``distance_km``."""
    return gaussian(F.col("distance_km"), config.h_distance_km)


def day_kernel(date: datetime.date | Column, config: KernelConfig) -> Column:
    """Return the Gaussian weight of ``obs_date`` relative to the target ``date``."""
    return gaussian(
        day_distance(F.col("obs_date"), F.lit(date), config.circular), config.h_date
    )


def hour_kernel(hour: int | Column, config: KernelConfig) -> Column:
    """Return the Gaussian weight of ``obs_hour`` relative to the target ``hour``."""
    return gaussian(hour_distance(F.col("obs_hour"), F.lit(hour)), config.h_time)


def with_initial_sums(df: DataFrame, reading_count: Column, total: Column) -> DataFrame:
    """Initialize the kernel sum columns from each row's ``reading_count`` and ``total``, with no weights applied."""
    initial_values = (
        reading_count.cast("long"),
        total,
        F.lit(0.0),
        F.lit(0.0),
        reading_count.cast("double"),
        total,
    )
    return df.withColumns(dict(zip(SUM_COLUMNS, initial_values)))


def apply_weight(sums: DataFrame, weight: Column) -> DataFrame:
    """Apply ``weight`` to each row's readings: added for the sum kernel, multiplied for the product kernel."""
    weight_col = F.col("_weight")
    weighted = {
        "sum_weight": F.col("sum_weight") + weight_col * F.col("readings"),
        "sum_total": F.col("sum_total") + weight_col * F.col("total"),
        "product_weight": weight_col * F.col("product_weight"),
        "product_total": weight_col * F.col("product_total"),
    }
    return sums.withColumn("_weight", weight).withColumns(weighted).drop("_weight")


def aggregate_sums(sums: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Aggregate the kernel sums by ``group_keys``."""
    return sums.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def station_hour_sums(
    temperature: DataFrame, date: datetime.date, config: KernelConfig
) -> DataFrame:
    """Apply the day kernel to the history for ``date`` and aggregate to at most 24 rows per station."""
    readings = with_initial_sums(
        _filter_allowed_days(temperature, config, date), F.lit(1), F.col("value")
    )
    aggregated = aggregate_sums(
        apply_weight(readings, day_kernel(date, config)), "station", "obs_hour"
    )
    # Referencing an aggregate blocks predicate pushdown, which would cause every time string to be parsed twice.
    return aggregated.filter(
        F.when(F.col("readings") > 0, F.col("obs_hour")).isNotNull()
    )


def apply_hour_kernel(
    sums: DataFrame, hours: Sequence[int], config: KernelConfig, *group_keys: str
) -> DataFrame:
    """Apply the hour kernel to the sums per ``obs_hour`` and aggregate by ``group_keys`` and ``target_hour``."""
    weighted = apply_weight(
        expand_target_hours(sums, hours), hour_kernel(F.col("target_hour"), config)
    )
    return aggregate_sums(weighted, *group_keys, "target_hour")


def compute_predictions(
    sums: DataFrame, keep_columns: Sequence[str], kernels: Sequence[Kernel] = KERNELS
) -> DataFrame:
    """Return ``keep_columns`` plus ``kernel`` and ``prediction``, which is null if the total weight is zero or null."""
    weighted_means = [
        F.struct(
            F.lit(kernel).alias("kernel"),
            F.try_divide(f"{kernel}_total", f"{kernel}_weight").alias("prediction"),
        )
        for kernel in kernels
    ]
    return sums.select(*keep_columns, F.inline(F.array(*weighted_means)))
