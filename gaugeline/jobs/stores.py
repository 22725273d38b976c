"""Build tables for downstream jobs from the archive. A rerun overwrites the table atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.dates import year_key
from gaugeline.operators.features import with_calendar_parts
from gaugeline.operators.readings import union_measures
from gaugeline.operators.series import GOOD, hourly_series, screen_records
from gaugeline.operators.weather import station_daily_weather
from gaugeline.plans.skew import Salt
from gaugeline.sources.stored import StoredTable


def build_readings_store(
    temperature: DataFrame, precipitation: DataFrame, table: StoredTable
) -> None:
    """Write temperature and precipitation readings with calendar columns, partitioned by ``measure`` and ``year``."""
    partition_cols = ["measure", "year"]
    readings = union_measures(temperature, precipitation).withColumnRenamed(
        "value", "reading"
    )
    with_year = readings.select("*", year_key())
    # Rebalance by the partition columns to avoid small files; salting spreads a skewed year across tasks.
    rebalanced = (
        Salt(with_year, partition_cols)
        .scatter(with_year)
        .hint("rebalance", *partition_cols, Salt.COLUMN)
    )
    table.replace(
        with_calendar_parts(rebalanced.select(*readings.columns)),
        partition_by=partition_cols,
    )


def build_daily_weather(
    temperature: DataFrame, precipitation: DataFrame, table: StoredTable
) -> None:
    """Write the temperature extremes and precipitation for each station and day."""
    table.replace(station_daily_weather(temperature, precipitation))


def build_hourly_series(records: DataFrame, table: StoredTable) -> None:
    """Write each station's readings resampled to a common hourly grid."""
    table.replace(hourly_series(records))


def build_clean_and_quarantine_tables(
    records: DataFrame, table: StoredTable
) -> tuple[DataFrame, DataFrame]:
    """Write valid records to a clean table and quarantine the rest with their ``verdict``. Return both DataFrames.

    Both are partitions of ``table``, so they are written in one pass and committed atomically.
    """
    output_partition = F.when(F.col("verdict") == GOOD, "clean").otherwise("quarantine")
    table.replace(
        screen_records(records).withColumn("output", output_partition),
        partition_by=["output"],
    )
    clean, quarantine = (
        table.read().filter(F.col("output") == name) for name in ("clean", "quarantine")
    )
    return clean.drop("output", "verdict"), quarantine.drop("output")
