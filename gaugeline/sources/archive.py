"""The station network's Parquet archive: a directory with one ``<table>.parquet`` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.readings import usable_readings

_RECORD_COLUMNS = (
    "station string, obs_date date, obs_time string, {value} double, "
    "quality string, remark string, received_at timestamp_ntz"
)
_LINE_COLUMNS = (
    "line_id bigint, file_name string, received_at timestamp_ntz, raw_line string"
)

VALUE_COLUMNS = {"temperature": "temp_c", "precipitation": "precip_mm"}

SCHEMAS = {
    "temperature_readings": _RECORD_COLUMNS.format(value=VALUE_COLUMNS["temperature"]),
    "precipitation_readings": _RECORD_COLUMNS.format(
        value=VALUE_COLUMNS["precipitation"]
    ),
    "stations": "station string, station_name string, height_m double, latitude double, longitude double",
    "region_stations": "station string, station_name string, region_name string",
    "temperature_lines": _LINE_COLUMNS,
    "precipitation_lines": _LINE_COLUMNS,
    "station_lines": "line_id bigint, raw_line string",
    "region_lines": "line_id bigint, region_name string, raw_line string",
    "forecast_targets": (
        "target_id bigint, place_name string, latitude double, longitude double, target_date date"
    ),
    "target_observations": "target_id bigint, obs_hour int, temp_c double",
}


def as_records(df: DataFrame, measure: str) -> DataFrame:
    """Normalize a batch or streaming archive table to the schema shared by both measures.

    *Records* are raw, unfiltered rows with the columns
    ``station, obs_date, obs_time, value, received_at``.
    """
    return df.withColumnRenamed(VALUE_COLUMNS[measure], "value").drop(
        "quality", "remark"
    )


@dataclass(frozen=True)
class Archive:
    """Reads the tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table without transformations."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def records(self, measure: str) -> DataFrame:
        """Read all ``"temperature"`` or ``"precipitation"`` records, including unusable ones."""
        return as_records(self.table(f"{measure}_readings"), measure)

    def temperature(self) -> DataFrame:
        """Return the usable temperature readings, in degrees Celsius."""
        return usable_readings(self.records("temperature"))

    def precipitation(self) -> DataFrame:
        """Return the usable precipitation readings, in millimetres since the previous reading."""
        return usable_readings(self.records("precipitation"))

    def stations(self) -> DataFrame:
        """Read the station register, which may contain duplicate IDs and null coordinates."""
        return self.table("stations")

    def region_lists(self) -> DataFrame:
        """Read the station lists for all regions."""
        return self.table("region_stations")

    def station_list(self, region: str) -> DataFrame:
        """Read the station list whose region name exactly matches ``region``."""
        return self.region_lists().filter(F.col("region_name") == region)
