"""Readers for delivered text files. A path can be a file, a directory or a glob pattern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sources.files import list_matching_names
from gaugeline.sources.lines import (
    READING_SCHEMA,
    REGISTER_SCHEMA,
    BadLinePolicy,
    select_invalid_lines,
    select_valid_lines,
    parse_reading_lines,
    parse_register_lines,
    parse_station_list_lines,
)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("raw_line string").text(path, recursiveFileLookup=True)


def _read_readings(
    spark: SparkSession,
    path: str,
    on_bad: BadLinePolicy,
    quarantine_path: str | None,
    require_time: bool,
) -> DataFrame:
    parsed = parse_reading_lines(_read_lines(spark, path), require_time)
    readings = select_valid_lines(parsed, READING_SCHEMA.names, on_bad)
    if quarantine_path is not None:
        select_invalid_lines(parsed).select("raw_line", "verdict").write.parquet(
            quarantine_path
        )
    return readings


def read_temperature(
    spark: SparkSession,
    path: str,
    on_bad: BadLinePolicy = "fail",
    quarantine_path: str | None = None,
    require_time: bool = True,
) -> DataFrame:
    """Read ``station;date;time;degrees`` lines as readings.

    An invalid line fails the job unless ``on_bad`` is ``"drop"``. If ``quarantine_path`` is set, the
    raw invalid lines and their error codes are first written there as Parquet; the path must not
    already exist. Analyses that ignore the hour can keep lines with an unparseable time by passing
    ``require_time=False``.
    """
    return _read_readings(spark, path, on_bad, quarantine_path, require_time)


def read_precipitation(
    spark: SparkSession,
    path: str,
    on_bad: BadLinePolicy = "fail",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read ``station;date;time;millimetres`` lines as readings; see :func:`read_temperature`.

    Precipitation is only aggregated by day, so an unparseable time just yields a null hour.
    """
    return _read_readings(spark, path, on_bad, quarantine_path, require_time=False)


def read_stations(
    spark: SparkSession, path: str, on_bad: BadLinePolicy = "drop"
) -> DataFrame:
    """Read the station register, deduplicated to one row with valid coordinates per station.

    The register is a change log, so the last valid line for each station is kept. Multiple files
    are ordered by path.
    """
    line_order = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = _read_lines(spark, path).select("raw_line", line_order.alias("line_order"))
    entries = select_valid_lines(
        parse_register_lines(lines), [*REGISTER_SCHEMA.names, "line_order"], on_bad
    )
    last_entry = F.max_by(F.struct(*REGISTER_SCHEMA.names[1:]), "line_order")
    return (
        entries.groupBy("station")
        .agg(last_entry.alias("entry"))
        .select("station", "entry.*")
    )


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one list of ``station;name`` lines, keeping duplicates."""
    return parse_station_list_lines(_read_lines(spark, path))


def read_region_lists(
    spark: SparkSession, path: str, default_region: str | None = None
) -> DataFrame:
    """Read the station lists under ``path/region=<name>/``, adding a ``region_name`` column.

    Names may be URL-encoded to avoid non-ASCII characters in paths. If ``path`` has no region
    partitions, it is read as the station list for ``default_region``.
    """
    if list_matching_names(spark, path, "region=*"):
        lines = spark.read.schema("raw_line string, region string").text(path)
        region_name = F.url_decode(F.coalesce("region", F.lit("")))
    else:
        lines = _read_lines(spark, path)
        region_name = F.lit(default_region).cast("string")
    return parse_station_list_lines(
        lines.select(region_name.alias("region_name"), "raw_line")
    )
