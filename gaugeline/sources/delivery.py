"""Directory layout for delivered text files, and helpers to restore a delivery from archived raw lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.plans.concurrent import map_concurrently
from gaugeline.sources.archive import Archive

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class DeliveryLayout:
    """Relative paths of the datasets in a delivery. Each can be a file or a directory of files::

        temperature     station;YYYY-MM-DD;HH:MM:SS;degrees
        precipitation   station;YYYY-MM-DD;HH:MM:SS;millimetres
        stations        station;name;height;latitude;longitude
        regions         station;name

    ``regions`` holds either a single region's list or one ``region=<name>`` partition per region.
    """

    temperature: str = "temperature"
    precipitation: str = "precipitation"
    stations: str = "stations"
    regions: str = "regions"


def _escape_leading_bom() -> Column:
    """Return ``raw_line``, escaping a byte-order mark (BOM) at the start of a part file.

    Text readers strip a file's leading BOM. If the first line of a file starts with a BOM,
    prepend a second one to preserve it.
    """
    line = F.col("raw_line")
    is_first_line = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    escaped = F.concat(F.lit(_BYTE_ORDER_MARK), line)
    return F.when(is_first_line & line.startswith(_BYTE_ORDER_MARK), escaped).otherwise(
        line
    )


def _restore_readings(lines: DataFrame, path: str) -> None:
    """Write readings without a shuffle, since their order does not matter."""
    lines.select(_escape_leading_bom()).write.text(path)


def _restore_register(lines: DataFrame, path: str) -> None:
    """Write the register in order within and across files, since later entries override earlier ones."""
    lines.orderBy("line_id").select(_escape_leading_bom()).write.text(path)


def _restore_region_lists(lines: DataFrame, path: str) -> None:
    """Write the station lists partitioned by region.

    Any line may end up first in a file, so preserve each leading BOM by prepending a blank line,
    which the station list parser ignores.
    """
    escaped = F.regexp_replace("raw_line", f"^(?={_BYTE_ORDER_MARK})", "\n")
    lines.select(
        F.url_encode("region_name").alias("region"), escaped
    ).write.partitionBy("region").text(path)


_PARTS = {
    "temperature": ("temperature_lines", _restore_readings),
    "precipitation": ("precipitation_lines", _restore_readings),
    "stations": ("station_lines", _restore_register),
    "regions": ("region_lines", _restore_region_lists),
}


def restore_delivery(
    archive: Archive, output_dir: str, parts: Sequence[str] = tuple(_PARTS)
) -> None:
    """Write the archived lines for ``parts`` as text files under ``output_dir``, using the default layout."""

    def restore_part(part: str) -> None:
        table_name, write_fn = _PARTS[part]
        write_fn(archive.table(table_name), f"{output_dir}/{part}")

    map_concurrently(archive.spark, restore_part, parts)
