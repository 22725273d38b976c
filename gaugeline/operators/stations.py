"""Operators for the station register and station lists, and for joining them to readings.

Both tables grow with the station network, so neither is broadcast without a size check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.defaults import EARTH_RADIUS_KM
from gaugeline.functions.geo import Point, great_circle_km, is_on_globe
from gaugeline.options import require_valid_coordinates
from gaugeline.plans.requests import cross_join_requests
from gaugeline.plans.skew import lookup_join, repartition_by_key
from gaugeline.plans.workspace import checkpoint

_SITE_COLUMNS = ("latitude", "longitude", "station")


def located_stations(stations: DataFrame) -> DataFrame:
    """Return the register rows with a station id and valid coordinates. A relocated station has several rows."""
    return stations.filter(F.col("station").isNotNull() & is_on_globe(Point.columns()))


def station_positions(stations: DataFrame, *attributes: str) -> DataFrame:
    """Return one position per station, plus ``attributes``, from its southernmost, then westernmost row."""
    first_row = F.min(F.struct("latitude", "longitude", *attributes)).alias("position")
    return (
        located_stations(stations)
        .groupBy("station")
        .agg(first_row)
        .select("station", "position.*")
    )


def station_distances(
    stations: DataFrame,
    latitude: float,
    longitude: float,
    radius_km: float = EARTH_RADIUS_KM,
    swap_axes: bool = False,
) -> DataFrame:
    """Return ``station, distance_km``, the distance from a point to each station's nearest valid position."""
    require_valid_coordinates(latitude, longitude)
    distance = great_circle_km(
        Point.columns(), Point.fixed(latitude, longitude), radius_km, swap_axes
    )
    return (
        located_stations(stations)
        .groupBy("station")
        .agg(F.min(distance).alias("distance_km"))
    )


def site_distances(
    stations: DataFrame,
    targets: DataFrame,
    radius_km: float = EARTH_RADIUS_KM,
    swap_axes: bool = False,
) -> DataFrame:
    """Compute ``distance_km`` from each distinct ``station, latitude, longitude`` to each target.

    ``targets`` must be a small table of distinct rows with ``target_latitude`` and ``target_longitude``.
    All of its columns are preserved.
    """
    sites = (
        located_stations(stations).select("station", "latitude", "longitude").distinct()
    )
    distance = great_circle_km(
        Point.columns(), Point.columns("target_"), radius_km, swap_axes
    )
    return cross_join_requests(
        repartition_by_key(sites, *_SITE_COLUMNS), targets
    ).withColumn("distance_km", distance)


def station_extents(stations: DataFrame) -> DataFrame:
    """Return ``station, position, moved``: each station's minimum position and whether it has more than one."""
    position = F.struct("latitude", "longitude")
    by_station = located_stations(stations).groupBy("station")
    return by_station.agg(
        F.min(position).alias("position"),
        (F.min(position) != F.max(position)).alias("moved"),
    )


def moved_site_distances(
    stations: DataFrame,
    extents: DataFrame,
    targets: DataFrame,
    radius_km: float,
    swap_axes: bool,
) -> DataFrame:
    """Compute :func:`site_distances` only for the stations that :func:`station_extents` flags as moved."""
    moved_sites = lookup_join(
        stations.select(*_SITE_COLUMNS),
        extents.filter("moved").select("station"),
        ["station"],
        "left_semi",
    )
    return site_distances(moved_sites, targets, radius_km, swap_axes)


def with_distance_to_targets(
    summaries: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    radius_km: float = EARTH_RADIUS_KM,
    swap_axes: bool = False,
) -> DataFrame:
    """Cross join each station's summary row with the targets and add the minimum of its :func:`site_distances`.

    Taking the minimum shuffles every station-target pair. Most stations have a single position, so
    they are handled separately and skip that shuffle.
    """
    with_positions = checkpoint(summaries.join(station_extents(stations), "station"))

    unmoved = with_positions.filter("NOT moved").select(
        *summaries.columns, "position.*"
    )
    distance = great_circle_km(
        Point.columns(), Point.columns("target_"), radius_km, swap_axes
    )
    unmoved_result = cross_join_requests(
        repartition_by_key(unmoved, *_SITE_COLUMNS), targets
    ).withColumn("distance_km", distance)

    moved = with_positions.filter("moved").select(*summaries.columns)
    moved_distances = moved_site_distances(
        stations, with_positions, targets, radius_km, swap_axes
    )
    by_target = moved_distances.groupBy("station", *targets.columns)
    # Force a sort-merge join: Spark's size estimate ignores the per-target fan-out and could trigger a broadcast.
    moved_result = (
        by_target.agg(F.min("distance_km").alias("distance_km"))
        .hint("merge")
        .join(moved, "station")
    )
    return unmoved_result.drop("latitude", "longitude").unionByName(moved_result)


def usable_targets(targets: DataFrame) -> DataFrame:
    """Keep the targets with a date and valid coordinates.

    Returns ``target_id, target_latitude, target_longitude, target_date``.
    """
    return targets.filter(
        F.col("target_date").isNotNull() & is_on_globe(Point.columns())
    ).select(
        "target_id",
        F.col("latitude").alias("target_latitude"),
        F.col("longitude").alias("target_longitude"),
        "target_date",
    )


def join_station_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join two tables that each have one row per station."""
    return left.join(right, "station")


def join_station_list(readings: DataFrame, station_list: DataFrame) -> DataFrame:
    """Join readings to the station list, producing one row per matching list entry."""
    return lookup_join(readings, station_list, ["station"])


def restrict_to_stations(readings: DataFrame, station_list: DataFrame) -> DataFrame:
    """Filter readings to the listed stations. Duplicate list entries do not duplicate readings."""
    return lookup_join(
        readings, station_list.select("station").distinct(), ["station"], "left_semi"
    )


def attach_station_distance(readings: DataFrame, distances: DataFrame) -> DataFrame:
    """Add the station's minimum ``distance_km`` to each reading, dropping readings without a distance."""
    min_distances = distances.groupBy("station").agg(
        F.min("distance_km").alias("distance_km")
    )
    return lookup_join(
        readings, min_distances.filter(F.col("distance_km").isNotNull()), ["station"]
    )


def region_members(region_lists: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``region_name, station`` pairs."""
    return region_lists.select("region_name", "station").dropna().distinct()


def join_regions(summaries: DataFrame, region_lists: DataFrame) -> DataFrame:
    """Join each row to its station's regions, producing one row per ``region_name``.

    This is a plain shuffle join with no skew handling. It is intended for station-day or coarser
    granularity, where no station has many rows.
    """
    return summaries.join(region_members(region_lists), "station")
