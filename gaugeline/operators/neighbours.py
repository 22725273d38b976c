"""Exact nearest-neighbour search between stations, and from forecast targets to stations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.geo import Point, great_circle_km, unit_vector, z_order
from gaugeline.functions.numbers import zero_if_tiny
from gaugeline.operators.readings import history_until
from gaugeline.operators.stations import (
    station_positions,
    usable_targets,
    with_distance_to_targets,
)
from gaugeline.operators.temperature import daily_extremes
from gaugeline.plans.ranking import top_k_rows_per_group
from gaugeline.plans.skew import broadcast_if_small, lookup_join
from gaugeline.plans.workspace import checkpoint

_LOCATION_COLUMNS = ["latitude", "longitude"]
_AXES = ["x", "y", "z"]
_GRID_CELL_KEYS = ["side", *(f"cube_{axis}" for axis in _AXES)]
_SPHERE_DIAMETER = 2.0
# Search radius padding, well above the floating-point error of a point on the unit sphere.
_EPSILON = 1e-12


def _with_search_radius(locations: DataFrame) -> DataFrame:
    """Add a unit-sphere ``radius`` guaranteed to contain another location, and a matching grid cell ``side``.

    The radius is the distance to the nearer of the two adjacent locations on a Z-order curve. Any other
    location also gives a valid upper bound, so partition boundaries do not affect correctness.
    """
    z_ordered = locations.withColumn(
        "curve", z_order(Point.columns())
    ).repartitionByRange("curve")
    partition_window = Window.partitionBy("stretch").orderBy("curve")

    def chord_distance(offset: int) -> Column:
        return F.sqrt(
            sum(
                F.pow(F.col(axis) - F.lag(axis, offset).over(partition_window), 2)
                for axis in _AXES
            )
        )

    return (
        z_ordered.withColumns(
            {"stretch": F.spark_partition_id(), **unit_vector(Point.columns())}
        )
        .withColumn(
            "radius",
            F.least(chord_distance(1), chord_distance(-1), F.lit(_SPHERE_DIAMETER))
            + _EPSILON,
        )
        .withColumn("side", F.pow(2, F.ceil(F.log2(2 * F.col("radius")))))
        .drop("curve", "stretch")
    )


def _grid_search_neighbours(locations: DataFrame) -> DataFrame:
    """Find the nearest neighbour of each station that does not share its location.

    Each station probes the cells that its radius overlaps (at most eight) in a 3D grid sized to that
    radius, so dense areas use small cells and remote stations use large ones. Only a few stations
    can be isolated enough to probe any given cell, so the join scales linearly with the locations.
    """

    def cell_index(coordinate: Column) -> Column:
        return F.floor(coordinate / F.col("side"))

    queries = locations.filter(F.col("stations") == 1).withColumnRenamed(
        "first_station", "station"
    )
    # Cell sizes are powers of two between _EPSILON and the size of the sphere, so fewer than 50 are collected.
    cell_sizes = F.lit(queries.agg(F.collect_set("side")).first()[0]).cast(
        "array<double>"
    )
    for axis in _AXES:
        cell_range = F.sequence(
            cell_index(F.col(axis) - F.col("radius")),
            cell_index(F.col(axis) + F.col("radius")),
        )
        queries = queries.withColumn(f"cube_{axis}", F.explode(cell_range))
    candidates = locations.withColumn("side", F.explode(cell_sizes)).select(
        "side",
        *(cell_index(F.col(axis)).alias(f"cube_{axis}") for axis in _AXES),
        F.col("first_station").alias("neighbour"),
        *(F.col(name).alias(f"neighbour_{name}") for name in _LOCATION_COLUMNS),
    )
    pairs = lookup_join(
        candidates,
        queries.select(*_GRID_CELL_KEYS, "station", *_LOCATION_COLUMNS),
        _GRID_CELL_KEYS,
    )
    distance = great_circle_km(Point.columns(), Point.columns("neighbour_")).alias(
        "distance_km"
    )
    by_station = pairs.filter(F.col("station") != F.col("neighbour")).groupBy("station")
    nearest = by_station.agg(F.min(F.struct(distance, "neighbour")).alias("nearest"))
    return nearest.select("station", "nearest.neighbour", "nearest.distance_km")


def _colocated_neighbours(positions: DataFrame, locations: DataFrame) -> DataFrame:
    """Pair each co-located station with the smallest other station id at its location."""
    shared_locations = locations.filter(F.col("stations") > 1).select(
        *_LOCATION_COLUMNS, "first_station"
    )
    others = lookup_join(positions, shared_locations, _LOCATION_COLUMNS).filter(
        F.col("station") != F.col("first_station")
    )
    to_first = others.select("station", F.col("first_station").alias("neighbour"))
    to_second = (
        others.groupBy("first_station")
        .agg(F.min("station"))
        .toDF("station", "neighbour")
    )
    return to_first.unionByName(to_second).withColumn("distance_km", F.lit(0.0))


def nearest_neighbours(positions: DataFrame) -> DataFrame:
    """Return ``station, neighbour, distance_km`` for each station's nearest neighbour. Ties go to the smallest id.

    ``positions`` must have one ``station, latitude, longitude`` row per station.
    """
    positions = checkpoint(positions.select("station", *_LOCATION_COLUMNS))
    locations = positions.groupBy(*_LOCATION_COLUMNS).agg(
        F.min("station").alias("first_station"), F.count("*").alias("stations")
    )
    locations = checkpoint(_with_search_radius(locations))
    return _grid_search_neighbours(locations).unionByName(
        _colocated_neighbours(positions, locations)
    )


def nearest_neighbour_check(temperature: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each reporting station's daily maxima with those of its nearest reporting neighbour.

    ``mean_difference`` is the station's maximum minus the neighbour's, averaged over their
    ``shared_days``. A large difference over a short distance suggests a biased sensor.
    """
    reporting = station_positions(stations).join(
        temperature.select("station").distinct(), "station"
    )
    pairs = checkpoint(nearest_neighbours(reporting))
    maxima = daily_extremes(temperature).drop("min_day")
    # Many stations can share one neighbour; the date in the join key spreads that skew across tasks.
    neighbour_maxima = maxima.toDF("neighbour", "obs_date", "neighbour_max").hint(
        "merge"
    )
    joined = maxima.join(broadcast_if_small(pairs), "station").join(
        neighbour_maxima, ["neighbour", "obs_date"]
    )
    differences = joined.groupBy("station").agg(
        F.count("*").alias("shared_days"),
        zero_if_tiny(F.avg(F.col("max_day") - F.col("neighbour_max"))).alias(
            "mean_difference"
        ),
    )
    return pairs.join(differences, "station", "left").fillna({"shared_days": 0})


def nearest_reporting_stations(
    temperature: DataFrame, stations: DataFrame, targets: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``target_id, sort_pos, station, distance_km, readings`` for the ``k`` stations nearest each target.

    Only stations with readings before the target date qualify, and ``readings`` counts those readings.
    To avoid shuffling all station-days, this makes two cheap scans of the readings: one for each
    station's first date, and one for the counts of the selected stations.
    """
    first_days = temperature.groupBy("station").agg(
        F.min("obs_date").alias("first_day")
    )
    distances = with_distance_to_targets(first_days, stations, usable_targets(targets))
    candidates = distances.filter(F.col("first_day") < F.col("target_date"))
    ranking_cols = ["target_id", "sort_pos", "station", "distance_km"]
    nearest = top_k_rows_per_group(
        candidates, ["target_id"], ["distance_km", "station"], k
    )
    nearest = checkpoint(nearest.select(*ranking_cols, "target_date"))
    nearest_readings = lookup_join(
        temperature.select("station", "obs_date"), nearest, ["station"]
    )
    history = history_until(
        nearest_readings, F.col("target_date"), include_target_day=False
    )
    return history.groupBy(*ranking_cols).agg(F.count("*").alias("readings"))
