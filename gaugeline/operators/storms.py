"""Storm detection: group heavy-precipitation days across nearby stations and consecutive days.

All heavy station-days in one grid cell on one date belong to the same event, so the graph uses cell-days
as nodes. Each node has at most 26 neighbours, regardless of station density.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.precipitation import daily_total
from gaugeline.operators.stations import station_positions
from gaugeline.options import require_positive
from gaugeline.plans.components import connected_components, with_component
from gaugeline.plans.requests import literal_rows
from gaugeline.plans.scratch import Scratch, materialize

# (day, row, column) offsets for half of the neighbours. Edges are undirected, so the other half is redundant.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def _cell_day(day: Column, row: Column, column: Column) -> Column:
    return F.struct(day.alias("day"), row.alias("row"), column.alias("column"))


def _adjacent_cell_pairs(cell_days: DataFrame) -> DataFrame:
    cell = F.col("cell_day")
    neighbour = _cell_day(
        cell["day"] + F.col("days"),
        cell["row"] + F.col("rows"),
        cell["column"] + F.col("columns"),
    )
    with_offsets = cell_days.select(
        cell, literal_rows(_NEIGHBOUR_OFFSETS, "days int, rows int, columns int")
    )
    return with_offsets.select(cell, neighbour.alias("neighbour")).join(
        cell_days.toDF("neighbour"), "neighbour"
    )


def heavy_precipitation_events(
    precipitation: DataFrame,
    stations: DataFrame,
    heavy_mm: float = 10,
    cell_degrees: float = 0.5,
) -> DataFrame:
    """Group heavy-precipitation station-days into events, with one output row per event.

    Returns ``peak_station, peak_day, peak_prec, first_day, last_day, station_days, station_count``.
    Two station-days with at least ``heavy_mm`` are connected if they are at most a day apart and in the
    same or adjacent grid cells. Each connected component is an event. Its peak is the wettest station-day,
    with ties broken by earliest date, then smallest station id. Stations without a position are excluded.
    """
    require_positive("cell_degrees", cell_degrees)
    heavy_days = daily_total(precipitation).filter(F.col("daily_prec") >= heavy_mm)
    with_positions = heavy_days.join(station_positions(stations), "station")
    cell_indices = (
        F.floor(F.col(axis) / cell_degrees) for axis in ("latitude", "longitude")
    )
    cell_day = _cell_day(F.unix_date("obs_date"), *cell_indices).alias("cell_day")
    with Scratch(precipitation.sparkSession, "storms") as scratch:
        gridded = scratch.store(
            with_positions.select("station", "obs_date", "daily_prec", cell_day)
        )
        components = connected_components(
            scratch.store(_adjacent_cell_pairs(gridded.select("cell_day").distinct())),
            scratch,
        )
        peak = F.min(F.struct(-F.col("daily_prec"), "obs_date", "station"))
        events = (
            with_component(gridded, "cell_day", components)
            .groupBy("component")
            .agg(
                peak["station"].alias("peak_station"),
                peak["obs_date"].alias("peak_day"),
                F.max("daily_prec").alias("peak_prec"),
                F.min("obs_date").alias("first_day"),
                F.max("obs_date").alias("last_day"),
                F.count("*").alias("station_days"),
                F.count_distinct("station").alias("station_count"),
            )
        )
        return materialize(events.drop("component"), "storms")
