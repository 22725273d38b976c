"""Tests comparing nearest-neighbour search and spike clipping with brute-force implementations."""

import random

import numpy as np
import pytest

from gaugeline.operators.neighbours import nearest_neighbours
from gaugeline.operators.spikes import clip_spikes
from tests.support.brute_force import distance_km
from tests.support.frames import STATIONS_SCHEMA, make_df, readings, collect_sorted_rows


def make_skewed_network() -> list[tuple]:
    """Generate stations in metre- to continent-scale clusters, at one shared location, both poles and the date line."""
    rng = random.Random(5)
    positions = [
        (rng.gauss(58, stddev), rng.gauss(15, stddev))
        for stddev in (1e-5, 1e-2, 5)
        for _ in range(50)
    ]
    positions += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)]
    positions += [(58.0, 15.0)] * 80 + [
        (0.0, 179.999),
        (0.0, -179.999),
        (89.99, 0.0),
        (89.99, 180.0),
        (-90.0, 0.0),
    ]
    return [(str(index), *position) for index, position in enumerate(positions)]


@pytest.mark.parametrize("settings", ["spark", "no_broadcast"])
def test_nearest_neighbours_match_brute_force(request, spark, settings):
    request.getfixturevalue(settings)
    network, expected = make_skewed_network(), []
    for station, *position in sorted(network):
        km, neighbour = min(
            (distance_km(position, other_position), other)
            for other, *other_position in network
            if other != station
        )
        expected.append((station, neighbour, pytest.approx(km, abs=1e-9)))
    assert (
        collect_sorted_rows(
            nearest_neighbours(make_df(spark, network, STATIONS_SCHEMA))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("network", "pairs"),
    [
        ([("A", 58.0, 15.0)], []),
        ([("A", 58.0, 15.0), ("B", -58.0, -165.0)], [("A", "B"), ("B", "A")]),
        (
            [("A", 58.0, 15.0), ("98", 58.0, 14.0), ("105", 58.0, 16.0)],
            [("105", "A"), ("98", "A"), ("A", "105")],
        ),
    ],
)
def test_nearest_neighbours_for_single_antipodal_and_tied_stations(
    spark, network, pairs
):
    assert [
        row[:2]
        for row in collect_sorted_rows(
            nearest_neighbours(make_df(spark, network, STATIONS_SCHEMA))
        )
    ] == pairs


def expected_clipping_stats(values: list[float]) -> tuple:
    inliers, passes = np.array(values), 0
    while (
        passes < 5
        and (
            spike_mask := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any()
    ):
        inliers, passes = inliers[~spike_mask], passes + 1
    return (
        len(inliers),
        len(values) - len(inliers),
        passes,
        inliers.min(),
        inliers.max(),
        pytest.approx(inliers.mean(), abs=1e-9),
    )


@pytest.mark.parametrize("max_array_values", [1000, 2])
def test_array_and_row_based_clipping_match_brute_force(spark, max_array_values):
    rng = random.Random(2)
    values_by_station = {
        "constant": [0.1] * 30,
        "lone": [5.0],
        "on the limit": [20.0] * 9 + [20.0001],
        "past the limit": [20.0] * 10 + [20.0001],
        "five spikes": [-1.0, 1.0] * 20 + [100.0**power for power in range(1, 6)],
        "seven spikes": [-1.0, 1.0] * 20 + [100.0**power for power in range(1, 8)],
        "noisy": [rng.gauss(0, 1) / rng.random() for _ in range(300)],
    }
    rows = [
        (station, "2000-07-01", value)
        for station, values in values_by_station.items()
        for value in values
    ]
    result_df = clip_spikes(readings(spark, rows), max_array_values=max_array_values)
    assert collect_sorted_rows(result_df) == [
        (station, 7, *expected_clipping_stats(values_by_station[station]))
        for station in sorted(values_by_station)
    ]
